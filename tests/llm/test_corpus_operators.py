"""Corpus operators on small made-up documents, odd rows included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from crease.llm import (
    exact_dedup,
    fingerprints,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secrets,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, copies string"


def words(seed: int, n: int) -> list[str]:
    return ["".join(w) for w in np.random.default_rng(seed).choice(list("abcdefgh"), (n, 5))]


def odd_texts() -> list[str | None]:
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    far = base[:30] + words(2, 90)
    passage = " ".join(words(3, 60))
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base) + " ", None, "", "  \n ", "one", "One", "a b c d"]
    return texts + [f"first line\n{passage}\nend", f"other line\n\n{passage}\nlast", " ".join(words(4, 30_000)), "é" * 5000, "x@y.zz +1 (205) 555-0086", "end <|endoftext|> start a<|endoftext|>."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "s1", "s2"][i % 3], 0, "clash", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(spark, docs, empty):
    found = by_id(exact_dedup.exact_duplicates(spark, docs))
    assert (found[0]["keep_id"], found[0]["group_size"], found[3]["kept"]) == (3, 2, True)
    assert {found[i]["keep_id"] for i in (4, 5, 6)} == {6}
    assert exact_dedup.drop_exact_duplicates(spark, docs).count() == len(found) - 3
    assert exact_dedup.exact_duplicates(spark, empty).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in odd_texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.near_duplicates(spark, docs))
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(spark, empty).count() == 0


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (1 + i % 7), "en", ["a", "b", "c", None][i % 4], 0, None, None) for i in range(800)]
    mix = mixing.mix_sources(spark, spark.createDataFrame(rows, SCHEMA)).toPandas()
    total = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(total["target"].sum() - 1.5 * total["size"].sum()) < 1e-6 * total["target"].sum()
    assert (abs(total["taken"] - total["target"]) <= 7).all() and (mix["taken"] <= 2 * mix["size"]).all()
    assert mixing.mix_sources(spark, empty).count() == 0


def test_packing_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for t in odd_texts()]
    packed = packing.pack_texts(spark, docs).toPandas().sort_values(["sequence_id", "offset"])
    for r in packed.itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (ends - packed["length"] == packed["offset"]).all() and ends.max() <= packing.SEQUENCE_TOKENS
    assert packed["length"].sum() == sum(map(len, ids))
    assert packing.pack_texts(spark, empty).count() == 0


def test_repeated_passage_is_removed_once(spark, docs, empty):
    found = by_id(line_dedup.drop_repeated_lines(spark, docs))
    assert found[11]["text"] == "other line\n\nlast" and found[10]["text"] == odd_texts()[10]
    assert found[4]["text"] is None and found[1]["n_removed"] == 0
    assert line_dedup.drop_repeated_lines(spark, empty).count() == 0


def test_packing_over_several_tasks(spark, monkeypatch):
    """Made-up sizes, packed in tasks of at most 500 items."""
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 500)
    sizes = np.random.default_rng(4).lognormal(5.5, 1, 5000).astype(int) % 2047 + 1
    pieces = spark.createDataFrame(list(enumerate(sizes.tolist())), "piece_key bigint, length bigint")
    packed = packing.pack_pieces(spark, pieces).toPandas()
    assert sorted(packed["piece_key"]) == list(range(5000))
    assert packed["sequence_id"].nunique() <= 1.01 * sizes.sum() / packing.SEQUENCE_TOKENS + 1


def test_longer_documents_are_mixed_in_by_their_odds(spark):
    """Made-up documents of three lengths; the share of each that is taken comes near its expected copies."""
    rows = [(i, "w " * [20, 200, 1500][i % 3], ["a", "b", "c"][i // 3 % 3]) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(8)
    mix = mixing.mix_sources(spark, docs).toPandas()
    groups = mix.groupby(["source", "size"])[["copies", "expected"]].mean()
    assert (abs(groups["copies"] - groups["expected"]) < 0.06).all()
    open_source = groups.loc["c", "expected"].tolist()
    assert open_source == sorted(open_source) and open_source[2] > open_source[0] + 0.1


def test_few_documents_fill_a_target(spark):
    """Made-up source: the first long document does not fit, but shorter ones behind it do."""
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(900, "c"), (800, "c"), *[(40, "c")] * 30, (5000, "a"), (3000, "b")])]
    mix = mixing.mix_sources(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string")).toPandas()
    small = mix[mix["source"] == "c"]
    assert abs(small["taken"].sum() - small["target"].iloc[0]) <= 20


def test_a_passage_that_repeats_itself_keeps_its_first_copy(spark):
    line = " ".join(words(40, 9))
    texts = ["\n".join([line] * 100), "\n".join([line] * 8)]
    found = by_id(line_dedup.drop_repeated_lines(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert found[0]["text"] == "\n".join([line] * 6) and found[1]["text"] == ""


def test_repeated_run_is_removed_to_its_last_line(spark):
    # Made-up lines; fewer than 50 words are left from the second shared line on.
    lines = [" ".join(words(20 + i, n)) for i, n in enumerate([60, 45, 3, 1])]
    steps = [" ".join(words(30 + i, 9)) for i in range(14)]
    texts = ["\n".join([f"head {i}", *lines, f"middle {i}", *steps, f"tail {i}"]) for i in range(3)]
    found = by_id(line_dedup.drop_repeated_lines(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert found[0]["text"] == texts[0]
    assert [found[i]["text"] for i in (1, 2)] == [f"head {i}\nmiddle {i}\ntail {i}" for i in (1, 2)]


def test_fingerprints(spark, docs, empty):
    found = by_id(fingerprints.fingerprints(spark, docs))
    assert found[4]["fingerprint"] == found[5]["fingerprint"] == "" and found[0]["near_next"] > 0.8
    assert found[0]["near_edited"] > 0.5 and found[2]["n_chars"] == len(odd_texts()[2])
    assert fingerprints.fingerprints(spark, empty).count() == 0


def selected_runs(text: str) -> list[tuple[int, int]]:
    """Hash and place of the runs that winnowing selects, window by window."""
    dense = re.sub(r"[\x20\x09-\x0D]", "", text)
    runs = [dense[i : i + 16] for i in range(max(1, len(dense) - 15))] if dense else []
    codes = [xxhash.xxh64(r.encode(), seed=42).intdigest() & 0xFFFFFFFF for r in runs]
    windows = [range(i, min(i + 32, len(codes))) for i in range(max(1, len(codes) - 31))] if codes else []
    return sorted({min((codes[i], -i) for i in w) for w in windows}, key=lambda v: -v[1])


def test_fingerprints_equal_winnowing_by_hand(spark):
    # Made-up texts of few letters, so that hashes tie, around all lengths where a rule changes.
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("ab c\né"), n)) for n in [0, 1, 14, 15, 16, 17, 40, 46, 47, 48, 62, 63, 64, 65, 80, 90, 300, 1500, 700]]
    texts += ["ab" * 200, "a" * 300, "a" * 100]
    found = by_id(fingerprints.fingerprints(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    for i, text in enumerate(texts):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + texts[(i + 1) % len(texts)][:quarter]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for column, of in (("fingerprint", text), ("edited_fingerprint", edited)):
            assert found[i][column] == " ".join(f"{code:X}@{-place}" for code, place in selected_runs(of)), (i, column)


def test_fingerprints_hash_and_shuffle_each_text_once(spark, small_tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = fingerprints.fingerprint_documents(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan


def test_fingerprints_survive_a_shift_without_spaces(spark):
    # Made-up text of random Chinese characters.
    text = "".join(map(chr, np.random.default_rng(6).integers(0x4E00, 0x9FA5, 4000)))
    found = by_id(fingerprints.fingerprints(spark, spark.createDataFrame([(1, text), (2, "\u4e00" + text)], "doc_id bigint, text string")))
    assert found[1]["near_next"] > 0.98


def test_personal_data_spans(docs):
    found = by_id(personal_data.personal_data(docs))
    assert found[14]["spans"] == "email:0:6,phone:7:24" and found[4]["spans"] == ""
    # Made-up numbers: a valid IBAN and a login in a link.
    text = "IBAN GB82 WEST 1234 5698 7654 32 and ftp://me:word@host.example"
    assert [k for k, *_ in personal_data.find_spans(text) if k in ("account", "login")] == ["login", "account"]


def test_address_with_thousands_of_zeros():
    # Made-up text; Python refuses to read numbers of more than 4,300 digits.
    assert ("ip", 0, 5006) in [tuple(span[:3]) for span in personal_data.find_spans("0" * 5000 + ".1.2.3")]


def test_classifiers_generalise():
    # Made-up labels: texts with words of one stem are toxic; shouted texts are of low quality.
    plain = [" ".join(words(i, 80)) for i in range(300)]
    rude = [f"{t} zzuk{w} {t[:50]}" for t, w in zip(plain, words(9, 300))]
    labels = np.repeat([0, 1], 200)
    model = toxicity.train(plain[:200] + rude[:200], labels, steps=300)
    assert (model.scores(rude[200:]) >= 0.5).mean() > 0.9 and (model.scores(plain[200:]) >= 0.5).mean() < 0.1
    shouted = [t.upper().replace(" ", "!! ") for t in plain]
    votes = quality.train(shouted[:200] + plain[:200], labels.astype(float))
    assert votes.scores(plain[200:]).min() > 0.5 > votes.scores(shouted[200:]).max()
    assert len(votes.scores([None, ""])) == len(model.scores([None, ""])) == 2


def test_secrets_are_told_from_long_words(spark, docs):
    # Made-up credentials and harmless strings.
    labelled = [(f'token = "{i:040x}"', 1) for i in range(10**30, 10**30 + 40)] + [(f"a b {w * 4}", 0) for w in words(5, 40)]
    texts = [(1, 'the token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" ends', None, None, 0, None, None), (2, "abcdeabcdefghabcde word", None, None, 0, None, None), (3, None, None, None, 0, None, None)]
    found = secrets.scan_secrets(spark, spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(labelled, "finding string, label int"))
    assert {(r["doc_id"], r["is_secret"]) for r in found.collect()} == {(1, True), (2, False)}
    nothing = spark.createDataFrame([], SCHEMA)
    assert secrets.scan_secrets(spark, nothing, spark.createDataFrame([], "finding string, label int")).count() == 0


def test_every_value_of_a_stretch_is_a_candidate(spark):
    # Made-up credentials.
    a, b, c = "9f8e7d6c5b4a3928", "Zm9vYmFyYmF6cXV4MQ==", "AKIAQQQQWWWWEEEE"
    texts = {
        'set password: "hunterTwo!" now': ["hunterTwo!"],
        "the password is hunterTwo": ["hunterTwo"],
        f'{{"api_key":"{a}","deep":{{"token":"{b}"}},"n":[1,2]}}': [a, b],
        f"https://host.example/p?api_key={a}&token={b}&x=1": ["https://host.example/p?api_key=", a, b],
        f"7,bob,{a},{c};{b}": [a, c, b],
        f'API_KEYS="{a},{c}"': [a, c],
        'secret="a1;b,c{d=&f"': ["a1;b,c{d=&f"],
        "password=ab=cd1234&user=bob": ["ab=cd1234"],
        f"aws_secret_access_key={a}": [a],
        "plain words without anything noteworthy": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secrets.with_features(secrets.candidates(rows), ["plain"]).orderBy("doc_id", "finding_no").collect()
    assert [[r["value"] for r in found if r["doc_id"] == i] for i in range(len(texts))] == list(texts.values())
    assert all(r["cue"] for r in found if r["doc_id"] in (0, 1, 2, 6, 7, 8))


def test_new_words_are_tokenised_together():
    """The tokenizer gets a few long texts instead of every new word, and the ids are still its own."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        memo = packing.WordMemo(file.read())
    # Random strings, made up for the test.
    signs = np.array([*"ab1é.,'!?(-  ", "\n", "\t", " ", "　", "Ġ", "😀", "'s", "<|endoftext|>"])
    rng = np.random.default_rng(5)
    odd = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(2000)]
    whole = memo._ids(odd)
    assert memo.encode(odd) == whole and memo.encode(odd) == whole
    given, ids = [], memo._ids
    memo._ids = lambda texts: given.extend(texts) or ids(texts)
    memo.encode([" ".join(words(6, 3000))])
    assert len(given) < 5
    # However many words are new, the tokeniser gets a bounded number at a time.
    given.clear()
    memo.encode([" ".join(f"new{i}" for i in range(5000))])
    assert max(text.count(" ") for text in given) <= 1000
