"""Quality rules against a plain version, on texts made up for the test."""

import random
import re
from collections import Counter

from crease.llm.quality_rules import assess, clean_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string"


def figures(text):
    words = WORD.findall(text or "")
    phrases = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(phrases)
    repeated = {i + j for i, p in enumerate(phrases) if counts[p] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def found(rows):
    return [(r["doc"]["doc_id"], (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])) for r in rows]


def test_figures_equal_a_plain_version(spark):
    rng = random.Random(4)
    words = ["a", "b", "#c", "d*", "é", "𝒳y", "Zz"]
    gaps = [" ", "  ", "\n", "\t", "\r\n", "\n\n", "\x0b", "\xa0"]
    texts = ["".join(rng.choice(words[: rng.randint(1, 7)]) + rng.choice(gaps) for _ in range(rng.randint(0, 150))) for _ in range(200)]
    texts += [None, "", " \n ", "w", "w w", "w w w w", " ".join(map(str, range(3000)))]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    assert sorted(found(assess(spark, docs).collect())) == [(i, figures(t)) for i, t in enumerate(texts)]


def text_of(rng, lines, words=60):
    return "\n".join(" ".join(str(rng.randrange(10**6)) + "x" * rng.randrange(5) for _ in range(words // lines)) for _ in range(lines))


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(7)
    notice = " ".join(f"notice{chr(97 + i)}" for i in range(20))
    body = " ".join(f"body{chr(97 + i)}{chr(97 + i)}" for i in range(26)) * 3
    rows = [(i, text_of(rng, 4) + f"\n {notice.upper()}\n", "big", "") for i in range(51)]
    # As many documents of another source hold it as the limit allows.
    rows += [(100 + i, text_of(rng, 4) + "\n" + notice, None, "") for i in range(50)]
    # Copies of one text don't make its lines common; a text of little but the notice is depleted.
    rows += [(200 + i, body, "big", "") for i in range(80)]
    rows += [(300, notice + "\n" + " ".join(f"{i}yz" for i in range(31)), "big", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    verdicts = {r["doc"]["doc_id"]: r for r in assess(spark, docs).collect()}
    size = len(notice.replace(" ", ""))
    assert all(verdicts[i]["common_chars"] == size and verdicts[i]["kept"] for i in range(51))
    assert all(verdicts[i]["common_chars"] == 0 for i in [*range(100, 150), *range(200, 280)])
    assert verdicts[300]["common_chars"] == size and not verdicts[300]["base_failed"] and not verdicts[300]["kept"]

    clean = {r["doc_id"]: r["text"] for r in clean_documents(spark, docs).collect()}
    assert 300 not in clean and clean[0] == rows[0][1].replace(f"\n {notice.upper()}", "") and clean[100] == rows[51][1]


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "x " * 60, "s", "k"), (1, "x " * 60, "s", "k"), (2, " ".join(map(str, range(99))), None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((str(r["doc"]["doc_id"]), r["kept"]) for r in assess(spark, docs).collect()) == [("1", False), ("1", False), ("2", True), ("None", False)]
    assert clean_documents(spark, docs).collect() == [docs.collect()[3]]
    assert assess(spark, docs.where("false")).count() == 0
