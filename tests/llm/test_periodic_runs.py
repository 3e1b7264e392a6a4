"""Runs against a search of every period at every place, on texts made up for the test."""

import hashlib
import random

import numpy as np

from crease.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(words):
    """(start, length, period) of all runs, by comparing words at all distances."""
    periods = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                periods.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in periods.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(rng):
    """Repeated pieces of few different words, some of them repetitive themselves."""
    text = []
    for _ in range(rng.randint(0, 6)):
        piece = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, rng.choice([3, 10, 40])))]
        if rng.random() < 0.4:
            piece = piece * rng.randint(1, 6) + [rng.randrange(3)]
        text += piece * rng.randint(1, 8)
    return text[:500]


def test_finds_the_runs_of_a_full_search():
    rng = random.Random(5)
    for _ in range(30):
        texts = [repetitive_text(rng) for _ in range(rng.randint(1, 20))]
        found = find_runs([np.array(t, dtype=np.int64) for t in texts])
        assert [[tuple(r) for r in runs.tolist()] for runs in found] == [every_run(t) for t in texts]


def test_long_periods_and_one_long_text():
    rng = random.Random(6)
    passage = [rng.randrange(1000) for _ in range(3000)]
    text = [1, 2] + passage * 4 + passage[:17] + [-1 % 5000]
    (runs,) = find_runs([np.array(text, dtype=np.int64)])
    assert runs.tolist() == [[2, 12017, 3000]]


def test_rows_and_digests(spark):
    texts = {1: "a b " * 5 + "c", 2: None, 3: "", 4: " \t\n", 5: "x x x x x", 6: "x\tx x\nx  x x Y", None: "é é é é é é", 8: "one two"}
    rows = [(i, t, "extra") for i, t in texts.items()] + [(1, texts[1], None)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    kept = {r["doc_id"]: (r["runs"], r["collapsed"]) for r in found.collect()}
    assert found.count() == len(rows)
    assert kept[1] == ([(0, 10, 2)], "a b c")
    assert kept[2] == kept[3] == kept[4] == ([], "")
    assert kept[5] == ([], "x x x x x")
    assert kept[6] == ([(0, 6, 1)], "x Y") and kept[None] == ([(0, 6, 1)], "é")

    digests = {r["doc_id"]: r for r in run_digests(found).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(digests[1]) == (1, 1, 0, 10, 2, 5000, sha("0,10,2\n"), sha("a b c"))
    assert tuple(digests[8]) == (8, 0, None, None, None, None, sha(""), sha("one two"))
    assert run_digests(found.where("false")).count() == 0
