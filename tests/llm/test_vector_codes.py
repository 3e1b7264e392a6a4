"""Vector codes against comparing every part with every entry, on vectors made up for the test."""

import hashlib
import math

import numpy as np

from crease.llm.vector_codes import Codebooks, compress_vectors, fit_codebooks, nearest_entries, usable_vectors

NAN, INF = float("nan"), float("inf")


def test_search_equals_comparing_all_entries():
    rng = np.random.default_rng(1)
    for spread, entries in ((2, 64), (300, 64), (50, 1), (1, 7)):
        parts, book = rng.integers(-spread, spread + 1, (2000, 4)), rng.integers(-spread, spread + 1, (entries, 4))
        distances = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        index, best = nearest_entries(parts, book)
        assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def plain_codes(rows):
    """The codes of (id, vector, label) rows, one part and one entry at a time."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    part = lambda v, p: v[p * width : (p + 1) * width]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, p) for _, v in kept[:64]] for p in range(16)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (apart(part(v, p), books[p][e]), e))
    for _ in range(2):
        chosen = [[nearest(v, p) for p in range(16)] for _, v in kept]
        for p in range(16):
            for e in range(len(books[p])):
                mine = [part(v, p) for (_, v), c in zip(kept, chosen) if c[p] == e]
                if mine:
                    books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    codes = {i: [nearest(v, p) for p in range(16)] for i, v in kept}
    errors = {i: sum(apart(part(v, p), books[p][codes[i][p]]) for p in range(16)) for i, v in kept}
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i], sha) for i in codes}


def test_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(2)
    vectors = np.float32(rng.normal(0, 0.2, (150, 32))).tolist()
    labels = [None if i % 7 == 0 else i % 3 if i % 2 else 0 for i in range(150)]
    rows = list(zip(range(150), vectors, labels))
    rows[3], rows[4], rows[90] = (3, None, 0), (4, [NAN] + vectors[4][1:], 0), (90, vectors[90][1:] + [None], 1)
    rows[91] = (91, [INF] + vectors[91][1:], None)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    expected = plain_codes(rows)
    label_of = {i: label for i, _, label in rows}
    sums = {}
    for i, (_, error, _) in expected.items():
        sums[label_of[i]] = sums.get(label_of[i], 0) + error
    found = {r["vec_id"]: tuple(r)[1:] for r in compress_vectors(spark, docs).collect()}
    assert found == {i: (code, error, sums[label_of[i]], sha) for i, (code, error, sha) in expected.items()}


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark, spark.createDataFrame([], schema)).count() == 0
    assert compress_vectors(spark, spark.createDataFrame([(1, None, 1), (2, [], 1)], schema)).count() == 0
    same, longer = [0.5] * 16, [0.5] * 32
    rows = [(1, same, 1), (1, same, 1), (None, same, None), (5, longer, 2), (6, same[1:], 2), (7, [3e38] * 16, 1)]
    found = sorted(compress_vectors(spark, spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted(str(r["vec_id"]) for r in found) == ["1", "1", "7", "None"]
    assert {r["error"] for r in found} == {0}


def test_vectors_come_back_close_to_themselves(spark):
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.choice([-0.5, 0.25, 0.75], (200, 16))).tolist()
    usable = usable_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int"))
    books = fit_codebooks(usable)
    assert isinstance(books, Codebooks)
    codes, errors = books.encode(np.int64(np.array(vectors) * 256))
    assert not errors.any() and (books.decode(codes) == np.array(vectors)).all()
