"""Near-duplicate groups by an exact Jaccard join of word-shingle sets.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches 75 %; groups are what links connect.  The join is exact, and works in steps
that each leave little for the next:

1. Documents with the same set form one class.
2. A set that is linked to another shares most of its shingles with it.  Shingles
   are dealt out by hash to find those that occur in several sets; a class with too
   few of them is linked to nothing and is done.  Only shingles of half of the hash
   range are dealt out, which is enough for a strict bound.
3. The remaining sets are ordered by how rare their shingles are.  Linked sets must
   share one of their first, rarest shingles, so only classes that meet under such a
   shingle are compared.
4. Under each shingle, all are first compared with one pivot, the class with the
   least text of its own.  That connects the copies of a text without comparing them
   with each other.
5. Pairs that are not yet in one group are compared if the places of their first
   common shingle still allow a link.

Comparisons store the sets in a prefix tree, most common shingles first, and count
the overlap of the query with shared beginnings once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.prefix_tree import PrefixTree
from crease.llm.shingles import shingle_sets
from crease.llm.tables import keep, read_table, shuffle_width

#: Least Jaccard similarity of linked documents, in percent.
PERCENT = 75

_TEXTS_AT_ONCE = 1000
_HALF = np.uint64(1 << 63)


def _keyed_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[bytes]]]:
    """Parts of a batch with the shingle set of each text and a 128-bit key of the set."""
    for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
        part = batch.slice(at, _TEXTS_AT_ONCE)
        sets = shingle_sets([t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()])
        yield part, sets, [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]


def _short(keys: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(k[:8], "little", signed=True) or 1 for k in keys], dtype=np.int64)


def _sizes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, set size, how many shingles lie in the lower half of the hash range, and the set's keys."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets, keys in _keyed_sets(batch):
                columns = [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(np.searchsorted(s, _HALF)) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(_short(keys), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "n_lower", "set_key", "short_key"])

    return docs.mapInArrow(measure, "doc_id bigint, n_shingles bigint, n_lower bigint, set_key binary, short_key bigint")


def _shared_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """For each set, how many of its lower-half shingles other sets have too.

    Within a batch, shingles of several sets count at once, and one mark of each
    goes on for the sets of other batches.  So a shingle found everywhere reaches
    its bucket once from each batch, not once from each document.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId() << 32
        edges = (np.arange(1, buckets) * (int(_HALF) // buckets)).astype(np.uint64)
        for batch in batches:
            for _, sets, keys in _keyed_sets(batch):
                turn += 1
                distinct = dict(zip(keys, sets))
                short = _short(list(distinct))
                lower = [s[: np.searchsorted(s, _HALF)] for s in distinct.values()]
                shingles = np.concatenate(lower) if lower else np.zeros(0, np.uint64)
                owners = np.repeat(short, [len(s) for s in lower])
                order = np.argsort(shingles, kind="stable")
                shingles, owners = shingles[order], owners[order]
                first = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]) != 0)
                times = np.diff(first, append=len(shingles))
                credited, credits = np.unique(owners[np.repeat(times > 1, times)], return_counts=True)
                shingles, owners = shingles[first], np.where(times > 1, 0, owners[first])
                cuts = [0, *np.searchsorted(shingles, edges), len(shingles)]
                rows = [(b, shingles[i:j].tobytes(), owners[i:j].tobytes(), None) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                if len(credited):
                    rows.append((turn % buckets, None, credited.tobytes(), credits.astype(np.int64).tobytes()))
                if rows:
                    columns = [*zip(*rows), [turn] * len(rows)]
                    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
                    names = ["bucket", "shingles", "owners", "credits", "turn"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def count(table: pa.Table) -> pa.Table:
        shingles, owners, turns, out = [], [], [], []
        for s, o, c, t in zip(*(table.column(n).to_pylist() for n in ("shingles", "owners", "credits", "turn"))):
            owner = np.frombuffer(o, np.int64)
            if c is not None:
                out.append((owner, np.full(len(owner), t), np.frombuffer(c, np.int64)))
            else:
                shingles.append(np.frombuffer(s, np.uint64))
                owners.append(owner)
                turns.append(np.full(len(owner), t))
        if shingles:
            shingle, owner, turn = map(np.concatenate, (shingles, owners, turns))
            order = np.lexsort((owner, shingle))
            shingle, owner, turn = shingle[order], owner[order], turn[order]
            first = np.flatnonzero(np.diff(shingle, prepend=~shingle[:1]) != 0)
            last = np.append(first[1:], len(shingle)) - 1
            several = np.repeat(owner[first] != owner[last], last - first + 1) & (owner != 0)
            pairs, counts = np.unique(np.stack([owner[several], turn[several]]), axis=1, return_counts=True)
            out.append((pairs[0], pairs[1], counts))
        owner, turn, shared = (np.concatenate(c).astype(np.int64) for c in zip(*out))
        return pa.table({"short_key": owner, "turn": turn, "n_shared": shared})

    dealt = docs.mapInArrow(deal, "bucket int, shingles binary, owners binary, credits binary, turn bigint")
    counted = dealt.groupBy("bucket").applyInArrow(count, "short_key bigint, turn bigint, n_shared bigint")
    by_turn = counted.groupBy("short_key", "turn").agg(F.sum("n_shared").alias("n_shared"))
    return by_turn.groupBy("short_key").agg(F.max("n_shared").alias("n_shared"))


def _class_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The shingles of one text of each class."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets, keys in _keyed_sets(batch):
                wanted = [k == w for k, w in zip(keys, part.column("set_key").to_pylist())]
                ids = part.column("doc_id").filter(pa.array(wanted, pa.bool_()))
                chosen = [s.view(np.int64) for s, w in zip(sets, wanted) if w]
                columns = [ids, pa.array([len(s) for s in chosen], pa.int64()), pa.array(chosen, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["class_id", "size", "shingles"])

    texts = docs.join(classes.select(F.col("class_id").alias("doc_id"), "set_key"), "doc_id")
    read_sets = texts.select("doc_id", "text", "set_key").mapInArrow(read, "class_id bigint, size bigint, shingles array<bigint>")
    return read_sets.dropDuplicates(["class_id"])


def _rare_first(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Each set's shingles that other sets have too, rarest first."""
    each = sets.select("class_id", "size", F.explode("shingles").alias("shingle"))
    often = keep(spark, each.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1"), "often")
    ordered = F.sort_array(F.collect_list(F.struct("times", "shingle")))["shingle"]
    return each.join(often, "shingle").groupBy("class_id").agg(F.first("size").alias("size"), ordered.alias("members"))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees: dict[int, PrefixTree] = {}
            queries = {}
            rows = zip(*(batch.column(n).to_pylist() for n in ("a", "size_a", "b", "size_b")), batch.column("set_a"), batch.column("set_b"))
            for a, size_a, b, size_b, set_a, set_b in rows:
                if b not in trees:
                    trees[b] = PrefixTree(PERCENT)
                    queries[b] = set_b.values.to_numpy(), size_b
                trees[b].add(a, set_a.values.to_numpy()[::-1], size_a)
            found = [(a, b) for b, tree in trees.items() for a in tree.similar(*queries[b])]
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    named = [sets.toDF(x, f"size_{x}", f"set_{x}") for x in ("a", "b")]
    return pairs.join(named[0], "a").join(named[1], "b").mapInArrow(compare, "a bigint, b bigint")


def _class_components(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """Components of the classes that have links."""
    ordered = keep(spark, _rare_first(spark, sets).select("class_id", "size", "members"), "ordered")
    least = F.ceil(F.col("size") * PERCENT / 100)
    held = F.size("members")
    keys = ordered.where(held >= least).select(
        "class_id", "size", held.alias("held"), F.posexplode(F.slice("members", 1, (held - least + 1).cast("int"))).alias("place", "shingle")
    )
    keys = keep(spark, keys, "prefixes")

    own_text = F.struct((-F.col("held") / F.col("size")).alias("o"), (-F.col("size")).alias("s"), F.col("class_id").alias("pivot"))
    pivots = keys.groupBy("shingle").agg(F.min(F.struct(own_text.alias("by"), "held", "size")).alias("p"), F.count("*").alias("n"))
    pivots = keep(spark, pivots.where("n > 1").select("shingle", "p.by.pivot", "p.held", "p.size").toDF("shingle", "b", "held_b", "size_b"), "pivots")

    def may_link(sizes, most):
        return sizes * PERCENT <= most * (100 + PERCENT)

    near_pivot = may_link(F.col("size") + F.col("size_b"), F.least("held", "held_b"))
    pairs = keys.join(pivots, "shingle").where((F.col("class_id") != F.col("b")) & near_pivot)
    links = keep(spark, _links(pairs.select(F.col("class_id").alias("a"), "b").distinct(), ordered), "links")

    groups = connected_components(spark, links).withColumnRenamed("node", "class_id")
    grouped = keys.join(groups, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    grouped = keep(spark, grouped.select("shingle", "class_id", "size", (F.col("held") - F.col("place")).alias("rest"), "component"), "grouped")
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("shingle")
    mixed = keep(spark, grouped.join(mixed, "shingle"), "mixed")
    other = mixed.toDF("shingle", "b", "size_b", "rest_b", "component_b")
    apart = mixed.join(other, "shingle").where(
        (F.col("component") < F.col("component_b")) & may_link(F.col("size") + F.col("size_b"), F.least("rest", "rest_b"))
    )
    more = _links(apart.select(F.col("class_id").alias("a"), "b").distinct(), ordered)
    return connected_components(spark, links.union(more))


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Groups of documents that links connect.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` reachable by links, itself included.  A text of fewer than
    five words has its word sequence as its one shingle; a null text, or one without
    words, has none and is linked to nothing.  A row without ``doc_id`` has no
    component.  Rows that repeat a ``doc_id`` count as documents of that one id.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = keep(spark, _sizes(docs), "set-sizes")
    named = rows.where("doc_id is not null and n_shingles > 0")
    classes = keep(
        spark,
        named.groupBy("set_key").agg(
            F.min("doc_id").alias("class_id"), *(F.first(c).alias(c) for c in ("n_shingles", "n_lower", "short_key"))
        ),
        "classes",
    )
    unshared = F.col("n_shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100)
    shared = F.coalesce("n_shared", F.lit(0))
    counts = _shared_counts(docs.where("doc_id is not null"), 4 * shuffle_width(spark))
    open_classes = classes.join(counts, "short_key", "left").where(shared >= F.col("n_lower") - unshared)
    sets = keep(spark, _class_sets(docs, open_classes), "sets")
    components = _class_components(spark, sets).withColumnRenamed("node", "class_id")
    answers = classes.join(components, "class_id", "left").select(
        "set_key", F.coalesce("component", "class_id").alias("class_component")
    )
    answers = keep(spark, answers, "answers")
    return rows.join(answers, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("class_component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one of the smallest id, and all columns."""
    copies = near_duplicates(spark, docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark, read_table(spark, tables, "documents"))
