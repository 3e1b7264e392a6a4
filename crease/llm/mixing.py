"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words, and from it each document the number of
times it is expected in the mix.  Longer documents, which hold more context, are expected
more often than shorter ones of their source.  A document is first taken as many whole
times as expected; what is left of that number is its chance to be sampled once more.
For the sample, documents are ranked by ``random odds / inclusion odds``, and the lowest
ranks are taken until the words still missing are reached.  Documents too long for what is
missing are passed over.  The random number is a hash of ``doc_id``, so the same corpus always
gives the same mix.

A source's cut in the ranking is found from word counts in narrow rank bins,
then within the one bin that the cut lies in; no source is ever sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.tables import keep, read_table

#: Weights of the sources in code point order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
MIX_SHARE = 1.5
#: Most times that a document may be taken.
MOST_COPIES = 2
#: Words of a document that is neither favoured for its length nor the opposite.
TYPICAL_WORDS = 500
RANK_BINS = 1 << 16
#: Passes over the ranking; each fills what documents too long for it left open in the one before.
PASSES = 4


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("bigint"), F.lit(0))


def _longness() -> Column:
    """0 to 1, more for longer documents."""
    return F.col("size") / (F.col("size") + TYPICAL_WORDS)


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share=MIX_SHARE, most=MOST_COPIES) -> DataFrame:
    """Target words per source: by weight, none above ``most`` times its size.

    What a full source can't take goes to the others by weight.  With sources
    ordered by how soon they fill up, the level at which the rest share alike is
    the largest one that any prefix of full sources leaves.
    """
    everywhere = Window.partitionBy()
    fills = everywhere.orderBy("fills_at", "turn")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.try_divide(F.sum(_longness() * F.col("size")), F.sum("size")).alias("mean_longness"))
        .withColumn("turn", F.row_number().over(everywhere.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.get(cycle, F.col("turn") % len(weights)))
        .withColumn("most", F.col("source_size").cast("double") * most)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        .withColumn("left", F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.col("open")).over(everywhere))
        .select("source", "source_size", "mean_longness", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _rank(part: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1; ``part`` is the inclusion probability."""
    random = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (random / (1 - random)) * (1 - part) / part
    return F.when(part > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def _expected_copies() -> Column:
    """Times that a document is expected in the mix, 0 to ``MOST_COPIES``; over a source, its words then add up to the target."""
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return ratio + ratio * (1 - ratio / MOST_COPIES) * (_longness() - F.coalesce("mean_longness", F.lit(0.0)))


def _sample_more(ranked: DataFrame, last: bool) -> DataFrame:
    """Mark as ``sampled`` the lowest ranks that fit into what their source still misses.

    In the ``last`` pass a document also fits that brings the words nearer to the target by exceeding it.
    """
    taken = (F.col("whole") + F.col("sampled").cast("bigint")) * F.col("size")
    missing = ranked.groupBy(F.col("source").alias("open_source")).agg((F.first("target") - F.sum(taken)).alias("missing"))
    counted = F.col("size") / 2 if last else F.col("size")
    ranked = ranked.join(missing, F.col("source").eqNullSafe(F.col("open_source"))).withColumn(
        "fits", ~F.col("sampled") & (F.col("part") > 0) & (F.col("size") > 0) & (counted <= F.col("missing"))
    )
    by_bin = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cut_bins = (
        ranked.where("fits")
        .groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        .withColumn("before", F.coalesce(F.sum("words").over(by_bin), F.lit(0)))
        .where("before <= missing and before + words > missing")
        .select(F.col("source").alias("cut_source"), F.col("bin").alias("cut_bin"), "before")
    )
    by_rank = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranked.where("fits")
        .join(cut_bins, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("bin") == F.col("cut_bin")))
        .withColumn("reached", F.col("before") + F.coalesce(F.sum("size").over(by_rank), F.lit(0)) + counted)
        .groupBy("cut_source")
        .agg(F.min("cut_bin").alias("cut_bin"), F.coalesce(F.max(F.when(F.col("reached") <= F.col("missing"), F.col("rank"))), F.lit(-1.0)).alias("last_rank"))
    )
    # A source without a cut misses more than all that fit.
    low = F.col("cut_bin").isNull() | (F.col("bin") < F.col("cut_bin")) | (F.col("rank") <= F.col("last_rank"))
    joined = ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    columns = [c for c in ranked.columns if c not in ("open_source", "missing", "fits", "sampled")]
    return joined.select(*columns, (F.col("sampled") | (F.col("fits") & low)).alias("sampled"))


def mix_sources(spark: SparkSession, docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` of the source, ``taken`` words, ``source``, ``copies`` and
    ``expected`` copies.  A null text has size 0, and a null source is a source of its own,
    last in order.  A source without words has target 0.  Rows that repeat a
    ``doc_id`` within a source are ranked alike.  An empty table gives an empty result.
    """
    sizes = keep(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = keep(spark, source_targets(sizes), "targets")
    ranked = (
        sizes.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "source_size", "target", _expected_copies().alias("expected"))
        .withColumn("whole", F.floor("expected"))
        .withColumn("part", F.col("expected") - F.col("whole"))
        .withColumn("rank", _rank(F.col("part"), seed))
        .withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
        .withColumn("sampled", F.lit(False))
    )
    ranked = keep(spark, ranked, "ranked")
    for turn in range(PASSES):
        ranked = keep(spark, _sample_more(ranked, last=turn == PASSES - 1), "sampled")
    copies = F.col("whole") + F.col("sampled").cast("bigint")
    return ranked.select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source", copies.alias("copies"), "expected"
    )


def apply_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken, perhaps never."""
    counts = mix_sources(spark, docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mix_copies"))
    taken = docs.alias("d").join(counts, F.col("d.doc_id").eqNullSafe(F.col("mixed_id"))).where("mix_copies > 0")
    return taken.withColumn("mix_turn", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("d.*")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all ``documents`` under the standard weights."""
    return mix_sources(spark, read_table(spark, tables, "documents"))
