"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import keep


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node with an edge.

    ``edges`` has columns ``a`` and ``b``.  In each round every node takes the name
    of its smallest neighbour, and the edges are renamed alike, until none joins two
    names.  The number of names at least halves, so rounds are few.
    """
    edges = keep(spark, edges.select("a", "b").where("a <> b").distinct(), "edges")
    found = None
    while found is None or edges.head(1):
        both = edges.union(edges.select("b", "a"))
        names = both.groupBy(F.col("a").alias("old")).agg(F.least("old", F.min("b")).alias("new"))
        names = keep(spark, names, "names")
        if found is None:
            found = names.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            found = found.join(names, F.col("component") == F.col("old"), "left").select(
                "node", F.coalesce("new", "component").alias("component")
            )
        found = keep(spark, found, "components")
        to_a, to_b = names.toDF("a", "new_a"), names.toDF("b", "new_b")
        renamed = edges.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
        edges = keep(spark, renamed.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "edges")
    return found
