"""Giving every row a value of its group, however many rows a group has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import shuffle_width


def attach_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their row in ``groups``; null keys match one another.

    ``groups`` has one row per value of ``keys``, and ``size`` says how many of ``rows``
    it has.  Groups of more than a shuffle partition's fair share of the rows, of which
    there are never more than shuffle partitions, are broadcast, so that their rows stay
    where they are.  All other groups fit into a task and are joined by a shuffle.
    Both inputs are read twice: pass written tables.  With ``how`` "left", rows without a group stay.
    """
    share = (groups.agg(F.sum(size)).first()[0] or 0) / shuffle_width(rows.sparkSession)
    values = groups.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in groups.columns if c != size], F.col(size).alias("_size"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    large = F.broadcast(values.where(F.col("_size") > share))
    others = rows.join(large, same, "left_anti").join(values.where(F.col("_size") <= share), same, how)
    return rows.join(large, same).unionByName(others).drop("_size", *[f"_{k}" for k in keys])
