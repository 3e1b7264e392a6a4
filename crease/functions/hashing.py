"""Repeatable pseudo-random numbers that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so a re-run on another
cluster would draw other numbers.  Here a value is a pure function of a
seed and a key: the first 8 hex digits of ``md5("<seed>:<key>")`` read as
an unsigned 32-bit integer and divided by 2**32, giving [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_uniform(seed, key: Column) -> Column:
    """Uniform [0, 1) value of ``md5(seed || ':' || key)``; ``seed`` may be a column."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat_ws(":", seed_col.cast("string"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def delivery_id(match_id: Column, line_no: Column) -> Column:
    """Numeric delivery id ``match_id * 10000 + line_no`` used to key random draws."""
    return match_id * F.lit(10000) + line_no


def table_identity(df: DataFrame) -> str:
    """Row count and summed row hashes: equal for the same rows in any order, else different."""
    hashed = df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h"))
    row = hashed.agg(F.count("h").alias("n"), F.sum("h").alias("s")).first()
    return f"{row['n']}:{row['s']}"
