"""Fixed-length feature-vector arithmetic, unrolled so it stays in codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance_cols(a: Column, b: Column, dims: int) -> Column:
    """Squared Euclidean distance between two array columns of length ``dims``."""
    total = None
    for i in range(dims):
        diff = a.getItem(i) - b.getItem(i)
        total = diff * diff if total is None else total + diff * diff
    return total


def dot(a: Column, b: Column, dims: int) -> Column:
    """Dot product of two array columns of length ``dims``."""
    total = None
    for i in range(dims):
        term = a.getItem(i) * b.getItem(i)
        total = term if total is None else total + term
    return total


def all_finite(values: Sequence[Column]) -> Column:
    """True when every value is non-null, not NaN and not infinite."""
    cond = None
    for v in values:
        ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        cond = ok if cond is None else cond & ok
    return F.coalesce(cond, F.lit(False))
