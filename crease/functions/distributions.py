"""Outcome probabilities to cumulative run thresholds, and weighted draws.

Probabilities arrive as seven columns ``p0, p1, p2, p3, p4, p6, pw``.
A threshold array ``cdf`` holds six running sums over the run values
0, 1, 2, 3, 4, 6; a draw picks the first run value whose threshold is
strictly greater than a uniform number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_PROBS = ["p0", "p1", "p2", "p3", "p4", "p6"]


def _prefix_sums(cols: list[Column]) -> list[Column]:
    out, acc = [], None
    for c in cols:
        acc = c if acc is None else acc + c
        out.append(acc)
    return out


def cdf_over_all_outcomes(probs: list[Column] | None = None) -> Column:
    """Thresholds normalised by all seven values, so they end at ``1 - pw/total``.

    A draw above the last threshold falls through to six runs, which is
    how the segment model has always scored: sixes absorb the wicket
    share.  A zero or null total gives a null array.
    """
    cols = probs or [F.col(c) for c in RUN_PROBS + ["pw"]]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    sums = _prefix_sums(cols[:6])
    return F.when(total.isNull() | (total == 0), F.lit(None)).otherwise(F.array(*[s / total for s in sums]))


def clip01(c: Column) -> Column:
    """Clip to [0, 1]; null stays null."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def cdf_over_runs(runs: list[Column]) -> Column:
    """Thresholds over the six run values only, ending at exactly 1.

    Inputs should already be clipped to [0, 1].  A zero total gives the
    uniform thresholds 1/6 .. 1; any null input gives null, never a
    uniform row.
    """
    total = runs[0]
    for c in runs[1:]:
        total = total + c
    sums = _prefix_sums(runs)
    uniform = F.array(*[F.lit((i + 1) / 6.0) for i in range(6)])
    return (
        F.when(total.isNull(), F.lit(None))
        .when(total == 0, uniform)
        .otherwise(F.array(*[s / total for s in sums[:5]] + [F.lit(1.0)]))
    )


def draw_runs(cdf: Column, u: Column) -> Column:
    """First of 0, 1, 2, 3, 4 whose threshold exceeds ``u``, else 6; null ``cdf`` gives null.

    The sixth threshold is never read.
    """
    expr = F.when(cdf.isNull(), F.lit(None).cast("int"))
    for i, run in enumerate([0, 1, 2, 3, 4]):
        expr = expr.when(cdf.getItem(i) > u, F.lit(run))
    return expr.otherwise(F.lit(6))


def draw_runs_from_thresholds(thresholds: list[Column], u: Column) -> Column:
    """``draw_runs`` over the first five thresholds given as separate, non-null columns."""
    expr = None
    for threshold, run in zip(thresholds, [0, 1, 2, 3, 4]):
        expr = F.when(threshold > u, F.lit(run)) if expr is None else expr.when(threshold > u, F.lit(run))
    return expr.otherwise(F.lit(6))
