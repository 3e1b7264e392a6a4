"""Rules that turn a delivery's runs and dismissal into model outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import ILLEGAL_EXTRAS, NON_BOWLER_DISMISSALS, OUTCOMES


def is_dismissal(wicket_kind: Column) -> Column:
    """A batter is out: the kind is non-null, non-empty and not 'retired hurt'.

    Comparison is exact, so stray spellings such as 'Caught' still count.
    Never null.
    """
    return F.coalesce((wicket_kind != F.lit("")) & (wicket_kind != F.lit("retired hurt")), F.lit(False))


def is_bowler_wicket(wicket_kind: Column, min_kind_length: int = 1) -> Column:
    """A dismissal the model credits to the delivery: not a run out or retirement.

    ``min_kind_length`` is the shortest kind counted as a dismissal; a
    value of 4 reproduces the older rule under which 'lbw' was an
    ordinary ball.  Never null.
    """
    return F.coalesce(
        (F.length(wicket_kind) >= F.lit(min_kind_length)) & ~wicket_kind.isin(*NON_BOWLER_DISMISSALS),
        F.lit(False),
    )


def outcome(wicket_kind: Column, runs_off_bat: Column, min_kind_length: int = 1) -> Column:
    """'w' for a bowler's wicket, else the runs off the bat as text (null when unknown)."""
    return F.when(is_bowler_wicket(wicket_kind, min_kind_length), F.lit("w")).otherwise(runs_off_bat.cast("string"))


def is_modelled(outcome_col: Column, batter: Column, bowler: Column) -> Column:
    """The delivery enters matchup statistics: a modelled outcome and both names known."""
    return F.coalesce(outcome_col.isin(*OUTCOMES), F.lit(False)) & batter.isNotNull() & bowler.isNotNull()


def is_legal(extra_kind: Column) -> Column:
    """A legal ball: anything but a wide or a no-ball.  Never null."""
    return ~F.coalesce(extra_kind.isin(*ILLEGAL_EXTRAS), F.lit(False))


def is_wide(extra_kind: Column) -> Column:
    return F.coalesce(extra_kind == F.lit("wides"), F.lit(False))


def total_runs(runs_off_bat: Column, extras: Column) -> Column:
    """Runs the batting side gets from a delivery, nulls as 0."""
    return F.coalesce(runs_off_bat, F.lit(0)) + F.coalesce(extras, F.lit(0))
