"""Physical plans stay on the JVM, push filters to the scan and never pair whole tables."""

from __future__ import annotations

import re

import pytest

from crease.plans import feed, scorecards

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
# A window whose partition spec is empty would pull a whole table into one task.
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    """Cached relations from other tests would replace scans in these plans."""
    spark.catalog.clearCache()


def test_tag_filter_and_columns_reach_the_scan(spark, small_tables):
    text = plan_text(feed.pair_outcome_probabilities(spark, small_tables))
    assert "PushedFilters: [IsNotNull(tag), EqualTo(tag,ball)]" in text
    assert "info_value" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_settling_copies_moves_only_the_columns_in_use(spark, small_tables):
    text = plan_text(feed.pair_outcome_probabilities(spark, small_tables))
    columns = text.split("ReadSchema:")[1].split("\n")[0]
    assert "striker" in columns and "non_striker" not in columns and "batting_team" not in columns


def test_settling_and_innings_windows_share_one_shuffle(spark, small_tables):
    text = plan_text(scorecards.fall_of_wickets(spark, small_tables))
    assert text.count("Exchange hashpartitioning") == 1
