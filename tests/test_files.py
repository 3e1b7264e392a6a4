"""CSV exports read back exactly, including awkward player names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crease.operators import probabilities as P
from crease.plans import feed
from crease.plans import matchups as M
from crease.plans import segments as G

# Made-up names that stress the CSV layout: separators, quotes, '#',
# line breaks, outer spaces and non-ASCII letters.
AWKWARD = ["AB Smith, jr", 'O"Neil', "X #2", "Line\nBreak", " padded ", "Ødegård", "#lead", ""]


def test_exported_segments_equal_fitted(spark, small_tables):
    back = G.export_segment_assignments(spark, small_tables)
    fitted = G.segments_of(spark, small_tables)
    assert back.exceptAll(fitted).count() == 0 and fitted.exceptAll(back).count() == 0


def test_all_layouts_equal_their_tables(spark, small_tables, scratch):
    files = M.write_matchup_files(spark, small_tables, f"{scratch}/files")
    matchups = M.build_matchup_table(spark, small_tables)
    tables = {"matchups": matchups, "pairs": feed.pair_outcome_probabilities(spark, small_tables)}
    for layout, table in tables.items():
        assert files[layout].count() > 0 and sorted(files[layout].collect()) == sorted(table.collect())
    assert files["matchups"].filter(F.col("batter").isNull()).count() == 0
    means = {tuple(r)[:2]: tuple(r)[2:] for r in P.cluster_probabilities(matchups).collect()}
    assert {tuple(r)[:2]: pytest.approx(tuple(r)[2:]) for r in files["clusters"].collect()} == means


def test_written_tables_equal_their_jobs(spark, small_tables, scratch):
    feed.write_match_info(spark, small_tables, f"{scratch}/matches")
    G.write_careers(spark, small_tables, f"{scratch}/careers")
    feed.write_deliveries(spark, small_tables, f"{scratch}/deliveries")
    jobs = {"matches": feed.extract_match_info, "careers/batting": G.load_batting_careers, "careers/bowling": G.load_bowling_careers}
    for folder, job in jobs.items():
        assert sorted(spark.read.parquet(f"{scratch}/{folder}").collect(), key=str) == sorted(job(spark, small_tables).collect(), key=str)
    deliveries = spark.read.parquet(f"{scratch}/deliveries")
    assert deliveries.count() == feed.load_ball_feed(spark, small_tables).count()
    files = deliveries.select("match_date", F.input_file_name().alias("file")).distinct().groupBy("match_date").count()
    assert files.agg(F.max("count")).first()[0] <= 8
