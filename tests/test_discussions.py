"""Discussions, rising phrases, story contributions and reports refreshed load by load.

All comments here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sentimap.operators import reports, threads
from sentimap.operators.joins import JoinSizing
from sentimap.plans import refresh
from sentimap.sources import files

DAY = 86400
COMMENTS = "id string, link_id string, body string, created_utc long, retrieved_on long"


def predicted(rows):
    """Comments that say yes are positive, those that say no are negative."""
    return rows.withColumns({"p_pred": F.coalesce(F.col("body").contains("yes"), F.lit(False)).cast("double"),
                             "n_pred": F.coalesce(F.col("body").contains("no"), F.lit(False)).cast("double")})


def stories(spark):
    return spark.createDataFrame([("s1", "One", 1), ("s1", "One, changed", 2), ("s2", "Two", 1)], "id string, title string, retrieved_on long")


@pytest.mark.parametrize("limit", [1 << 26, 0])
def test_discussions_of_any_depth(spark, limit):
    """A chain of 40 replies, a reply to a missing comment, and a circle with a comment below it."""
    rows = [("c0", "t3_s1", 1.0, 0.0)] + [(f"c{n}", f"t1_c{n - 1}", float(n % 2), None) for n in range(1, 41)]
    rows += [("lost", "t1_gone", None, None), ("x", "t1_y", 1.0, 1.0), ("y", "t1_x", 1.0, 1.0), ("below", "t1_x", 1.0, 1.0), ("self", "t1_self", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id string, parent_id string, p_pred double, n_pred double")
    placed = threads.discussion_of(df, JoinSizing(broadcast_bytes=limit, hot_broadcast_bytes=limit))
    got = {r[0]: tuple(r)[1:] for r in threads.discussion_stances(placed).collect()}
    assert got == {"c0": (40, 40, 1.0, 0.0, 0.5, None), "lost": (0, 0, None, None, None, None)}
    assert threads.discussion_of(df.limit(0)).count() == 0


def test_folded_loads_equal_one_load(spark, scratch):
    first = [("a", "t3_s1", "yes", 0, 10), ("b", "t3_s1", "no", 0, 10), ("c", "t3_s2", "yes", DAY, 10), ("d", "t3_none", "yes", 0, 10)]
    second = [("a", "t3_s1", "no", 0, 20), ("b", "t3_s1", "&gt no /s", 0, 20), ("e", "t3_s2", "yes", 2 * DAY, 20), ("c", "t3_s2", "old: no", DAY, 5)]
    one, two = (spark.createDataFrame(x, COMMENTS) for x in (first, second))
    paths = [os.path.join(scratch, n) for n in ("one", "two", "again", "whole")]
    subs = stories(spark)
    before = refresh.fold_load(one.unionByName(one), subs, predicted, paths[0])
    after = refresh.fold_load(two, subs, predicted, paths[1], paths[0])
    again = refresh.fold_load(two, subs, predicted, paths[2], paths[1])
    whole = refresh.fold_load(one.unionByName(two), subs, predicted, paths[3])
    want = {("1970-01-01", 1, 0.0, 1.0), ("1970-01-02", 1, 1.0, 0.0), ("1970-01-03", 1, 1.0, 0.0)}
    assert {tuple(r) for r in before.collect()} == {("1970-01-01", 2, 1.0, 1.0), ("1970-01-02", 1, 1.0, 0.0)}
    assert all({tuple(r) for r in report.collect()} == want for report in (after, again, whole))
    assert files.read_stage(spark, os.path.join(paths[1], "scored")).count() == 5
    rows = {r["date"]: tuple(r)[1:] for r in refresh.compare_reports(before, after).collect()}
    assert rows["1970-01-01"] == (2, 1, 0.5, 0.0, 0.5, 1.0) and rows["1970-01-03"] == (0, 1, None, 1.0, None, 0.0)


def test_stories_add_up_to_the_change_of_a_day(spark):
    rows = [(0, "s1", 1.0, 0.0), (0, "s2", 0.0, 0.0), (2 * DAY, "s1", 1.0, 1.0), (2 * DAY, "s1", 0.0, 1.0), (2 * DAY, "s2", 1.0, 0.0)]
    scored = spark.createDataFrame(rows, "created_utc long, story_id string, p_pred double, n_pred double")
    got = {tuple(r) for r in reports.story_changes(reports.story_days(scored), stories(spark)).collect()}
    assert got == {("1970-01-03", "s1", "One, changed", 2, 0.0, 0.666666667), ("1970-01-03", "s2", "Two", 1, 0.166666667, 0.0)}
