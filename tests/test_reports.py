"""Rate reports, chart tables, region lookups and shades on small built scored rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sentimap.operators import prepare, reports

SCORED = "id string, created_utc long, sub_score long, com_score long, title string, " \
         "states string, p_pred double, n_pred double"

ROWS = [
    ("a", 1546214399, 5, 1, "Same title", "Texas", 1.0, 1.0),
    ("b", 1546214400, 7, None, "Same title", "Texas", 0.0, 1.0),
    ("c", 1546300800, 5, 1, " Other, \"quoted\"\ntitle ", "texas", 1.0, 0.0),
    ("d", 1546300801, 7, -3, None, "District of Columbia", 0.0, 0.0),
    ("d", 1546300801, 7, -3, None, "District of Columbia", 0.0, 0.0),
    ("e", 1530403200, 9, 2, "Late", None, 1.0, 1.0),
    ("f", 1530403200, 9, 2, "Late", "Ohio", 0.0, 1.0),
]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(ROWS, SCORED)


def _expected(key_fn, keep=lambda r: True):
    groups = defaultdict(list)
    for r in ROWS:
        if keep(r):
            groups[key_fn(r)].append(r)
    return {k: (sum(r[6] for r in v) / len(v), sum(r[7] for r in v) / len(v))
            for k, v in groups.items()}


def _got(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def test_rates_by_title_merges_shared_titles(scored):
    got = _got(reports.rates_by_title(scored))
    assert got == _expected(lambda r: r[4])
    assert got["Same title"] == (0.5, 1.0)


def test_rates_by_day_ignores_session_zone(scored):
    import datetime
    day = lambda r: datetime.datetime.fromtimestamp(r[1], datetime.UTC).strftime("%Y-%m-%d")
    assert _got(reports.rates_by_day(scored)) == _expected(day)


def test_rates_by_state_exact_names(scored):
    from sentimap.operators.prepare import US_STATES_AND_DC
    got = _got(reports.rates_by_state(scored))
    assert got == _expected(lambda r: r[5], lambda r: r[5] in US_STATES_AND_DC)
    assert "texas" not in got and None not in got


def test_rates_by_scores(scored):
    assert _got(reports.rates_by_submission_score(scored)) == _expected(lambda r: r[2])
    assert _got(reports.rates_by_comment_score(scored)) == _expected(lambda r: r[3])
    assert reports.rates_by_comment_score(scored).columns == ["comment_score", "Positive",
                                                               "Negative"]


def test_daily_series_order_without_bad_day(scored):
    rows = reports.daily_series(reports.rates_by_day(scored)).orderBy("position").collect()
    assert [r["date"] for r in rows] == ["2018-07-01", "2018-12-30", "2019-01-01"]
    assert [r["position"] for r in rows] == [1, 2, 3]


def test_states_by_negativity_order(scored):
    rows = reports.states_by_negativity(reports.rates_by_state(scored)).orderBy(
        "position").collect()
    negatives = [r["Negative"] for r in rows]
    assert negatives == sorted(negatives)
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_region_rates_and_shades(spark, scored):
    regions = spark.createDataFrame(
        [(1, "Texas"), (2, "Texas"), (3, "Puerto Rico"), (4, "District of Columbia"),
         (5, "Alaska")], "shape_id long, name string")
    table = reports.region_rates(regions, reports.rates_by_state(scored))
    got = {r["state"]: (r["Positive"], r["Negative"]) for r in table.collect()}
    assert got["Texas"] == (0.5, 1.0)
    assert got["Puerto Rico"] == (None, None) and got["Alaska"] == (None, None)
    shades = {r["state"]: r for r in reports.state_shades(table).collect()}
    assert set(shades) == {"Texas", "Alaska"}
    assert shades["Texas"]["positive_shade"] == 0.0
    assert shades["Alaska"]["negative_shade"] is None


def test_shade_intensity_clamps(spark):
    from pyspark.sql import functions as F

    from sentimap.functions.keys import shade_intensity
    df = spark.createDataFrame([(0.2,), (0.3,), (0.35,), (0.5,), (0.6,), (None,)], "r double")
    got = [r[0] for r in df.select(shade_intensity(F.col("r"), 0.3, 0.5)).collect()]
    assert got[:5] == pytest.approx([1.0, 1.0, 1 - 0.25 ** 0.5, 0.0, 0.0])
    assert got[5] is None


def test_one_pass_reports_equal_separate_reports(scored):
    combined = {(r["report"], r["group_value"]): (r["positp"], r["negatp"])
                for r in reports.title_day_state_rates(scored).collect()}
    separate = {}
    for name, df in (("title", reports.rates_by_title(scored)),
                     ("date", reports.rates_by_day(scored)),
                     ("state", reports.rates_by_state(scored))):
        separate.update({(name, r[0]): (r[1], r[2]) for r in df.collect()})
    assert combined == separate


def test_story_reports_and_counts(spark):
    """The scored rows are made up for the test."""
    scored = spark.createDataFrame(
        [("a", 1538352000, 5, 1, "T", "Ohio", 1.0, 0.0, "s1"), ("a", 1538352000, 5, None, "T", "Ohio", 0.0, 0.0, "s1"),
         ("b", 1538352000, 7, 1, "T", "Guam", 0.0, 1.0, "s2")],
        "id string, created_utc long, sub_score long, com_score long, title string, states string, p_pred double, "
        "n_pred double, story_id string")
    stories = spark.createDataFrame([("s1", "old", 1), ("s1", "new", 2), ("s2", "T", 1), ("s3", "none", 1)],
                                    "id string, title string, retrieved_on long")
    assert {tuple(r) for r in reports.rates_by_story(scored, stories).collect()} == {
        ("s1", "new", 0.5, 0.0), ("s2", "T", 0.0, 1.0)}
    got = {(r["report"], r["group_value"]): tuple(r)[2:] for r in reports.rates_with_counts(scored).collect()}
    assert got[("title", "T")] == (1 / 3, 1 / 3, 3, 2) and got[("story", "s1")] == (0.5, 0.0, 2, 1)
    assert got[("comment_score", None)] == (0.0, 0.0, 1, 1) and [k[1] for k in got if k[0] == "state"] == ["Ohio"]


def test_latest_versions_keep_whole_records(spark):
    """The comment records are made up for the test."""
    rows = [("a", "old", 5, 1), ("a", None, None, 2), ("a", None, None, 2), ("b", "only", 1, 1)]
    df = spark.createDataFrame(rows, "id string, body string, score long, retrieved_on long")
    once = prepare.latest_versions(df)
    assert {tuple(r) for r in once.collect()} == {("a", None, None, 2), ("b", "only", 1, 1)}
    assert prepare.latest_versions(once).exceptAll(once).isEmpty()
