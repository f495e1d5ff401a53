"""Held-out evaluation, corrected shares, weight tables, damaged dumps and salted joins.

All comments, names and damaged lines here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sentimap.operators import features, joins, model, prepare
from sentimap.plans import evaluation, jobs, queries
from sentimap.sources import files, tables

PREDICTED = "created_utc long, pdjt int, ndjt int, p_prob double, n_prob double"
DAY = 86400


def predictions(spark):
    rows = [(0, 1, 0, 0.9, 0.1), (5, 0, 1, 0.2, 0.3), (9, 0, 0, 0.21, 0.25), (DAY, 1, 0, 0.1, 0.9)]
    return spark.createDataFrame(rows, PREDICTED)


def test_held_out_shares_per_day(spark):
    got = {r.date: tuple(r)[1:] for r in evaluation.held_out_daily_rates(predictions(spark)).collect()}
    assert got == {"1970-01-01": (3, pytest.approx(2 / 3), pytest.approx(1 / 3), pytest.approx(1 / 3), pytest.approx(1 / 3)),
                   "1970-01-02": (1, 0.0, 1.0, 1.0, 0.0)}


def test_threshold_tradeoffs_count_strictly_above(spark):
    got = {(r.polarity, r.threshold_percent): tuple(r)[2:] for r in evaluation.threshold_tradeoffs(predictions(spark)).collect()}
    assert len(got) == 202
    assert got["positive", 0] == (2, 2, 2, 2) and got["positive", 100] == (2, 2, 0, 0)
    assert got["positive", 20] == (2, 2, 1, 1) and got["positive", 21] == (2, 2, 1, 0)
    assert got["negative", 25] == (1, 3, 1, 1)


def test_correction_gives_the_true_share_back(spark):
    # 1,000 rows a day of which 30% and 60% are positive, seen by a classifier with known errors.
    rows = []
    for day, true in ((0, 300), (1, 600)):
        said = true * 8 // 10 + (1000 - true) // 10
        rows += [(day * DAY, "Texas" if n % 2 else "texas", float(n < said), 0.0) for n in range(1000)]
    scored = spark.createDataFrame(rows, "created_utc long, states string, p_pred double, n_pred double")
    errors = spark.createDataFrame([("positive", 0.8, 0.1), ("negative", 0.2, 0.2)], "polarity string, hit double, false_alarm double")
    got = {tuple(r)[:3]: r for r in evaluation.corrected_rates(scored, errors).collect()}
    assert len(got) == 6
    assert got["positive", "date", "1970-01-01"].corrected == pytest.approx(0.3)
    assert got["positive", "date", "1970-01-02"].corrected == pytest.approx(0.6)
    assert got["positive", "state", "Texas"].n == 1000
    assert got["negative", "date", "1970-01-01"].corrected is None


def test_error_rates(spark):
    got = {r.polarity: (r.hit, r.false_alarm) for r in evaluation.error_rates(predictions(spark)).collect()}
    assert got == {"positive": (0.5, 0.5), "negative": (1.0, pytest.approx(1 / 3))}


def test_score_features_share_their_rows(spark, sf01):
    rows = evaluation.score_feature_gain(evaluation.labelled_scores(
        tables.comments(spark, sf01), tables.submissions(spark, sf01), tables.labels(spark, sf01))).collect()
    assert len(rows) == 6 and len({r.test_rows for r in rows}) == 1
    assert all(r.test_auc >= 0.58 and abs(r.gain) <= 0.03 for r in rows)
    assert all(r.gain == 0 for r in rows if r.feature_set == "grams")


def test_weight_table_scores_without_the_model(spark, sf001):
    bags = jobs.materialize(jobs.labelled_bags(tables.comments(spark, sf001), tables.labels(spark, sf001), ["djt"]))
    fitted = jobs.fit_stance_models(bags, ["pdjt"])
    table = model.weight_table(spark, fitted.vectorizer, {"positive": fitted.models["pdjt"]})
    start = table.filter("term is null").first()["weight"]
    sums = features.weighted_sums(bags, table.filter("term is not null").select("term", "weight"))
    want = model.probabilities(fitted.training, fitted.models["pdjt"], "c")
    both = want.join(sums, ["id", "retrieved_on"]).select("c_prob", model.sigmoid(F.lit(start) + F.col("weight")).alias("own"))
    rows = both.collect()
    assert len(rows) == bags.count() and all(abs(r.c_prob - r.own) < 1e-6 for r in rows)


def test_stance_changes_need_consecutive_months(spark):
    days = {"2018-10": 1538400000, "2018-11": 1541100000, "2018-12": 1543700000, "2019-01": 1546400000}
    rows = [("ann", "2018-10", 1.0, 0.0), ("ann", "2018-11", 0.0, 1.0), ("ann", "2018-11", 0.0, 1.0),
            ("bob", "2018-10", 1.0, 0.0), ("bob", "2018-12", 1.0, 1.0), ("bob", "2019-01", 0.0, 1.0),
            ("[deleted]", "2018-10", 1.0, 0.0), ("[deleted]", "2018-11", 1.0, 0.0)]
    scored = spark.createDataFrame([(a, days[m], p, n) for a, m, p, n in rows], "author string, created_utc long, p_pred double, n_pred double")
    got = {tuple(r) for r in prepare.stance_changes(prepare.author_stances(scored)).collect()}
    assert got == {("2018-11", "positive", "negative", 1), ("2019-01", "even", "negative", 1)}


def damaged_dump(folder):
    good = {"id": "a1", "link_id": "t3_x", "parent_id": "t3_x", "body": "line\n \"score\":5 é", "created_utc": 7, "score": None,
            "author": "ann", "author_flair_text": " Ohio", "retrieved_on": 9}
    lines = [json.dumps(good), json.dumps(good | {"created_utc": "7", "score": 3.0}),
             '{"retrieved_on": 5', '{"retrieved_on": "soon 5"}', json.dumps(good | {"score": 7.5}), "", "[1"]
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return good, lines


def test_bad_lines_are_set_aside_unchanged(spark, scratch):
    good, lines = damaged_dump(os.path.join(scratch, "dump"))
    records, bad, count = jobs.load_damaged_dump(spark, os.path.join(scratch, "dump"), os.path.join(scratch, "loaded"))
    assert count == 5 and sorted(r.bad_line for r in bad.collect()) == sorted(lines[2:])
    assert sorted((r.asDict() for r in records.collect()), key=str) == sorted([good, good | {"score": 3}], key=str)


def test_strict_reader_refuses_fractions(spark, scratch):
    path = os.path.join(scratch, "one.json")
    with open(path, "w") as f:
        f.write('{"id": "a", "score": 7.5}\n')
    with pytest.raises(Exception, match="no whole number in score: 7.5"):
        files.read_comments(spark, path).collect()


def test_classifiers_score_after_an_observed_load(spark, scratch, sf001):
    damaged_dump(os.path.join(scratch, "dump"))
    jobs.load_damaged_dump(spark, os.path.join(scratch, "dump"), os.path.join(scratch, "loaded"))
    bags = jobs.labelled_bags(tables.comments(spark, sf001), tables.labels(spark, sf001), ["djt"])
    fitted = jobs.fit_stance_models(bags, ["pdjt"])
    assert model.probabilities(fitted.training, fitted.models["pdjt"], "c").agg(F.avg("c_prob")).first()[0] > 0


def test_hot_keys_are_dealt_to_many_tasks(spark):
    big = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(-1).cast("string").alias("story"))
    small = spark.createDataFrame([("-1", "hot"), ("-1", "again"), ("4", "cold"), ("x", "none")], "key string, title string")
    plain = sorted(map(tuple, big.join(small, big.story == small.key, "left").collect()), key=str)
    sizing = joins.JoinSizing(broadcast_bytes=0, hot_broadcast_bytes=0)
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = joins.sized_join(big, small, F.col("story"), "key", "left", sizing)
        assert sorted(map(tuple, joined.collect()), key=str) == plain
        tasks = joined.filter("story = '-1'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 3 and max(r["count"] for r in tasks) < 3000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_versions_that_occur_once_are_not_shuffled(spark, odd):
    comments = tables.comments(spark, odd)
    plan = prepare.latest_versions(comments)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id" in plan and "LeftAnti" in plan
    latest = prepare.latest_versions(comments)
    want = comments.groupBy("id").agg(F.max("retrieved_on").alias("retrieved_on"))
    assert latest.count() == want.count() == latest.join(want, ["id", "retrieved_on"]).count()
    assert prepare.latest_versions(latest).exceptAll(latest).isEmpty()


def test_finished_jobs_leave_no_scratch_tables(spark, sf001, scratch):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    jobs.train_stance_classifiers(spark, tables.comments(spark, sf001), tables.labels(spark, sf001), os.path.join(scratch, "models"))
    jobs.build_scoring_stage(tables.comments(spark, sf001), tables.submissions(spark, sf001), os.path.join(scratch, "stage"))
    assert set(os.listdir(root)) == before


def test_scored_stage_follows_the_stored_classifiers(spark, sf001):
    rows = queries.score_stored_stage(spark, sf001).collect()
    assert rows and {r.p_pred for r in rows} | {r.n_pred for r in rows} <= {0.0, 1.0}


def test_backtest_trains_on_earlier_months_alone(spark):
    """October has too few rows for a vocabulary, November has one, and in December the words swap sides."""
    october, november, december = 1539000000, 1542000000, 1544500000
    rows = [(october, ["good"], 1), (october, ["bad"], 0)]
    rows += [(november, ["good" if n % 2 else "bad"], n % 2) for n in range(40)]
    rows += [(december, ["bad" if n % 2 else "good"], n % 2) for n in range(20)]
    bags = spark.createDataFrame([(str(i), i, t, g, p, 0) for i, (t, g, p) in enumerate(rows)],
                                 "id string, retrieved_on long, created_utc long, grams array<string>, pdjt int, ndjt int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in evaluation.monthly_backtest(bags).collect()}
    assert got == {("positive", "2018-11"): (2, 40, 0.5, 1.0, 0.5), ("negative", "2018-11"): (2, 40, 0.0, 0.0, None),
                   ("positive", "2018-12"): (42, 20, 0.5, pytest.approx(0.5, abs=0.5), 0.0),
                   ("negative", "2018-12"): (42, 20, 0.0, 0.0, None)}
