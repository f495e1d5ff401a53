"""Vocabulary, presence features, thresholds, ROC area, classifiers and weight-table scoring."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sentimap.operators import features, model
from sentimap.operators.joins import JoinSizing
from sentimap.plans import jobs, queries
from sentimap.sources import tables

from . import text_rules


def _bags(spark, bags):
    return spark.createDataFrame([(str(i), 0, b) for i, b in enumerate(bags)],
                                 "id string, retrieved_on long, grams array<string>")


def test_vocabulary_keeps_frequent_documents_not_frequent_totals(spark):
    bags = [["common"] for _ in range(5)] + [["heavy"] * 5 for _ in range(4)]
    vocab = {r["term"]: (r["doc_count"], r["total_count"])
             for r in features.fit_vocabulary(_bags(spark, bags)).collect()}
    assert vocab == {"common": (5, 5)}


def test_vocabulary_cap_by_total_count(spark):
    bags = [["a", "a", "b", "c", "d"] for _ in range(5)] + [["b", "c"]]
    vocab = features.fit_vocabulary(_bags(spark, bags), size=2)
    rows = {r["term"]: r["total_count"] for r in vocab.collect()}
    assert rows == {"a": 10, "b": 6}
    tie = features.fit_vocabulary(_bags(spark, bags), size=3)
    assert {r["term"] for r in tie.collect()} == {"a", "b", "c"}


def test_gram_counts_match_brute_force(spark, sf001):
    rows = jobs.labelled_bags(tables.comments(spark, sf001), tables.labels(spark, sf001), ["djt"])
    bags = [r["grams"] for r in rows.collect()]
    docs, totals = Counter(), Counter()
    for b in bags:
        totals.update(b)
        docs.update(set(b))
    got = {r["term"]: (r["doc_count"], r["total_count"])
           for r in features.gram_counts(rows).collect()}
    assert got == {t: (docs[t], totals[t]) for t in totals}
    vocab = {r["term"] for r in queries.fit_gram_vocabulary(spark, sf001).collect()}
    assert vocab == {t for t in docs if docs[t] >= 5}


def test_present_terms_match_brute_force(spark, sf001):
    out = queries.vectorize_labelled_grams(spark, sf001).collect()
    vocab = {r["term"] for r in queries.fit_gram_vocabulary(spark, sf001).collect()}
    bodies = {}
    for r in tables.comments(spark, sf001).collect():
        bodies.setdefault(r["id"], []).append(r["body"])
    want = Counter()
    for r in tables.labels(spark, sf001).collect():
        for body in bodies.get(r["Input_id"], []):
            want[(r["Input_id"], tuple(sorted(set(text_rules.bag(body)) & vocab)))] += 1
    got = Counter((r["Input_id"], tuple(r["terms"])) for r in out)
    assert got == want


def test_vocabulary_repeats_across_partitionings(spark, sf001):
    rows = jobs.labelled_bags(tables.comments(spark, sf001), tables.labels(spark, sf001), ["djt"])
    a = features.vocabulary_terms(features.fit_vocabulary(rows))
    b = features.vocabulary_terms(features.fit_vocabulary(rows.repartition(5)))
    c = features.vocabulary_terms(features.fit_vocabulary(rows.coalesce(1), size=100))
    assert a == b
    assert c == a[:100]


def test_empty_vocabulary_is_an_error(spark):
    with pytest.raises(features.EmptyVocabularyError):
        features.vocabulary_terms(features.fit_vocabulary(_bags(spark, [["x"]])))


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.19,), (0.2,), (0.21,)], "p double")
    got = [r[0] for r in df.select(model.apply_threshold(F.col("p"), 0.2)).collect()]
    assert got == [0.0, 0.0, 1.0]


def _rank_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_rank_sum_with_ties(spark):
    labels = [1, 0, 1, 0, 0, 1, 0, 1, 0, 0, 1, 1]
    scores = [0.9, 0.9, 0.4, 0.3, 0.3, 0.8, 0.1, 0.3, 0.5, 0.2, 0.7, 0.2]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, s double")
    assert model.evaluate_auc(df, "label", "s", num_bins=0) == pytest.approx(
        _rank_auc(labels, scores))
    assert model.evaluate_auc(df.filter("label = 1"), "label", "s") is None


def test_classifiers_learn_the_president_stance(spark, sf01):
    for name in ("fit_positive_classifier", "fit_negative_classifier"):
        out = getattr(queries, name)(spark, sf01)
        rows = out.collect()
        assert len(rows) >= 1000
        assert all(0.0 < r["probability"] < 1.0 for r in rows)
        auc = _rank_auc([r["label"] for r in rows], [r["probability"] for r in rows])
        assert auc >= 0.62
        assert {r["prediction"] for r in rows} == {0.0, 1.0}


def test_held_out_auc_and_saved_models(spark, sf01, tmp_path):
    path = str(tmp_path / "models")
    summary = jobs.train_stance_classifiers(
        spark, tables.comments(spark, sf01), tables.labels(spark, sf01), path)
    rows = {r["polarity"]: r for r in summary.collect()}
    labelled = queries.labelled_comment_bodies(spark, sf01).count()
    for r in rows.values():
        assert r["train_rows"] + r["test_rows"] == labelled
        assert r["test_auc"] >= 0.58
    bundle = model.StanceBundle.load(spark, path)
    stage = jobs.build_scoring_stage(tables.comments(spark, sf01),
                                     tables.submissions(spark, sf01), str(tmp_path / "stage"))
    a = jobs.score_stage(stage, bundle)
    again = jobs.score_stage(stage, model.StanceBundle.load(spark, path))
    assert a.exceptAll(again).count() == 0
    preds = a.agg(F.sum("p_pred"), F.sum("n_pred"), F.count("*")).first()
    assert 0 < preds[0] < preds[2] and 0 < preds[1] < preds[2]


def test_weight_table_scoring_matches_direct_sum(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x x y"), ("a", 1, "x x y"), ("b", 1, "z"), ("c", 2, None)],
        "id string, retrieved_on long, body string")
    weights = spark.createDataFrame([("x", 0.5, -0.5), ("y", -0.25, 0.25), ("x_x", 0.125, 0.0)],
                                    "term string, p_weight double, n_weight double")
    out = model.score_with_weights(rows, weights, (-1.0, -1.0)).collect()
    sig = lambda z: 1 / (1 + math.exp(-z))
    got = Counter((r["id"], round(r["p_prob"], 12), r["p_pred"]) for r in out)
    assert got == Counter({("a", round(sig(-0.625), 12), 1.0): 2,
                           ("b", round(sig(-1.0), 12), 1.0): 1,
                           ("c", round(sig(-1.0), 12), 1.0): 1})


def test_weights_are_joined_only_if_they_are_too_many(spark):
    rows = spark.createDataFrame([("a", 1, "x x y"), ("b", 1, "z"), ("c", 2, None), ("d", 3, "y, x_x")],
                                 "id string, retrieved_on long, body string")
    weights = spark.createDataFrame([("x", 0.5, -0.5), ("x", 0.25, None), ("x_x", 0.125, 0.0), ("y", -0.25, 0.25)],
                                    "term string, p_weight double, n_weight double")
    near = model.score_with_weights(rows, weights, (-1.0, -1.0))
    joined = model.score_with_weights(rows, weights, (-1.0, -1.0), sizing=JoinSizing(broadcast_bytes=0))
    assert "Join" not in near._jdf.queryExecution().toString() and "Join" in joined._jdf.queryExecution().toString()
    assert sorted(near.select(sorted(near.columns)).collect()) == sorted(joined.select(sorted(near.columns)).collect())


def test_inventory_helpers(spark, sf001, tmp_path):
    from sentimap.operators import prepare

    comments, labels = tables.comments(spark, sf001), tables.labels(spark, sf001)
    bags = jobs.labelled_bags(comments, labels, ["djt"]).select("id", "retrieved_on", "grams")
    vocab = features.fit_vocabulary(bags)
    vectors = features.vectorize(bags.dropDuplicates(["id", "retrieved_on"]), vocab)
    train = prepare.training_set(vectors, labels)
    versions = comments.dropDuplicates(["id", "retrieved_on"])
    assert train.count() == labels.join(versions, versions["id"] == labels["Input_id"]).count()
    rows = prepare.select_target(train, "pdjt", keep=["Input_id"])
    assert rows.columns == ["Input_id", "label", "features"]
    fitted = model.fit_classifier(rows)
    pair = model.StanceBundle(features.vectorizer(features.vocabulary_terms(vocab)), fitted, fitted)
    path = str(tmp_path / "pair")
    model.save_models(spark, pair, path)
    again = model.load_models(spark, path)
    stage = jobs.labelled_bags(comments, labels, ["djt"])
    a = model.score_comments(stage, pair).select("id", "p_prob").collect()
    b = model.score_comments(stage, again).select("id", "p_prob").collect()
    assert sorted(a) == sorted(b)


def test_tuning_picks_the_penalty_with_the_best_folds_and_refits(spark):
    # The first feature tells the classes apart, the second is noise.
    rows = [(float(i % 2), i // 2 % 2, Vectors.dense([i % 2 + i % 7 / 10, i % 5])) for i in range(80)]
    train = spark.createDataFrame(rows, ["label", "fold", "features"]).withColumn("fold", F.col("fold").cast("int"))
    grid = (0.01, 1000.0)
    tuned = model.tune_classifier(train, grid=grid, folds=2, fold_col="fold")
    by_hand = []
    for reg in grid:
        aucs = []
        for fold in (0, 1):
            fitted = model.fit_classifier(train.filter(F.col("fold") != fold), reg=reg)
            scored = model.probabilities(train.filter(F.col("fold") == fold), fitted, "c").collect()
            aucs.append(_rank_auc([r["label"] for r in scored], [r["c_prob"] for r in scored]))
        by_hand.append(sum(aucs) / 2)
    assert tuned.avgMetrics == pytest.approx(by_hand, abs=1e-6)
    best = grid[max((0, 1), key=lambda i: by_hand[i])]
    refitted = model.fit_classifier(train, reg=best)
    assert tuned.bestModel.coefficients.toArray() == pytest.approx(refitted.coefficients.toArray(), abs=1e-6)


@pytest.fixture(scope="module")
def scored_by_hand(spark, sf001):
    """A classifier pair, and every eligible comment scored with its coefficients in plain Python."""
    comments, labels = tables.comments(spark, sf001), tables.labels(spark, sf001)
    bundle = jobs.fit_stance_bundle(comments, labels)
    terms = {t: i for i, t in enumerate(bundle.vocabulary.vocabulary)}
    parts = [(m.intercept, m.coefficients.toArray(), limit) for m, limit in
             ((bundle.positive, model.POSITIVE_THRESHOLD), (bundle.negative, model.NEGATIVE_THRESHOLD))]
    stories = Counter(r["id"] for r in tables.submissions(spark, sf001).collect())
    records = comments.collect()
    flagged = {r["id"] for r in records if (b := r["body"] or "").startswith("&gt") and "/s" in b}
    scored = []
    for r in records:
        if r["id"] not in flagged and stories[(r["link_id"] or "")[3:]]:
            known = [terms[g] for g in set(text_rules.bag(r["body"])) if g in terms]
            odds = [b + w[known].sum() for b, w, _ in parts]
            preds = [float(1 / (1 + math.exp(-z)) > p[2]) for z, p in zip(odds, parts)]
            scored += [(r["id"], r["created_utc"], *preds)] * stories[r["link_id"][3:]]
    return bundle, scored


def test_daily_rates_match_plain_scoring(spark, sf001, scored_by_hand, monkeypatch):
    bundle, scored = scored_by_hand
    monkeypatch.setattr(jobs, "fit_stance_bundle", lambda *_: bundle)
    days = {}
    for _, seconds, p, n in scored:
        days.setdefault(str(date(1970, 1, 1) + timedelta(seconds // 86400)), []).append((p, n))
    got = {r["date"]: (r["positp"], r["negatp"]) for r in queries.daily_sentiment_end_to_end(spark, sf001).collect()}
    assert got.keys() == days.keys()
    for day, rows in days.items():
        assert got[day] == pytest.approx([sum(x) / len(rows) for x in zip(*rows)], abs=1e-9)


def test_reloaded_models_score_as_plain_scoring(spark, sf001, scored_by_hand, monkeypatch):
    bundle, scored = scored_by_hand
    monkeypatch.setattr(jobs, "fit_stance_bundle", lambda *_: bundle)
    got = queries.model_save_reload(spark, sf001).select("id", "created_utc", "p_pred", "n_pred").collect()
    assert Counter(map(tuple, got)) == Counter(scored)
