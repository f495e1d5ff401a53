"""Bags equal those built by plain rules, and scores those of the fitted models."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegression

from sentimap.operators import corpus, features, model

from . import text_rules

# Characters that the token rules treat differently, in made-up texts.
CHARS = [*"ab1_ ..,,'-!?\n\t\r\\", "é", "中", "😀", "²", " ", "http://x", "_", " "]


def _texts(n: int) -> list[str | None]:
    draw = random.Random(7)
    return [None, "", "_", "__ a", "._. b", "a.b.c,d"] + [
        "".join(draw.choice(CHARS) for _ in range(draw.randint(0, 25))) for _ in range(n)]


def test_bags_follow_the_rules_on_odd_texts(spark):
    df = spark.createDataFrame([(t,) for t in _texts(5000)], "body string")
    for row in corpus.bag_of_grams(df).collect():
        assert row["grams"] == text_rules.bag(row["body"]), row["body"]


def test_scores_equal_those_of_the_fitted_models(spark):
    rows = [(["a", "b", "b"], 1.0), (["b", "c"], 0.0), (["a"], 1.0), ([], 0.0), (None, 0.0), (["unknown"], 1.0)]
    df = spark.createDataFrame(rows, "grams array<string>, label double")
    vectorizer = features.vectorizer(["b", "a", "c"])
    fitted = LogisticRegression(regParam=0.1).fit(features.with_features(df, vectorizer))
    scored = model.score_comments(df, model.StanceBundle(vectorizer, fitted, fitted), keep_features=True)
    both = model.probabilities(scored, fitted, "ml").select("p_prob", "n_prob", "ml_prob").collect()
    assert len(both) == len(rows)
    for row in both:
        assert row["p_prob"] == row["n_prob"] == pytest.approx(row["ml_prob"], abs=1e-12)


def test_scores_of_texts_equal_those_of_their_bags(spark):
    df = spark.createDataFrame([(t, float(i % 2)) for i, t in enumerate(_texts(2000))], "body string, label double")
    bags = corpus.bag_of_grams(df)
    vectorizer = features.vectorizer(features.vocabulary_terms(features.fit_vocabulary(bags)))
    fitted = LogisticRegression(regParam=0.1).fit(features.with_features(bags, vectorizer))
    bundle = model.StanceBundle(vectorizer, fitted, fitted)
    by_text = {r["body"]: r for r in model.bundle_predictor(bundle)(df).collect()}
    for row in model.score_comments(bags, bundle).collect():
        same = by_text[row["body"]]
        assert (same["p_prob"], same["n_prob"]) == pytest.approx((row["p_prob"], row["n_prob"]), abs=1e-12)
        assert (same["p_pred"], same["n_pred"]) == (row["p_pred"], row["n_pred"])


def test_scoring_texts_builds_no_bag_column(spark):
    vectorizer = features.vectorizer(["a", "a_b"])
    rows = spark.createDataFrame([(["a"], 1.0), (["b"], 0.0)], "grams array<string>, label double")
    fitted = LogisticRegression(regParam=0.1).fit(features.with_features(rows, vectorizer))
    df = spark.createDataFrame([("a b",)], "body string")
    plan = model.bundle_predictor(model.StanceBundle(vectorizer, fitted, fitted))(df)._jdf.queryExecution().toString()
    assert "zip_with" not in plan and "CountVectorizer" not in plan


def test_a_vocabulary_reaches_the_jvm_in_one_piece(spark, monkeypatch):
    def one_by_one(*args, **kwargs):
        raise AssertionError("terms were handed over one by one")

    monkeypatch.setattr(features.CountVectorizerModel, "from_vocabulary", one_by_one)
    built = features.vectorizer(["b", "a_b", "é"])
    assert built.vocabulary == ["b", "a_b", "é"] and built.getBinary() and built.getVocabSize() == 3
