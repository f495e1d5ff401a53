"""Stance classifiers: fitting, tuning, thresholds, ROC area, storage and scoring.

Each polarity gets its own binary logistic regression (Spark ML, L2 penalty, standardised
features, intercept) on the binary gram-presence vectors.  Both models score the same
feature vector; each writes its own probability and prediction columns, so two models can run
over one table without their output columns colliding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import text_tokens
from ..session import materialize
from .features import token_weight_sums, weighted_sums, with_features
from .joins import JoinSizing, measured_bytes

# Decision thresholds on the probability of class 1: positive above 0.2, negative above 0.25.
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25
# Training defaults: L2 penalty 1.0, at most 10 iterations, two folds.
REG_PARAM = 1.0
MAX_ITER = 10
NUM_FOLDS = 2


def logistic_regression(reg: float = REG_PARAM, max_iter: int = MAX_ITER,
                        label_col: str = "label", features_col: str = "features",
                        threshold: float = 0.5) -> LogisticRegression:
    """A binary logistic regression estimator with the stance defaults."""
    return LogisticRegression(
        labelCol=label_col, featuresCol=features_col, maxIter=max_iter, regParam=reg,
        elasticNetParam=0.0, threshold=threshold, family="binomial",
    )


def fit_classifier(train: DataFrame, label_col: str = "label", features_col: str = "features",
                   reg: float = REG_PARAM, max_iter: int = MAX_ITER,
                   threshold: float = 0.5) -> LogisticRegressionModel:
    """Fit one binary classifier; gradients are summed across tasks by ``treeAggregate``."""
    est = logistic_regression(reg, max_iter, label_col, features_col, threshold)
    return est.fit(train)


def positive_probability(probability: Column) -> Column:
    """Probability of class 1 from a model's probability vector."""
    return vector_to_array(probability).getItem(1)


def apply_threshold(probability: Column, threshold: float) -> Column:
    """1.0 when ``probability`` is strictly above ``threshold``, else 0.0."""
    return F.when(probability > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def evaluate_auc(df: DataFrame, label_col: str = "label", score_col: str = "probability",
                 num_bins: int = 1000) -> float | None:
    """Area under the ROC curve of ``score_col`` against the 0/1 ``label_col``.

    ``score_col`` may be a double or a probability/raw-prediction vector.  Ties count one half.
    Returns None when either class is empty.  The curve is built from a distributed sort of
    the scores; ``num_bins`` > 0 down-samples it, ``0`` keeps every distinct score.
    """
    counts = df.agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label_col) == 0, 1).otherwise(0)).alias("neg"),
    ).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC",
        numBins=num_bins,
    )
    data = df.select(F.col(label_col).cast("double").alias(label_col), F.col(score_col))
    return float(evaluator.evaluate(data))


def tune_classifier(train: DataFrame, label_col: str = "label", features_col: str = "features",
                    grid: Sequence[float] = (REG_PARAM,), folds: int = NUM_FOLDS,
                    fold_col: str | None = None, max_iter: int = MAX_ITER,
                    threshold: float = 0.5, parallelism: int = 1,
                    seed: int = 0) -> CrossValidatorModel:
    """Pick ``regParam`` from ``grid`` by ``folds``-fold mean AUC, then refit on all of ``train``.

    With ``fold_col`` the folds come from that integer column (values ``0..folds-1``), so
    fold assignment is repeatable and independent of partitioning.
    """
    est = logistic_regression(REG_PARAM, max_iter, label_col, features_col, threshold)
    params = ParamGridBuilder().addGrid(est.regParam, list(grid)).build()
    evaluator = BinaryClassificationEvaluator(labelCol=label_col, metricName="areaUnderROC")
    cv = CrossValidator(estimator=est, estimatorParamMaps=params, evaluator=evaluator,
                        numFolds=folds, parallelism=parallelism, seed=seed)
    if fold_col is not None:
        cv = cv.setFoldCol(fold_col)
    return cv.fit(train)


def _logistic(model) -> LogisticRegressionModel:
    return model.bestModel if isinstance(model, CrossValidatorModel) else model


@dataclass
class StanceBundle:
    """Vocabulary plus the positive and the negative classifier, stored and loaded together."""

    vocabulary: CountVectorizerModel
    positive: LogisticRegressionModel | CrossValidatorModel
    negative: LogisticRegressionModel | CrossValidatorModel
    positive_threshold: float = POSITIVE_THRESHOLD
    negative_threshold: float = NEGATIVE_THRESHOLD

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the stored bundle at ``path`` (vocabulary, both models, thresholds)."""
        self.vocabulary.write().overwrite().save(os.path.join(path, "vocabulary"))
        self.positive.write().overwrite().save(os.path.join(path, "positive"))
        self.negative.write().overwrite().save(os.path.join(path, "negative"))
        meta = {
            "positive_kind": type(self.positive).__name__,
            "negative_kind": type(self.negative).__name__,
            "positive_threshold": self.positive_threshold,
            "negative_threshold": self.negative_threshold,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(os.path.join(path, "bundle"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StanceBundle":
        """Restore a bundle written by :meth:`save`."""
        meta = json.loads(spark.read.text(os.path.join(path, "bundle")).first()["value"])
        kinds = {"CrossValidatorModel": CrossValidatorModel,
                 "LogisticRegressionModel": LogisticRegressionModel}
        return cls(
            vocabulary=CountVectorizerModel.load(os.path.join(path, "vocabulary")),
            positive=kinds[meta["positive_kind"]].load(os.path.join(path, "positive")),
            negative=kinds[meta["negative_kind"]].load(os.path.join(path, "negative")),
            positive_threshold=meta["positive_threshold"],
            negative_threshold=meta["negative_threshold"],
        )


def probabilities(df: DataFrame, model, prefix: str) -> DataFrame:
    """Add ``<prefix>_prob``, the class-1 probability of ``model`` for each row's features."""
    lr = _logistic(model).copy()
    lr = (lr.setProbabilityCol(f"__{prefix}_probability")
          .setRawPredictionCol(f"__{prefix}_raw").setPredictionCol(f"__{prefix}_prediction"))
    out = lr.transform(df)
    return (out.withColumn(f"{prefix}_prob", positive_probability(F.col(f"__{prefix}_probability")))
            .drop(f"__{prefix}_probability", f"__{prefix}_raw", f"__{prefix}_prediction"))


def score_comments(df: DataFrame, bundle: StanceBundle, keep_features: bool = False) -> DataFrame:
    """Add ``p_prob, n_prob, p_pred, n_pred`` from both classifiers over one feature vector.

    ``df`` needs the bag column the bundle's vocabulary reads (``grams`` by default).  Scoring
    is a narrow map: the vocabulary and the coefficients travel to tasks once, no shuffle.
    """
    feats = with_features(df, bundle.vocabulary)
    scored = probabilities(probabilities(feats, bundle.positive, "p"), bundle.negative, "n")
    scored = scored.withColumns({
        "p_pred": apply_threshold(F.col("p_prob"), bundle.positive_threshold),
        "n_pred": apply_threshold(F.col("n_prob"), bundle.negative_threshold),
    })
    if keep_features:
        return scored
    return scored.drop(bundle.vocabulary.getOutputCol())


def score_texts(df: DataFrame, bundle: StanceBundle, text_col: str = "body") -> DataFrame:
    """What :func:`score_comments` adds for the bags of ``text_col``, without storing a bag or a feature vector."""
    fitted = [_logistic(bundle.positive), _logistic(bundle.negative)]
    sums = token_weight_sums(bundle.vocabulary.vocabulary, *(m.coefficients.toArray() for m in fitted))
    summed = df.withColumn("__sums", sums(text_tokens(F.col(text_col))))
    return (summed.withColumns({"p_prob": sigmoid(F.col("__sums.p") + F.lit(fitted[0].intercept)),
                                "n_prob": sigmoid(F.col("__sums.n") + F.lit(fitted[1].intercept))})
            .withColumns({"p_pred": apply_threshold(F.col("p_prob"), bundle.positive_threshold),
                          "n_pred": apply_threshold(F.col("n_prob"), bundle.negative_threshold)})
            .drop("__sums"))


def sigmoid(z: Column) -> Column:
    """Logistic function ``1 / (1 + e^-z)``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_with_weights(
    rows: DataFrame,
    weights: DataFrame,
    intercepts: tuple[float, float],
    thresholds: tuple[float, float] = (POSITIVE_THRESHOLD, NEGATIVE_THRESHOLD),
    key: Sequence[str] = ("id", "retrieved_on"),
    text_col: str = "body",
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """Score ``rows`` with fixed per-gram weight tables instead of fitted models.

    ``weights`` is ``term, p_weight, n_weight``.  For each row, ``z`` is the intercept plus the
    weights of the distinct grams in the bag of its ``text_col``, the probability is
    ``1 / (1 + e^-z)``, and the thresholds turn both probabilities into ``p_pred`` and
    ``n_pred``.

    Weights small enough to broadcast travel to the tasks, and each row is scored where it is.  Larger
    tables are joined to the grams.  Rows sharing ``key`` (a comment version, whose body is fixed) then
    share one bag, and only the key and the text enter the text work.  The result has no text.
    """
    from .corpus import bag_of_grams

    limit = (sizing or JoinSizing()).broadcast_bytes
    weights = materialize(weights.filter("term is not null").groupBy("term").agg(
        *[F.coalesce(F.sum(w), F.lit(0.0)).cast("double").alias(w) for w in ("p_weight", "n_weight")]), "gram-weights")
    if measured_bytes(weights) <= limit:
        table = weights.toPandas()
        sums = token_weight_sums(table["term"].tolist(), table["p_weight"].to_numpy(), table["n_weight"].to_numpy())
        summed = rows.withColumn("__sums", sums(text_tokens(F.col(text_col)))).drop(text_col)
        joined = summed.withColumns({"p_weight": F.col("__sums.p"), "n_weight": F.col("__sums.n")}).drop("__sums")
    else:
        bags = bag_of_grams(rows.select(*key, text_col), text_col, "__grams")
        joined = rows.drop(text_col).join(
            weighted_sums(bags, weights, key, "__grams", ("p_weight", "n_weight"), sizing), list(key), "left")
    p_z = F.lit(intercepts[0]) + F.coalesce(F.col("p_weight"), F.lit(0.0))
    n_z = F.lit(intercepts[1]) + F.coalesce(F.col("n_weight"), F.lit(0.0))
    return (joined.withColumns({"p_prob": sigmoid(p_z), "n_prob": sigmoid(n_z)})
            .withColumns({"p_pred": apply_threshold(F.col("p_prob"), thresholds[0]),
                          "n_pred": apply_threshold(F.col("n_prob"), thresholds[1])})
            .drop("p_weight", "n_weight"))


def weight_table(spark: SparkSession, vectorizer: CountVectorizerModel,
                 models: dict[str, LogisticRegressionModel | CrossValidatorModel]) -> DataFrame:
    """``polarity, term, weight``: what each gram adds to the log-odds of each named classifier.

    The row without a term holds the intercept.  There is one row per gram of the capped vocabulary.
    """
    parts = [pd.DataFrame({"polarity": name, "term": [None, *vectorizer.vocabulary],
                           "weight": [_logistic(m).intercept, *_logistic(m).coefficients.toArray()]})
             for name, m in models.items()]
    return spark.createDataFrame(pd.concat(parts), "polarity string, term string, weight double")


def save_models(spark: SparkSession, bundle: StanceBundle, path: str) -> None:
    """Overwrite the stored classifier pair and vocabulary at ``path``."""
    bundle.save(spark, path)


def load_models(spark: SparkSession, path: str) -> StanceBundle:
    """Restore the classifier pair and vocabulary stored at ``path``."""
    return StanceBundle.load(spark, path)


def bundle_predictor(bundle: StanceBundle, text_col: str = "body"):
    """Predictor for :func:`~sentimap.operators.prepare.scored_eligible` and the streams: scores
    the bag of each row's text with both classifiers of ``bundle``."""
    return lambda rows: score_texts(rows, bundle, text_col)
