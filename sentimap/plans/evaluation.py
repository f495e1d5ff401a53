"""How far the classifiers can be trusted: held-out predictions, corrected shares, useful features.

Everything here starts from classifiers fitted on one half of the labelled comments.  The other half
never informs them, so it shows how often they are right, day by day and at every threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import epoch_day, submission_key
from ..operators import features, model, prepare
from ..operators.joins import JoinSizing, sized_join
from ..session import own_stages
from . import jobs

#: Name of each classifier, the prefix of its columns and its threshold.
POLARITIES = (("positive", "p", model.POSITIVE_THRESHOLD), ("negative", "n", model.NEGATIVE_THRESHOLD))


def per_polarity(**columns: dict[str, Column]) -> Column:
    """One row per classifier: its ``polarity`` and, for each keyword, the column given for it."""
    return F.inline(F.array(*(F.struct(F.lit(name).alias("polarity"), *(c[sign].alias(k) for k, c in columns.items()))
                              for name, sign, _ in POLARITIES)))


def held_out_daily_rates(predictions: DataFrame, target: str = "djt") -> DataFrame:
    """``date, n, positp, negatp, label_positp, label_negatp`` per UTC day of held-out rows.

    ``positp`` and ``negatp`` are predicted shares, the others the shares of rows labelled so.  Rows
    without a clear label count in ``n`` alone.
    """
    shares = [F.avg(model.apply_threshold(F.col(f"{sign}_prob"), limit)).alias(name)
              for name, (_, sign, limit) in zip(("positp", "negatp"), POLARITIES)]
    labelled = [F.avg(f"{sign}{target}").alias(f"label_{name}") for name, sign in (("positp", "p"), ("negatp", "n"))]
    return predictions.groupBy(epoch_day(F.col("created_utc")).alias("date")).agg(F.count("*").alias("n"), *shares, *labelled)


def threshold_tradeoffs(predictions: DataFrame, target: str = "djt") -> DataFrame:
    """``polarity, threshold_percent, with_label, without_label, hits, false_alarms`` for each whole
    percent from 0 to 100: held-out rows of either kind whose probability exceeds it."""
    rows = predictions.select(per_polarity(
        label={s: F.col(f"{s}{target}") for s in "pn"}, prob={s: F.col(f"{s}_prob") for s in "pn"}))
    each = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("threshold_percent"))
    over = F.col("prob") > F.col("threshold_percent") / F.lit(100.0)
    return each.groupBy("polarity", "threshold_percent").agg(
        F.count_if(F.col("label") == 1).alias("with_label"), F.count_if(F.col("label") == 0).alias("without_label"),
        F.count_if((F.col("label") == 1) & over).alias("hits"), F.count_if((F.col("label") == 0) & over).alias("false_alarms"))


def error_rates(predictions: DataFrame, target: str = "djt") -> DataFrame:
    """``polarity, hit, false_alarm``: the share predicted so of the held-out rows with the label and
    of those without it.  NULL where there are no such rows."""
    rows = predictions.select(per_polarity(
        label={s: F.col(f"{s}{target}") for s in "pn"},
        pred={s: model.apply_threshold(F.col(f"{s}_prob"), limit) for _, s, limit in POLARITIES}))
    return rows.groupBy("polarity").agg(F.avg(F.when(F.col("label") == 1, F.col("pred"))).alias("hit"),
                                        F.avg(F.when(F.col("label") == 0, F.col("pred"))).alias("false_alarm"))


def corrected_share(raw: Column, hit: Column, false_alarm: Column) -> Column:
    """The true share behind a predicted one, cut to [0, 1]: of a share ``t``, a classifier reports
    ``t * hit + (1 - t) * false_alarm``.  NULL if it doesn't tell the classes apart."""
    share = (raw - false_alarm) / (hit - false_alarm)
    return F.when(hit > false_alarm, F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))


def corrected_rates(scored: DataFrame, errors: DataFrame,
                    allowed: Sequence[str] = prepare.US_STATES_AND_DC) -> DataFrame:
    """``polarity, report, group_value, n, raw, corrected, hit, false_alarm`` per UTC day and state.

    ``errors`` has one row per classifier, from :func:`error_rates`.
    """
    groups = F.inline(F.array(
        F.struct(F.lit("date").alias("report"), epoch_day(F.col("created_utc")).alias("group_value")),
        F.struct(F.lit("state").alias("report"), F.col("states").alias("group_value"))))
    rows = scored.select("p_pred", "n_pred", groups).filter((F.col("report") == "date") | F.col("group_value").isin(list(allowed)))
    shares = rows.groupBy("report", "group_value").agg(F.count("*").alias("n"), F.avg("p_pred").alias("p"), F.avg("n_pred").alias("n_"))
    each = shares.select("report", "group_value", "n", per_polarity(raw={"p": F.col("p"), "n": F.col("n_")}))
    return each.join(F.broadcast(errors), "polarity").select(
        "polarity", "report", "group_value", "n", "raw",
        corrected_share(F.col("raw"), F.col("hit"), F.col("false_alarm")).alias("corrected"), "hit", "false_alarm")


def bias_corrected_rates(comments: DataFrame, submissions: DataFrame, labels: DataFrame,
                         sizing: JoinSizing | None = None) -> DataFrame:
    """Train on half of the labels, measure the errors on the other half, score every eligible comment
    and correct the shares per day and state."""
    half = jobs.fit_on_half(comments, labels)
    scored = prepare.scored_eligible(comments, submissions, jobs.table_predictor(half.bundle), sizing=sizing)
    stored = jobs.materialize(scored.select("created_utc", "states", "p_pred", "n_pred"), "scored")
    return corrected_rates(stored, jobs.materialize(error_rates(half.predictions), "error-rates"))


FEATURE_SETS = {"grams": None, "grams+story_score": "story_score", "grams+comment_score": "comment_score"}


def labelled_scores(comments: DataFrame, submissions: DataFrame, labels: DataFrame, target: str = "djt") -> DataFrame:
    """Labelled bags with ``comment_score`` and the ``story_score`` of the story's latest crawl; rows
    without either are left out."""
    bags = jobs.labelled_bags(comments, labels, [target], ("link_id", "score")).withColumnRenamed("score", "comment_score")
    stories = submissions.groupBy(F.col("id").alias("story_id")).agg(F.max_by("score", "retrieved_on").alias("story_score"))
    joined = sized_join(bags, jobs.materialize(stories, "story-scores"), submission_key(F.col("link_id")), "story_id")
    return joined.filter("comment_score is not null and story_score is not null")


def score_feature_gain(rows: DataFrame, target: str = "djt", seed: int = 0) -> DataFrame:
    """``polarity, feature_set, test_rows, test_auc, gain`` of classifiers with and without a score.

    ``rows`` comes from :func:`labelled_scores`.  All feature sets share the vocabulary, the train half
    and the test half.  A score enters as its signed logarithm, since a few stories have most votes.
    ``gain`` is the held-out AUC minus that of grams alone; both are NULL if the test half has one class.
    """
    spark = rows.sparkSession
    rows = jobs.materialize(prepare.assign_split(rows, seed=seed), "labelled-scores")
    vectorizer = features.vectorizer(features.vocabulary_terms(features.fit_vocabulary(rows.filter("part = 'train'"))))
    vectors = features.with_features(rows, vectorizer).drop("grams")
    for name in filter(None, FEATURE_SETS.values()):
        scaled = F.signum(name) * F.log1p(F.abs(name))
        vectors = VectorAssembler(inputCols=["features", f"{name}_log"], outputCol=f"with_{name}").transform(vectors.withColumn(f"{name}_log", scaled))
    vectors = jobs.materialize(vectors, "score-features")
    train, test = vectors.filter("part = 'train'"), vectors.filter("part = 'test'")

    def held_out_auc(case: tuple[str, str]) -> float | None:
        label, extra = f"{case[0]}{target}", FEATURE_SETS[case[1]]
        column = f"with_{extra}" if extra else "features"
        fitted = model.fit_classifier(train.withColumn("label", F.col(label).cast("double")), features_col=column)
        return model.evaluate_auc(model.probabilities(test, fitted, "c"), label, "c_prob")

    found = jobs.in_parallel(held_out_auc, [(sign, name) for _, sign, _ in POLARITIES for name in FEATURE_SETS])
    count, out = test.count(), []
    for polarity, sign, _ in POLARITIES:
        base = found[sign, "grams"]
        out += [(polarity, name, count, found[sign, name], None if base is None else found[sign, name] - base) for name in FEATURE_SETS]
    return spark.createDataFrame(out, "polarity string, feature_set string, test_rows bigint, test_auc double, gain double")


def monthly_backtest(rows: DataFrame, target: str = "djt") -> DataFrame:
    """``polarity, month, train_rows, test_rows, label_share, predicted_share, test_auc``: how well classifiers
    fitted on all earlier months do in each UTC month but the first.

    ``rows`` are labelled bags with ``created_utc``.  Where the earlier months have no vocabulary or only
    one class, every row gets their mean target as its probability.  ``test_auc`` is NULL if a month's
    rows are all of one class.
    """
    spark, out = rows.sparkSession, []
    month = F.substring(epoch_day(F.col("created_utc")), 1, 7)
    with own_stages(spark):
        rows = jobs.materialize(rows.withColumn("month", month), "labelled-months")
        months = sorted(r["month"] for r in rows.select("month").distinct().collect() if r["month"])
        for month in months[1:]:
            out += _tested_month(rows.filter(F.col("month") < month), rows.filter(F.col("month") == month), month, target)
    return spark.createDataFrame(out, "polarity string, month string, train_rows bigint, test_rows bigint, "
                                      "label_share double, predicted_share double, test_auc double")


def _tested_month(train: DataFrame, test: DataFrame, month: str, target: str) -> list[tuple]:
    labels = {sign: f"{sign}{target}" for _, sign, _ in POLARITIES}
    means = train.agg(F.count("*").alias("rows"), *(F.avg(c).alias(c) for c in labels.values())).first()
    try:
        vectorizer = features.vectorizer(features.vocabulary_terms(features.fit_vocabulary(train)))
    except features.EmptyVocabularyError:
        vectorizer = None
    if vectorizer:
        train, test = (jobs.materialize(features.with_features(part, vectorizer), "month-features") for part in (train, test))

    def tested(case: tuple[str, str, float]) -> tuple:
        polarity, sign, limit = case
        label = labels[sign]
        if vectorizer and 0 < means[label] < 1:
            fitted = model.fit_classifier(train.withColumn("label", F.col(label).cast("double")))
            scored = model.probabilities(test, fitted, "c")
        else:
            scored = test.withColumn("c_prob", F.lit(means[label]).cast("double"))
        said = model.apply_threshold(F.col("c_prob"), limit)
        shares = scored.agg(F.count("*").alias("rows"), F.avg(label).alias("labelled"), F.avg(said).alias("predicted")).first()
        return (polarity, month, means["rows"], shares["rows"], shares["labelled"], shares["predicted"],
                model.evaluate_auc(scored, label, "c_prob"))

    return list(jobs.in_parallel(tested, POLARITIES).values())
