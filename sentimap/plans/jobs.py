"""End-to-end jobs: ingest, train, build and score the scoring stage, write and chart reports.

Each job is a plain function over DataFrames and paths.  Stages are stored as Parquet and
classifiers as Spark ML model folders, so a later run resumes from storage instead of
recomputing, exactly as a scheduled pipeline would.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .. import schemas, session
from ..operators import corpus, features, model, prepare, reports
from ..operators.joins import JoinSizing
from ..sources import files

# --- labelled training rows -------------------------------------------------------------------


def labelled_bags(comments: DataFrame, labels: DataFrame,
                  targets: Sequence[str] = prepare.STANCE_TARGETS,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Training rows: label row x comment row pairs with the bag of grams and 0/1 targets.

    Columns: ``Input_id, id, retrieved_on, grams, p<t>, n<t>`` for each target ``t``, and the
    ``extra`` columns of the comments.
    """
    pairs = prepare.labelled_comments(
        comments.select("id", "body", "retrieved_on", *extra), labels
    )
    bagged = corpus.bag_of_grams(pairs, "body")
    binarized = prepare.binarize_labels(bagged, targets)
    target_cols = [c for t in targets for c in (f"p{t}", f"n{t}")]
    return binarized.select("Input_id", "id", "retrieved_on", "grams", *target_cols, *extra)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store a reused intermediate in the shared checkpoint folder and read it back."""
    return session.materialize(df, name)


def in_parallel(fn, items: Sequence[str], workers: int = 4) -> dict:
    """``{item: fn(item)}``, with the calls running in concurrent threads.

    Independent model fits submit their Spark jobs side by side, so the cluster works on both
    at once instead of idling between the small jobs of one fit.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return dict(zip(items, pool.map(fn, items)))


@dataclass
class FittedStance:
    """A fitted feature space and one classifier per requested target column."""

    vectorizer: object
    models: dict
    training: DataFrame


def fit_stance_models(training: DataFrame, target_cols: Sequence[str],
                      reg: float = model.REG_PARAM, max_iter: int = model.MAX_ITER,
                      vocabulary_rows: DataFrame | None = None) -> FittedStance:
    """Fit the vocabulary on ``training`` (or ``vocabulary_rows``) and one classifier per target."""
    vocab = features.fit_vocabulary(vocabulary_rows if vocabulary_rows is not None else training)
    vec = features.vectorizer(features.vocabulary_terms(vocab))
    vectors = materialize(features.with_features(training, vec))

    def fit(col: str):
        train = vectors.withColumn("label", F.col(col).cast("double"))
        return model.fit_classifier(train, "label", "features", reg, max_iter)

    return FittedStance(vec, in_parallel(fit, target_cols), vectors)


def fit_stance_bundle(comments: DataFrame, labels: DataFrame, target: str = "djt",
                      reg: float = model.REG_PARAM,
                      max_iter: int = model.MAX_ITER) -> model.StanceBundle:
    """Positive and negative classifiers for one target, fitted on all labelled rows."""
    training = materialize(labelled_bags(comments, labels, [target]))
    fitted = fit_stance_models(training, [f"p{target}", f"n{target}"], reg, max_iter)
    return model.StanceBundle(fitted.vectorizer, fitted.models[f"p{target}"],
                              fitted.models[f"n{target}"])


# --- training with a held-out half ------------------------------------------------------------


@dataclass
class HalfFit:
    """Classifiers fitted on one half of the labelled rows, and what they say of the other half.

    ``predictions`` holds the test rows with their 0/1 targets, ``p_prob`` and ``n_prob``.
    """

    bundle: model.StanceBundle
    train_rows: int
    test_rows: int
    predictions: DataFrame


def fit_on_half(comments: DataFrame, labels: DataFrame, target: str = "djt",
                grid: Sequence[float] = (model.REG_PARAM,), folds: int = model.NUM_FOLDS,
                seed: int = 0, extra: Sequence[str] = ()) -> HalfFit:
    """Split labelled rows 50/50, tune each polarity by k-fold AUC on the train half and refit.

    The vocabulary is fitted on the train half only, so the held-out half never informs the
    model.  ``extra`` names comment columns that the predictions keep.
    """
    rows = prepare.assign_split(labelled_bags(comments, labels, [target], extra), seed=seed)
    rows = materialize(rows.withColumn("fold", prepare.fold_column(("Input_id",), folds, seed)))
    train = rows.filter(F.col("part") == "train")
    test = rows.filter(F.col("part") == "test")
    vec = features.vectorizer(features.vocabulary_terms(features.fit_vocabulary(train)))
    train_vec = materialize(features.with_features(train, vec))
    thresholds = {f"p{target}": model.POSITIVE_THRESHOLD, f"n{target}": model.NEGATIVE_THRESHOLD}

    def tune(column: str):
        data = train_vec.withColumn("label", F.col(column).cast("double"))
        return model.tune_classifier(data, grid=grid, folds=folds, fold_col="fold",
                                     threshold=thresholds[column], seed=seed)

    fitted = in_parallel(tune, list(thresholds))
    bundle = model.StanceBundle(vec, *(fitted[column] for column in thresholds))
    scored = model.score_comments(test, bundle).drop("grams", "fold", "part", "p_pred", "n_pred")
    counts = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    return HalfFit(bundle, counts.get("train", 0), counts.get("test", 0),
                   materialize(scored, "held-out-predictions"))


def train_stance_classifiers(
    spark: SparkSession,
    comments: DataFrame,
    labels: DataFrame,
    models_path: str,
    target: str = "djt",
    grid: Sequence[float] = (model.REG_PARAM,),
    folds: int = model.NUM_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Fit both classifiers on half of the labelled rows (:func:`fit_on_half`) and store them with
    their vocabulary at ``models_path`` (overwriting).

    Returns ``polarity, train_rows, test_rows, test_auc``.
    """
    with session.own_stages(spark):
        half = fit_on_half(comments, labels, target, grid, folds, seed)
        half.bundle.save(spark, models_path)
        summary = [(polarity, half.train_rows, half.test_rows,
                    model.evaluate_auc(half.predictions, f"{sign}{target}", f"{sign}_prob"))
                   for polarity, sign in (("positive", "p"), ("negative", "n"))]
    return spark.createDataFrame(
        summary, "polarity string, train_rows bigint, test_rows bigint, test_auc double"
    )


# --- scoring stage ----------------------------------------------------------------------------


def build_scoring_stage(
    comments: DataFrame,
    submissions: DataFrame,
    stage_path: str,
    fraction: float | None = 0.1,
    seed: int = 0,
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """Eligible comments (flagged ids removed, joined to stories), sampled, with their grams,
    stored at ``stage_path`` (overwriting) and read back.

    Rows are drawn before the text work, most of them at the scan: only the sampled tenth is ever
    tokenised.
    """
    spark = comments.sparkSession
    with session.own_stages(spark):
        rows = prepare.eligible_rows(comments, submissions, sizing=sizing)
        if fraction is not None:
            rows = prepare.sample_rows(rows, fraction, seed)
        staged = corpus.bag_of_grams(rows, "body").select(*prepare.SCORED_COLUMNS, "grams")
        files.write_stage(staged, stage_path, "overwrite")
    return files.read_stage(spark, stage_path)


def score_stage(stage: DataFrame, bundle: model.StanceBundle) -> DataFrame:
    """Scored table: the stage's columns plus ``p_pred`` and ``n_pred``."""
    return prepare.project_scored(model.score_comments(stage, bundle))


def score_stored_stage(spark: SparkSession, stage_path: str, models_path: str,
                       scored_path: str) -> DataFrame:
    """Resume from the stored stage and classifiers, score, store the scored table and read it."""
    bundle = model.StanceBundle.load(spark, models_path)
    scored = score_stage(files.read_stage(spark, stage_path), bundle)
    files.write_stage(scored, scored_path, "overwrite")
    return files.read_stage(spark, scored_path)


def table_predictor(bundle: model.StanceBundle) -> Callable[[DataFrame], DataFrame]:
    """Predictor for the rows of a table scan, which are dealt to all task slots first."""
    predict = model.bundle_predictor(bundle)
    return lambda rows: predict(corpus.spread(rows))


def daily_sentiment(comments: DataFrame, submissions: DataFrame, labels: DataFrame,
                    tz: str = "UTC", sizing: JoinSizing | None = None) -> DataFrame:
    """Train both classifiers on all labelled rows, score every eligible comment and report
    ``date, positp, negatp`` per calendar day."""
    bundle = fit_stance_bundle(comments, labels)
    scored = prepare.scored_eligible(comments, submissions, table_predictor(bundle), sizing=sizing)
    return reports.rates_by_day(materialize(scored.select("created_utc", "p_pred", "n_pred"), "scored"), tz)


# --- reports and charts -----------------------------------------------------------------------

REPORT_NAMES = ("title", "date", "state")
_REPORT_KEYS = {"title": "title", "date": "date", "state": "states"}


def write_rate_reports(spark: SparkSession, scored: DataFrame, folder: str,
                       tz: str = "UTC") -> DataFrame:
    """Write the title, day and state reports as CSV with headers under ``folder`` and read them
    back typed.  Returns ``report, group_value, positp, negatp``.

    The three reports come from one grouping-sets pass over ``scored``; the small combined
    result is stored once and split into the three files.
    """
    with session.own_stages(spark):
        combined = materialize(reports.title_day_state_rates(scored, tz), "rate-reports")
        for name in REPORT_NAMES:
            key = _REPORT_KEYS[name]
            part = combined.filter(F.col("report") == name).select(
                F.col("group_value").alias(key), "positp", "negatp")
            files.write_report(part, os.path.join(folder, name))
    return read_rate_reports(spark, folder)


def read_rate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All three stored reports as one table ``report, group_value, positp, negatp``."""
    parts = []
    for name in REPORT_NAMES:
        key = _REPORT_KEYS[name]
        df = files.read_report(spark, os.path.join(folder, name), schemas.rate_report(key))
        parts.append(df.select(F.lit(name).alias("report"),
                               F.col(key).cast(StringType()).alias("group_value"),
                               "positp", "negatp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_inputs(spark: SparkSession, reports_folder: str, charts_folder: str) -> DataFrame:
    """Consolidate the day and state reports into single CSV files and build chart inputs:
    ``chart, label, Positive, Negative, position`` for the daily series and the state table."""
    day_file = os.path.join(charts_folder, "date")
    state_file = os.path.join(charts_folder, "state")
    files.consolidate_report(spark, os.path.join(reports_folder, "date"), day_file,
                             schemas.rate_report("date"))
    files.consolidate_report(spark, os.path.join(reports_folder, "state"), state_file,
                             schemas.rate_report("states"))
    days = reports.daily_series(files.read_report(spark, day_file, schemas.rate_report("date")))
    states = reports.states_by_negativity(
        files.read_report(spark, state_file, schemas.rate_report("states")))
    return (days.select(F.lit("daily").alias("chart"), F.col("date").alias("label"),
                        "Positive", "Negative", "position")
            .unionByName(states.select(F.lit("state").alias("chart"),
                                       F.col("state").alias("label"),
                                       "Positive", "Negative", "position")))


# --- ingest and cleaning jobs -----------------------------------------------------------------


def ingest_source_stages(spark: SparkSession, comments_path: str, submissions_path: str,
                         labels_path: str, stage_root: str) -> DataFrame:
    """Read the raw comments, stories and label sheet under their schemas and store each as a
    Parquet stage (overwriting).  Returns ``source, rows`` with the number of records read.

    Rows are counted and their hashes summed while they are written.  The stored rows must give
    the same count and sum, in whatever order they lie."""
    reader = session.observing_session(spark)
    sources = {
        "comments": files.read_comments(reader, comments_path),
        "submissions": files.read_submissions(reader, submissions_path),
        "comment_labels": files.read_labels(reader, labels_path),
    }
    out = []
    for name, df in sources.items():
        path = os.path.join(stage_root, name)
        digest = [F.count("*").alias("rows"),
                  F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("hashes")]
        read = Observation(f"read-{name}")
        files.write_stage(df.observe(read, *digest), path, "overwrite")
        stored = files.read_stage(spark, path).agg(*digest).first().asDict()
        if read.get != stored:
            raise RuntimeError(f"stage {name} differs from its source: {stored} stored, {read.get} read")
        out.append((name, stored["rows"]))
    return spark.createDataFrame(out, "source string, rows bigint")


def load_damaged_dump(spark: SparkSession, comments_path: str, root: str) -> tuple[DataFrame, DataFrame, int]:
    """Load a comment dump that may hold broken lines; nothing is lost and nothing stops the job.

    Usable records are stored in ``<root>/table=records`` and bad lines in ``<root>/table=quarantine``
    (overwriting), in one pass over the dump.  Returns both tables and the number of bad lines.
    """
    rows = files.read_with_bad_lines(session.observing_session(spark), comments_path)
    bad, seen = F.col("bad_line").isNotNull(), Observation("damaged-dump")
    counted = rows.observe(seen, F.count_if(bad).alias("bad_lines"))
    files.write_stage(counted.withColumn("table", F.when(bad, "quarantine").otherwise("records")), root, "overwrite", ["table"])
    stored = spark.read.schema(rows.withColumn("table", F.lit("")).schema).parquet(root)
    records = stored.filter("table = 'records'").drop("bad_line", "table")
    return records, stored.filter("table = 'quarantine'").select("bad_line"), seen.get["bad_lines"]


def clean_json_corpus(spark: SparkSession, src: str, dst: str, field: str = "body") -> DataFrame:
    """Read comment records, clean ``field`` and store ``id, retrieved_on`` and the four text
    forms as space-joined strings at ``dst``; returns the stored table."""
    records = files.read_comments(spark, src)
    cleaned = corpus.text_forms_as_strings(corpus.clean_corpus(corpus.spread(records), field))
    out = cleaned.select("id", "retrieved_on", "parsed", "unigrams", "bigrams", "trigrams")
    files.write_stage(out, dst, "overwrite")
    return files.read_stage(spark, dst)


__all__ = [
    "build_scoring_stage",
    "chart_inputs",
    "clean_json_corpus",
    "daily_sentiment",
    "fit_on_half",
    "fit_stance_bundle",
    "fit_stance_models",
    "ingest_source_stages",
    "labelled_bags",
    "load_damaged_dump",
    "materialize",
    "read_rate_reports",
    "score_stage",
    "score_stored_stage",
    "table_predictor",
    "train_stance_classifiers",
    "write_rate_reports",
]
