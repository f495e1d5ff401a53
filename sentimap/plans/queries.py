"""Named queries over a folder of the project's tables.

Each function takes a ``SparkSession`` and the folder holding ``comments``, ``submissions``,
``comment_labels`` and ``map_shapes`` as Parquet, runs one job of the library over the whole
tables and returns its result as a DataFrame.  Jobs that store stages or models write them
under the session's checkpoint folder, in a fresh path per call.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import text as T
from ..functions.keys import epoch_day, submission_key
from ..operators import corpus, features, model, prepare
from ..plans import evaluation, jobs
from ..plans import sql as query_sql
from ..session import scratch_path
from ..sources import files, tables

COMMENT_KEY = ["id", "retrieved_on"]
EXCLUSION_COLUMNS = ["id", "link_id", "body", "created_utc", "score", "author_flair_text",
                     "retrieved_on"]


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return tables.comments(spark, folder)


# --- text forms -------------------------------------------------------------------------------


def cleaned_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, cleaned``: each body cleaned (NULL stays NULL)."""
    c = _comments(spark, folder)
    return c.select(*COMMENT_KEY, T.clean_text(F.col("body")).alias("cleaned"))


def tokenize_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, tokens``: the token list of each cleaned body."""
    return corpus.with_tokens(corpus.spread(_comments(spark, folder))).select(*COMMENT_KEY, "tokens")


def parsed_body_text(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, parsed``: tokens joined by single spaces."""
    return corpus.clean_corpus(corpus.spread(_comments(spark, folder))).select(*COMMENT_KEY, "parsed")


def body_unigrams(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, unigrams``."""
    return corpus.clean_corpus(corpus.spread(_comments(spark, folder))).select(*COMMENT_KEY, "unigrams")


def body_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, bigrams``."""
    return corpus.clean_corpus(corpus.spread(_comments(spark, folder))).select(*COMMENT_KEY, "bigrams")


def body_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, trigrams``."""
    return corpus.clean_corpus(corpus.spread(_comments(spark, folder))).select(*COMMENT_KEY, "trigrams")


def clean_comment_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, parsed, unigrams, bigrams, trigrams`` for every comment row."""
    return corpus.clean_corpus(corpus.spread(_comments(spark, folder))).select(
        *COMMENT_KEY, "parsed", "unigrams", "bigrams", "trigrams")


def bag_of_grams(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, grams``: unigrams, bigrams and trigrams in one bag."""
    return corpus.bag_of_grams(corpus.spread(_comments(spark, folder))).select(*COMMENT_KEY, "grams")


# --- keys, days and flags ---------------------------------------------------------------------


def story_key_of_comments(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, story_key``: ``link_id`` without its three-character prefix."""
    c = _comments(spark, folder)
    return c.select(*COMMENT_KEY, submission_key(F.col("link_id")).alias("story_key"))


def comment_utc_day(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, day``: UTC calendar day of posting as ``yyyy-MM-dd``."""
    c = _comments(spark, folder)
    return c.select(*COMMENT_KEY, epoch_day(F.col("created_utc"), "UTC").alias("day"))


def flag_sarcasm_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """``id, retrieved_on, sarcastic, quoted`` on the raw body."""
    return prepare.flag_sarcasm_quotes(_comments(spark, folder)).select(
        *COMMENT_KEY, "sarcastic", "quoted")


def exclude_sarcastic_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Comment rows whose id has no record that is both sarcastic and a quote."""
    c = _comments(spark, folder).select(*EXCLUSION_COLUMNS)
    return prepare.exclude_flagged(c, "both")


def exclude_sarcastic_or_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Comment rows whose id has no record that is sarcastic or a quote."""
    c = _comments(spark, folder).select(*EXCLUSION_COLUMNS)
    return prepare.exclude_flagged(c, "either")


def keep_state_flairs(spark: SparkSession, folder: str) -> DataFrame:
    """Comment rows whose flair is exactly a US state name or the District of Columbia."""
    return prepare.keep_states(_comments(spark, folder))


def drop_unmapped_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Map polygons without the District of Columbia and Puerto Rico."""
    return prepare.drop_regions(tables.map_shapes(spark, folder))


# --- labels and joins -------------------------------------------------------------------------


def binarize_stance_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``Input_id`` and the six 0/1 stance indicators per label row."""
    out = prepare.binarize_labels(tables.labels(spark, folder))
    return out.select("Input_id", "pdjt", "ndjt", "pdem", "ndem", "pgop", "ngop")


def classifier_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``Input_id, polarity, label``: positive and negative president-stance targets."""
    return prepare.classifier_targets(tables.labels(spark, folder), "djt")


def labelled_comment_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """``id, body`` of every label row x comment row pair with equal ids."""
    pairs = prepare.labelled_comments(_comments(spark, folder).select("id", "body"),
                                      tables.labels(spark, folder).select("Input_id"))
    return pairs.select("id", "body")


def labelled_gram_targets(spark: SparkSession, folder: str) -> DataFrame:
    """``Input_id, grams`` and the six 0/1 targets of every labelled pair."""
    rows = jobs.labelled_bags(_comments(spark, folder), tables.labels(spark, folder))
    return rows.select("Input_id", "grams", "pdjt", "ndjt", "pdem", "ndem", "pgop", "ngop")


def comments_with_stories(spark: SparkSession, folder: str) -> DataFrame:
    """``id, created_utc, sub_score, title, com_score, states, body`` per comment-story pair."""
    joined = prepare.attach_submissions(_comments(spark, folder), tables.submissions(spark, folder))
    return joined.select("id", "created_utc", "sub_score", "title",
                         F.col("score").alias("com_score"),
                         F.col("author_flair_text").alias("states"), "body")


def sample_comment_tenth(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 10% Bernoulli sample of the eligible comments."""
    rows = prepare.eligible_rows(_comments(spark, folder), tables.submissions(spark, folder))
    return prepare.sample_rows(rows, 0.1, seed=0).select(*prepare.SCORED_COLUMNS)


def split_labels_in_halves(spark: SparkSession, folder: str) -> DataFrame:
    """``Input_id, retrieved_on, part``: a disjoint, complete 50/50 train/test split."""
    pairs = prepare.labelled_comments(_comments(spark, folder).select("id", "retrieved_on"),
                                      tables.labels(spark, folder).select("Input_id"))
    return prepare.assign_split(pairs, seed=0).select("Input_id", "retrieved_on", "part")


# --- features ---------------------------------------------------------------------------------


def fit_gram_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """``term, doc_count, total_count`` of the capped vocabulary over labelled bags."""
    rows = jobs.labelled_bags(_comments(spark, folder), tables.labels(spark, folder), ["djt"])
    return features.fit_vocabulary(rows)


def vectorize_labelled_grams(spark: SparkSession, folder: str) -> DataFrame:
    """``Input_id, terms``: the distinct vocabulary grams present in each labelled bag."""
    rows = jobs.materialize(
        jobs.labelled_bags(_comments(spark, folder), tables.labels(spark, folder), ["djt"]))
    vocab = features.fit_vocabulary(rows)
    present = features.present_terms(rows.select("id", "retrieved_on", "grams"), vocab)
    return (rows.join(present, ["id", "retrieved_on"], "left")
            .select("Input_id",
                    F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("terms")))


# --- classifiers ------------------------------------------------------------------------------


def _in_sample(spark: SparkSession, folder: str, polarity: str) -> DataFrame:
    col = "pdjt" if polarity == "positive" else "ndjt"
    threshold = model.POSITIVE_THRESHOLD if polarity == "positive" else model.NEGATIVE_THRESHOLD
    training = jobs.materialize(
        jobs.labelled_bags(_comments(spark, folder), tables.labels(spark, folder), ["djt"]))
    fitted = jobs.fit_stance_models(training, [col])
    scored = model.probabilities(fitted.training, fitted.models[col], "c")
    return scored.select(
        "Input_id",
        F.col(col).cast("int").alias("label"),
        F.col("c_prob").alias("probability"),
        model.apply_threshold(F.col("c_prob"), threshold).alias("prediction"),
    )


def fit_positive_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample ``Input_id, label, probability, prediction`` of the positive classifier."""
    return _in_sample(spark, folder, "positive")


def fit_negative_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample ``Input_id, label, probability, prediction`` of the negative classifier."""
    return _in_sample(spark, folder, "negative")


def all_target_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """``target, rows, positives, auc``: in-sample fit of all six stance classifiers."""
    training = jobs.materialize(
        jobs.labelled_bags(_comments(spark, folder), tables.labels(spark, folder)))
    cols = ["pdjt", "ndjt", "pdem", "ndem", "pgop", "ngop"]
    fitted = jobs.fit_stance_models(training, cols)
    counts = fitted.training.agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in cols]).first()

    def in_sample_auc(c: str):
        scored = model.probabilities(fitted.training.withColumn("label", F.col(c)),
                                     fitted.models[c], "c")
        return model.evaluate_auc(scored, "label", "c_prob")

    aucs = jobs.in_parallel(in_sample_auc, cols)
    out = [(c, int(counts["rows"]), int(counts[c] or 0), aucs[c]) for c in cols]
    return spark.createDataFrame(out, "target string, rows bigint, positives bigint, auc double")


def cross_validate_regularization(spark: SparkSession, folder: str,
                                  grid=(0.01, 0.1, 1.0)) -> DataFrame:
    """Two-fold cross-validated mean AUC of each L2 penalty in ``grid`` on the train half, per
    polarity, with the chosen penalty marked: ``polarity, reg_param, mean_auc, chosen``."""
    rows = prepare.assign_split(
        jobs.labelled_bags(_comments(spark, folder), tables.labels(spark, folder), ["djt"]))
    rows = rows.withColumn("fold", prepare.fold_column(("Input_id",), 2))
    train = jobs.materialize(rows.filter(F.col("part") == "train"))
    vec = features.vectorizer(features.vocabulary_terms(features.fit_vocabulary(train)))
    vectors = jobs.materialize(features.with_features(train, vec))
    columns = {"positive": "pdjt", "negative": "ndjt"}

    def tune(polarity: str):
        data = vectors.withColumn("label", F.col(columns[polarity]).cast("double"))
        return model.tune_classifier(data, grid=grid, folds=2, fold_col="fold",
                                     parallelism=len(grid))

    tuned = jobs.in_parallel(tune, ["positive", "negative"])
    out = []
    for polarity in ("positive", "negative"):
        metrics = tuned[polarity].avgMetrics
        best = max(range(len(grid)), key=lambda i: metrics[i])
        for i, reg in enumerate(grid):
            out.append((polarity, float(reg), float(metrics[i]), i == best))
    return spark.createDataFrame(
        out, "polarity string, reg_param double, mean_auc double, chosen boolean")


def train_stance_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Train, tune and store both president-stance classifiers; report held-out AUC."""
    return jobs.train_stance_classifiers(
        spark, _comments(spark, folder), tables.labels(spark, folder),
        scratch_path(spark, "stance-models"))


def held_out_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and labelled shares per UTC day of the labelled comments that no classifier saw."""
    half = jobs.fit_on_half(_comments(spark, folder), tables.labels(spark, folder), extra=["created_utc"])
    return evaluation.held_out_daily_rates(half.predictions)


def threshold_tradeoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and false alarms on held-out labels at every whole percent, to choose thresholds by."""
    half = jobs.fit_on_half(_comments(spark, folder), tables.labels(spark, folder))
    return evaluation.threshold_tradeoffs(half.predictions)


def bias_corrected_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and state shares of all eligible comments, corrected for the classifiers' known errors."""
    return evaluation.bias_corrected_rates(
        _comments(spark, folder), tables.submissions(spark, folder), tables.labels(spark, folder))


def score_feature_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC of both classifiers with and without the story's and the comment's score."""
    return evaluation.score_feature_gain(evaluation.labelled_scores(
        _comments(spark, folder), tables.submissions(spark, folder), tables.labels(spark, folder)))


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Classifiers trained on all labels before a month, tested on the labels of that month."""
    return evaluation.monthly_backtest(jobs.labelled_bags(
        _comments(spark, folder), tables.labels(spark, folder), ["djt"], ["created_utc"]))


def classifier_weight_table(spark: SparkSession, folder: str) -> DataFrame:
    """``polarity, term, weight``: the stored weights of both classifiers, fitted on all labels."""
    rows = jobs.labelled_bags(_comments(spark, folder), tables.labels(spark, folder), ["djt"])
    fitted = jobs.fit_stance_models(jobs.materialize(rows), ["pdjt", "ndjt"])
    weights = model.weight_table(spark, fitted.vectorizer,
                                 {"positive": fitted.models["pdjt"], "negative": fitted.models["ndjt"]})
    path = scratch_path(spark, "classifier-weights")
    files.write_stage(weights, path)
    return files.read_stage(spark, path)


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both classifiers, store them with the vocabulary, reload them as a later run would
    and score every eligible comment with the reloaded pair."""
    comments, subs = _comments(spark, folder), tables.submissions(spark, folder)
    bundle = jobs.fit_stance_bundle(comments, tables.labels(spark, folder))
    path = scratch_path(spark, "stance-bundle")
    bundle.save(spark, path)
    reloaded = model.StanceBundle.load(spark, path)
    return prepare.scored_eligible(comments, subs, jobs.table_predictor(reloaded))


def build_scoring_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Store a 10% sample of eligible comments with their grams and return the stored stage."""
    return jobs.build_scoring_stage(_comments(spark, folder), tables.submissions(spark, folder),
                                    scratch_path(spark, "scoring-stage"))


def score_stored_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stage and the classifiers, then resume from storage, score and store."""
    comments = _comments(spark, folder)
    stage = scratch_path(spark, "scoring-stage")
    models_path = scratch_path(spark, "stance-models")
    jobs.build_scoring_stage(comments, tables.submissions(spark, folder), stage)
    jobs.train_stance_classifiers(spark, comments, tables.labels(spark, folder), models_path)
    return jobs.score_stored_stage(spark, stage, models_path, scratch_path(spark, "scored"))


def daily_sentiment_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: train on all labelled rows, score all eligible comments, rates per UTC day."""
    return jobs.daily_sentiment(_comments(spark, folder), tables.submissions(spark, folder),
                                tables.labels(spark, folder))


# --- storage ----------------------------------------------------------------------------------


def stage_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bag-of-grams stage over an earlier one, check that fail-if-present mode refuses
    to overwrite it, and return the stage as read back."""
    stage = bag_of_grams(spark, folder)
    path = scratch_path(spark, "grams-stage")
    files.write_stage(stage.limit(0), path, "overwrite")
    files.write_stage(stage, path, "overwrite")
    try:
        files.write_stage(stage, path, "error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("a stage was overwritten in fail-if-present mode")
    return files.read_stage(spark, path)


# Caller SQL run over the stored stages: labelled comments per story title.
NAMED_STAGES_SQL = query_sql.load("sql_over_named_stages")


def sql_over_named_stages(spark: SparkSession, folder: str, sql: str = NAMED_STAGES_SQL) -> DataFrame:
    """Store the three sources as stages, register them under their names and run ``sql``."""
    root = scratch_path(spark, "named-stages")
    named = {}
    for name in ("comments", "submissions", "comment_labels"):
        path = os.path.join(root, name)
        files.write_stage(tables.load_table(spark, folder, name), path)
        named[name] = files.read_stage(spark, path)
    return files.query_tables(spark, sql, **named)


def latest_comment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comment id, its latest crawled record, with all columns."""
    return prepare.latest_versions(_comments(spark, folder))
