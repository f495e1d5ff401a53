"""Structured Streaming jobs over arriving comment records.

Comments arrive as files in a folder and are read by the file stream source in arrival order.
Progress lives in a checkpoint folder, so a stopped job resumes where it stopped and neither
loses nor repeats a record.

* :func:`stream_clean_comments` appends each record's bag of grams to a Parquet table through
  the exactly-once file sink.
* :func:`stream_scored_comments` scores arriving comments with saved classifiers and appends
  them to a scored table; ids flagged as sarcastic quotes are kept in a side table, and
  :func:`read_scored` removes every version of such an id, however late its flag arrived.
* :func:`stream_rate_totals` keeps a rate table (per day, per state, ...) current.  New eligible
  rows count at once; a stream-stream join of counted rows with the flagged ids retracts every
  counted row of a flagged id, whichever arrives first.  No watermark is used: late rows,
  however old, still count, and a late flag still removes earlier rows of its id.  The state
  grows with the comments seen, so it is kept in RocksDB on the executors' disks.

Batch outputs are written to ``batch_id=<n>`` folders with overwrite, so a micro-batch that is
replayed after a failure rewrites exactly its own output: the tables stay exactly-once.  The
static story table is measured once per run, not once per micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.keys import epoch_day, submission_key
from ..operators import corpus, model, prepare
from ..operators.joins import JoinSizing, measured_bytes, salted_join

Predictor = Callable[[DataFrame], DataFrame]


def comment_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Comment records arriving as Parquet files in ``source``, oldest file first."""
    return (spark.readStream.schema(schemas.COMMENTS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source))


def _run_until_caught_up(writer, checkpoint: str, path: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, not in the executors' memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


# --- cleaned grams ----------------------------------------------------------------------------


def stream_clean_comments(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_trigger: int = 1) -> DataFrame:
    """Append ``id, retrieved_on, grams`` of every arriving record to the Parquet table ``sink``
    and return the table once the stream has caught up.

    The records of a micro-batch are dealt to all task slots, since they may arrive in few large files."""
    records = comment_stream(spark, source, files_per_trigger).select("id", "retrieved_on", "body")
    grams = corpus.bag_of_grams(records.repartition(spark.sparkContext.defaultParallelism))
    writer = grams.select("id", "retrieved_on", "grams").writeStream.format("parquet") \
        .option("compression", "zstd").outputMode("append")
    _run_until_caught_up(writer, checkpoint, sink)
    return spark.read.parquet(sink)


# --- batch-versioned side tables --------------------------------------------------------------


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(root, batch_id))


def _flagged_ids(batch: DataFrame, mode: str) -> DataFrame:
    return batch.filter(prepare.exclusion_flag(F.col("body"), mode)).select("id").distinct()


# --- scored comments --------------------------------------------------------------------------


def bundle_predictor(bundle: model.StanceBundle) -> Predictor:
    """Predictor adding ``p_pred, n_pred`` from a stored classifier pair (loaded once)."""
    return model.bundle_predictor(bundle)


def stream_scored_comments(
    spark: SparkSession,
    source: str,
    submissions: DataFrame,
    predictor: Predictor,
    table_root: str,
    checkpoint: str,
    mode: str = "both",
    files_per_trigger: int = 1,
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """Score arriving comments joined to their stories and append them to
    ``<table_root>/scored``; flagged ids go to ``<table_root>/flagged``.  Returns
    :func:`read_scored` of the tables once the stream has caught up."""
    scored_root = os.path.join(table_root, "scored")
    flagged_root = os.path.join(table_root, "flagged")
    story_bytes = measured_bytes(prepare.story_columns(submissions))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(_flagged_ids(batch, mode), flagged_root, batch_id)
        joined = prepare.attach_submissions(predictor(corpus.spread(batch)).drop("body"), submissions, sizing,
                                            story_bytes=story_bytes).select(
            "id", "created_utc", "sub_score", F.col("score").alias("com_score"), "title",
            F.col("author_flair_text").alias("states"), "p_pred", "n_pred")
        _write_batch(prepare.project_scored(joined), scored_root, batch_id)
        batch.unpersist()

    writer = comment_stream(spark, source, files_per_trigger).writeStream.foreachBatch(per_batch)
    _run_until_caught_up(writer, checkpoint)
    return read_scored(spark, table_root)


def read_scored(spark: SparkSession, table_root: str) -> DataFrame:
    """The scored table without any row whose id was ever flagged.

    Every micro-batch writes both tables, so a missing one is an error, not an empty table.
    """
    scored = spark.read.parquet(os.path.join(table_root, "scored")).drop("batch_id")
    flagged = spark.read.parquet(os.path.join(table_root, "flagged")).select("id")
    return scored.join(flagged, "id", "left_anti")


# --- rate totals ------------------------------------------------------------------------------

RateKey = Callable[[DataFrame], Column]


def day_key(rows: DataFrame) -> Column:
    """Rate key of a scored row: its UTC calendar day of posting."""
    return epoch_day(F.col("created_utc"))


def state_key(rows: DataFrame) -> Column:
    """Rate key of a scored row: its flair when that is a US state or DC, else none."""
    return F.when(F.col("states").isin(prepare.US_STATES_AND_DC), F.col("states"))


def busiest_stories(submissions: DataFrame, sizing: JoinSizing) -> list[str]:
    """Ids of stories that report a large share of all comments: those to expect in every batch."""
    counts = submissions.groupBy("id").agg(F.max("num_comments").alias("comments"))
    total = counts.agg(F.sum("comments")).first()[0] or 0
    share = max(sizing.share(submissions), 1e-4)  # so at most 10,000 ids
    return [r["id"] for r in counts.filter(F.col("comments") >= max(1, share * total)).collect()]


def rate_events(stream: DataFrame, submissions: DataFrame, predictor: Predictor,
                keyer: RateKey, mode: str = "both", story_bytes: int | None = None,
                sizing: JoinSizing | None = None) -> DataFrame:
    """One event per arriving record and story it matches: ``id, flagged, key, p, n``.

    Every record carries its exclusion flag, with or without a story; ``key`` (the rate group)
    is set only where the record joined a story and the keyer gives a group, so only those
    events count towards the rates.
    """
    sizing = sizing or JoinSizing()
    stories = prepare.story_columns(submissions)
    size = measured_bytes(stories) if story_bytes is None else story_bytes
    scored = predictor(stream).withColumn("flagged", prepare.exclusion_flag(F.col("body"), mode)).drop("body")
    key = submission_key(F.col("link_id"))
    if size <= sizing.broadcast_bytes:
        joined = scored.join(F.broadcast(stories), key == stories["story_id"], "left")
    else:
        joined = salted_join(scored, stories, key, "story_id", busiest_stories(submissions, sizing), "left", F.col("id"))
    predicted = joined.withColumnsRenamed({"score": "com_score", "author_flair_text": "states"})
    return predicted.select(
        "id",
        "flagged",
        F.when(F.col("story_id").isNotNull(), keyer(predicted)).cast("string").alias("key"),
        F.col("p_pred").cast("double").alias("p"),
        F.col("n_pred").cast("double").alias("n"),
    )


def rate_deltas(events: DataFrame) -> DataFrame:
    """Changes to the rate totals: ``key, sum_p, sum_n, rows``.

    Every counted event adds ``(key, p, n, 1)`` at once.  Every counted event of an id that is
    flagged — before, with or after it — is also subtracted once: the counted events are joined
    to the distinct flagged ids by a stream-stream join, whose state keeps both sides by id, so
    a flag arriving late still meets all earlier events of its id.  Per micro-batch the work is
    proportional to the batch, not to the history, and it all stays in the JVM.
    """
    counted = events.filter(F.col("key").isNotNull()).select("id", "key", "p", "n")
    flags = events.filter(F.col("flagged")).select(F.col("id").alias("flagged_id")) \
        .dropDuplicates(["flagged_id"])
    retracted = counted.join(flags, counted["id"] == flags["flagged_id"], "inner").select(
        "key", (-F.col("p")).alias("sum_p"), (-F.col("n")).alias("sum_n"),
        F.lit(-1).cast("long").alias("rows"))
    added = counted.select("key", F.col("p").alias("sum_p"), F.col("n").alias("sum_n"),
                           F.lit(1).cast("long").alias("rows"))
    return added.unionByName(retracted)


def stream_rate_totals(
    spark: SparkSession,
    source: str,
    submissions: DataFrame,
    predictor: Predictor,
    keyer: RateKey,
    table_root: str,
    checkpoint: str,
    mode: str = "both",
    files_per_trigger: int = 1,
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """Keep ``key, sum_p, sum_n, rows`` current over arriving comments; return the rates
    ``key, positp, negatp`` once the stream has caught up.

    Each micro-batch's :func:`rate_deltas` are added to the totals of the batch before; the
    totals are stored under ``table_root/totals`` as ``batch_id=<n>`` folders.
    """
    totals_root = os.path.join(table_root, "totals")
    events = rate_events(comment_stream(spark, source, files_per_trigger), submissions,
                         predictor, keyer, mode, sizing=sizing)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        previous = _previous_totals(spark, totals_root, batch_id)
        totals = previous.unionByName(batch).groupBy("key").agg(
            F.sum("sum_p").alias("sum_p"), F.sum("sum_n").alias("sum_n"),
            F.sum("rows").alias("rows")).filter(F.col("rows") > 0)
        _write_batch(totals, totals_root, batch_id)

    writer = rate_deltas(events).writeStream.outputMode("append").foreachBatch(per_batch)
    with _state_on_disk(spark):
        _run_until_caught_up(writer, checkpoint)
    return read_rates(spark, table_root)


_TOTALS = "key string, sum_p double, sum_n double, rows bigint"


def _previous_totals(spark: SparkSession, totals_root: str, batch_id: int) -> DataFrame:
    """Totals after the batch before ``batch_id``; there are none before the first.

    Batch ids run without gaps and every batch writes its totals, empty ones too, so a missing
    folder means lost totals and raises an error.
    """
    if batch_id == 0:
        return spark.createDataFrame([], _TOTALS)
    return spark.read.schema(_TOTALS).parquet(_batch_folder(totals_root, batch_id - 1))


def _last_finished_batch(spark: SparkSession, root: str) -> int | None:
    """The greatest batch number with a finished folder, found by name: a batch may have no rows."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "batch_id=*", "_SUCCESS"))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found or ()),
               default=None)


def _latest_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    last = _last_finished_batch(spark, totals_root)
    if last is None:
        return spark.createDataFrame([], _TOTALS)
    return spark.read.schema(_TOTALS).parquet(_batch_folder(totals_root, last))


def read_rates(spark: SparkSession, table_root: str) -> DataFrame:
    """Current rates ``key, positp, negatp`` from the latest totals of a rate stream."""
    totals = _latest_totals(spark, os.path.join(table_root, "totals"))
    return totals.select("key", (F.col("sum_p") / F.col("rows")).alias("positp"),
                         (F.col("sum_n") / F.col("rows")).alias("negatp"))
