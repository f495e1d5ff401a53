"""Keep scores and the daily report up to date crawl by crawl, without scoring old comments again.

Each load is folded into the tables of the one before and stored in a folder of its own.  An
interrupted fold thus harms nothing: run it again into another folder.  Old folders can go once no
report needs them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import epoch_day, submission_key
from ..operators.joins import JoinSizing, sized_join
from ..operators.prepare import exclusion_flag
from ..sources import files


def scored_versions(comments: DataFrame, predictor: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, latest, flagged``: the predictions of each id's latest version, and whether any is flagged.

    The text is dropped right after the scan, so only short rows are shuffled.
    """
    rows = predictor(comments.select("id", "retrieved_on", "created_utc", "link_id", "body"))
    version = F.struct("retrieved_on", "created_utc", submission_key(F.col("link_id")).alias("story_id"),
                       F.col("p_pred").cast("double").alias("p_pred"), F.col("n_pred").cast("double").alias("n_pred"))
    return (rows.select("id", version.alias("latest"), exclusion_flag(F.col("body")).alias("flagged"))
            .groupBy("id").agg(F.max("latest").alias("latest"), F.max("flagged").alias("flagged")))


def fold_load(comments: DataFrame, submissions: DataFrame, predictor: Callable[[DataFrame], DataFrame], target: str,
              before: str | None = None, tz: str = "UTC", sizing: JoinSizing | None = None) -> DataFrame:
    """Fold a load of comment records into the tables stored at ``before`` and store the result at ``target``,
    which must not exist yet.  Returns the daily report.

    ``scored`` holds each comment id once; only records of this load are scored.  ``daily`` holds ``date,
    comments, positive, negative``: how many ids count on a day, by their latest version, and how many of them
    are predicted so.  Ids with a flagged version or without a known story don't count.  It is the earlier
    report plus what the ids of this load changed, so folding a load twice changes nothing.
    """
    spark = comments.sparkSession
    new = scored_versions(comments, predictor).withColumn("is_new", F.lit(True))
    rows = new
    if before:
        known = files.read_stage(spark, os.path.join(before, "scored")).select("id", "latest", "flagged")
        rows = known.withColumn("is_new", F.lit(False)).unionByName(new)
    old = ~F.col("is_new")
    merged = rows.groupBy("id").agg(
        F.max("latest").alias("latest"), F.max("flagged").alias("flagged"), F.max("is_new").alias("in_load"),
        F.max(F.when(old, F.col("latest"))).alias("latest_before"), F.max(F.when(old, F.col("flagged"))).alias("flagged_before"))
    files.write_stage(merged, os.path.join(target, "scored"))
    stored = files.read_stage(spark, os.path.join(target, "scored")).filter("in_load")

    def signed(sign: int, version: str, flagged: str) -> Column:
        return F.struct(F.lit(sign).alias("sign"), F.col(version).alias("v"), F.col(flagged).alias("flagged"))

    moves = stored.select(F.inline(F.array(signed(1, "latest", "flagged"), signed(-1, "latest_before", "flagged_before"))))
    moves = moves.filter("v is not null and not flagged").select("sign", "v.*")
    stories = submissions.select(F.col("id").alias("__story")).distinct()
    counted = sized_join(moves, stories, F.col("story_id"), "__story", "inner", sizing)
    sign = F.col("sign")
    change = counted.groupBy(epoch_day(F.col("created_utc"), tz).alias("date")).agg(
        F.sum(sign).alias("comments"), F.sum(sign * F.col("p_pred")).alias("positive"), F.sum(sign * F.col("n_pred")).alias("negative"))
    if before:
        change = files.read_stage(spark, os.path.join(before, "daily")).unionByName(change)
    daily = change.groupBy("date").agg(*(F.sum(c).alias(c) for c in ("comments", "positive", "negative"))).filter("comments > 0")
    files.write_stage(daily, os.path.join(target, "daily"))
    return files.read_stage(spark, os.path.join(target, "daily"))


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """``date``, and ``comments``, ``positp`` and ``negatp`` of two daily reports side by side.

    A report without the day has 0 comments and NULL shares.
    """
    def named(report: DataFrame, when: str) -> DataFrame:
        return report.select("date", F.col("comments").alias(f"comments_{when}"), (F.col("positive") / F.col("comments")).alias(f"positp_{when}"),
                             (F.col("negative") / F.col("comments")).alias(f"negatp_{when}"))

    both = named(before, "before").join(named(after, "after"), "date", "full")
    return both.select("date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("comments_before", "comments_after")),
                       "positp_before", "positp_after", "negatp_before", "negatp_after")
