"""Discussions rebuilt from reply links, to any depth, and the stances within them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import submission_key
from ..session import materialize
from .joins import JoinSizing, sized_join
from .prepare import exclusion_flag, latest_versions


def predicted_versions(comments: DataFrame, submissions: DataFrame, predictor, sizing: JoinSizing | None = None) -> DataFrame:
    """``id, parent_id, p_pred, n_pred`` of the latest version of every comment.

    ``predictor`` maps rows with a ``body`` to rows with both predictions.  They are NULL for comments
    without a known story and for those of which any version is flagged.
    """
    rows = predictor(latest_versions(comments, sizing)).select("id", "parent_id", submission_key(F.col("link_id")).alias("story"), "p_pred", "n_pred")
    stories = materialize(submissions.select(F.col("id").alias("__story")).distinct(), "story-ids")
    flagged = materialize(comments.filter(exclusion_flag(F.col("body"))).select(F.col("id").alias("__flagged")).distinct(), "flagged-ids")
    rows = sized_join(rows, stories, F.col("story"), "__story", "left", sizing)
    rows = sized_join(rows, flagged, F.col("id"), "__flagged", "left", sizing)
    counted = F.col("__story").isNotNull() & F.col("__flagged").isNull()
    return rows.select("id", "parent_id", *(F.when(counted, F.col(c).cast("double")).alias(c) for c in ("p_pred", "n_pred")))


def discussion_of(comments: DataFrame, sizing: JoinSizing | None = None) -> DataFrame:
    """Add ``top`` and ``steps``: the comment that opened the discussion, and how many replies lie between.

    ``comments`` has one row per ``id``.  A comment opens a discussion unless its ``parent_id`` is
    ``t1_`` and the id of another row.  Every round doubles the distance that each comment looks up, so
    the rounds grow with the logarithm of the depth.  A round in which no comment reaches its top leaves only
    circles of replies and what hangs below them: these have no top and are left out.
    """
    parent = F.when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 1 << 30))
    rows = materialize(comments.withColumn("__parent", parent), "replies")
    ids = rows.select(F.col("id").alias("__known"))
    linked = sized_join(rows, ids, F.col("__parent"), "__known", "left", sizing)
    is_reply = F.col("__known").isNotNull()
    found = materialize(linked.select(*comments.columns, F.coalesce("__known", "id").alias("top"),
                                      is_reply.cast("int").alias("steps"), (~is_reply).alias("done")), "reply-links")
    done, looking = found.filter("done"), found.filter("not done")
    while not found.filter("done").isEmpty() and not looking.isEmpty():
        above = done.unionByName(looking).select(F.col("id").alias("__id"), F.col("top").alias("__top"),
                                                 F.col("steps").alias("__steps"), F.col("done").alias("__done"))
        found = materialize(sized_join(looking, above, F.col("top"), "__id", "inner", sizing).select(
            *comments.columns, F.col("__top").alias("top"), (F.col("steps") + F.col("__steps")).alias("steps"),
            F.col("__done").alias("done")), "reply-links")
        done, looking = done.unionByName(found.filter("done")), found.filter("not done")
    return done.drop("done")


def discussion_stances(placed: DataFrame) -> DataFrame:
    """``discussion_id, replies, depth, p_pred, n_pred, positp, negatp`` per discussion.

    ``p_pred`` and ``n_pred`` are those of the opening comment, the others the shares of its replies at any
    depth.  ``placed`` comes from :func:`discussion_of`.
    """
    opening, reply = F.col("steps") == 0, F.col("steps") > 0
    return placed.groupBy(F.col("top").alias("discussion_id")).agg(
        F.count_if(reply).alias("replies"), F.max("steps").alias("depth"),
        F.max(F.when(opening, F.col("p_pred"))).alias("p_pred"), F.max(F.when(opening, F.col("n_pred"))).alias("n_pred"),
        F.avg(F.when(reply, F.col("p_pred"))).alias("positp"), F.avg(F.when(reply, F.col("n_pred"))).alias("negatp"))
