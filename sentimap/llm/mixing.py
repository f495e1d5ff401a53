"""Mix sources of documents to target weights along a low-discrepancy schedule.

The words of each source, in shuffled order, are cut into blocks of equal length.  The points of
the van der Corput sequence, placed on the sources' cumulative weights, say which source fills
each slot of the mix; its n-th slot takes its n-th block, beginning again after the last.  So any
stretch of the schedule holds the sources close to their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .positions import hash_bucket, running_total

_SLOTS = 1 << 20
_CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, limit: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: shares of the total size by weight.

    No source gets more than ``limit`` times its size; what it leaves goes to the others by
    weight.  The level that all others share is the highest that any number of stopped sources,
    taken by size against weight, leaves.  One row per source is all that is sorted here.
    """
    stop = F.col("source_size") * F.lit(limit)
    by_room = Window.orderBy(stop / F.col("weight"), "source")
    before = F.coalesce(F.sum(stop).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / rest
    return (sizes.withColumn("__level", level)
            .withColumn("target", F.least(stop, F.max("__level").over(everything) * F.col("weight")).cast("double"))
            .drop("__level"))


def _schedule(sources: DataFrame, slots: int, block: int, limit: float) -> DataFrame:
    """``s, block, times``: how often the schedule takes each block of each source."""
    bits = max(1, (slots - 1).bit_length())
    upto = Window.orderBy("s")
    total = F.sum("target").over(Window.partitionBy())
    bounds = (sources.withColumn("hi", F.sum("target").over(upto) / total)
              .withColumn("lo", F.coalesce(F.lag("hi").over(upto), F.lit(0.0)))
              .withColumn("hi", F.when(F.lead("s").over(upto).isNull(), 2.0).otherwise(F.col("hi")))
              .select("s", "lo", "hi", "source_size",
                      F.explode(F.sequence(F.floor(F.least("lo", F.lit(1.0)) * _CELLS),
                                           F.floor(F.least("hi", F.lit(1.0)) * _CELLS))).alias("cell")))
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("double") / F.lit(float(1 << bits))
    filled = (sources.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("u"))
              .withColumn("cell", F.floor(F.col("u") * _CELLS)).join(bounds, "cell").filter("u >= lo and u < hi")
              .select("s", "slot", "source_size", F.floor(F.col("slot") / 4096).alias("part")))
    ranked = running_total(filled, "s", "part", ["slot"], F.lit(1), "rank")
    blocks = F.ceil(F.col("source_size") / F.lit(block))
    return (ranked.filter((blocks > 0) & (F.col("rank") < blocks * F.lit(int(limit))))
            .groupBy("s", (F.col("rank") % blocks).alias("block")).agg(F.count("*").alias("times")))


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", limit: float = 3.0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``weights`` has a positive ``weight`` for each ``source``, NULL included.  ``taken`` is the
    number of words that the mix takes from the document, repeats counted, ``limit`` times its
    size at most.  The mix has as many words as the documents.  Empty and NULL texts give none.
    The order within a source is a hash of id and size, so a rerun takes the same words.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                   word_count(F.col(text)).alias("size")), "document-sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = sums.join(weights.select(F.col("source").alias("__source"), "weight"),
                      F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    sources = materialize(source_targets(known, limit).withColumn("s", F.row_number().over(Window.orderBy("source"))), "source-targets")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, -(-total // _SLOTS))
    times = _schedule(sources.filter("target > 0"), -(-total // block), block, limit)

    placed = (rows.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
              .withColumn("order", F.xxhash64(F.lit("mix"), "doc_id", "size"))
              .withColumn("part", hash_bucket(F.col("order"))))
    placed = running_total(placed, "s", "part", ["order", "doc_id", "size"], F.col("size"), "start")
    placed = placed.withColumn("row", F.monotonically_increasing_id())
    end = F.col("start") + F.col("size")
    span = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block)))
    part = F.least(end, (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    taken = (materialize(placed, "shuffled-documents").select("*", F.explode_outer(span).alias("block"))
             .join(times, ["s", "block"], "left")
             .groupBy("s", "part", "order", "row", "doc_id", "size", "source_size", "target")
             .agg(F.coalesce(F.sum(part * F.col("times")), F.lit(0)).cast("long").alias("taken")))
    return _made_up(materialize(taken, "scheduled-words"), limit).select("doc_id", "size", "source_size", "target", "taken")


def _made_up(taken: DataFrame, limit: float) -> DataFrame:
    """``taken`` with what the schedule misses of each source's target, or has too much of it.

    Blocks grow with the corpus, so a small source may get none or one too many.  Its documents make up
    the difference in their shuffled order, each as far as ``limit`` allows.
    """
    gaps = taken.groupBy("s").agg((F.round(F.first("target")) - F.sum("taken")).cast("long").alias("gap"))
    room = F.when(F.col("gap") > 0, F.floor(F.col("size") * limit) - F.col("taken")).otherwise(F.col("taken"))
    rows = taken.join(gaps, "s").withColumn("room", room)
    rows = running_total(rows, "s", "part", ["order", "doc_id", "size", "row"], F.col("room"), "before")
    moved = F.least(F.greatest(F.abs("gap") - F.col("before"), F.lit(0)), "room")
    return rows.withColumn("taken", (F.col("taken") + F.signum("gap") * moved).cast("long"))


def mixed_documents(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source") -> DataFrame:
    """The mix itself: each document as often as the mix takes its words, with all columns.

    A document of which the mix takes under half, or that has no words, is left out.  Rows with the same id share their
    number of repeats.
    """
    repeats = (mix_sources(docs, weights, doc_id, text, source).groupBy(F.col("doc_id").alias("__id"))
               .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("__times")).filter("__times > 0"))
    return (docs.join(repeats, F.col(doc_id).eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(docs.columns))
