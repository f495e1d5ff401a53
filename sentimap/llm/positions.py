"""Running totals within groups of any size, without a task that reads a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def hash_bucket(key: Column) -> Column:
    """One of ``BUCKETS`` equal ranges of a 64-bit hash; ranges are in the order of the hash."""
    return F.shiftright(key, 54) + F.lit(BUCKETS // 2)


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of the group before this one.

    ``bucket`` splits a group into parts that follow each other in ``order``.  Each part is summed
    on its own and then moved by the total of the parts before it, of which there are few.
    ``group`` and ``bucket`` must not be NULL.
    """
    part = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, bucket).agg(F.sum(value).alias("__sum"))
              .select(group, bucket, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")))
    return (df.join(starts, [group, bucket])
            .withColumn(name, F.col("__start") + F.coalesce(F.sum(value).over(part), F.lit(0))).drop("__start"))
