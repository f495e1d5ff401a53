"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of ``u`` (the larger ones, or the smaller ones and ``u``) to the
    smallest of them."""
    there = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    both = there.union(there.select("v", "u")) if large else there
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u")
    moved = moved.filter(F.col("v") > F.col("u")) if large else moved.filter(F.col("v") != F.col("m")).unionByName(
        least.select("u", F.col("u").alias("v"), "m"))
    return moved.filter(F.col("v") != F.col("m")).select(F.greatest("v", "m").alias("a"), F.least("v", "m").alias("b"))


def _settled(links: DataFrame) -> bool:
    """Whether every id has one link at most to a smaller one, which has none itself."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up"))))
    loose = links.select(ends.alias("e")).groupBy("e.id").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("low"))
    return loose.filter((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("low") == 0))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id, root``: the smallest id reachable over ``links(a, b)``, for each id that is not the
    smallest itself.

    The number of steps grows with the logarithm of the number of links.  Each step is stored in
    the shared checkpoint folder, so a lost executor costs one step at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    while True:
        links = materialize(_star(_star(links, large=True), large=False).distinct(), "components")
        if _settled(links):
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
