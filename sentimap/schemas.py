"""Declared schemas of the source records, stages and reports."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

COMMENTS = StructType(
    [
        StructField("id", StringType()),
        StructField("link_id", StringType()),
        StructField("parent_id", StringType()),
        StructField("body", StringType()),
        StructField("created_utc", LongType()),
        StructField("score", LongType()),
        StructField("author", StringType()),
        StructField("author_flair_text", StringType()),
        StructField("retrieved_on", LongType()),
    ]
)

SUBMISSIONS = StructType(
    [
        StructField("id", StringType()),
        StructField("title", StringType()),
        StructField("score", LongType()),
        StructField("created_utc", LongType()),
        StructField("author", StringType()),
        StructField("num_comments", LongType()),
        StructField("domain", StringType()),
        StructField("retrieved_on", LongType()),
    ]
)

LABELS = StructType(
    [
        StructField("Input_id", StringType()),
        StructField("labeldjt", IntegerType()),
        StructField("labeldem", IntegerType()),
        StructField("labelgop", IntegerType()),
    ]
)

MAP_SHAPES = StructType(
    [
        StructField("shape_id", LongType()),
        StructField("name", StringType()),
        StructField("segment", IntegerType()),
        StructField("n_points", IntegerType()),
    ]
)

SOURCES = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "comment_labels": LABELS,
    "map_shapes": MAP_SHAPES,
}


def rate_report(key: str, key_type=None) -> StructType:
    """Schema of a rate report keyed by one column."""
    return StructType(
        [
            StructField(key, key_type or StringType()),
            StructField("positp", DoubleType()),
            StructField("negatp", DoubleType()),
        ]
    )
