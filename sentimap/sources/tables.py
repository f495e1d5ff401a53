"""Load the project's Parquet tables from a folder under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table and cast it to its declared schema, so code never depends on writer types.

    The cast is a projection Catalyst folds into the scan: unused columns are still pruned.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.SOURCES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def comments(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "comments")


def submissions(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "submissions")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "comment_labels")


def map_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "map_shapes")
