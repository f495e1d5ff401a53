"""Prepare a corpus for training: each stage reads what the one before it kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimap.llm import contamination, language, mixing, near_duplicates, queries, sharding
from sentimap.session import materialize
from sentimap.sources.tables import load_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language."""
    return language.keep_known_languages(docs, queries.fitted_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return contamination.without_leaks(docs, load_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their weights."""
    return mixing.mixed_documents(docs, queries.source_weights(docs))


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard``: the shard that each document is written to."""
    tree = sharding.fit_shards(docs, queries.SHARDS)
    return docs.withColumn("shard", sharding.shard_of(tree, F.col("text"), F.col("doc_id")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next one reads it."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
