"""Queries over a folder with the tables ``documents``, ``labels`` and ``benchmark``.

Each reads whole tables and gives one operator's result with the settings for production.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load_table
from . import contamination, language, licenses, mixing, near_duplicates, piece_tokens, quality, secret_scan, sharding, toxicity

SHARDS = 40


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fitted_languages(docs: DataFrame) -> language.LanguageFilter:
    return language.fit_languages(docs.filter(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, coverage``: the language of every document."""
    docs = load_table(spark, folder, "documents")
    found = language.identify(fitted_languages(docs), F.col("text"), guess=True).alias("found")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found)
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.coverage"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, score, keep``: quality of every document, learned from heuristics alone."""
    docs = load_table(spark, folder, "documents")
    scored = docs.select("doc_id", quality.quality(quality.fit_quality(docs), F.col("text")).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def source_weights(docs: DataFrame) -> DataFrame:
    """``source, weight``: weights 5, 2, 1 in turn over the sources in order, NULL last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    return docs.select("source").distinct().select("source", F.when(turn == 1, 5).when(turn == 2, 2).otherwise(1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: words the mix takes from each document."""
    docs = load_table(spark, folder, "documents")
    return mixing.mix_sources(docs, source_weights(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: toxicity of every document."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(spark.sparkContext.broadcast(model), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, item_id, containment``: every document that holds a test item."""
    return contamination.contaminated(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, license, start, end, coverage``: every license notice in the documents."""
    return licenses.find_licenses(load_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard``: shards of equal bytes."""
    docs = load_table(spark, folder, "documents")
    placed = sharding.sharded(docs, sharding.fit_shards(docs, SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, class_id``: the near-duplicate class of every document."""
    return near_duplicates.near_duplicates(load_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied``.

    Spans are listed as ``kind:start:end``.  ``base_sha256`` covers those that patterns find alone;
    ``n_live`` and ``n_copied`` count spans that look live and that several owners share.
    """
    found = secret_scan.find_secrets(load_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, secret_scan.KINDS))
    base = F.filter("spans", lambda s: s["kind"] < 3)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", condition)).cast("long")

    def of_kind(name: str) -> Column:
        return count(lambda s: s["kind"] == secret_scan.KINDS.index(name)).alias(f"n_{name}")

    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: s["owners"] > 2).alias("n_copied"))


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every document encoded and decoded.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = spark.sparkContext.broadcast(piece_tokens.PieceTokenizer(file))
    found = load_table(spark, folder, "documents").select("doc_id", piece_tokens.encoded(tokenizer, F.col("text")).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("found.text").cast("binary"), 256).alias("decoded_sha256"))
