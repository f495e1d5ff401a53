"""The library stands alone: no imports of the check-side code, and streams are not respread."""

from __future__ import annotations

import pathlib

from pyspark.sql import functions as F

from sentimap.operators import corpus
from sentimap.operators.joins import hot_keys

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_spread_deals_small_inputs_over_all_slots(spark):
    df = spark.createDataFrame([(str(i), "x y") for i in range(50)], "id string, body string")
    spread = corpus.spread(df.coalesce(1))
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(spread.collect()) == sorted(df.collect())


def test_spread_leaves_streams_alone(spark, tmp_path):
    folder = tmp_path / "src"
    spark.createDataFrame([("a", "x")], "id string, body string").write.parquet(str(folder))
    stream = spark.readStream.schema("id string, body string").parquet(str(folder))
    assert corpus.spread(stream) is stream


def test_hot_keys_are_exact_at_the_threshold(spark):
    # 100 rows: key "a" holds 30, "b" holds exactly 10, "c" 9, the rest are single keys.
    rows = ["a"] * 30 + ["b"] * 10 + ["c"] * 9 + [f"k{i}" for i in range(51)]
    df = spark.createDataFrame([(k,) for k in rows], "k string")
    assert sorted(hot_keys(df, F.col("k"), 0.1)) == ["a", "b"]
    assert hot_keys(df, F.col("k"), 0.5) == []
    assert hot_keys(df.limit(0), F.col("k"), 0.1) == []
