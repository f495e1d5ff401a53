"""Text work and counts are dealt evenly to tasks, however unevenly the input is stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentimap import schemas
from sentimap.operators import reports
from sentimap.streaming import jobs as streams


def _comments(spark, rows: int):
    """Comments made up for the test, all in one partition."""
    made = {"id": F.concat(F.lit("c"), F.col("n").cast("string")), "body": F.lit("what a day"), "link_id": F.lit("t3_s")}
    return spark.range(0, rows, 1, 1).withColumnRenamed("id", "n").select(
        *[made.get(f.name, F.lit("1").cast(f.dataType)).alias(f.name) for f in schemas.COMMENTS.fields])


def _rows_per_task(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_one_arriving_file_is_cleaned_by_all_slots(spark, tmp_path):
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    _comments(spark, 800).write.parquet(source)
    table = streams.stream_clean_comments(spark, source, sink, str(tmp_path / "progress"))
    assert table.count() == 800 and len(table.inputFiles()) == spark.sparkContext.defaultParallelism


def test_one_arriving_file_is_scored_by_all_slots(spark, tmp_path):
    source, tasks = str(tmp_path / "in"), []
    _comments(spark, 800).write.parquet(source)
    stories = spark.createDataFrame([("s", "title", 1, 1)], "id string, title string, score bigint, retrieved_on bigint")

    def predict(rows):
        tasks.extend(_rows_per_task(rows))
        return rows.withColumns({"p_pred": F.lit(1.0), "n_pred": F.lit(0.0)})

    scored = streams.stream_scored_comments(spark, source, stories, predict, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert scored.count() == 800 and sum(tasks) == 800 and max(tasks) < 200


def test_counts_of_reports_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(reports, "_ROWS_PER_TASK", 10)
    scored = spark.range(200).select(
        F.concat(F.lit("c"), (F.col("id") % 100).cast("string")).alias("id"), F.lit("s").alias("story_id"),
        F.lit("title").alias("title"), F.lit(0).alias("created_utc"), F.lit("Ohio").alias("states"),
        F.lit(1).alias("sub_score"), F.lit(2).alias("com_score"), (F.col("id") % 2).cast("double").alias("p_pred"), F.lit(1.0).alias("n_pred"))
    table = reports.rates_with_counts(scored)
    assert "hashpartitioning(id" in table._jdf.queryExecution().toString() and ", 11)" in table._jdf.queryExecution().toString()
    assert {tuple(r)[2:] for r in table.collect()} == {(0.5, 1.0, 200, 100)} and table.count() == 6
