"""Round trips through JSON records, CSV sheets and reports, and Parquet stages."""

from __future__ import annotations

import os
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from sentimap import schemas
from sentimap.plans import jobs
from sentimap.session import checkpoint_root
from sentimap.sources import files, tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_comment_records_keep_raw_text(spark, odd, tmp_path):
    src = tables.comments(spark, odd)
    path = str(tmp_path / "comments")
    src.write.option("ignoreNullFields", "false").json(path)
    back = files.read_comments(spark, path)
    assert back.schema == schemas.COMMENTS
    assert _bag(back) == _bag(src)


def test_story_records_compressed(spark, odd, tmp_path):
    src = tables.submissions(spark, odd)
    path = str(tmp_path / "stories")
    src.write.option("compression", "bzip2").json(path)
    assert any(f.endswith(".bz2") for f in os.listdir(path))
    assert _bag(files.read_submissions(spark, path)) == _bag(src)


def test_whole_numbers_in_any_notation(spark, tmp_path):
    # Made-up records.
    (tmp_path / "c.json").write_text(
        '{"id": "a", "created_utc": "1483228800", "score": 1.0}\n'
        '{"id": "b", "created_utc": 1483228800, "score": -3}\n{"id": "c", "score": null}\n')
    rows = files.read_comments(spark, str(tmp_path)).select("id", "created_utc", "score").collect()
    assert sorted(map(tuple, rows)) == [("a", 1483228800, 1), ("b", 1483228800, -3), ("c", None, None)]


@pytest.mark.parametrize("line", ['{"id": "a", "score": 1', '{"id": "a", "score": "many"}'])
def test_broken_records_fail(spark, tmp_path, line):
    # Made-up records that are broken on purpose.
    (tmp_path / "c.json").write_text('{"id": "b", "score": 2}\n' + line + "\n")
    with pytest.raises(Exception, match="MALFORMED|CAST_INVALID_INPUT"):
        files.read_comments(spark, str(tmp_path)).collect()


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=dict)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))


def test_label_sheet_keeps_ids_and_codes(spark, odd, tmp_path):
    src = tables.labels(spark, odd)
    path = str(tmp_path / "labels")
    src.write.option("header", "true").options(**files.CSV_TEXT_OPTIONS).csv(path)
    back = files.read_labels(spark, path)
    assert back.schema == schemas.LABELS
    assert _bag(back) == _bag(src)


def test_report_titles_survive_csv(spark, tmp_path):
    # Made-up titles holding every character that breaks naive CSV.
    titles = ["a, b", 'say "hi"', "two\nlines", "  padded  ", "", "plain", None]
    df = spark.createDataFrame([(t, 0.1 * i, 1 / 3) for i, t in enumerate(titles)],
                               "title string, positp double, negatp double")
    path = str(tmp_path / "report")
    files.write_report(df.repartition(3), path)
    back = files.read_report(spark, path, schemas.rate_report("title"))
    assert _bag(back) == _bag(df)
    single = str(tmp_path / "single")
    files.consolidate_report(spark, path, single, schemas.rate_report("title"))
    data = [f for f in os.listdir(single) if f.startswith("part-")]
    assert len(data) == 1
    with open(os.path.join(single, data[0]), encoding="utf-8") as fh:
        assert fh.read().count("title,positp,negatp") == 1
    assert _bag(files.read_report(spark, single, schemas.rate_report("title"))) == _bag(df)


def test_stage_round_trip_and_fail_if_present(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", 1, ["x", "x", "y"], Vectors.sparse(3, [0], [1.0])),
         ("b", 2, [], Vectors.dense([0.0, 1.0, 0.0]))],
        StructType([StructField("id", StringType()), StructField("retrieved_on", LongType()),
                    StructField("grams", ArrayType(StringType())),
                    StructField("features", VectorUDT())]))
    path = str(tmp_path / "stage")
    files.write_stage(df, path)
    files.write_stage(df, path)
    with pytest.raises(AnalysisException):
        files.write_stage(df.limit(1), path, "error")
    back = files.read_stage(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_ingest_stages(spark, odd, tmp_path):
    c, s, l = (str(tmp_path / n) for n in ("c", "s", "l"))
    tables.comments(spark, odd).write.json(c)
    tables.submissions(spark, odd).write.option("compression", "bzip2").json(s)
    tables.labels(spark, odd).write.option("header", "true").options(
        **files.CSV_TEXT_OPTIONS).csv(l)
    out = {r["source"]: r["rows"] for r in
           jobs.ingest_source_stages(spark, c, s, l, str(tmp_path / "stages")).collect()}
    assert out == {"comments": tables.comments(spark, odd).count(),
                   "submissions": tables.submissions(spark, odd).count(),
                   "comment_labels": tables.labels(spark, odd).count()}


def test_clean_json_corpus(spark, tmp_path):
    path = str(tmp_path / "in")
    spark.createDataFrame([("a", 1, "Hi there, you!"), ("b", 2, None)],
                          "id string, retrieved_on long, body string").write.json(path)
    out = {r["id"]: r for r in jobs.clean_json_corpus(spark, path, str(tmp_path / "out"))
           .collect()}
    assert out["a"]["parsed"] == "hi there , you !"
    assert out["a"]["bigrams"] == "hi_there"
    assert (out["b"]["parsed"], out["b"]["unigrams"], out["b"]["trigrams"]) == ("", "", "")


def test_query_tables_names_views(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert files.query_tables(spark, "SELECT sum(x) AS s FROM nums", nums=a).first()["s"] == 3


def test_report_without_header_reads_all_string(spark, tmp_path):
    df = spark.createDataFrame([("2018-12-30", 0.5, 0.25)], "date string, positp double, "
                               "negatp double")
    path = str(tmp_path / "plain")
    df.write.option("header", "false").csv(path)
    back = files.read_report(spark, path, header=False)
    assert [tuple(r) for r in back.collect()] == [("2018-12-30", "0.5", "0.25")]
    single = str(tmp_path / "single")
    files.consolidate_report(spark, path, single, header=False)
    assert files.read_report(spark, single, header=False).count() == 1


def test_partitioned_stage_prunes_folders(spark, tmp_path):
    df = spark.createDataFrame([("a", "2018-12-30"), ("b", "2018-12-31")], "id string, day string")
    path = str(tmp_path / "by_day")
    files.write_stage(df, path, partition_by=["day"])
    back = files.read_stage(spark, path).filter("day = '2018-12-31'")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert [r["id"] for r in back.collect()] == ["b"]


def test_stages_are_packed_with_zstd(spark, tmp_path):
    path = str(tmp_path / "packed")
    files.write_stage(spark.createDataFrame([(["a", "b", "a_b"],)], "grams array<string>"), path)
    back = files.read_stage(spark, path)
    assert all(f.endswith(".zstd.parquet") for f in back.inputFiles())
    assert back.first()["grams"] == ["a", "b", "a_b"]
