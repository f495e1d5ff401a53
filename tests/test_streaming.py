"""Streaming jobs: results equal the batch jobs, and a stop and restart loses nothing."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentimap import schemas
from sentimap.operators import prepare, reports
from sentimap.streaming import jobs as streams

STORIES = [("s1", "One", 10), ("s2", "Two", 20), ("s2", "Two", 21)]

# Made-up comment records: (id, link_id, body, created_utc, flair, retrieved_on).
FIRST = [
    ("c1", "t3_s1", "Good stuff here", 1546214399, "Texas", 1),
    ("c2", "t3_s2", "bad bad", 1546214400, "Ohio", 1),
    ("c3", "t3_s1", "&gt; quoted only", 1546214400, "Texas", 1),
    ("c4", "t3_zz", "no story", 1546214400, "Texas", 1),
    ("c5", "t3_s1", None, 1530403200, None, 1),
]
SECOND = [
    ("c1", "t3_s1", "&gt; now sarcastic /s", 1546214399, "Texas", 2),
    ("c6", "t3_s2", "late row from july", 1530403200, "Ohio", 1),
    ("c6", "t3_s2", "late row from july", 1530403200, "Ohio", 1),
    ("c7", "t3_s1", "x" * 12, 1546300800, "Alaska", 1),
]


def _comments(spark, rows):
    full = [(i, link, None, body, t, 1, "u", flair, r) for i, link, body, t, flair, r in rows]
    return spark.createDataFrame(full, schemas.COMMENTS)


def _arrive(spark, folder, rows):
    _comments(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _stand_in(rows):
    n = F.length("body")
    return rows.withColumns({
        "p_pred": F.when(F.col("body").isNotNull() & (n % 5 < 2), 1.0).otherwise(0.0),
        "n_pred": F.when(F.col("body").isNotNull() & (n % 11 > 0), 1.0).otherwise(0.0),
    })


def _batch_scored(spark):
    rows = prepare.eligible_rows(_comments(spark, FIRST + SECOND),
                                 spark.createDataFrame(STORIES, "id string, title string, "
                                                       "score long").withColumn(
                                     "retrieved_on", F.lit(1).cast("long")))
    return prepare.project_scored(_stand_in(rows))


def _stories(spark):
    return spark.createDataFrame(STORIES, "id string, title string, score long").withColumn(
        "retrieved_on", F.lit(1).cast("long"))


def _rates(df, key):
    return {r[key]: (r["positp"], r["negatp"]) for r in df.collect()}


def test_rate_stream_with_restart_equals_batch(spark, tmp_path):
    source, root, progress = (str(tmp_path / n) for n in ("src", "tables", "progress"))
    os.makedirs(source)
    _arrive(spark, source, FIRST)
    first = streams.stream_rate_totals(spark, source, _stories(spark), _stand_in,
                                       streams.day_key, root, progress)
    assert "2018-12-30" in _rates(first, "key")
    _arrive(spark, source, SECOND)
    final = streams.stream_rate_totals(spark, source, _stories(spark), _stand_in,
                                       streams.day_key, root, progress)
    want = _rates(reports.rates_by_day(_batch_scored(spark)), "date")
    assert _rates(final, "key") == want
    assert "2018-12-30" not in want


def test_state_stream_equals_batch(spark, tmp_path):
    source = str(tmp_path / "src")
    os.makedirs(source)
    _arrive(spark, source, FIRST)
    _arrive(spark, source, SECOND)
    got = streams.stream_rate_totals(spark, source, _stories(spark), _stand_in,
                                     streams.state_key, str(tmp_path / "t"), str(tmp_path / "p"))
    assert _rates(got, "key") == _rates(reports.rates_by_state(_batch_scored(spark)), "states")


def test_scored_stream_removes_late_flagged_ids(spark, tmp_path):
    source, root, progress = (str(tmp_path / n) for n in ("src", "tables", "progress"))
    os.makedirs(source)
    _arrive(spark, source, FIRST)
    streams.stream_scored_comments(spark, source, _stories(spark), _stand_in, root, progress)
    _arrive(spark, source, SECOND)
    got = streams.stream_scored_comments(spark, source, _stories(spark), _stand_in, root,
                                         progress)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, _batch_scored(spark).collect()))
    assert "c1" not in {r["id"] for r in got.collect()}


def test_clean_stream_appends_each_record_once(spark, tmp_path):
    source, sink, progress = (str(tmp_path / n) for n in ("src", "sink", "progress"))
    os.makedirs(source)
    _arrive(spark, source, FIRST)
    streams.stream_clean_comments(spark, source, sink, progress)
    _arrive(spark, source, SECOND)
    streams.stream_clean_comments(spark, source, sink, progress)
    got = streams.stream_clean_comments(spark, source, sink, progress)
    assert got.count() == len(FIRST) + len(SECOND)
    ids = Counter(r["id"] for r in got.collect())
    assert ids["c6"] == 2 and ids["c1"] == 2


def _records_arrive(spark, source, *rows):
    """One made-up comment record per row of ``id, body``, as one arriving file."""
    spark.createDataFrame([(i, "t3_s1", "t3_s1", body, 1538352000, 1, "a", None, 1538352001 + n)
                           for n, (i, body) in enumerate(rows)], schemas.COMMENTS).coalesce(1).write.mode("append").parquet(source)


def test_a_flag_can_empty_the_rates_and_lost_totals_are_an_error(spark, scratch):
    source, root, progress = (os.path.join(scratch, x) for x in ("in", "rates", "progress"))
    stories = spark.createDataFrame([("s1", "T", 1, 1, "a", 1, "d", 1)], schemas.SUBMISSIONS)

    def ones(rows):
        return rows.withColumns({"p_pred": F.lit(1.0), "n_pred": F.lit(0.0)})

    def run():
        return streams.stream_rate_totals(spark, source, stories, ones, streams.day_key, root, progress).collect()

    _records_arrive(spark, source, ("c1", "plain"))
    assert [tuple(r) for r in run()] == [("2018-10-01", 1.0, 0.0)]
    _records_arrive(spark, source, ("c1", "&gt; quoted /s"))
    assert run() == []
    last = streams._last_finished_batch(spark, os.path.join(root, "totals"))
    os.rename(os.path.join(root, "totals", f"batch_id={last}"), os.path.join(scratch, "elsewhere"))
    _records_arrive(spark, source, ("c2", "plain"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        run()
