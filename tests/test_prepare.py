"""Label targets, flags, exclusion, keys, days, filters, sampling, splits and sized joins."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sentimap.functions.keys import epoch_day, submission_key, unit_draw
from sentimap.operators import prepare
from sentimap.operators.joins import JoinSizing, hot_keys, measured_bytes, sized_join
from sentimap.plans import queries
from sentimap.sources import tables


def test_binarize_edge_codes(spark):
    labels = spark.createDataFrame(
        [("a", 1, 1, 1), ("b", -1, -1, -1), ("c", 0, 0, 0), ("d", 99, -99, 99),
         ("e", None, None, None)],
        "Input_id string, labeldjt int, labeldem int, labelgop int")
    rows = {r["Input_id"]: r for r in prepare.binarize_labels(labels).collect()}
    assert (rows["a"]["pdjt"], rows["a"]["ndjt"]) == (1, 0)
    assert (rows["b"]["pdem"], rows["b"]["ndem"]) == (0, 1)
    for k in "cde":
        assert all(rows[k][c] == 0 for c in ("pdjt", "ndjt", "pdem", "ndem", "pgop", "ngop"))


def test_classifier_targets_two_rows_per_label(spark):
    labels = spark.createDataFrame([(" a", 1), ("a", -1), ("b", None)],
                                   "Input_id string, labeldjt int")
    rows = Counter(tuple(r) for r in prepare.classifier_targets(labels).collect())
    assert rows == Counter({(" a", "positive", 1): 1, (" a", "negative", 0): 1,
                            ("a", "positive", 0): 1, ("a", "negative", 1): 1,
                            ("b", "positive", 0): 1, ("b", "negative", 0): 1})


def test_exclusion_modes(spark):
    # Made-up bodies: quote markers and sarcasm tags in every combination.
    comments = spark.createDataFrame(
        [("1", "&gt; a /s"), ("1", "plain re-crawl"), ("2", "&gt; a"), ("3", "a /s"),
         ("4", "a"), ("5", None), ("6", "&GT; a /S")], "id string, body string")
    both = sorted(r["id"] for r in prepare.exclude_flagged(comments, "both").collect())
    either = sorted(r["id"] for r in prepare.exclude_flagged(comments, "either").collect())
    assert both == ["2", "3", "4", "5", "6"]
    assert either == ["4", "5", "6"]


def test_submission_key_and_days(spark):
    df = spark.createDataFrame([("t3_abc", 1546214399), ("zzzabc", 1546214400), ("ab", 0),
                                (None, -1)], "link_id string, t long")
    rows = df.select(submission_key(F.col("link_id")).alias("k"),
                     epoch_day(F.col("t")).alias("d"),
                     epoch_day(F.col("t"), "America/New_York").alias("ny")).collect()
    assert [r["k"] for r in rows] == ["abc", "abc", "", None]
    assert [r["d"] for r in rows] == ["2018-12-30", "2018-12-31", "1970-01-01", "1969-12-31"]
    assert rows[1]["ny"] == "2018-12-30"


def test_keep_states_and_drops(spark):
    df = spark.createDataFrame([("Texas",), ("District of Columbia",), ("texas",),
                                ("Puerto Rico",), (" Ohio",), ("",), (None,)], "s string")
    kept = [r["s"] for r in prepare.keep_states(df, "s").collect()]
    assert sorted(kept) == ["District of Columbia", "Texas"]
    days = spark.createDataFrame([("2018-12-30",), ("2018-12-31",), (None,)], "date string")
    assert sorted(r["date"] or "" for r in prepare.drop_dates(days).collect()) == ["",
                                                                                   "2018-12-30"]
    regions = spark.createDataFrame([("Texas",), ("Puerto Rico",), ("District of Columbia",)],
                                    "name string")
    assert [r["name"] for r in prepare.drop_regions(regions).collect()] == ["Texas"]


def test_sample_is_bernoulli_repeatable_and_partition_free(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("id"),
                                   F.lit(7).cast("long").alias("retrieved_on"))
    a = prepare.sample_rows(df, 0.1, seed=3)
    b = prepare.sample_rows(df.repartition(13), 0.1, seed=3)
    n = a.count()
    assert abs(n - 2000) <= 4 * (0.09 * 20000) ** 0.5 + 1
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    assert prepare.sample_rows(df, 0.1, seed=4).exceptAll(a).count() > 0


def test_sample_draws_every_copy_on_its_own(spark):
    rows = spark.range(70000).select(F.when(F.col("id") < 69000, "same").otherwise(F.col("id").cast("string")).alias("id"),
                                     F.lit(None).cast("long").alias("retrieved_on"))
    kept = Counter(r["id"] for r in prepare.sample_rows(rows, 0.1).collect())
    same = kept.pop("same")
    assert abs(same - 6900) <= 4 * (0.09 * 69000) ** 0.5 + 1
    assert set(kept.values()) == {1} and abs(len(kept) - 100) <= 4 * 90 ** 0.5 + 1
    again = Counter(r["id"] for r in prepare.sample_rows(rows.repartition(5), 0.1).collect())
    assert again == kept + Counter(same=same)


def test_split_is_disjoint_and_complete(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("Input_id"),
                                  F.lit(1).cast("long").alias("retrieved_on"))
    parts = prepare.split_rows(df, (0.5, 0.5), seed=1)
    a, b = (set(r["Input_id"] for r in p.collect()) for p in parts)
    assert not a & b and len(a | b) == 5000
    assert abs(len(a) - 2500) <= 2 * 5000 ** 0.5 + 1
    tagged = prepare.assign_split(df.repartition(7), seed=1)
    assert set(r["Input_id"] for r in tagged.filter("part = 'train'").collect()) == a


def test_unit_draw_range(spark):
    df = spark.range(10000).select(unit_draw("x", F.col("id")).alias("u"))
    lo, hi = df.agg(F.min("u"), F.max("u")).first()
    assert 0.0 <= lo < 0.01 and 0.99 < hi < 1.0


def test_fold_column_values(spark):
    df = spark.range(1000).select(F.col("id").alias("k"))
    folds = {r["f"] for r in df.select(prepare.fold_column(["k"], 2).alias("f")).collect()}
    assert folds == {0, 1}


def _pairs(df):
    return Counter(tuple(r) for r in df.collect())


def test_sized_join_paths_agree(spark):
    # A hot key holding most rows, a NULL key and keys without a match.
    big = spark.createDataFrame(
        [("t3_hot", i) for i in range(300)] + [("t3_k%d" % i, i) for i in range(50)]
        + [(None, 1), ("t3_none", 2)], "link_id string, v int")
    small = spark.createDataFrame([("hot", "H"), ("hot", "H2")] + [("k%d" % i, str(i))
                                                                   for i in range(50)],
                                  "story_id string, title string")
    key = submission_key(F.col("link_id"))
    plain = big.join(small, key == small["story_id"], "inner")
    broadcast = sized_join(big, small, key, "story_id")
    sizing = JoinSizing(broadcast_bytes=100, hot_share=0.2, hot_broadcast_bytes=10000)
    split = sized_join(big, small, key, "story_id", sizing=sizing)
    assert hot_keys(big, key, 0.2) == ["hot"]
    cols = ["link_id", "v", "story_id", "title"]
    assert _pairs(plain.select(cols)) == _pairs(broadcast.select(cols))
    assert _pairs(plain.select(cols)) == _pairs(split.select(cols))
    left = sized_join(big, small, key, "story_id", "left", sizing=sizing)
    assert left.count() == big.count() + 300
    assert measured_bytes(small) > 0


def test_default_hot_share_follows_shuffle_partitions(spark):
    df = spark.range(1)
    assert JoinSizing().share(df) == min(0.01, 1 / int(spark.conf.get(
        "spark.sql.shuffle.partitions")))
    assert JoinSizing(hot_share=0.3).share(df) == 0.3


def test_eligible_rows_on_tables(spark, odd):
    rows = prepare.eligible_rows(tables.comments(spark, odd), tables.submissions(spark, odd))
    forced = prepare.eligible_rows(tables.comments(spark, odd), tables.submissions(spark, odd),
                                   sizing=JoinSizing(broadcast_bytes=0, hot_share=0.05))
    assert _pairs(rows) == _pairs(forced)


def test_labelled_pairs_multiply(spark):
    comments = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")],
                                     "id string, body string")
    labels = spark.createDataFrame([("a",), ("a",), ("a",), (" b",), ("B",)], "Input_id string")
    assert prepare.labelled_comments(comments, labels).count() == 6


def test_split_query_covers_labelled_rows(spark, sf001):
    parts = queries.split_labels_in_halves(spark, sf001)
    n = parts.count()
    train = parts.filter("part = 'train'").count()
    assert parts.filter("part NOT IN ('train', 'test')").count() == 0
    assert abs(train - n / 2) <= 2 * n ** 0.5 + 1


def _length_rule(rows):
    n = F.length("body")
    return rows.withColumns({"p_pred": F.when(n % 2 == 0, 1.0).otherwise(0.0),
                             "n_pred": F.when(n % 3 == 0, 1.0).otherwise(0.0)})


def test_scoring_before_exclusion_equals_exclusion_first(spark, odd):
    comments, stories = tables.comments(spark, odd), tables.submissions(spark, odd)
    late = prepare.scored_eligible(comments, stories, _length_rule)
    early = prepare.project_scored(_length_rule(prepare.eligible_rows(comments, stories)))
    assert _pairs(late) == _pairs(early)
