"""Physical plans: no Python evaluation, no Cartesian product, filters and columns pushed down."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from sentimap.operators import corpus, prepare, reports
from sentimap.operators.joins import JoinSizing
from sentimap.plans import queries
from sentimap.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["clean_comment_corpus", "bag_of_grams", "tokenize_bodies",
                                  "cleaned_bodies", "exclude_sarcastic_quotes",
                                  "comments_with_stories", "keep_state_flairs",
                                  "sample_comment_tenth"])
def test_text_and_join_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_state_filter_reaches_the_scan(spark, sf001):
    plan = _plan(queries.keep_state_flairs(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and "In(author_flair_text, [Alabama," in pushed[0]


def test_reports_read_only_needed_columns(spark, sf001):
    scored = prepare.eligible_rows(tables.comments(spark, sf001),
                                   tables.submissions(spark, sf001)).withColumns(
        {"p_pred": F.lit(1.0), "n_pred": F.lit(0.0)})
    plan = _plan(reports.rates_by_day(prepare.project_scored(scored)))
    assert "author," not in plan and "parent_id" not in plan
    assert "partial_avg" in plan


def test_sample_is_applied_at_the_scan(spark, sf001):
    plan = _plan(queries.sample_comment_tenth(spark, sf001))
    tree = plan.split("\n\n")[0]
    first_filter = plan.split("(2) Filter")[1].split("\n\n")[0]
    assert tree.strip().splitlines()[-1].strip().startswith("+- Scan parquet")
    assert "xxhash64" in first_filter


def test_hot_key_join_splits_without_cartesian(spark, odd):
    rows = prepare.eligible_rows(tables.comments(spark, odd), tables.submissions(spark, odd),
                                 sizing=JoinSizing(broadcast_bytes=0, hot_share=0.05))
    plan = _plan(rows)
    assert "Union" in plan and "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_scoring_plan_has_no_shuffle_beyond_the_joins(spark, sf001):
    rows = corpus.bag_of_grams(prepare.eligible_rows(tables.comments(spark, sf001),
                                                     tables.submissions(spark, sf001)))
    plan = _plan(rows)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SortMergeJoin" not in plan


def test_exclusion_after_scoring_shuffles_no_text(spark, sf001):
    def rule(rows):
        n = F.length("body")
        return rows.withColumns({"p_pred": F.when(n % 2 == 0, 1.0).otherwise(0.0),
                                 "n_pred": F.when(n % 3 == 0, 1.0).otherwise(0.0)})

    scored = prepare.scored_eligible(tables.comments(spark, sf001),
                                     tables.submissions(spark, sf001), rule)
    plan = _plan(scored)
    tree = plan.split("\n\n")[0].splitlines()
    anti = next(i for i, line in enumerate(tree) if "LeftAnti" in line)
    left_child = tree[anti + 1].split("(")[-1].rstrip(")")
    block = next(b for b in plan.split("\n\n") if b.startswith(f"({left_child}) "))
    output = next(line for line in block.splitlines() if line.startswith("Output"))
    columns = [c.split(" AS ")[-1].split("#")[0] for c in output.split("[", 1)[1].split(", ")]
    assert "body" not in columns and "p_pred" in columns


def test_exclusion_shuffles_ids_alone(spark, odd):
    for name in ("exclude_sarcastic_quotes", "exclude_sarcastic_or_quoted"):
        plan = _plan(getattr(queries, name)(spark, odd))
        assert "BroadcastHashJoin LeftAnti" in plan
        assert not any("body#" in b for b in plan.split("\n\n") if ") Exchange" in b.splitlines()[0])


def test_story_join_shuffles_no_text(spark, odd):
    def rule(rows):
        return rows.withColumns({"p_pred": F.length("body") % 2, "n_pred": F.length("body") % 3})

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(prepare.scored_eligible(tables.comments(spark, odd), tables.submissions(spark, odd), rule,
                                             sizing=JoinSizing(broadcast_bytes=0)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [b for b in plan.split("\n\n") if ") Exchange" in b.splitlines()[0]]
    assert shuffles and not any("body#" in b for b in shuffles)
