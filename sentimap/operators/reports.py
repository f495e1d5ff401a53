"""Rate reports: shares of positive and negative comments per story, day, state and score.

Every report is one ``groupBy`` with ``avg`` of the two 0/1 predictions, which Spark computes
as a partial aggregate before the shuffle, so a hot group (a megathread, a busy day) costs no
more than any other.  A NULL key forms its own group.  The two shares are independent: a
comment may be both positive and negative, or neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import epoch_day, shade_intensity
from ..session import materialize
from .prepare import (
    BAD_DAYS,
    UNMAPPED_REGIONS,
    US_STATES_AND_DC,
    drop_dates,
    drop_regions,
    keep_states,
)

# Shade ranges of the two state maps: positive rates between 0.3 and 0.5, negative between
# 0.8 and 1.0.
POSITIVE_SHADE_RANGE = (0.3, 0.5)
NEGATIVE_SHADE_RANGE = (0.8, 1.0)

# Rows whose groups one task counts at a time; each has a group in up to six reports.
_ROWS_PER_TASK = 50_000


def _rates(
    scored: DataFrame,
    key: Column,
    key_name: str,
    names: Sequence[str] = ("positp", "negatp"),
) -> DataFrame:
    return scored.groupBy(key.alias(key_name)).agg(
        F.avg(F.col("p_pred").cast("double")).alias(names[0]),
        F.avg(F.col("n_pred").cast("double")).alias(names[1]),
    )


def rates_by_title(scored: DataFrame) -> DataFrame:
    """``title, positp, negatp``: stories sharing a title merge into one row."""
    return _rates(scored, F.col("title"), "title")


def rates_by_day(scored: DataFrame, tz: str = "UTC") -> DataFrame:
    """``date, positp, negatp`` per calendar day (``yyyy-MM-dd`` in ``tz``) of ``created_utc``."""
    return _rates(scored, epoch_day(F.col("created_utc"), tz), "date")


def rates_by_state(scored: DataFrame, allowed: Sequence[str] = US_STATES_AND_DC) -> DataFrame:
    """``states, positp, negatp`` for flairs equal to a US state or DC.

    The state filter runs before the aggregate, so rows of other flairs are never shuffled.
    """
    return _rates(keep_states(scored, "states", allowed), F.col("states"), "states")


def rates_by_story(scored: DataFrame, submissions: DataFrame) -> DataFrame:
    """``story_id, title, positp, negatp`` per story; the title is that of its latest crawl.

    ``scored`` needs a ``story_id``.  Stories that share a title stay apart.
    """
    titles = submissions.groupBy(F.col("id").alias("story_id")).agg(
        F.max_by("title", "retrieved_on").alias("title"))
    return _rates(scored, F.col("story_id"), "story_id").join(titles, "story_id").select(
        "story_id", "title", "positp", "negatp")


def rates_with_counts(scored: DataFrame, tz: str = "UTC",
                      allowed: Sequence[str] = US_STATES_AND_DC) -> DataFrame:
    """``report, group_value, positp, negatp, scored_rows, comments``: all reports in one pass.

    ``comments`` counts different ids, so repeats and re-crawls don't make a thin group look
    solid.  ``scored`` needs a ``story_id``; rows whose flair names no state are in no state.

    Equal rows are merged and stored first.  The rows of an id then meet in one of as many tasks as their
    number asks for, so the memory of a task doesn't grow with the table.
    """
    groups = {"title": F.col("title"), "date": epoch_day(F.col("created_utc"), tz),
              "state": F.col("states"), "story": F.col("story_id"),
              "story_score": F.col("sub_score"), "comment_score": F.col("com_score")}
    each = F.explode(F.array(*(
        F.struct(F.lit(name).alias("report"), F.col(f"__{name}").cast("string").alias("group_value"))
        for name in groups)))
    merged = materialize(scored.groupBy("id", *(v.alias(f"__{name}") for name, v in groups.items())).agg(
        F.sum(F.col("p_pred").cast("double")).alias("p"),
        F.sum(F.col("n_pred").cast("double")).alias("n"), F.count("*").alias("rows")), "merged-rows")
    dealt = merged.repartition(merged.count() // _ROWS_PER_TASK + 1, "id")
    rows = dealt.select("id", "p", "n", "rows", each.alias("g")).select("g.*", "id", "p", "n", "rows").filter(
        (F.col("report") != "state") | F.col("group_value").isin(list(allowed)))
    per_id = rows.groupBy("report", "group_value", "id").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    total = F.sum("rows")
    return per_id.groupBy("report", "group_value").agg(
        (F.sum("p") / total).alias("positp"), (F.sum("n") / total).alias("negatp"),
        total.alias("scored_rows"), F.count("*").alias("comments"))


def story_days(scored: DataFrame, tz: str = "UTC", bad_days: Sequence[str] = BAD_DAYS) -> DataFrame:
    """``date, story_id, scored_rows, p, n``: scored rows per story and day with the sums of both
    predictions, without the bad days."""
    days = scored.groupBy(epoch_day(F.col("created_utc"), tz).alias("date"), "story_id").agg(
        F.count("*").alias("scored_rows"), F.sum(F.col("p_pred").cast("double")).alias("p"),
        F.sum(F.col("n_pred").cast("double")).alias("n"))
    return drop_dates(days, "date", bad_days)


def story_changes(days: DataFrame, submissions: DataFrame) -> DataFrame:
    """``date, story_id, title, scored_rows, positive_change, negative_change``: what each story added to
    the change of a day's shares since the latest earlier day.

    ``days`` comes from :func:`story_days`.  A story whose own share equals the earlier day's adds nothing,
    and the stories of a day add up to its change.  The first day has no rows.
    """
    total = F.sum("scored_rows")
    daily = days.groupBy("date").agg(total.alias("rows"), (F.sum("p") / total).alias("p_share"),
                                     (F.sum("n") / total).alias("n_share"))
    earlier = Window.orderBy("date")  # one row per calendar day
    before = daily.select("date", "rows", F.lag("p_share").over(earlier).alias("p_before"),
                          F.lag("n_share").over(earlier).alias("n_before")).filter("p_before is not null")
    titles = submissions.groupBy(F.col("id").alias("story_id")).agg(F.max_by("title", "retrieved_on").alias("title"))

    def change(kind: str) -> Column:
        return F.round((F.col(kind) - F.col("scored_rows") * F.col(f"{kind}_before")) / F.col("rows"), 9)

    return days.join(F.broadcast(before), "date").join(titles, "story_id").select(
        "date", "story_id", "title", "scored_rows", change("p").alias("positive_change"), change("n").alias("negative_change"))


def rates_by_submission_score(scored: DataFrame) -> DataFrame:
    """Chart input ``submission_score, Positive, Negative`` per exact story score."""
    return _rates(scored, F.col("sub_score"), "submission_score", ("Positive", "Negative"))


def rates_by_comment_score(scored: DataFrame) -> DataFrame:
    """Chart input ``comment_score, Positive, Negative`` per exact comment score."""
    return _rates(scored, F.col("com_score"), "comment_score", ("Positive", "Negative"))


def as_chart_table(rates: DataFrame, key: str, label: str) -> DataFrame:
    """Rename a report to the chart layout ``<label>, Positive, Negative``."""
    return rates.select(
        F.col(key).alias(label), F.col("positp").alias("Positive"),
        F.col("negatp").alias("Negative")
    )


def _positions(df: DataFrame, *order: Column) -> DataFrame:
    # A global order needs one partition; inputs here are reports with one row per calendar day
    # or per state, whose size is bounded by the calendar and the state list, not by the data.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def daily_series(day_rates: DataFrame, bad_days: Sequence[str] = BAD_DAYS) -> DataFrame:
    """Daily chart series ``date, Positive, Negative, position`` without the bad days."""
    table = as_chart_table(drop_dates(day_rates, "date", bad_days), "date", "date")
    return _positions(table, F.col("date").asc_nulls_last())


def states_by_negativity(state_rates: DataFrame) -> DataFrame:
    """State table ``state, Positive, Negative, position``, least negative first."""
    table = as_chart_table(state_rates, "states", "state")
    return _positions(table, F.col("Negative").asc_nulls_last(), F.col("state"))


def region_rates(regions: DataFrame, state_rates: DataFrame, name_col: str = "name") -> DataFrame:
    """``state, Positive, Negative`` for every distinct map region; no rate gives NULL.

    The rates side holds at most one row per US state and DC, so broadcasting it is bounded.
    """
    names = regions.select(F.col(name_col).alias("state")).distinct()
    rates = as_chart_table(state_rates, "states", "state")
    return names.join(F.broadcast(rates), "state", "left")


def state_shades(
    region_table: DataFrame,
    positive_range: tuple[float, float] = POSITIVE_SHADE_RANGE,
    negative_range: tuple[float, float] = NEGATIVE_SHADE_RANGE,
    unmapped: Sequence[str] = UNMAPPED_REGIONS,
) -> DataFrame:
    """``state, positive_shade, negative_shade`` for the coloured regions of the maps."""
    mapped = drop_regions(region_table, "state", unmapped)
    return mapped.select(
        "state",
        shade_intensity(F.col("Positive"), *positive_range).alias("positive_shade"),
        shade_intensity(F.col("Negative"), *negative_range).alias("negative_shade"),
    )


# Grouping ids of the three sets in :func:`title_day_state_rates`: the bit of every grouping
# column left out of a set is 1, in the order (title, date, states).
_SET_IDS = {"title": 3, "date": 5, "state": 6}


def title_day_state_rates(scored: DataFrame, tz: str = "UTC",
                          allowed: Sequence[str] = US_STATES_AND_DC) -> DataFrame:
    """All three rate reports from one pass over ``scored``: ``report, group_value, positp,
    negatp`` with ``report`` 'title', 'date' or 'state'.

    One grouping-sets aggregate reads the scored table once and combines map-side, where three
    separate reports would read it three times.  State groups are kept for US states and DC.
    """
    keyed = scored.select("title", epoch_day(F.col("created_utc"), tz).alias("date"), "states",
                          F.col("p_pred").cast("double").alias("p"),
                          F.col("n_pred").cast("double").alias("n"))
    sets = keyed.groupingSets([["title"], ["date"], ["states"]], "title", "date", "states").agg(
        F.avg("p").alias("positp"), F.avg("n").alias("negatp"), F.grouping_id().alias("gid"))
    gid = F.col("gid")
    report = (F.when(gid == _SET_IDS["title"], F.lit("title"))
              .when(gid == _SET_IDS["date"], F.lit("date")).otherwise(F.lit("state")))
    value = (F.when(gid == _SET_IDS["title"], F.col("title"))
             .when(gid == _SET_IDS["date"], F.col("date")).otherwise(F.col("states")))
    out = sets.select(report.alias("report"), value.alias("group_value"), "positp", "negatp")
    return out.filter((F.col("report") != "state") | F.col("group_value").isin(list(allowed)))
