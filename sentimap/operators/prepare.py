"""Preparation operators: label targets, flags, exclusion, joins to stories, filters, sampling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import epoch_day, submission_key, unit_draw
from ..session import materialize
from .joins import DEFAULT_BROADCAST_BYTES, JoinSizing, measured_bytes, sized_join

# The 50 US state names and the District of Columbia, spelled as map regions and flairs are.
US_STATES_AND_DC = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado",
    "Connecticut", "Delaware", "District of Columbia", "Florida", "Georgia",
    "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota",
    "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire",
    "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio",
    "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota",
    "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington", "West Virginia",
    "Wisconsin", "Wyoming",
]

# Day the crawl stopped early; its shares are not comparable with full days.
BAD_DAYS = ["2018-12-31"]

# Map regions that are not coloured on the state maps.
UNMAPPED_REGIONS = ["District of Columbia", "Puerto Rico"]

# The three stance targets of the label sheet: the president, Democrats, Republicans.
STANCE_TARGETS = ["djt", "dem", "gop"]


# --- labels -----------------------------------------------------------------------------------


def binarize_labels(labels: DataFrame, targets: Sequence[str] = STANCE_TARGETS) -> DataFrame:
    """Add ``p<target>`` and ``n<target>`` 0/1 columns for each ``label<target>`` code.

    ``p`` is 1 when the code is 1, ``n`` when it is -1; NULL, 0, -99 and any other code give 0
    in both, so ``p + n <= 1``.
    """
    cols = {}
    for t in targets:
        code = F.col(f"label{t}")
        cols[f"p{t}"] = F.when(code == 1, 1).otherwise(0).cast("int")
        cols[f"n{t}"] = F.when(code == -1, 1).otherwise(0).cast("int")
    return labels.withColumns(cols)


def classifier_targets(labels: DataFrame, target: str = "djt") -> DataFrame:
    """Two rows per label row: ``polarity`` 'positive' and 'negative' with its 0/1 ``label``."""
    code = F.col(f"label{target}")
    pairs = F.array(
        F.struct(F.lit("positive").alias("polarity"),
                 F.when(code == 1, 1).otherwise(0).cast("int").alias("label")),
        F.struct(F.lit("negative").alias("polarity"),
                 F.when(code == -1, 1).otherwise(0).cast("int").alias("label")),
    )
    return labels.select("Input_id", F.inline(pairs))


def select_target(df: DataFrame, target_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project one classifier's rows: ``keep`` columns, ``label`` and ``features``."""
    return df.select(*keep, F.col(target_col).cast("double").alias("label"), "features")


# --- flags and exclusion ----------------------------------------------------------------------


def sarcastic(body: Column) -> Column:
    """Body holds ``/s`` anywhere (lower-case ``s``; URL paths count); NULL is not sarcastic."""
    return F.coalesce(body.contains("/s"), F.lit(False))


def quoted(body: Column) -> Column:
    """Body opens with ``&gt`` at its first character; NULL is not a quote."""
    return F.coalesce(body.startswith("&gt"), F.lit(False))


def flag_sarcasm_quotes(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the boolean ``sarcastic`` and ``quoted`` flags, both on the raw text."""
    return df.withColumns({"sarcastic": sarcastic(F.col(body)), "quoted": quoted(F.col(body))})


def exclusion_flag(body: Column, mode: str = "both") -> Column:
    """Whether a record gets its id excluded: sarcastic *and* quoted, or with ``mode='either'``
    sarcastic *or* quoted."""
    if mode == "both":
        return sarcastic(body) & quoted(body)
    if mode == "either":
        return sarcastic(body) | quoted(body)
    raise ValueError(f"unknown exclusion mode: {mode}")


def exclude_flagged(
    comments: DataFrame, mode: str = "both", body: str = "body", key: str = "id",
    flagged_from: DataFrame | None = None, sizing: JoinSizing | None = None,
) -> DataFrame:
    """Remove every row whose id belongs to a flagged record; all versions of that id go.

    Flagged rows go by a plain filter.  What remains are the unflagged versions of flagged ids, which
    an anti-join on the distinct flagged ids removes.  If these are too many to broadcast, only
    those that have unflagged versions are looked for, by ids alone.  So the text of the comments
    stays in place unless even these are too many.

    Rows without a ``body``, such as scored ones, name in ``flagged_from`` the table that has the
    texts; its flagged ids are then removed with an anti-join.  A NULL id is never flagged.
    """
    sizing = sizing or JoinSizing()
    if flagged_from is not None:
        flagged = flagged_from.filter(exclusion_flag(F.col(body), mode)).select(F.col(key).alias("__fid"))
        return comments.join(flagged, comments[key] == flagged["__fid"], "left_anti")
    flag = exclusion_flag(F.col(body), mode)
    ids = F.col(key).alias("__fid")
    kept = comments.filter(~flag | F.col(key).isNull())
    gone = materialize(comments.filter(flag & F.col(key).isNotNull()).select(ids).distinct(), "flagged-ids")
    small = measured_bytes(gone) <= sizing.broadcast_bytes
    if not small:
        gone = materialize(gone.join(comments.filter(~flag).select(ids), "__fid", "left_semi"), "partly-flagged-ids")
        small = measured_bytes(gone) <= sizing.broadcast_bytes
    return kept.join(F.broadcast(gone) if small else gone, kept[key] == gone["__fid"], "left_anti")


# --- joins ------------------------------------------------------------------------------------


def labelled_comments(comments: DataFrame, labels: DataFrame,
                      sizing: JoinSizing | None = None) -> DataFrame:
    """Pair each label row with each comment row whose ``id`` equals ``Input_id`` exactly.

    Repeats on either side multiply (k label rows and m comment rows of one id give k x m rows);
    labels without a comment give nothing.  All columns of both sides are kept.  The label
    sheet is measured and broadcast when small, so the comments are not shuffled.
    """
    return sized_join(comments, labels, comments["id"], "Input_id", "inner", sizing)


def story_columns(submissions: DataFrame) -> DataFrame:
    """Stories reduced to the join key and the columns the scored table carries."""
    return submissions.select(
        F.col("id").alias("story_id"),
        F.col("title"),
        F.col("score").alias("sub_score"),
        F.col("retrieved_on").alias("story_retrieved_on"),
    )


def attach_submissions(
    comments: DataFrame, submissions: DataFrame, sizing: JoinSizing | None = None,
    link_ids: DataFrame | None = None, story_bytes: int | None = None,
) -> DataFrame:
    """Attach story ``title`` and ``sub_score`` to each comment through its ``link_id``.

    Each comment pairs with every story record whose id equals the comment's story key; repeats
    multiply and comments without a story drop.  The join is size-checked and hot-key aware;
    ``link_ids`` (a ``link_id`` column of the unfiltered comments) lets the hot-key count read
    one raw column instead of running ``comments``' own plan; ``story_bytes`` is the size of
    :func:`story_columns` when it is already known.
    """
    stories = story_columns(submissions)
    source = None
    if link_ids is not None:
        source = link_ids.select(submission_key(F.col("link_id")).alias("key"))
    return sized_join(comments, stories, submission_key(F.col("link_id")), "story_id", "inner",
                      sizing, source, story_bytes)


def eligible_rows(
    comments: DataFrame,
    submissions: DataFrame,
    mode: str = "both",
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """Comments that may be scored: flagged ids removed, then joined to their stories.

    Output columns: ``id, created_utc, sub_score, com_score, title, states, body,
    retrieved_on, story_retrieved_on``.
    """
    kept = exclude_flagged(comments.select("id", "link_id", "body", "created_utc", "score",
                                           "author_flair_text", "retrieved_on"), mode, sizing=sizing)
    joined = attach_submissions(kept, submissions, sizing, comments.select("link_id"))
    return joined.select(
        "id",
        "created_utc",
        "sub_score",
        F.col("score").alias("com_score"),
        "title",
        F.col("author_flair_text").alias("states"),
        "body",
        "retrieved_on",
        "story_retrieved_on",
    )


SCORED_COLUMNS = ["id", "created_utc", "sub_score", "com_score", "title", "states"]


def project_scored(df: DataFrame) -> DataFrame:
    """The scored-table shape: ids, time, both scores, title, states and the two predictions."""
    return df.select(*SCORED_COLUMNS, F.col("p_pred").cast("double"), F.col("n_pred").cast("double"))


# --- filters ----------------------------------------------------------------------------------


def keep_states(df: DataFrame, col: str = "author_flair_text",
                allowed: Sequence[str] = US_STATES_AND_DC) -> DataFrame:
    """Rows whose ``col`` equals one of ``allowed`` exactly (case, spaces, accents count)."""
    return df.filter(F.col(col).isin(list(allowed)))


def drop_dates(df: DataFrame, col: str = "date", dates: Sequence[str] = BAD_DAYS) -> DataFrame:
    """Rows whose day is not one of ``dates``; a NULL day is kept."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(list(dates)))


def drop_regions(df: DataFrame, col: str = "name",
                 names: Sequence[str] = UNMAPPED_REGIONS) -> DataFrame:
    """Map rows whose region is not one of ``names``."""
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(list(names)))


# --- sampling and splits ----------------------------------------------------------------------

# Equal rows are drawn in runs of this length, so that no array grows with their number.
_COPIES_AT_ONCE = 1 << 16


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 0,
                key: Sequence[str] = ("id", "retrieved_on")) -> DataFrame:
    """Bernoulli sample without replacement: each row kept on its own with probability ``fraction``.

    Draws are salted hashes, so the sample repeats for a seed and does not depend on partitioning.
    A row whose key occurs once is drawn by its key, with a filter that Catalyst pushes towards
    the scan.  Keys that occur more often are found by a shuffle of keys alone; equal rows of
    these are counted, and each copy is drawn by its number.
    """
    keys = materialize(df.select(*[F.col(k).alias(f"__{k}") for k in key]), "row-keys")
    counts = keys.groupBy(keys.columns).count().filter("count > 1").drop("count")
    repeated = materialize(counts, "repeated-keys")
    if measured_bytes(repeated) <= DEFAULT_BROADCAST_BYTES:
        repeated = F.broadcast(repeated)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key])
    salt = f"sample:{seed}"
    once = df.filter(unit_draw(salt, *map(F.col, key)) < F.lit(fraction)).join(repeated, same, "left_anti")
    copies = df.join(repeated, same, "left_semi").groupBy(df.columns).agg(F.count("*").alias("__copies"))
    first = F.explode(F.sequence(F.lit(0), F.col("__copies") - 1, F.lit(_COPIES_AT_ONCE)))
    last = F.least(F.col("__first") + _COPIES_AT_ONCE, "__copies") - 1
    drawn = F.filter(F.sequence("__first", last), lambda n: unit_draw(salt, *map(F.col, df.columns), n) < F.lit(fraction))
    many = copies.withColumn("__first", first).withColumn("__copy", F.explode(drawn)).select(df.columns)
    return once.unionByName(many)


def assign_split(df: DataFrame, weights: Sequence[float] = (0.5, 0.5),
                 names: Sequence[str] = ("train", "test"), seed: int = 0,
                 key: Sequence[str] = ("Input_id",),
                 out: str = "part") -> DataFrame:
    """Add a ``part`` column naming the split of each row; splits are disjoint and complete."""
    if len(weights) != len(names):
        raise ValueError("one name per weight is needed")
    total = float(sum(weights))
    draw = unit_draw(f"split:{seed}", *[F.col(k) for k in key])
    expr = None
    upper = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        upper += w / total
        expr = F.when(draw < F.lit(upper), F.lit(name)) if expr is None else \
            expr.when(draw < F.lit(upper), F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def split_rows(df: DataFrame, weights: Sequence[float] = (0.5, 0.5), seed: int = 0,
               key: Sequence[str] = ("Input_id",)) -> list[DataFrame]:
    """Disjoint, complete split of ``df`` by key-hash ranges, one DataFrame per weight."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = assign_split(df, weights, names, seed, key, out="__part")
    return [tagged.filter(F.col("__part") == n).drop("__part") for n in names]


def fold_column(key: Sequence[str], folds: int = 2, seed: int = 0) -> Column:
    """Fold number in ``[0, folds)`` from a salted key hash, for repeatable cross-validation."""
    draw = unit_draw(f"fold:{seed}", *[F.col(k) for k in key])
    return F.least(F.floor(draw * F.lit(folds)).cast("int"), F.lit(folds - 1))


def training_set(features: DataFrame, labels: DataFrame,
                 targets: Sequence[str] = STANCE_TARGETS, key: str = "id") -> DataFrame:
    """Attach the 0/1 stance targets of every label row to the rows of ``features``.

    ``features`` holds one row per comment version (``key`` plus features); each label row pairs
    with each feature row of its id, so k label rows of one id give k training rows per version.
    """
    targets_df = binarize_labels(labels, targets).select(
        "Input_id", *[c for t in targets for c in (f"p{t}", f"n{t}")])
    return features.join(targets_df, features[key] == targets_df["Input_id"], "inner")


def scored_eligible(comments: DataFrame, submissions: DataFrame, predictor,
                    mode: str = "both", sizing: JoinSizing | None = None,
                    extra: Sequence[str] = ()) -> DataFrame:
    """The scored table: every comment predicted, joined to its stories, projected to the
    scored shape, and only then rid of flagged ids.

    ``predictor`` maps rows with a ``body`` to rows with ``p_pred`` and ``n_pred``.  It runs right
    after the scan, and the text is dropped there: neither the story join nor the removal of
    flagged ids shuffles it.  ``extra`` names further columns to keep, such as ``story_id`` or
    ``author``.
    """
    needed = ["id", "link_id", "body", "created_utc", "score", "author_flair_text", "retrieved_on"]
    kept = [c for c in extra if c in comments.columns and c not in needed]
    predicted = predictor(comments.select(*needed, *kept)).drop("body")
    rows = attach_submissions(predicted, submissions, sizing, comments.select("link_id")).select(
        "id", "created_utc", "sub_score", F.col("score").alias("com_score"), "title",
        F.col("author_flair_text").alias("states"), F.col("p_pred").cast("double").alias("p_pred"),
        F.col("n_pred").cast("double").alias("n_pred"), *extra)
    return exclude_flagged(rows, mode,
                           flagged_from=comments.select("id", "body"))


def latest_versions(comments: DataFrame, sizing: JoinSizing | None = None) -> DataFrame:
    """One row per comment id: its record with the greatest ``retrieved_on``, as stored.

    Records equal in ``id`` and ``retrieved_on`` are copies.  Ids that occur more than once are found
    on these two columns alone.  If they are few enough to broadcast, all other records stay where
    they are, and only the latest copies of the repeated ids are shuffled.
    """
    sizing = sizing or JoinSizing()
    repeated = materialize(
        comments.groupBy(F.col("id").alias("__id")).agg(F.max("retrieved_on").alias("__latest"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"), "repeated-ids")
    if measured_bytes(repeated) <= sizing.broadcast_bytes:
        repeated = F.broadcast(repeated)
    once = comments.join(repeated, F.col("id").eqNullSafe(F.col("__id")), "left_anti")
    newest = F.col("id").eqNullSafe(F.col("__id")) & F.col("retrieved_on").eqNullSafe(F.col("__latest"))
    last = comments.join(repeated, newest, "left_semi").dropDuplicates(["id"])
    return once.unionByName(last)


def author_stances(scored: DataFrame, missing: Sequence[str] = ("[deleted]",)) -> DataFrame:
    """``author, month, stance``: whether an author's rows of a UTC month are more often positive or
    negative, or ``even``.  Names in ``missing`` stand for no single person and are left out."""
    balance = F.sum(F.col("p_pred") - F.col("n_pred"))
    stance = F.when(balance > 0, "positive").when(balance < 0, "negative").otherwise("even")
    month = F.substring(epoch_day(F.col("created_utc")), 1, 7)
    return (scored.filter(~F.col("author").isin(list(missing)))
            .groupBy("author", month.alias("month")).agg(stance.alias("stance")))


def stance_changes(stances: DataFrame) -> DataFrame:
    """``month, from_stance, to_stance, authors``: how authors moved from the month just before.

    An author without rows in a month starts anew after it.
    """
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    before = stances.select("author", following.alias("month"), F.col("stance").alias("from_stance"))
    return (stances.withColumnRenamed("stance", "to_stance").join(before, ["author", "month"])
            .groupBy("month", "from_stance", "to_stance").agg(F.count("*").alias("authors")))
