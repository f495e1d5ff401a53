"""Whole-corpus text forms: cleaned text, tokens, parsed text, n-grams and the bag of grams.

The forms are built in stages, each stage a column of its own: tokens, then tokens with the
n-gram breakers set to NULL, then adjacent pairs.  Later stages read the earlier columns
instead of repeating their expressions, so the tokenising regex runs once per row and each
array pass runs once, never inside another array lambda.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T

_TOKENS = "__tokens"
_MARKED = "__marked"
_PAIRS = "__pairs"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a table scan to all task slots if Spark plans fewer partitions for it.

    Text work is narrow and CPU-bound, so a scan of few partitions would leave most cores idle.
    A large table has more partitions than slots, however few its files are, and passes through
    unchanged, without a shuffle, as does a stream.  Call this on a scan only: the partitions of
    joined rows are known only once the join has run.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def with_tokens(df: DataFrame, text_col: str = "body", out: str = "tokens") -> DataFrame:
    """Add the token array of ``text_col`` (empty for a NULL or empty text)."""
    return df.withColumn(out, T.text_tokens(F.col(text_col)))


def _staged(df: DataFrame, text_col: str) -> DataFrame:
    return (with_tokens(df, text_col, _TOKENS)
            .withColumn(_MARKED, T.breakers_as_null(F.col(_TOKENS)))
            .withColumn(_PAIRS, T.pairs_with_nulls(F.col(_MARKED))))


def _forms() -> dict:
    return {
        "unigrams": T.unigrams_of(F.col(_MARKED)),
        "bigrams": T.bigrams_of(F.col(_PAIRS)),
        "trigrams": T.trigrams_of(F.col(_MARKED), F.col(_PAIRS)),
    }


def clean_corpus(df: DataFrame, text_col: str = "body", keep_tokens: bool = False) -> DataFrame:
    """Add ``parsed``, ``unigrams``, ``bigrams`` and ``trigrams`` for every row of ``df``.

    A NULL text gives ``''`` and three empty arrays.  Nothing is dropped or deduplicated.
    """
    out = _staged(df, text_col).withColumns(
        {"parsed": T.parsed_text(F.col(_TOKENS)), **_forms()})
    out = out.drop(_MARKED, _PAIRS)
    if keep_tokens:
        return out.withColumnRenamed(_TOKENS, "tokens")
    return out.drop(_TOKENS)


def bag_of_grams(df: DataFrame, text_col: str = "body", out: str = "grams") -> DataFrame:
    """Add one flat bag per row: unigrams, then bigrams, then trigrams, duplicates kept."""
    forms = _forms()
    return (_staged(df, text_col)
            .withColumn(out, T.bag_of_grams(forms["unigrams"], forms["bigrams"],
                                            forms["trigrams"]))
            .drop(_TOKENS, _MARKED, _PAIRS))


def text_forms_as_strings(df: DataFrame) -> DataFrame:
    """Replace the three gram arrays of :func:`clean_corpus` by space-joined strings."""
    return df.withColumns(
        {c: F.array_join(F.col(c), " ") for c in ("unigrams", "bigrams", "trigrams")}
    )
