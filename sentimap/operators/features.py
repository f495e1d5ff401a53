"""Gram vocabulary and binary presence features.

The vocabulary keeps grams found in at least ``min_df`` bags, capped at ``size`` grams by total
count.  It is fitted once, ordered by total count (then by gram, so the order is stable across
partitionings) and saved with the classifiers, so training and scoring see one feature space.

Counting is a single pass: each bag gives its grams and, marked as such, its distinct grams; one
partial aggregate then yields both the total count and the document count of every gram.  Only the final capped vocabulary, at
most ``size`` grams, ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import GRAM_BREAKERS
from ..session import materialize
from .joins import JoinSizing, sized_join

# Feature-space limits of the classifiers: grams in at least 5 labelled rows, at most 2**18.
MIN_DOC_COUNT = 5
VOCABULARY_SIZE = 1 << 18


class EmptyVocabularyError(ValueError):
    """No gram is frequent enough to build a feature space."""


def gram_counts(bags: DataFrame, grams_col: str = "grams") -> DataFrame:
    """``term, doc_count, total_count`` over all bags of ``bags``."""
    grams = F.col(grams_col)
    each = bags.select(F.inline(F.array(
        F.struct(grams.alias("terms"), F.lit(0).alias("distinct")),
        F.struct(F.array_distinct(grams).alias("terms"), F.lit(1).alias("distinct")))))
    return each.select("distinct", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("distinct").alias("doc_count"), F.sum(1 - F.col("distinct")).alias("total_count"))


def fit_vocabulary(
    bags: DataFrame,
    grams_col: str = "grams",
    min_df: int = MIN_DOC_COUNT,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Vocabulary ``term, doc_count, total_count``: grams in at least ``min_df`` bags.

    When more than ``size`` grams qualify, the ``size`` with the highest total count are kept;
    the cut is found from the histogram of total counts, so no global sort or single-task top-k
    over all candidates is needed.  Grams tied at the cut are taken in byte order.
    """
    candidates = gram_counts(bags, grams_col).filter(F.col("doc_count") >= F.lit(min_df))
    candidates = materialize(candidates, "gram-candidates")
    histogram = candidates.groupBy("total_count").count().collect()
    qualified = sum(r["count"] for r in histogram)
    if qualified <= size:
        return candidates
    above = 0
    cut = None
    for row in sorted(histogram, key=lambda r: -r["total_count"]):
        if above + row["count"] >= size:
            cut = row["total_count"]
            break
        above += row["count"]
    ties = candidates.filter(F.col("total_count") == F.lit(cut)).orderBy("term").limit(size - above)
    return candidates.filter(F.col("total_count") > F.lit(cut)).unionByName(ties)


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary's grams in feature order: total count descending, then byte order."""
    rows = vocabulary.orderBy(F.col("total_count").desc(), F.col("term")).select("term").collect()
    terms = [r["term"] for r in rows]
    if not terms:
        raise EmptyVocabularyError("no gram occurs in enough labelled rows to build features")
    return terms


def vectorizer(terms: Sequence[str], grams_col: str = "grams",
               features_col: str = "features") -> CountVectorizerModel:
    """Binary presence vectorizer over ``terms``; grams outside the vocabulary are ignored."""
    if not terms:
        raise EmptyVocabularyError("an empty vocabulary gives no features")
    joined = "\n".join(terms)
    if joined.count("\n") >= len(terms):
        return CountVectorizerModel.from_vocabulary(
            list(terms), inputCol=grams_col, outputCol=features_col, binary=True)
    # from_vocabulary hands the terms to the JVM one by one, which takes seconds for a large vocabulary.
    jvm = SparkSession.active()._jvm
    words = jvm.java.util.regex.Pattern.compile("\n").split(joined, -1)
    model = CountVectorizerModel(jvm.org.apache.spark.ml.feature.CountVectorizerModel(words))
    model.set(model.vocabSize, len(terms))
    return model.setInputCol(grams_col).setOutputCol(features_col).setBinary(True)


def with_features(df: DataFrame, model: CountVectorizerModel) -> DataFrame:
    """Add the model's feature vector; a NULL bag is treated as empty (an all-zero vector)."""
    grams = model.getInputCol()
    safe = df.withColumn(grams, F.coalesce(F.col(grams), F.array().cast("array<string>")))
    return model.transform(safe)


def present_terms(
    bags: DataFrame,
    vocabulary: DataFrame,
    key: Sequence[str] = ("id", "retrieved_on"),
    grams_col: str = "grams",
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """``key..., terms``: the distinct vocabulary grams of each key's bag, in byte order.

    Rows sharing a key must hold the same bag (for comments: one ``(id, retrieved_on)``
    version has one body).  Each row's distinct grams are matched against the vocabulary and
    gathered into a set per key, which Spark merges map-side before the shuffle.  Keys without
    any vocabulary gram get no output row.
    """
    grams = bags.select(*key, F.explode(F.array_distinct(F.col(grams_col))).alias("__g"))
    vocab = vocabulary.select(F.col("term"))
    matched = sized_join(grams, vocab, F.col("__g"), "term", "inner", sizing)
    return matched.groupBy(*key).agg(F.array_sort(F.collect_set("term")).alias("terms"))


def weighted_sums(
    bags: DataFrame,
    weights: DataFrame,
    key: Sequence[str] = ("id", "retrieved_on"),
    grams_col: str = "grams",
    weight_cols: Sequence[str] = ("weight",),
    sizing: JoinSizing | None = None,
) -> DataFrame:
    """``key..., <weight_cols>``: per key, the sums of the weights of its bag's distinct grams.

    ``weights`` is a table ``term, <weight_cols>``; grams without a weight add nothing.  Rows
    sharing a key must hold the same bag.  The sums are partial aggregates, so the shuffle
    carries about one short row per input row; ``m`` copies of a key add ``m`` times the same
    sums, which the row count of the key divides back out.  Every key gets a row (0 when no
    gram is weighted).
    """
    exploded = bags.select(
        *key, F.posexplode_outer(F.array_distinct(F.col(grams_col))).alias("__pos", "__g"))
    matched = sized_join(exploded, weights, F.col("__g"), "term", "left", sizing)
    first = F.col("__pos").isNull() | (F.col("__pos") == 0)
    totals = matched.groupBy(*key).agg(
        F.sum(F.when(first, 1).otherwise(0)).alias("__rows"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in weight_cols])
    return totals.select(*key, *[(F.col(c) / F.col("__rows")).alias(c) for c in weight_cols])


def token_weight_sums(terms: Sequence[str], p_weights: np.ndarray, n_weights: np.ndarray) -> Callable[[Column], Column]:
    """A function of token lists that gives ``p`` and ``n``, the summed weights of the distinct grams in
    each list's bag.

    The bags are built for a whole batch of rows at once and never stored, which takes less than half
    the time of bags as a column.  Terms and weights travel to each task once.
    """
    known, size = pa.array(terms, pa.string()), len(terms)

    @F.arrow_udf("p double, n double")
    def sums(tokens: pa.Array) -> pa.Array:
        rows = pc.list_parent_indices(tokens).to_numpy().astype("int64")
        words = pc.list_flatten(tokens)
        words = pc.if_else(pc.is_in(words, value_set=pa.array(GRAM_BREAKERS)), None, words)
        grams, found = words, []
        for n in range(3):  # a gram with a breaker is null
            if n:
                grams = pc.binary_join_element_wise(grams[:-1], words[n:], "_")
            first, last = rows[:len(grams)], rows[n:]
            term = pc.fill_null(pc.index_in(grams, value_set=known, skip_nulls=True), -1).to_numpy()
            kept = (term >= 0) & (first == last)
            found.append(first[kept] * size + term[kept])
        row, term = np.divmod(np.unique(np.concatenate(found)), max(size, 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.bincount(row, w[term], len(tokens)), pa.float64()) for w in (p_weights, n_weights)], ["p", "n"])

    return sums


def vectorize(df: DataFrame, vocabulary: DataFrame, grams_col: str = "grams",
              features_col: str = "features") -> DataFrame:
    """Add binary presence vectors of ``grams_col`` over a fitted vocabulary table."""
    return with_features(df, vectorizer(vocabulary_terms(vocabulary), grams_col, features_col))
