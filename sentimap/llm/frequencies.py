"""Document frequencies of hashed words over a whole corpus, in memory of fixed size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import words


def document_frequencies(docs: DataFrame, text: str = "text", bits: int = 20) -> DataFrame:
    """``bucket, docs``: in how many texts a word of each of ``2**bits`` hash buckets occurs.

    Every text counts.  A task sums its rows in one array and hands on at most one row per
    bucket, so what is shuffled grows with the number of tasks, not with the words, and a very
    frequent word costs no more than a rare one.
    """
    last = np.uint64((1 << bits) - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for value in batch["text"]:
                seen[np.unique(words(value).hashes & last)] += 1
        buckets = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": buckets, "docs": seen[buckets]})

    return (docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, docs long")
            .groupBy("bucket").agg(F.sum("docs").alias("docs")))
