"""Score toxicity with two Kneser-Ney bigram models, one of toxic and one of ordinary texts.

Both models back off to the same counts: word frequencies of the whole corpus, and a few more for
any expression that either has seen, so a rare one says little.  A text is compared window by window, with log-likelihoods per word: one
insult in a long document stands out as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import unit_draw
from ..session import materialize
from .frequencies import document_frequencies
from .hashing import mix, words

_DISCOUNT, _SHARED = 0.75, 5
_BITS = 18
_WINDOW = 3


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _find(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Place of each asked value in the sorted ``keys``; the place after the last if missing."""
    if not len(keys):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at, len(keys))


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], order


@dataclass
class ToxicityModel:
    """``chances`` holds both classes' probability of a word, ``backoffs`` the count with which the
    two back off after it, ``firsts`` all that each counts after it, and ``pairs`` the discounted
    counts of word pairs.  The last row of each is for what the training texts don't have."""

    word_keys: np.ndarray
    chances: np.ndarray
    backoffs: np.ndarray
    firsts: np.ndarray
    pair_keys: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray

    def features(self, text: str | None) -> tuple[float, float]:
        """Largest log-likelihood ratio per word of any window, and that of the whole text.

        A pair of words that occurs again adds nothing, as in training.
        """
        hashes = words(text).hashes
        if not len(hashes):
            return 0.0, 0.0
        at = _find(self.word_keys, hashes)
        chance = self.chances[at]
        pairs = _pair(np.append(np.uint64(0), hashes[:-1]), hashes)
        after = self.backoffs[at[:-1], None] * chance[1:] + self.pairs[_find(self.pair_keys, pairs[1:])]
        sums = np.zeros(len(hashes) + 1)
        logs = np.log(np.concatenate([chance[:1], after / self.firsts[at[:-1]]]))
        ratios = np.zeros(len(hashes))
        once = np.unique(pairs, return_index=True)[1]
        ratios[once] = logs[once, 0] - logs[once, 1]
        np.cumsum(ratios, out=sums[1:])
        width = min(_WINDOW, len(hashes))
        return float((sums[width:] - sums[:-width]).max() / _WINDOW), float(sums[-1] / len(hashes))

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, (1.0, *self.features(text))), -30, 30))))


def _balanced(labels: DataFrame, most: int) -> DataFrame:
    """About as many rows of either label, ``most`` at most, drawn by a hash of the id."""
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    wanted = min([most, *counts.values()])
    share = F.when(F.col("toxic") == 1, wanted / counts.get(1, 1)).otherwise(wanted / counts.get(0, 1))
    return labels.filter(unit_draw("toxic", F.col("doc_id")) < share)


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring words, once per text, so that a text that repeats itself doesn't outweigh others."""
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            found = [np.zeros((2, 0), np.uint64)]
            for text in texts:
                second = words(text).hashes
                first = np.append(np.uint64(0), second[:-1]) if len(second) else second
                once = np.unique(_pair(first, second), return_index=True)[1]
                found.append(np.stack([first[once], second[once]]))
            first, second = np.concatenate(found, axis=1).view(np.int64)
            rows = pd.DataFrame({"first": first, "second": second}).groupby(["first", "second"], as_index=False).size()
            yield pd.DataFrame({"first": rows["first"], "second": rows["second"], "toxic": rows["size"] * int(toxic == 1),
                                "ordinary": rows["size"] * int(toxic != 1)})


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", texts_per_class: int = 8000) -> ToxicityModel:
    """Train on the labelled documents.

    The class models read at most ``texts_per_class`` labelled texts of each class, drawn by a
    hash; their backoff counts come from every text of ``docs``.  A quarter of the drawn texts is
    kept out of the counts and used to turn ratios into probabilities.  Rows without label or
    text are skipped; without both classes the model gives every text the share of toxic labels.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).dropna().distinct()
    drawn = _balanced(known, texts_per_class)
    texts = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                        .join(F.broadcast(drawn), "doc_id").dropna(), "toxicity-texts")
    held = unit_draw("calibrate", F.col("doc_id")) < 0.25

    pairs = materialize(
        texts.filter(~held).select("text", "toxic")
        .mapInPandas(_count_pairs, "first long, second long, toxic long, ordinary long")
        .groupBy("first", "second").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")),
        "toxicity-pairs")
    columns = ("toxic", "ordinary")
    before = pairs.groupBy(F.col("second").alias("word")).agg(*(F.count_if(F.col(c) > 0).alias(c) for c in columns))
    after = pairs.groupBy(F.col("first").alias("word")).agg(F.count("*").alias("after"))
    table = before.join(after, "word", "full").fillna(0).filter("toxic + ordinary + after > 3").toPandas()
    often = pairs.filter(F.col("toxic") + F.col("ordinary") > _SHARED).toPandas()
    totals = pairs.agg(*(F.count_if(F.col(c) > 0).alias(c) for c in columns), F.count_distinct("second").alias("words")).first()

    buckets = document_frequencies(docs, text, _BITS).toPandas()
    shared = np.zeros(1 << _BITS)
    shared[buckets["bucket"]] = buckets["docs"] / max(1, buckets["docs"].sum())

    keys, order = _sorted(table["word"].to_numpy(np.int64).view(np.uint64))
    table = table.iloc[order]
    general = _SHARED + _DISCOUNT * totals["words"] * shared[(keys & np.uint64((1 << _BITS) - 1)).astype(np.int64)]
    chances = np.column_stack([(np.clip(table[c] - _DISCOUNT, 0, None) + general) / max(1, totals[c]) for c in columns])
    first, second = (often[c].to_numpy(np.int64).view(np.uint64) for c in ("first", "second"))
    pair_keys, order = _sorted(_pair(first, second))
    counts = np.clip(often[list(columns)].to_numpy(float)[order] - _DISCOUNT, 0, None) + _SHARED
    backoffs = _DISCOUNT * np.maximum(table["after"].to_numpy(float), 1)
    firsts, at = np.repeat(backoffs[:, None], 2, axis=1), _find(keys, first[order])
    np.add.at(firsts, at[at < len(keys)], counts[at < len(keys)])
    model = ToxicityModel(keys, np.append(chances, [[1, 1]], axis=0), np.append(backoffs, 1), np.append(firsts, [[1, 1]], axis=0),
                          pair_keys, np.append(counts, [[0, 0]], axis=0), np.zeros(3))
    return replace(model, weights=_calibrate(model, texts.filter(held), known))


def _calibrate(model: ToxicityModel, held: DataFrame, labels: DataFrame) -> np.ndarray:
    """Logistic weights of the two features, with the classes weighed as all labels have them."""
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    prior = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    shipped = held.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<window:double,whole:double>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shipped.value.features(t) for t in texts], columns=["window", "whole"])

    rows = held.select("toxic", features("text").alias("f")).select("toxic", "f.*").toPandas()
    base = np.array([np.log(prior / (1 - prior)), 0, 0])
    if rows["toxic"].nunique() < 2:
        return base
    x = np.column_stack([np.ones(len(rows)), rows["window"], rows["whole"]])
    y = (rows["toxic"] == 1).to_numpy(float)
    importance = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    weights = base.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (y - p)) - 0.01 * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def toxicity(model: Broadcast[ToxicityModel], text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL and empty texts have no sign of it."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) for t in texts], dtype=float)

    return score(text)
