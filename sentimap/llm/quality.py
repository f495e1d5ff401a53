"""Learn text quality without labels, from heuristics that overlap and err.

Each heuristic votes for good, for bad, or not at all.  Expectation-maximisation finds how far to
trust each from how they agree over the whole corpus.  The labels that follow train a hashed linear
scorer, which also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .hashing import BLOCK, code_points, lower_case, mix, words

#: Measure, and the ranges in which a heuristic votes for good and for bad text.
RULES = {
    "symbols": ((0.0, 0.06), (0.1, 1.0)),
    "capitals": ((0.0, 0.1), (0.3, 1.0)),
    "different_words": ((0.6, 1.0), (0.0, 0.4)),
    "repeated_neighbours": ((0.0, 0.03), (0.2, 1.0)),
    "repeated_lines": ((0.0, 0.1), (0.3, 1.0)),
    "word_length": ((3.0, 8.0), (12.0, np.inf)),
    "digits": ((0.0, 0.1), (0.25, 1.0)),
    "lone_marks": ((0.0, 0.05), (0.15, 1.0)),
}
_HASHED = 256
_WIDTH = _HASHED + 16 * len(RULES)


def measures(text: str | None) -> np.ndarray | None:
    """The measures that ``RULES`` judge, or None for a text without words.

    The share of different words is taken per stretch of 200 words, so long texts aren't worse.
    """
    hashes, starts, ends = words(text)
    if not len(hashes):
        return None
    lower, symbols, capitals, digits = lower_case(), 0, 0, 0
    for at in range(0, len(text), BLOCK):
        points = code_points(text[at:at + BLOCK])
        low = lower.take(points, mode="clip")
        space = (points == 32) | (points >= 9) & (points <= 13)
        symbols += int(((low == 0) & ~space).sum())
        capitals += int(((low > 0) & (low != points)).sum())
        digits += int(((points >= 48) & (points <= 57)).sum())
    stretch = np.arange(len(hashes), dtype=np.uint64) // np.uint64(200)
    different = len(np.unique(mix(hashes + stretch)))
    lines = [x for x in text.split("\n") if x.strip()]
    tokens = text.split()
    return np.array([symbols / len(text), capitals / len(text), different / len(hashes),
                     float((hashes[1:] == hashes[:-1]).sum()) / len(hashes), 1 - len(set(lines)) / max(1, len(lines)),
                     float((ends - starts).mean()), digits / len(text), sum(len(t) == 1 and not t.isalnum() for t in tokens) / max(1, len(tokens))])


def votes(values: np.ndarray | None) -> str:
    """One character per heuristic: ``+`` good, ``-`` bad, ``0`` silent."""
    if values is None:
        return "0" * len(RULES)
    return "".join("+" if good[0] <= v <= good[1] else "-" if bad[0] <= v <= bad[1] else "0"
                   for v, (good, bad) in zip(values, RULES.values()))


def features(text: str | None) -> np.ndarray:
    """Shares of hashed character pairs, and in which of 16 ranges each measure lies."""
    out = np.zeros(_WIDTH, np.float32)
    values = measures(text)
    if values is None:
        return out
    for at in range(0, len(text), BLOCK):
        points = code_points(text[at:at + BLOCK + 1]).astype(np.uint64)
        kinds = np.where(lower_case().take(points, mode="clip") > 0, np.where(points < 91, 1, 2), points)
        pairs = mix(kinds[:-1].astype(np.uint64) << np.uint64(21) | kinds[1:].astype(np.uint64))
        out[:_HASHED] += np.bincount((pairs % np.uint64(_HASHED)).astype(np.int64), minlength=_HASHED)
    out[:_HASHED] = np.sqrt(out[:_HASHED] / max(1, len(text)))
    scale = np.where(values > 1, np.log2(values + 1), values * 15)
    out[_HASHED + 16 * np.arange(len(values)) + np.clip(scale, 0, 15).astype(np.int64)] = 1
    return out


def estimate(patterns: list[str], counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of good text per vote pattern, and the accuracy of each heuristic.

    Heuristics are taken to err independently given the true label.  The first guess is that two
    votes for bad make a bad text, since each looks for another fault.  Counts are smoothed, so a heuristic is never trusted wholly.
    """
    table = np.array([["-0+".index(v) for v in p] for p in patterns]).reshape(len(patterns), -1)
    good = 1 / (1 + np.exp(3 * ((table == 0).sum(axis=1) - 1.5)))
    for _ in range(steps):
        weights = np.stack([counts * (1 - good), counts * good])
        shares = np.stack([[np.bincount(column, w, minlength=3) + 1 for column in table.T] for w in weights])
        shares /= shares.sum(axis=2, keepdims=True)
        prior = np.log((weights.sum(axis=1) + 1) / (counts.sum() + 2))
        logs = prior[:, None] + np.log(shares)[:, np.arange(table.shape[1]), table].sum(axis=2)
        good, before = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))), good
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    right = np.stack([counts * (1 - good), counts * good])
    hits = (right[0][:, None] * (table == 0) + right[1][:, None] * (table == 2)).sum(axis=0)
    return good, hits / np.maximum((counts[:, None] * (table != 1)).sum(axis=0), 1)


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    def score(self, text: str | None) -> float:
        if not len(words(text).hashes):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.weights @ features(text) + self.intercept, -30, 30))))


def fit_quality(docs: DataFrame, text: str = "text", texts: int = 20_000) -> QualityModel:
    """Estimate the heuristics over all rows, then train the scorer on about ``texts`` of them.

    The vote patterns of every text are counted, of which there are ``3 ** len(RULES)`` at most.
    The texts for the scorer are drawn by a hash, and each counts for both labels by their
    probability.  An empty table gives a model that finds every text middling.
    """

    @F.pandas_udf("string")
    def vote(values: pd.Series) -> pd.Series:
        return pd.Series([votes(measures(t)) for t in values], dtype=object)

    @F.pandas_udf("array<float>")
    def vector(values: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in values], dtype=object)

    body = F.col(text).alias("text")
    rows = docs.select(body).filter(F.trim("text") != "")
    seen = rows.groupBy(vote("text").alias("votes")).count().toPandas()
    total = int(seen["count"].sum())
    if not total:
        return QualityModel(np.zeros(_WIDTH), 0.0, dict.fromkeys(RULES, 0.5))
    good, accuracies = estimate(list(seen["votes"]), seen["count"].to_numpy(float))
    known = F.create_map(*(F.lit(x) for pair in zip(seen["votes"], good.tolist()) for x in pair))
    drawn = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1.0, texts / total) * (1 << 30)).distinct()
    sample = materialize(drawn.select(vector("text").alias("features"), F.element_at(known, vote("text")).alias("good")), "quality-sample")
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    labelled = sample.select(array_to_vector("features").alias("features"), both.alias("x")).select("features", "x.*").filter("weight > 0.001")
    names = dict(zip(RULES, accuracies.tolist()))
    if labelled.select("label").distinct().count() < 2:
        return QualityModel(np.zeros(_WIDTH), 5.0 if good.mean() > 0.5 else -5.0, names)
    fitted = LogisticRegression(weightCol="weight", maxIter=30, regParam=0.001).fit(labelled)
    return QualityModel(fitted.coefficients.toArray(), fitted.intercept, names)


def quality(model: QualityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; 0 for NULL and texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return score(text)
