"""Hard negatives: for an anchor and a row like it, near rows with another label.

Every vector is stored with one bit for each of its rotated components, and with how well these
bits align with it.  Counting bits that a coarse copy of an anchor shares with a code estimates
their inner product; the parts that neither code describes bound the error, by the inequality of
Cauchy and Schwarz.  Only pairs whose interval reaches the best found so far are scored, in whole
numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Levels of a coarse anchor component, as a number of bits.
_PLANES = 6
#: Anchors that go to all tasks at once, some 600 bytes each for 64 components.
_ANCHORS_AT_ONCE = 1 << 15
_ANCHOR_BLOCK, _ROW_BLOCK = 128, 2048
#: Whole numbers beyond this are taken as this, so that 2**16 products add up to 63 bits.
_LARGEST = (1 << 23) - 1


class Codes(NamedTuple):
    """Bits of rotated vectors, their alignment, the length of the rest and of the whole."""

    bits: np.ndarray
    align: np.ndarray
    rest: np.ndarray
    length: np.ndarray


def _rotated(vectors: np.ndarray) -> np.ndarray:
    size = vectors.shape[1]
    return vectors @ np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """The last axis of a boolean array as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> Codes:
    turned = _rotated(vectors.astype(float))
    align = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    square = (turned**2).sum(axis=1)
    return Codes(_packed(turned > 0), align, np.sqrt(np.maximum(square - align**2, 0)), np.sqrt(square))


class Coarse(NamedTuple):
    """Anchors with rotated components in ``2**_PLANES`` levels, one bit plane after the other."""

    planes: np.ndarray
    low: np.ndarray
    step: np.ndarray
    total: np.ndarray
    square: np.ndarray
    error: np.ndarray


def coarse(vectors: np.ndarray) -> Coarse:
    turned = _rotated(vectors.astype(float))
    low = turned.min(axis=1, initial=0)
    step = np.maximum(turned.max(axis=1, initial=0) - low, 1e-9) / ((1 << _PLANES) - 1)
    levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
    near = low[:, None] + levels * step[:, None]
    planes = np.stack([_packed(levels >> n & 1 == 1) for n in range(_PLANES)], axis=1)
    return Coarse(planes, low, step, near.sum(axis=1), (near**2).sum(axis=1), np.sqrt(((turned - near)**2).sum(axis=1)))


def bounds(anchors: Coarse, codes: Codes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with each coded vector of ``size``."""
    shared = np.zeros((len(anchors.low), len(codes.align)))
    for n in range(_PLANES):
        shared += np.bitwise_count(anchors.planes[:, n, None] & codes.bits).sum(axis=2, dtype=np.int32) * float(1 << n)
    set_bits = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int32)
    along = (2 * (anchors.low[:, None] * set_bits + anchors.step[:, None] * shared) - anchors.total[:, None]) / np.sqrt(size)
    middle = along * codes.align
    width = np.sqrt(np.maximum(anchors.square[:, None] - along**2, 0)) * codes.rest + anchors.error[:, None] * codes.length
    width += 1 + 1e-9 * np.sqrt(anchors.square)[:, None] * codes.length  # more than rounding can lose
    return middle - width, middle + width


class Wanted(NamedTuple):
    """What to find for anchors: rows of the same or another label, with scores in some ranges."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    count: int


def _best(found: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` columns ``goal, score, id`` of each goal: high scores, then small ids."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.flatnonzero(np.diff(found[0], prepend=-1))
    place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1]))
    return found[:, place < count]


def _search(wanted: Wanted, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best rows of a partition for each range of each anchor, as ``goal, score, id``.

    A goal is the number of an anchor times the number of ranges, plus that of the range.
    """
    ranges, size = wanted.low.shape[1], wanted.vectors.shape[1]
    near, floor, found = coarse(wanted.vectors), wanted.low.copy(), np.zeros((3, 0), np.int64)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            rows = batch[labels == label]
            chosen = np.flatnonzero((wanted.labels == label) == wanted.same)
            for start in range(0, len(rows), _ROW_BLOCK):
                part = rows.iloc[start:start + _ROW_BLOCK]
                ids, vectors = part["vec_id"].to_numpy(), np.stack(part["vector"])
                codes = Codes(np.stack(part["bits"]).view(np.uint64), *(part[c].to_numpy() for c in Codes._fields[1:]))
                new = [found]
                for at in range(0, len(chosen), _ANCHOR_BLOCK):
                    own = chosen[at:at + _ANCHOR_BLOCK]
                    least, most = bounds(Coarse(*(x[own] for x in near)), codes, size)
                    open_ = np.zeros(least.shape, bool)
                    for r in range(ranges):
                        open_ |= (most >= floor[own, r, None]) & (least <= wanted.high[own, r, None])
                    a, b = np.nonzero(open_ & (wanted.ids[own, None] != ids))
                    a = own[a]
                    scores = np.einsum("ij,ij->i", wanted.vectors[a], vectors[b])
                    for r in range(ranges):
                        fits = (scores >= floor[a, r]) & (scores <= wanted.high[a, r])
                        new.append(np.stack([a[fits] * ranges + r, scores[fits], ids[b[fits]]]))
                found = _best(np.concatenate(new, axis=1), wanted.count)
                full = np.flatnonzero(np.bincount(found[0], minlength=floor.size) == wanted.count)
                last = np.searchsorted(found[0], full, "right") - 1
                floor.reshape(-1)[full] = found[1][last]
    yield pd.DataFrame(dict(zip(("goal", "score", "id"), found)))


def _found(index: DataFrame, wanted: Wanted) -> DataFrame:
    """``goal, score, id, rank`` over all partitions of the index."""
    sent: Broadcast[Wanted] = index.sparkSession.sparkContext.broadcast(wanted)
    parts = index.mapInPandas(lambda batches: _search(sent.value, batches), "goal long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("goal").orderBy(F.desc("score"), "id"))
    return parts.withColumn("rank", rank).filter(F.col("rank") <= wanted.count)


def build_index(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: float = 256.0) -> DataFrame:
    """``vec_id, label, vector`` in whole numbers with the code of each vector, stored.

    Components are ``floor(scale * x)``.  Rows with a NULL id, label or vector, or with a component
    that is NULL or not finite, are left out.  Shorter vectors are filled up with zeros.
    """
    sound = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(F.col(vector), lambda x: F.greatest(F.lit(float(-_LARGEST)), F.least(
        F.lit(float(_LARGEST)), F.floor(F.lit(scale) * x.cast("double")).cast("double"))).cast("long"))
    kept = (rows.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).filter(sound)
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), whole.alias("vector")))
    size = max(1, kept.agg(F.max(F.size("vector"))).first()[0] or 0)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.zeros((len(batch), size), np.int64)
            for n, v in enumerate(batch["vector"]):
                vectors[n, :len(v)] = v
            codes = encode(vectors)
            yield batch.assign(vector=list(vectors), bits=list(codes.bits.view(np.int64)), align=codes.align, rest=codes.rest, length=codes.length)

    return materialize(kept.mapInPandas(coded, "vec_id long, label long, vector array<long>, bits array<long>, align double, rest double, length double"), "vector-codes")


def hard_negatives(index: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``index`` comes from :func:`build_index`, ``anchors`` are some of its rows.  An anchor's positives
    are the rows of its label with the highest inner products.  For each of them, the negatives are
    the best rows of other labels with ``least`` to ``most`` percent of its score; a negative score has
    none.  Equal scores go by id, and rows with the anchor's id are never its partners.

    All rows are read for some thousand anchors at a time, which every task gets.
    """
    spark, out = index.sparkSession, []
    parts = -(-anchors.count() // _ANCHORS_AT_ONCE)
    for part in range(parts):
        chosen = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).select("vec_id", "label", "vector").toPandas()
        if not len(chosen):
            continue
        ids, labels, vectors = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), np.stack(chosen["vector"])
        every = np.full((len(ids), 1), np.iinfo(np.int64).max)
        like = _found(index, Wanted(ids, labels, vectors, -every, every, True, positives)).toPandas()
        goal, place = like["goal"].to_numpy(), like["rank"].to_numpy() - 1
        low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        low[goal, place] = -(-like["score"] * least // 100)
        high[goal, place] = like["score"] * most // 100
        unlike = _found(index, Wanted(ids, labels, vectors, low, high, False, negatives))
        like = like.assign(anchor_id=ids[goal], goal=goal * positives + place)[["goal", "anchor_id", "id", "score"]]
        pairs = spark.createDataFrame(like, "goal long, anchor_id long, positive_id long, positive_score long")
        out.append(materialize(unlike.join(pairs, "goal").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    if not out:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = out[0]
    for more in out[1:]:
        result = result.union(more)
    return result
