"""Find the test items of benchmarks inside documents.

Items are partitioned by size, and a document is cut into overlapping windows that fit each size,
so a short item has a large share of one window however long the document is.  MinHash signatures
of windows and items pick candidates, and shared word shingles confirm them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import mix, shingles, words

_HASHES = 32
_SMALLEST = 8
#: Items of so few shingles are looked up by the shingles themselves.
_BRIEF = 2
_PIECE = 1 << 15
#: Odd factors: each puts the lower half of the shingle hashes into another order.
_ORDERS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | np.uint32(1)
_NUMBERS = np.arange(_HASHES, dtype=np.uint32)[:, None] * np.uint32(0x9E3779B9)


def _size_class(count: int) -> int:
    """The smallest of 8, 16, 32, ... that holds ``count`` shingles."""
    return max(_SMALLEST, 1 << (count - 1).bit_length())


class ItemIndex:
    """MinHash index of test items, one partition per size class."""

    def __init__(self, ids: list[int], texts: list[str], width: int = 5):
        self.width, self.ids, self.items = width, [], []
        for item, text in zip(ids, texts):
            hashes = words(text).hashes
            if len(hashes) >= width:
                self.ids.append(item)
                self.items.append(np.unique(shingles(hashes, width)))
        self.partitions = {}
        brief = [(x, n) for n, item in enumerate(self.items) if len(item) <= _BRIEF for x in item.tolist()]
        self.brief = np.array(sorted(brief), np.uint64).reshape(-1, 2)
        sizes = np.array([_size_class(len(x)) if len(x) > _BRIEF else 0 for x in self.items], np.int64)
        for size in np.unique(sizes[sizes > 0]):
            members = np.flatnonzero(sizes == size)
            least = np.stack([(self.items[m].astype(np.uint32) * _ORDERS).min(axis=1) for m in members])
            keys = (least + _NUMBERS.T).ravel()
            order = np.argsort(keys, kind="stable")
            low = np.zeros(1 << 20, bool)
            low[keys & np.uint32((1 << 20) - 1)] = True
            self.partitions[int(size)] = keys[order], np.repeat(members, _HASHES)[order], low

    def candidates(self, parts: list[np.ndarray]) -> set[tuple[int, int]]:
        """Number of a part and of an item that share a signature value in some window.

        The shingles of all parts are laid out in one array, each part filled up to whole blocks.
        """
        longest = max(self.partitions) // 2
        blocks = [-(-len(p) // longest) for p in parts]
        owners = np.repeat(np.arange(len(parts)), blocks)
        joined = np.repeat(np.array([p[-1] for p in parts]).astype(np.uint32), np.array(blocks) * longest)
        at = 0
        for part, count in zip(parts, blocks):
            joined[at:at + len(part)] = part
            at += count * longest
        unit = min(self.partitions) // 2
        turned = np.ascontiguousarray(joined.reshape(-1, unit).T)
        least = turned[0] * _ORDERS
        for row in turned[1:]:
            np.minimum(least, row * _ORDERS, out=least)
        found: set[tuple[int, int]] = set()
        while True:
            if 2 * unit in self.partitions:
                places, items = self._look_up(2 * unit, least)
                found.update(zip(owners[places * unit // longest].tolist(), items.tolist()))
            if unit == longest:
                return found
            least = np.minimum(least[:, ::2], least[:, 1::2])
            unit *= 2

    def _look_up(self, size: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and the items they share a value with.

        A window is three half-size blocks, so it holds any item of its class in one piece.
        """
        keys, members, low = self.partitions[size]
        window = least + np.uint32(0)
        np.minimum(window[:, :-1], least[:, 1:], out=window[:, :-1])
        np.minimum(window[:, :-2], least[:, 2:], out=window[:, :-2])
        window += _NUMBERS
        order, places = np.nonzero(low[window & np.uint32((1 << 20) - 1)])
        asked = window[order, places]
        first, last = np.searchsorted(keys, asked, "left"), np.searchsorted(keys, asked, "right")
        counts = last - first
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(places, counts), members[np.repeat(first, counts) + steps]

    def search(self, texts: Iterable[str | None], threshold: float) -> Iterator[list[dict]]:
        """For each text, ``item_id, containment`` of every item that has at least ``threshold`` of
        its shingles in it.  Texts are searched together, up to ``_PIECE`` shingles at a time."""
        waiting: list[np.ndarray] = []
        for text in texts:
            hashes = words(text).hashes
            waiting.append(shingles(hashes, self.width) if len(hashes) >= self.width else hashes[:0])
            if sum(map(len, waiting)) >= _PIECE:
                yield from self._confirmed(waiting, threshold)
                waiting = []
        yield from self._confirmed(waiting, threshold)

    def _confirmed(self, texts: list[np.ndarray], threshold: float) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in texts]
        near: set[tuple[int, int]] = set()
        if len(self.brief):
            near |= {(n, int(item)) for n, own in enumerate(texts) for item in self.brief[np.isin(self.brief[:, 0], own), 1]}
        if self.partitions:
            overlap = 2 * max(self.partitions)
            pieces = [(n, own[at:at + _PIECE + overlap]) for n, own in enumerate(texts) for at in range(0, len(own), _PIECE)]
            for long in (False, True):
                group = [p for p in pieces if (len(p[1]) >= _PIECE) == long]
                for part in [[p] for p in group] if long else [group] if group else []:
                    near |= {(part[n][0], item) for n, item in self.candidates([p[1] for p in part])}
        for n, item in sorted(near):
            share = float(np.isin(self.items[item], texts[n]).mean())
            if share >= threshold:
                found[n].append({"item_id": self.ids[item], "containment": share})
        return found


def leaks(items: DataFrame, text: Column, threshold: float = 0.8, item_id: str = "item_id",
          item_text: str = "text", items_per_index: int = 50_000) -> Column:
    """``array<struct(item_id, containment)>``: the items of which a text holds ``threshold``.

    Items are read in blocks of about ``items_per_index``, each with an index of its own that is
    sent to the executors.  Items under five words, and NULL ones, are never found.  Texts that
    are NULL or under five words hold none.
    """
    known = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("body")).dropna()
    blocks = -(-known.count() // items_per_index)
    found = F.array().cast("array<struct<item_id:bigint,containment:double>>")
    for n in range(blocks):
        rows = known.filter(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == n).distinct().orderBy("item", "body").collect()
        index = items.sparkSession.sparkContext.broadcast(
            ItemIndex([r["item"] for r in rows], [r["body"] for r in rows]))
        found = F.concat(found, _searcher(index, threshold)(text))
    return found


def _searcher(index, threshold: float):
    @F.pandas_udf("array<struct<item_id:bigint,containment:double>>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([*index.value.search(texts, threshold)], dtype=object)

    return search


def contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 threshold: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment``: one row per document and test item that it holds."""
    found = docs.select(F.col(doc_id).alias("doc_id"), leaks(items, F.col(text), threshold).alias("found"))
    return found.select("doc_id", F.inline("found"))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    return docs.filter(F.size(leaks(items, F.col(text), threshold)) == 0)
