"""Find known licenses and their notices in texts, also edited or cut ones.

Winnowed fingerprints of the notices form an inverted index.  Fingerprints found in a text pick a
notice and a place; a banded alignment of the words there gives the matched span and how much of
the notice it covers.  Of relatives that match the same place, the one with most matched words wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import shingles, words
from .license_texts import NOTICES

_GRAM, _WINDOW, _BAND = 3, 2, 6
#: Notices with fewer words must match word for word: one word may name another license.
_SHORT = 16
_FOUND = "array<struct<license:string,start:int,end:int,coverage:double>>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the rightmost least hash of every window of ``window`` grams."""
    if len(grams) <= window:
        return np.array([len(grams) - 1 - int(grams[::-1].argmin())]) if len(grams) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)
    return np.unique(np.arange(len(views)) + window - 1 - views[:, ::-1].argmin(axis=1))


def align(notice: np.ndarray, text: np.ndarray, shift: int, band: int = _BAND) -> tuple[int, int, int]:
    """Matched words, and first and last matched word of ``text``, of the best local alignment.

    Word ``i`` of the notice meets words ``i + shift - band`` to ``i + shift + band`` of the text.  A match
    gains two, a changed, missing or added word loses one.
    """
    best, rows = (0, 0, 0, 0), {}
    for i, word in enumerate(notice):
        line = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            score, matched, first, _ = rows.get(j - 1, (0, 0, j, j))
            same = bool(text[j] == word)
            options = [(score + (2 if same else -1), matched + same, first if score > 0 else j, j if same else _)]
            for near in (rows.get(j), line.get(j - 1)):
                if near:
                    options.append((near[0] - 1, *near[1:]))
            line[j] = max(options, key=lambda x: x[0])
            if line[j][0] <= 0:
                line[j] = (0, 0, j + 1, j + 1)
            best = max(best, line[j], key=lambda x: (x[0], x[1]))
        rows = line
    return best[1:]


def _shared_places(shifts: list[int], band: int, least: int) -> list[int]:
    """The middle of every run of shifts, at most ``band`` apart, that ``least`` fingerprints share."""
    ordered, at, out = np.sort(shifts), 0, []
    while at < len(ordered):
        end = int(np.searchsorted(ordered, ordered[at] + band, "right"))
        if end - at >= least:
            out.append(int(ordered[(at + end) // 2]))
        at = end
    return out


class NoticeIndex:
    """Inverted index from fingerprint to notice and place in it."""

    def __init__(self, notices: dict[str, list[str]]):
        self.notices = [(name, words(text).hashes) for name, texts in notices.items() for text in texts]
        places: dict[int, list[tuple[int, int]]] = {}
        for n, (_, hashes) in enumerate(self.notices):
            grams = shingles(hashes, _GRAM)
            for at in winnow(grams, _WINDOW):
                places.setdefault(int(grams[at]), []).append((n, int(at)))
        self.places, self.keys = places, np.sort(np.fromiter(places, np.uint64, len(places)))

    def search(self, text: str | None, least_coverage: float) -> list[dict]:
        """Non-overlapping matches in the order of the text; the one with more matched words wins."""
        hashes, starts, ends = words(text)
        if len(hashes) < _GRAM:
            return []
        grams = shingles(hashes, _GRAM)
        near = np.searchsorted(self.keys, grams)
        hits = np.flatnonzero(self.keys[np.minimum(near, len(self.keys) - 1)] == grams)
        shifts: dict[int, list[int]] = {}
        for at in hits.tolist():
            for n, place in self.places[int(grams[at])]:
                shifts.setdefault(n, []).append(at - place)
        found = []
        for n, near in shifts.items():
            name, notice = self.notices[n]
            band = max(_BAND, len(notice) // 16)
            for shift in _shared_places(near, band, 1 + len(notice) // 32):
                low = max(0, shift - band)
                matched, first, last = align(notice, hashes[low:max(0, shift + len(notice) + band)], shift - low, band)
                exact = matched == len(notice) == last - first + 1
                if exact or len(notice) >= _SHORT and matched >= least_coverage * len(notice):
                    found.append((-matched, -matched / len(notice), low + first, low + last, name))
        kept: list[tuple] = []
        for x in sorted(found):
            if all(x[3] < y[2] or y[3] < x[2] for y in kept):
                kept.append(x)
        return [{"license": x[4], "start": int(starts[x[2]]), "end": int(ends[x[3]]), "coverage": float(-x[1])}
                for x in sorted(kept, key=lambda x: x[2])]


def license_spans(text: Column, notices: dict[str, list[str]] | None = None, least_coverage: float = 0.7) -> Column:
    """``array<struct(license, start, end, coverage)>`` of a text, in code points.

    NULL and empty texts have none.
    """
    index = NoticeIndex(notices or NOTICES)

    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([index.search(t, least_coverage) for t in texts], dtype=object)

    return search(text)


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, license, start, end, coverage``: one row per notice found."""
    return docs.select(F.col(doc_id).alias("doc_id"), license_spans(F.col(text)).alias("found")).select("doc_id", F.inline("found"))
