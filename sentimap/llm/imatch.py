"""I-Match fingerprints: hashes of the words of a text that are neither common nor rare.

Words whose share of documents lies in a band form the lexicon.  A fingerprint holds one hash for
each of several random subsets of it, so a small edit leaves most hashes as they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frequencies import document_frequencies
from .hashing import mix, words

_BITS = 20
_SUBSETS = 24
#: Factors that put the lexicon into another random order for each subset.
_ORDERS = mix(np.arange(1, _SUBSETS + 1, dtype=np.uint64))[:, None] | np.uint64(1)
_NONE = "0000"


def fit_lexicon(docs: DataFrame, text: str = "text", least: float = 0.0005, most: float = 0.2) -> np.ndarray:
    """Which hash buckets hold words that occur in a share of ``least`` to ``most`` of all texts.

    At most (different words per text) / ``least`` buckets can, whatever the size of the corpus.
    """
    total = docs.count()
    rows = (document_frequencies(docs, text, _BITS)
            .filter((F.col("docs") >= max(2, least * total)) & (F.col("docs") <= most * total)).select("bucket").toPandas())
    lexicon = np.zeros(1 << _BITS, bool)
    lexicon[rows["bucket"].to_numpy(np.int64)] = True
    return lexicon


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """Two hex digits for the level, then four for each subset on this level and on the next.

    A subset of level ``n`` has a ``2**-n``th of the lexicon.  The level follows the number of
    lexicon words in the text, so that a subset has about one of them, in short and long texts.
    A text without lexicon words gets level ``ff`` and one hash of all its words.
    """
    found = np.unique(words(text).hashes)
    terms = found[lexicon[(found & np.uint64((1 << _BITS) - 1)).astype(np.int64)]]
    if not len(terms):
        return f"ff{int(mix(found).sum()):016x}"
    level = int(np.log2(len(terms)))
    draws = mix(terms * _ORDERS)
    out = [f"{level:02x}"]
    for n in (level, level + 1):
        chosen = draws <= np.uint64((1 << 64 - n) - 1)
        sums = mix(np.where(chosen, draws, np.uint64(0)).sum(axis=1)) % np.uint64(65535) + np.uint64(1)
        out += [f"{int(s):04x}" if any_ else _NONE for s, any_ in zip(sums, chosen.any(axis=1))]
    return "".join(out)


def likeness(a: str | None, b: str | None) -> float:
    """Share of equal subset hashes on the levels that both fingerprints have, from 0 to 1.

    Subsets that are empty on both sides say nothing.  Equal fingerprints are wholly alike.
    """
    if a is None or b is None or a == b:
        return float(a == b and a is not None)
    first, second = int(a[:2], 16), int(b[:2], 16)
    if 255 in (first, second):
        return 0.0
    equal = seen = 0
    for level in {first, first + 1} & {second, second + 1}:
        x, y = (s[2 + 4 * _SUBSETS * (level - n):][:4 * _SUBSETS] for s, n in ((a, first), (b, second)))
        pairs = [(x[k:k + 4], y[k:k + 4]) for k in range(0, 4 * _SUBSETS, 4)]
        seen += sum(p != (_NONE, _NONE) for p in pairs)
        equal += sum(p[0] == p[1] != _NONE for p in pairs)
    return equal / seen if seen else 0.0


def fingerprints(lexicon: Broadcast[np.ndarray], text: Column) -> Column:
    """Fingerprint of a text; NULL counts as empty."""

    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, lexicon.value) for t in texts], dtype=object)

    return compute(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """``likeness`` of two fingerprint columns."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p, q) for p, q in zip(x, y)], dtype=float)

    return compare(a, b)
