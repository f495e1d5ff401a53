"""Words of a text as 64-bit hashes, computed with array operations instead of per-word Python.

A word is a run of letters, digits and combining marks, compared without case.  Every function
takes whole texts of any length and works on blocks of them, so memory stays bounded.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np

BLOCK = 1 << 18
#: Code points from here on hold no letters or digits.
_LAST = 0x323B0
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Hashes of a text's words in order, and the code-point range of each."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """The lower-case code point of every word character; 0 for all other characters."""
    table = np.zeros(_LAST + 1, np.uint64)
    for point in range(_LAST):
        c = chr(point)
        if c.isalnum() or unicodedata.category(c)[0] == "M":
            table[point] = ord(c.lower()[0])
    return table


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """As ``lower_case``, without digits and marks."""
    table = lower_case().copy()
    table[[p for p in np.flatnonzero(table) if not chr(p).isalpha()]] = 0
    return table


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = lower_case()
    codes = np.where(lower > 0, mix(lower * np.uint64(_BASE)) | np.uint64(1), np.uint64(0))
    powers, inverse = np.ones((2, BLOCK), np.uint64)
    powers[1:], inverse[1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return codes, np.cumprod(powers), np.cumprod(inverse)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def words(text: str | None) -> Words:
    """All words of ``text``; NULL and wordless texts give empty arrays.

    A block ends where a word ends, so only a word of more than ``BLOCK`` characters is cut.
    """
    codes, powers, inverse = _tables()
    found, at, size = [], 0, len(text or "")
    while at < size:
        block = codes.take(code_points(text[at:at + BLOCK]), mode="clip")
        if at + len(block) < size and len(gaps := np.flatnonzero(block == 0)):
            block = block[:gaps[-1] + 1]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = block != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[:len(block)], out=sums[1:])
        found.append((mix((sums[ends] - sums[starts]) * inverse[starts]), starts + at, ends + at))
        at += len(block)
    if not found:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(*(found[0] if len(found) == 1 else map(np.concatenate, zip(*found))))


def shingles(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Hash of every run of ``width`` words; a shorter text is one shingle of all its words."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    out = hashes[:count] + np.uint64(width)
    for k in range(1, width):
        out = out * np.uint64(_BASE) + hashes[k:k + count]
    return mix(out)
