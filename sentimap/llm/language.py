"""Language identification with a bit-sliced Bloom filter of character trigrams.

The filter has one row per hash position and one bit per language in each row.  Looking up a
trigram ANDs a few rows and so returns every language that uses it at once.  A text goes to the
language with the most hits, after taking off the hits that its filter gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import BLOCK, code_points, letters, mix

UNKNOWN = "und"
_PROBES = 3


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of all character trigrams around a letter, in blocks.

    Letters count without case; digits, marks of punctuation and spaces all count as a gap.
    """
    table = letters()
    for at in range(0, len(text or ""), BLOCK):
        c = np.zeros(min(BLOCK, len(text) - at) + 2, np.uint64)
        near = text[max(at - 1, 0):at + BLOCK + 1]
        points = table.take(code_points(near), mode="clip")
        first = int(at == 0)
        c[first:first + len(points)] = points[:len(c) - first]
        middle = c[1:-1] > 0
        yield mix((c[:-2] << np.uint64(42) | c[1:-1] << np.uint64(21) | c[2:])[middle])


@dataclass
class LanguageFilter:
    """``rows[p]`` holds a bit per language, in words of 64 languages; ``chance[l]`` is the
    share of foreign trigrams that the bits of language ``l`` let through.  ``usual`` is the language
    of most labelled texts."""

    languages: list[str]
    rows: np.ndarray
    chance: np.ndarray
    usual: str = UNKNOWN

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        """``grams[i]`` belongs to language number ``owners[i]``."""
        most = int(np.bincount(owners, minlength=1).max()) if len(owners) else 0
        size = 1 << max(10, (16 * most).bit_length())
        rows = np.zeros((size, -(-len(languages) // 64) or 1), np.uint64)
        for p in cls._positions(grams, size):
            np.bitwise_or.at(rows, (p, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = [np.mean(cls._bit(rows, n)) for n in range(len(languages))]
        return cls(languages, rows, np.array(filled) ** _PROBES)

    @staticmethod
    def _positions(grams: np.ndarray, size: int) -> list[np.ndarray]:
        step = (grams >> np.uint64(32)) | np.uint64(1)
        return [((grams + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)
                for k in range(_PROBES)]

    @staticmethod
    def _bit(rows: np.ndarray, language: int) -> np.ndarray:
        return rows[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)

    def hits(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of trigrams, and per language how many of them it uses, corrected for chance."""
        total, found = 0, np.zeros(len(self.languages))
        for grams in trigrams(text):
            total += len(grams)
            masks = np.bitwise_and.reduce([self.rows[p] for p in self._positions(grams, len(self.rows))])
            found += [self._bit(masks, n).sum() for n in range(len(self.languages))]
        return total, np.clip((found - total * self.chance) / (1 - self.chance), 0, None)

    def decide(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share of all corrected hits, and the share of trigrams it explains."""
        total, hits = self.hits(text)
        if not total or not len(hits) or not hits.max() > 0:
            return UNKNOWN, 0.0, 0.0
        best = int(hits.argmax())
        return self.languages[best], float(hits[best] / hits.sum()), float(min(1, hits[best] / total))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  texts_per_language: int = 2000, least_share: float = 1e-5,
                  least_ratio: float = 0.3) -> LanguageFilter:
    """Learn which trigrams each language uses.

    At most about ``texts_per_language`` different texts of a language are read, drawn by a hash
    of the text.  A trigram belongs to a language if it makes up ``least_share`` of its trigrams
    (so at most ``1 / least_share`` can) and is at least ``least_ratio`` times as frequent there
    as in the language that uses it most.  Rows with a NULL text or language teach nothing, and
    no rows at all give a filter that knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, texts_per_language / counts[name])).otherwise(share)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(g for t in texts for g in trigrams(t))]),
                                     return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": n})

    grams = (rows.filter(drawn).distinct().mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = (grams.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
              .filter(F.col("share") >= least_share))
    kept = shares.toPandas()
    kept = kept[kept["share"] >= least_ratio * kept.groupby("gram")["share"].transform("max")]
    owners = kept["lang"].map({name: n for n, name in enumerate(languages)}).to_numpy(np.int64)
    model = LanguageFilter.build(languages, kept["gram"].to_numpy(np.int64).view(np.uint64), owners)
    return replace(model, usual=max(languages, key=counts.get, default=UNKNOWN))


def identify(model: LanguageFilter, text: Column, guess: bool = False) -> Column:
    """``struct(lang, score, coverage)`` of a text.

    ``lang`` is ``und``, with zeros, for NULL, texts without letters and unknown writing.  With
    ``guess``, unknown writing gets the language of most labelled texts instead.
    """

    @F.pandas_udf("lang string, score double, coverage double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.decide(t) for t in texts], columns=["lang", "score", "coverage"])
        if guess:
            unknown = [lang == UNKNOWN and any(map(str.isalpha, t or "")) for lang, t in zip(found["lang"], texts)]
            found.loc[unknown, "lang"] = model.usual
        return found

    return decide(text)


def keep_known_languages(docs: DataFrame, model: LanguageFilter, text: str = "text",
                         least_coverage: float = 0.1) -> DataFrame:
    """Rows written in a language of the model; it must explain ``least_coverage`` of a text."""
    found = identify(model, F.col(text))
    return docs.filter((found["lang"] != UNKNOWN) & (found["coverage"] >= least_coverage))
