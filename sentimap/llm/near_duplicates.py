"""Near-duplicate classes of documents by the weighted Jaccard similarity of their word shingles.

A signature holds, for each of its values, the first arrival of Poisson processes that run over
the weight of each shingle.  Equal weights share arrivals, so two signatures agree in a value with
the probability of their weighted Jaccard similarity.  Bands of signature values propose partners,
and the shingle multisets of both texts decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import DEFAULT_BROADCAST_BYTES, measured_bytes
from ..session import materialize
from .components import components
from .hashing import mix, shingles, words

_BANDS, _ROWS = 24, 5
_VALUES = _BANDS * _ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 200_000
#: Pivots of a band in every round after the first.
_PIVOTS = 8
#: Pivots go on as long as this share of their comparisons gives links.
_WORTHWHILE = 0.01
_BUCKETS = 1024
#: Members of a band that one task compares with as many others.
_BLOCK = 2000


def bag(text: str | None, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, sorted, and how often each occurs."""
    return np.unique(shingles(words(text).hashes, width), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 0 if both are empty."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(common / max(1, a[1].sum() + b[1].sum() - common))


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of signature values per bag.

    A shingle of weight ``w`` has a process for each of the weight ranges 0-1, 1-2, 2-4, 4-8, ...
    that starts below ``w``.  Arrivals above ``w`` don't count.  A process ends once it is later
    than all values of its bag, so few shingles need more than one arrival.
    """
    doc = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    keys = np.concatenate([b[0] for b in bags])
    weights = np.concatenate([b[1] for b in bags]).astype(float)
    ranges = 1 + np.ceil(np.log2(weights)).astype(np.int64)
    number = np.arange(ranges.sum()) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    doc, weights = np.repeat(doc, ranges), np.repeat(weights, ranges)
    seeds = mix(np.repeat(keys, ranges) + number.astype(np.uint64) * _STEP)
    low = np.where(number > 0, 2.0 ** (number - 1), 0)
    span = np.maximum(low, 1)
    times, values = np.zeros(len(doc)), np.full(len(bags) * _VALUES, np.inf)
    while len(doc):
        seeds = seeds + _STEP
        draws = mix(seeds)
        times = times - np.log1p((draws >> np.uint64(11)) * -(2.0**-53)) / span
        draws = mix(draws + _STEP)
        slots = doc * _VALUES + ((draws & np.uint64(0xFFFFFFFF)) * np.uint64(_VALUES) >> np.uint64(32)).astype(np.int64)
        counts = low + span * ((draws >> np.uint64(32)) * 2.0**-32) < weights
        np.minimum.at(values, slots[counts], times[counts])
        going = times < values.reshape(-1, _VALUES).max(axis=1)[doc]
        doc, seeds, low, span, times, weights = (x[going] for x in (doc, seeds, low, span, times, weights))
    return values.reshape(-1, _VALUES)


def band_keys(values: np.ndarray) -> np.ndarray:
    """Hash of each band of signature values, one row per signature."""
    parts = values.view(np.uint64).reshape(-1, _BANDS, _ROWS)
    out = np.tile(np.arange(_BANDS, dtype=np.uint64), (len(parts), 1))
    for n in range(_ROWS):
        out = mix(out * _STEP + parts[:, :, n])
    return out.view(np.int64)


def _content(text: str | None, own: tuple[np.ndarray, np.ndarray]) -> tuple[int, int]:
    """128 bits that stand for the bag, or for the text itself if it has no word."""
    if not len(own[0]):
        data = hashlib.blake2b((text or "").encode("utf-8", "surrogatepass"), digest_size=16).digest()
        return tuple(np.frombuffer(data, np.int64).tolist())
    counts = own[1].astype(np.uint64)
    return tuple((mix(own[0] + np.uint64(n)) * counts).sum().view(np.int64).item() for n in (1, 2))


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        start, size = 0, 0
        for end, text in enumerate(batch["text"], 1):
            size += len(text or "") // 4
            if size >= _AT_ONCE or end == len(batch):
                part, start, size = batch.iloc[start:end], end, 0
                bags = [bag(t) for t in part["text"]]
                keys = iter(band_keys(signatures(full)) if (full := [b for b in bags if len(b[0])]) else ())
                content = [_content(t, b) for t, b in zip(part["text"], bags)]
                yield pd.DataFrame({"doc_id": part["doc_id"], "c1": [c[0] for c in content], "c2": [c[1] for c in content],
                                    "bands": [next(keys) if len(b[0]) else np.zeros(0, np.int64) for b in bags]})


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` whose texts ``a, b`` are at least that similar."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        known = lru_cache(64)(bag)
        return pd.Series([similarity(known(x), known(y)) for x, y in zip(a, b)], dtype=float)

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.filter(compare("text_a", "text_b") >= threshold).select(pairs.columns)


def _pivots(members: DataFrame, turn: int) -> DataFrame:
    """``band, main, pivots, done``: up to ``_PIVOTS`` members of each band with several classes.

    ``main`` is the class of the first pivot, most likely the largest one of the band.  A band is
    done if all its members are pivots.
    """
    flips = [F.lit((turn * _PIVOTS + n) * 0x5851F42D4C957F2D & (1 << 62) - 1) for n in range(_PIVOTS)]
    nearest = [F.min(F.struct(F.col("id").bitwiseXOR(flip).alias("key"), "id", "root")) for flip in flips]
    chosen = F.array_distinct(F.transform("nearest", lambda p: F.struct(p["id"].alias("id"), p["root"].alias("root"))))
    return (members.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.count("*").alias("size"), F.array(*nearest).alias("nearest"))
            .filter("lo < hi").select("band", F.col("nearest")[0]["root"].alias("main"), "size", chosen.alias("pivots"))
            .select("band", "main", "pivots", (F.size("pivots") == F.col("size")).alias("done")))


def _untested(members: DataFrame, pivots: DataFrame, tested: DataFrame) -> DataFrame:
    """``a, b, root_a, root_b``: members of bands with the pivots of other classes.

    Members of a band's main class only take part as pivots, so a few texts that stand apart don't
    meet all members of a large class.  A text has at most one row per band, and its pivots are
    put together before they become pairs.
    """
    apart = (members.join(pivots, "band").filter(F.col("root") != F.col("main"))
             .groupBy("id", "root").agg(F.array_distinct(F.flatten(F.collect_set("pivots"))).alias("pivots"))
             .select("id", "root", F.explode(F.filter("pivots", lambda p: p["root"] != F.col("root"))).alias("p")))
    swap = F.col("id") < F.col("p.id")
    return (apart.select(F.greatest("id", "p.id").alias("a"), F.least("id", "p.id").alias("b"),
                         F.when(swap, F.col("p.root")).otherwise(F.col("root")).alias("root_a"),
                         F.when(swap, F.col("root")).otherwise(F.col("p.root")).alias("root_b"))
            .dropDuplicates(["a", "b"]).join(tested, ["a", "b"], "left_anti"))


def outline(own: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, int, int]:
    """Weight of a bag in each of ``_BUCKETS`` hash buckets, up to 255, the weight above, and all."""
    sums = np.bincount((own[0] & np.uint64(_BUCKETS - 1)).astype(np.int64), own[1], _BUCKETS).astype(np.int64)
    low = np.minimum(sums, 255)
    return low.astype(np.uint8).tobytes(), int((sums - low).sum()), int(sums.sum())


def most_similar(x: tuple[np.ndarray, int, int], low: np.ndarray, above: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What the similarity of outline ``x`` to each of the others can't exceed."""
    common = np.minimum(x[0], low).sum(axis=1, dtype=np.int64) + np.minimum(x[1], above)
    return common / np.maximum(1, x[2] + total - common)


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        low, above, total = zip(*(outline(bag(t)) for t in batch["text"])) if len(batch) else ((), (), ())
        yield pd.DataFrame({"id": batch["id"], "low": low, "above": above, "total": total})


def _remaining(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: all pairs of a band's members in different classes that can be similar enough.

    One of the two is outside the largest class of the band.  Blocks of such members meet blocks
    of all members, so a large band is shared out, and only pairs that may be links become rows.
    """
    classes = members.groupBy("band", "root").agg(F.count("*").alias("size"))
    mixed = (classes.groupBy("band").agg(F.count("*").alias("classes"), F.sum("size").alias("size"), F.max(F.struct("size", "root")).alias("main"))
             .filter("classes > 1").select("band", F.col("main.root").alias("main"), F.ceil(F.col("size") / _BLOCK).alias("columns"),
                                           F.ceil((F.col("size") - F.col("main.size")) / _BLOCK).alias("lines")))
    present = materialize(members.join(mixed, "band"), "mixed-bands")
    outlines = (texts.join(present.select("id").distinct(), "id", "left_semi").select("id", "text")
                .mapInPandas(_outlines, "id long, low binary, above long, total long"))
    own = F.xxhash64("id")

    def cells(rows: DataFrame, apart: bool) -> DataFrame:
        mine, others = ("lines", "columns") if apart else ("columns", "lines")
        block, other = F.pmod(own, F.col(mine)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))
        return (rows.select("band", "id", "root", F.lit(apart).alias("apart"), block.alias(mine), other.alias(others))
                .select("band", "lines", "columns", "apart", "id", "root"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((2, 0), np.int64)]
        others = cell[~cell["apart"]]
        low = np.frombuffer(b"".join(others["low"]), np.uint8).reshape(-1, _BUCKETS)
        ids, roots, above, total = (others[c].to_numpy() for c in ("id", "root", "above", "total"))
        for x in cell[cell["apart"]].itertuples():
            near = np.flatnonzero((roots != x.root) & (np.minimum(total, x.total) >= threshold * np.maximum(total, x.total)))
            bound = most_similar((np.frombuffer(x.low, np.uint8), x.above, x.total), low[near], above[near], total[near])
            match = ids[near[bound >= threshold]]
            found.append(np.stack([np.maximum(match, x.id), np.minimum(match, x.id)]))
        return pd.DataFrame(dict(zip("ab", np.concatenate(found, axis=1))))

    return (cells(present.filter("root != main"), True).union(cells(present, False)).join(outlines, "id")
            .groupBy("band", "lines", "columns").applyInPandas(compare, "a long, b long").distinct())


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after the classes ``root_a, root_b`` of each link became one."""
    merged = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = merged.select(F.col("id").alias("root"), F.col("root").alias("to"))
    return materialize(roots.join(moved, "root", "left").select("id", F.coalesce("to", "root").alias("root")).union(merged), "classes")


def _candidate_texts(source: DataFrame, bands: DataFrame, signed: DataFrame) -> DataFrame:
    """The texts that share a band with others.  They stay where they are if their ids can be
    broadcast, unless rows repeat an id, of which one is enough."""
    wanted = materialize(bands.select("id").distinct(), "candidate-ids")
    small = measured_bytes(wanted) <= DEFAULT_BROADCAST_BYTES
    texts = source.join(F.broadcast(wanted) if small else wanted, "id", "left_semi")
    repeated = signed.groupBy("doc_id").count().filter("count > 1 and doc_id is not null")
    return materialize(texts if repeated.isEmpty() else texts.dropDuplicates(["id"]), "candidate-texts")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id``: one row per row of ``docs``, with the smallest id of its class.

    Texts are in one class if links of at least ``threshold`` similarity connect them.  Equal
    texts always are, also NULL, empty and wordless ones; a text of under five words is one
    shingle.  Copies are grouped before anything else, so they cost one signature row each.

    Within a band, every member is first compared with its hub, the member that shares the most
    places in bands with others: the original of many copies that differ more among themselves.
    Members of bands that still hold several classes then meet other pivots, as long as that links
    many.  At last, all pairs between the classes of a band are compared: by an upper bound of
    their similarity first, and by their texts if it reaches the threshold.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = materialize(source.mapInPandas(_sign, "doc_id long, c1 long, c2 long, bands array<long>"), "signatures")
    distinct = materialize(signed.groupBy("c1", "c2").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct-texts")
    bands = distinct.filter(F.col("id").isNotNull()).select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("size")).filter("least < most")
    reach = F.sum("size").over(Window.partitionBy("id"))
    bands = materialize(bands.join(shared.select("band", "size"), "band").select("id", "band", reach.alias("reach")), "shared-bands")
    hubs = bands.groupBy("band").agg(F.max(F.struct("reach", "id"))["id"].alias("hub"))
    texts = _candidate_texts(source.withColumnRenamed("doc_id", "id"), bands, signed)
    pairs = materialize(bands.join(hubs, "band").filter("id != hub")
                        .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct(), "candidate-pairs")
    roots = components(materialize(_verified(pairs, texts, threshold), "links"))
    tested, open_bands, turn = pairs, bands, 0
    while True:
        members = open_bands.join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
        pivots = materialize(_pivots(members, turn), "pivots")
        pairs = materialize(_untested(members, pivots, tested), "candidate-pairs")
        links = materialize(_verified(pairs, texts, threshold), "links")
        found = links.count()
        if found:
            roots = _merged(roots, links)
        if found <= _WORTHWHILE * pairs.count():
            break
        tested = tested.union(pairs.select("a", "b"))
        open_bands = bands.join(pivots.filter("not done"), "band", "left_semi")
        turn += 1
    members = bands.join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    rest = materialize(_remaining(members, texts, threshold), "remaining-pairs")
    links = materialize(_verified(rest, texts, threshold), "links")
    if not links.isEmpty():
        roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(links))
    classes = distinct.join(roots, "id", "left").select("c1", "c2", F.coalesce("root", "id").alias("class_id"))
    return signed.select("doc_id", "c1", "c2").join(classes, ["c1", "c2"]).select("doc_id", "class_id")


def keep_one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, with all columns.

    An id stands for one document.  Rows without an id are told apart by their texts, and stay if no
    row of their class has one.
    """
    unnamed = F.xxhash64(text).bitwiseAND((1 << 61) - 1) + F.lit(1 << 62)  # after all usual ids
    named = docs.withColumn("__own", F.coalesce(F.col(doc_id).cast("long"), unnamed))
    kept = near_duplicates(named, "__own", text, threshold).filter("doc_id = class_id").select(F.col("doc_id").alias("__own")).distinct()
    return named.join(kept, "__own", "left_semi").dropDuplicates(["__own"]).select(docs.columns)
