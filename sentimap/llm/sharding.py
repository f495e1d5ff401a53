"""Cut documents into shards of equal bytes with a k-d tree over their metadata.

Each node is split along the dimension in which its documents spread most, at the weighted
quantile that gives both sides the bytes of their shards.  Quantiles come from histograms of bytes
that get finer only where the cut falls, so no document is moved or sorted to find them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .positions import hash_bucket, running_total

#: A place on a dimension: 16 bits of the value, then 30 of the text's hash, then 16 of the id's.
#: Documents with equal values thus keep an order in which copies of a text are neighbours.
_BITS = (16, 15, 15, 16)
_LENGTH = sum(_BITS)


def byte_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and of its record's header; NULL has the header alone."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def text_metadata(text: Column) -> list[Column]:
    """Length on a logarithmic scale, and bytes per character, which tells scripts apart."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return [F.log2(size + 1.0), size / F.greatest(F.coalesce(F.char_length(text), F.lit(0)), F.lit(1))]


def _lookup(entries: dict[int, tuple[int, int]]) -> Column:
    """Two numbers per node, as a map literal, which is never empty."""
    return F.create_map(*(x for node, pair in (entries or {-1: (0, 0)}).items() for x in (
        F.lit(node), F.array(*(F.lit(n).cast("long") for n in pair)))))


@dataclass
class ShardTree:
    """``levels[k]`` maps each node of depth ``k`` to its dimension and the first place on it that
    goes right; ``leaves`` maps the last nodes to shards.  It has one entry per shard at most."""

    extents: list[tuple[float, float]]
    levels: list[dict[int, tuple[int, int]]]
    leaves: dict[int, int]

    def places(self, dimensions: list[Column], text: Column, doc_id: Column) -> Column:
        """The array of a document's places, one per dimension."""
        low = F.xxhash64(text).bitwiseAND((1 << 30) - 1) * (1 << 16) + F.xxhash64(F.lit("shard"), doc_id).bitwiseAND((1 << 16) - 1)
        return F.array(*(F.floor((F.coalesce(d, F.lit(a)) - a) / max(b - a, 1e-9) * 65535) * (1 << 46) + low
                         for d, (a, b) in zip(dimensions, self.extents)))

    def shard(self, places: Column) -> Column:
        """Where a document's places lead, level by level."""
        levels = F.array(*(_lookup(cuts) for cuts in self.levels)) if self.levels else None
        node = F.lit(0) if levels is None else F.aggregate(levels, F.lit(0), lambda node, cuts: _below(places, node, cuts))
        return F.element_at(F.create_map(*(F.lit(x) for pair in self.leaves.items() for x in pair)), node)


def _below(places: Column, node: Column, cuts: Column) -> Column:
    """Where a document of ``node`` goes on the next level; a finished node goes left."""
    cut = F.try_element_at(cuts, node)
    return node * 2 + F.coalesce((F.get(places, cut[0].cast("int")) >= cut[1]).cast("int"), F.lit(0))


def _cuts(rows: DataFrame, dimensions: int, nodes: dict[int, int], tolerance: float,
          copies: float) -> dict[int, tuple[int, int]]:
    """Dimension and first place of the right side, for each node of two shards or more.

    ``rows`` has ``node, places, size``.  What is read back is one row per node.
    """
    def value(n: int) -> Column:
        return F.shiftright(F.get("places", F.lit(n)), _LENGTH - _BITS[0])

    spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *(
        (F.max(value(n)) - F.min(value(n))).alias(f"d{n}") for n in range(dimensions))).collect()
    open_ = {}
    for r in spread:
        if (k := nodes.get(r["node"], 1)) > 1:
            widest = max(range(dimensions), key=lambda n: (r[f"d{n}"], -n))
            open_[r["node"]] = {"dim": widest, "prefix": 0, "goal": r["size"] * (k // 2) / k, "leaf": r["size"] / k}
    done, left = {}, _LENGTH
    for bits in _BITS:
        if not open_:
            break
        state = _lookup({k: (v["dim"], v["prefix"]) for k, v in open_.items()})
        own = F.try_element_at(state, F.col("node"))
        place = F.get("places", own[0].cast("int"))
        left -= bits
        bins = (rows.filter(own.isNotNull()).filter(F.shiftright(place, left + bits) == own[1])
                .groupBy("node", F.shiftright(place, left).alias("bin")).agg(F.sum("size").alias("size")))
        goals = F.create_map(*(F.lit(x) for k, v in open_.items() for x in (k, float(v["goal"]))))
        upto = Window.partitionBy("node").orderBy("bin")
        crossed = (bins.withColumn("upto", F.sum("size").over(upto))
                   .filter(F.col("upto") >= F.element_at(goals, F.col("node")))
                   .groupBy("node").agg(F.min(F.struct("bin", "size", "upto")).alias("at")).select("node", "at.*").collect())
        for r in crossed:
            v = open_[r["node"]]
            before = r["upto"] - r["size"]
            # Before the last bits, which come from the ids, a bin holds the copies of one text.
            if r["size"] <= (copies if left <= _BITS[-1] else tolerance) * v["leaf"] or not left:
                right = r["bin"] + (r["upto"] - v["goal"] < v["goal"] - before)
                done[r["node"]] = v["dim"], right << left
                del open_[r["node"]]
            else:
                v |= {"prefix": r["bin"], "goal": v["goal"] - before}
    return done


def fit_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, doc_id: str = "doc_id",
               text: str = "text", tolerance: float = 0.002, copies: float = 0.04) -> ShardTree:
    """Build the tree for ``shards`` shards, or for as many as ``target_bytes`` asks for.

    A cut may miss its bytes by ``tolerance`` of a shard.  The copies of a text share a shard unless
    they take more than ``copies`` of one: only such a group may be cut.  An empty table gives one cut-free tree whose shards stay empty.
    """
    dims = text_metadata(F.col(text))
    found = docs.agg(F.sum(byte_size(F.col(text))), *(f(d) for d in dims for f in (F.min, F.max))).first()
    extents = [(found[1 + 2 * n] or 0.0, found[2 + 2 * n] or 0.0) for n in range(len(dims))]
    tree = ShardTree(extents, [], {})
    nodes = {0: shards or max(1, round((found[0] or 0) / target_bytes))}
    rows = materialize(docs.select(F.lit(0).alias("node"), byte_size(F.col(text)).alias("size"),
                                   tree.places(dims, F.col(text), F.col(doc_id)).alias("places")), "places")
    while max(nodes.values()) > 1:
        tree.levels.append(_cuts(rows, len(dims), nodes, tolerance, copies) if found[0] else {})
        rows = materialize(rows.withColumn("node", _below(F.col("places"), F.col("node"), _lookup(tree.levels[-1]))), "places")
        nodes = {k: n for node, c in nodes.items() for k, n in ((2 * node, c // 2 if c > 1 else 1), (2 * node + 1, c - c // 2 if c > 1 else 0)) if n}
    tree.leaves = {node: shard for shard, node in enumerate(sorted(nodes))}
    return tree


def shard_of(tree: ShardTree, text: Column, doc_id: Column) -> Column:
    """The shard of a document, from the tree alone."""
    return tree.shard(tree.places(text_metadata(text), text, doc_id))


def sharded(docs: DataFrame, tree: ShardTree, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: a place for every row, without gaps in a shard."""
    body = F.col(text)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), byte_size(body).alias("size"), F.crc32(F.coalesce(body, F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(tree, body, F.col(doc_id)).alias("shard"), F.xxhash64(F.lit("slot"), F.col(doc_id), body).alias("order"))
    rows = materialize(rows.withColumn("part", hash_bucket(F.col("order"))), "shard-rows")
    return (running_total(rows, "shard", "part", ["order", "doc_id", "size"], F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long")))
