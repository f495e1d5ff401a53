"""Joins that stay fast when one side is small or one key is hot.

A broadcast is only used behind a measured size: the small side's bytes are summed in one
aggregate before the decision.  When the small side is too large to broadcast, keys holding a
large share of the big side (a megathread, for instance) are found with one narrow aggregate,
joined against a broadcast of just their matching rows, and the remaining keys take an
ordinary shuffle join.  No group of rows is ever sent whole to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Largest measured side that is broadcast: small enough for every executor's memory.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A key holding at least this share of the big side is always joined apart from the others.
MAX_HOT_SHARE = 0.01


@dataclass(frozen=True)
class JoinSizing:
    """Limits that steer :func:`sized_join`.

    ``broadcast_bytes`` caps a broadcast of the whole small side, ``hot_broadcast_bytes`` a
    broadcast of only the rows matching hot keys, and ``hot_share`` is the share of the big
    side's rows from which a key counts as hot.  By default a key is hot once it holds more
    than one shuffle partition's even share of the rows (at most 1%), so no single reduce task
    receives a key larger than its fair share.
    """

    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
    hot_share: float | None = None
    hot_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES

    def share(self, df: DataFrame) -> float:
        if self.hot_share is not None:
            return self.hot_share
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        return min(MAX_HOT_SHARE, 1.0 / max(partitions, 1))


def measured_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s columns, measured by one aggregate (strings by UTF-8 length)."""
    parts: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8))
        elif isinstance(field.dataType, NumericType):
            parts.append(F.lit(8))
        else:
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)))
    if not parts:
        return 0
    row_bytes = parts[0]
    for p in parts[1:]:
        row_bytes = row_bytes + p
    total = df.agg(F.sum(row_bytes.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def hot_keys(df: DataFrame, key: Column, share: float) -> list:
    """Keys that hold at least ``share`` of ``df``'s rows.

    Candidates come from Spark's frequent-items sketch, one pass with at most about
    ``1 / share`` counters per task and no shuffle of the distinct keys; their exact counts are
    then taken with a filter that keeps only candidate rows.  At most ``1 / share`` keys can
    qualify, so the list reaching the driver is bounded.
    """
    total = df.count()
    if total == 0:
        return []
    support = min(max(share, 1e-4), 1.0)
    keyed = df.select(key.alias("k")).filter(F.col("k").isNotNull())
    candidates = keyed.stat.freqItems(["k"], support).first()[0]
    if not candidates:
        return []
    threshold = max(1, int(share * total))
    counts = keyed.filter(F.col("k").isin(list(candidates))).groupBy("k").count()
    return [r["k"] for r in counts.filter(F.col("count") >= threshold).collect()]


def salted_join(big: DataFrame, small: DataFrame, big_key: Column, small_key: str, hot: list,
                how: str = "inner", row: Column | None = None, parts: int = 32) -> DataFrame:
    """Shuffle join that deals the rows of each ``hot`` key of ``big`` to ``parts`` tasks.

    The matching rows of ``small`` go to each of these tasks.  ``row`` tells the rows of a key apart
    and defaults to all columns.  Works on streams as well, where ``small`` is the static side.
    """
    if not hot:
        return big.join(small, big_key == small[small_key], how)
    own = F.pmod(F.xxhash64(*big.columns) if row is None else F.xxhash64(row), F.lit(parts)).cast("int")
    dealt = big.withColumns({"__key": big_key, "__salt": F.when(big_key.isin(hot), own).otherwise(0)})
    every = F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copies = small.withColumn("__copy", F.explode(every))
    same = (F.col("__key") == copies[small_key]) & (F.col("__salt") == F.col("__copy"))
    return dealt.join(copies, same, how).drop("__key", "__salt", "__copy")


def sized_join(
    big: DataFrame,
    small: DataFrame,
    big_key: Column,
    small_key: str,
    how: str = "inner",
    sizing: JoinSizing | None = None,
    key_source: DataFrame | None = None,
    small_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``big_key == small[small_key]``.

    * ``small`` measured under the broadcast limit: broadcast it, so ``big`` is never shuffled.
    * otherwise: hot keys of ``big`` join a broadcast of their (measured) matching rows of
      ``small``; all other keys take a shuffle join.  The two parts are unioned.
    * if even these rows of ``small`` are too large to broadcast: hot keys are salted.

    ``key_source`` is a cheaper frame with the same key distribution, holding the key in a
    column ``key`` (for instance the raw table ``big`` was filtered from), so finding hot keys
    does not run ``big``'s own plan.  ``small_bytes`` is the already measured size of ``small``,
    for a static side joined again and again (each micro-batch of a stream).  ``how`` is
    ``'inner'`` or ``'left'``; ``small``'s key column is kept in the output.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    sizing = sizing or JoinSizing()
    cond = big_key == small[small_key]
    size = measured_bytes(small) if small_bytes is None else small_bytes
    if size <= sizing.broadcast_bytes:
        return big.join(F.broadcast(small), cond, how)

    if key_source is not None:
        hot = hot_keys(key_source, F.col("key"), sizing.share(big))
    else:
        hot = hot_keys(big, big_key, sizing.share(big))
    if not hot:
        return big.join(small, cond, how)
    hot_small = small.filter(F.col(small_key).isin(hot))
    if measured_bytes(hot_small) > sizing.hot_broadcast_bytes:
        return salted_join(big, small, big_key, small_key, hot, how)
    is_hot = big_key.isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(hot_small), cond, how)
    cold_big = big.filter(~is_hot | big_key.isNull())
    cold_small = small.filter(~F.col(small_key).isin(hot))
    cold_part = cold_big.join(cold_small, big_key == cold_small[small_key], how)
    return hot_part.unionByName(cold_part)
