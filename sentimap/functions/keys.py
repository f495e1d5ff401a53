"""Keys, calendar days, repeatable hash draws and map shading as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Draws keep 53 bits of the hash, the precision of a double, so they never round up to 1.
_DRAW_BITS = 1 << 53
_SECONDS_PER_DAY = 86400


def submission_key(link_id: Column) -> Column:
    """Story id a comment points to: ``link_id`` without its first three characters.

    The prefix is cut whatever it is (``t3_abc`` and ``zzzabc`` both give ``abc``), and a value
    of three characters or fewer gives ``''``.  NULL stays NULL.
    """
    return F.substring(link_id, 4, 2147483647)


def epoch_day(seconds: Column, tz: str = "UTC") -> Column:
    """Calendar day of epoch seconds in the zone ``tz``, as a ``yyyy-MM-dd`` string.

    The session time zone never matters: the day number is computed from the seconds (moved
    to wall-clock time in ``tz`` first when ``tz`` is not UTC) and rendered as a date.
    """
    local = seconds
    if tz.upper() != "UTC":
        local = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), tz))
    day_number = F.floor(local / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day_number).cast("string")


def unit_draw(salt: str, *key: Column) -> Column:
    """A repeatable draw in [0, 1) from a salted 64-bit hash of the key columns.

    The same key and salt always give the same draw, whatever the partitioning or the order
    of rows, so samples and splits built on it repeat across runs and survive lost tasks.
    """
    bits = F.pmod(F.xxhash64(F.lit(salt), *key), F.lit(_DRAW_BITS))
    return bits.cast("double") / F.lit(float(_DRAW_BITS))


def shade_intensity(rate: Column, lo: float, hi: float) -> Column:
    """Map shade ``1 - sqrt((c - lo) / (hi - lo))`` with ``c`` the rate clamped into [lo, hi].

    A NULL rate gives NULL; shades always lie in [0, 1].
    """
    clamped = F.least(F.greatest(rate, F.lit(lo)), F.lit(hi))
    shade = F.lit(1.0) - F.sqrt((clamped - F.lit(lo)) / F.lit(hi - lo))
    return F.when(rate.isNotNull(), shade)
