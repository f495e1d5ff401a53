"""Find credentials in texts and tell live ones from copied examples by who owns them.

Patterns find candidates.  How many owners and repositories hold a value is then counted over
the whole corpus: a value that many share is an example, one that a few have looks live.  The
counts also find credentials where no pattern does: a bare value that is assigned elsewhere.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "bare")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BARE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def candidates(text: str | None) -> list[dict]:
    """Spans of each kind, leftmost first and without overlap within a kind.

    ``assign`` needs a value of six characters.  ``bare`` ones are long values with letters and
    digits that no other span covers; they only count if another text assigns them.
    """
    text = text or ""
    found = [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(kind, m.start(), m.end(), m[0]) for kind, rule in ((1, _ACCESS), (2, _HEX)) for m in rule.finditer(text)]
    covered = sorted((s, e) for _, s, e, _ in found)
    starts, reach = [s for s, _ in covered], [0, *accumulate((e for _, e in covered), max)]
    for m in _BARE.finditer(text):
        value = m[0]
        if not value.isalpha() and re.search("[0-9]", value) and re.search("[A-Za-z]", value) and (
                reach[bisect_left(starts, m.end())] <= m.start()):
            found.append((3, m.start(), m.end(), value))
    return [dict(zip(("kind", "start", "end", "value"), x)) for x in sorted(found, key=lambda x: (x[1], x[0]))]


def _random_looking(value: pd.Series) -> pd.Series:
    """Whether a value has letters and digits and no few characters that repeat."""
    return pd.Series([len(set(v)) >= 8 and bool(re.search("[0-9]", v)) and bool(re.search("[A-Za-z]", v)) for v in value], dtype=bool)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str | None = None, few_owners: int = 2, few_repositories: int = 5) -> DataFrame:
    """``doc_id, spans`` for every row; a span is ``kind, start, end, owners, repositories, live``.

    ``owners`` and ``repositories`` count who has the value anywhere in the corpus and in how many
    places; NULL owners count as one.  Without a ``repository`` column, each different text is one.
    ``live`` marks random-looking values of at most ``few_owners`` owners and ``few_repositories``
    repositories: an example that one owner copies everywhere isn't live.  Positions are code
    points.  NULL and empty texts have no spans.
    """

    @F.pandas_udf(_SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([candidates(t) for t in texts], dtype=object)

    random_looking = F.pandas_udf(_random_looking, "boolean")
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                                   F.xxhash64(repository or text).alias("repository"), scan(F.col(text)).alias("found")).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = rows.filter(F.size("found") > 0).select("row", "owner", "repository", F.inline("found")).withColumn("hash", F.sha2("value", 256))
    per_owner = spans.groupBy("hash", "owner", "repository").agg(F.min("kind").alias("kind")).groupBy("hash", "owner").agg(
        F.count("*").alias("repositories"), F.min("kind").alias("kind"))
    held = (per_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.min("kind").alias("least"))
            .filter(F.col("least") < KINDS.index("bare")))
    judged = (spans.join(held, "hash")
              .withColumn("live", (F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories) & random_looking("value"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("spans")))
    return (rows.select("row", "doc_id").join(judged, "row", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans")))
