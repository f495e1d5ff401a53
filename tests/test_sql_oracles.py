"""Library queries against their SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from sentimap.plans import queries
from sentimap.plans import sql as query_sql

TABLES = ["comments", "submissions", "comment_labels", "map_shapes"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", query_sql.names())
def test_query_equals_its_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = _bag(getattr(queries, name)(spark, path).collect())
    want = _bag(_duck(path).execute(query_sql.load(name)).fetchall())
    assert got == want
