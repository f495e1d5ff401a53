"""SQL stating what each named query returns, one file per query, for checking it with DuckDB."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
