"""Helpers that compare the rows of tables with DuckDB."""

from __future__ import annotations

import duckdb


def duck(folder: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each named table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def bag(rows) -> list[tuple]:
    """Rows as an order-insensitive, comparable list."""
    return sorted((tuple(r) for r in rows), key=repr)
