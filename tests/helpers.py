"""Shared helpers: DuckDB over the raw extracts, row normalisation and comparison."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = ("customers", "products", "shop_orders", "order_items")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw extracts of ``source_dir`` as views under their names."""
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{source_dir}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _sort_key(row):
    return repr(row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    """Equal multisets of rows (or equal sequences with ``ordered``)."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
