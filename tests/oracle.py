"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert cols == df.columns, f"columns {df.columns} differ from {cols}"
    got = sorted((tuple(normalise(r[c]) for c in df.columns) for r in df.collect()), key=_order)
    want = sorted((tuple(normalise(v) for v in r) for r in expected), key=_order)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
