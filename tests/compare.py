"""Helpers that compare Spark results with DuckDB answers of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from carteira.plans.reference import reference_sql

TABLES = ("policyholders", "policies", "claims", "premium_payments", "claim_feed")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if ordered:
        for i, (x, y) in enumerate(zip(a, e)):
            assert x == y, f"row {i}: {x} != {y}"
    else:
        sa, se = sorted(a, key=_key), sorted(e, key=_key)
        for x, y in zip(sa, se):
            assert x == y, f"{x} != {y}"


def assert_matches_reference(df, data_dir: str, name: str, ordered: bool = False):
    cols, expected = duck_rows(data_dir, name)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=ordered)
