"""Compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["offer_feed", "search_responses", "listing_pages", "code_results", "legacy_master",
          "search_seeds"]


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}; first rows {a[:3]} vs {e[:3]}"
    for x, y in zip(a, e):
        assert len(x) == len(y), f"width {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                assert u is not None and w is not None and math.isclose(u, w, rel_tol=rel, abs_tol=abs_tol), f"{x} != {y}"
            else:
                assert u == w, f"{x} != {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
