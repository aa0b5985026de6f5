"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["bid_events", "bid_lines", "ip_ranges", "ip_blocks", "area_replies", "area_replies_jsonp",
          "app_dictionary", "device_dictionary", "stop_words", "profile_history"]


def duck(folder: str, sql: str, tables=TABLES) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _fkey(x):
    if x is None:
        return "none"
    if math.isnan(x):
        return "nan"
    return f"{x:.6g}"


def _key(row):
    return tuple(repr(x) if x[0] != "f" else _fkey(x[1]) for x in row)


def _close(a, b) -> bool:
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows: list, duck_rows: list) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a}\n!=\n{b}"
