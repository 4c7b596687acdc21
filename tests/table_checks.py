"""Helpers for comparing query results with reference SQL run by DuckDB."""

import datetime
import math

import duckdb

TABLES = ["weather_obs", "page_lines", "graph_snapshot", "labeled_patches", "unlabeled_patches"]


def duck_for(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, repr(x))
                 for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    """Order-insensitive row comparison, floats within 1e-9 relative."""
    g = sorted((_norm(tuple(r)) for r in got), key=_key)
    w = sorted((_norm(tuple(r)) for r in want), key=_key)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for x, y in zip(g, w):
        assert _close(x, y), f"rows differ:\n got  {str(x)[:400]}\n want {str(y)[:400]}"
