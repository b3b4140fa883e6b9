"""Comparison of query results as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    exact = tuple("" if v is None else (str(v) if not isinstance(v, float) else "") for v in row)
    approx = tuple(round(v, 4) if isinstance(v, float) else 0.0 for v in row)
    return exact, approx


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_sort_key)


def assert_same_rows(spark_rows, other_rows, columns, limit=5):
    """Fail with a readable diff unless both row lists are equal as multisets."""
    a, b = rows_of(spark_rows, columns), rows_of(other_rows, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]} (columns {columns})"
