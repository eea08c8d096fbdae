"""Row-set comparison between a Spark result and rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:+.6e}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, columns=None, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Both sides as lists of tuples; compared as multisets unless ``ordered``."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y, rel, abs_tol), f"row {i} column {name}: {x!r} != {y!r}\n{a}\n{b}"


def assert_query_matches(spark_df, con, sql, **kw):
    """Compare a Spark DataFrame with DuckDB's result of ``sql``."""
    assert_same_rows(spark_df.collect(), con.execute(sql).fetchall(), columns=spark_df.columns, **kw)
