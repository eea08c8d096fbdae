"""Deduplication with a total order.

``dropDuplicates`` keeps an arbitrary row, so survivors here are chosen by an
explicit order.  Both directions are aggregates over a struct whose leading
fields are the order columns and whose trailing fields are the rest of the
row: the result is deterministic (ties fall back to the remaining columns),
NULL keys group together, and partial aggregation collapses a hot key on the
map side instead of buffering it in one task as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _survivor(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], pick) -> DataFrame:
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in rest])
    agg = df.groupBy(*keys).agg(pick(packed).alias("__row"))
    return agg.select(*[F.col(k) if k in keys else F.col(f"__row.{k}").alias(k) for k in df.columns])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULLs equal): the row with the largest ``order``."""
    return _survivor(df, keys, order, F.max)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULLs equal): the row with the smallest ``order``."""
    return _survivor(df, keys, order, F.min)


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse redelivered exact copies: rows equal in ``key`` are equal, so any
    survivor is the same row (a partial-aggregated ``dropDuplicates``)."""
    return df.dropDuplicates([key])
