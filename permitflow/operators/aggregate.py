"""Counts, profiles, rankings and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitflow.functions.columns import numeric_key, or_default


def key_profile(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: row count, smallest and largest key; an empty table gives 0, 0, 0."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  or_default(F.min(numeric_key(key))).alias("min_id"),
                  or_default(F.max(numeric_key(key))).alias("max_id"))


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position in a report.  Meant for aggregated tables whose size is
    bounded by a dimension (districts, services): the ordering runs in one task."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, dim: str, measure: str, k: int, name: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``dim`` ascending,
    numbered 1..k.  The limit is planned as a distributed take-ordered."""
    best = df.orderBy(F.col(measure).desc(), F.col(dim).asc()).limit(k)
    ranked = best.withColumn(name, F.row_number().over(
        Window.orderBy(F.col(measure).desc(), F.col(dim).asc())).cast("int"))
    return ranked.select(name, *[c for c in df.columns])


def head_by_key(df: DataFrame, key: str, n: int, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``key`` (a spot-check sample)."""
    out = df.orderBy(F.col(key).asc()).limit(n)
    return out.select(*columns) if columns else out
