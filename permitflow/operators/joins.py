"""Join patterns of the denormalising jobs.

Lookups (statuses, services, districts) are fixed-size code tables: the
joins below leave the strategy to the planner, which broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join otherwise.  Fact-to-fact joins are equi-joins
on application ids, so both sides shuffle on the same key and adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.operators.dedup import keep_last


def join_lookup(fact: DataFrame, dim: DataFrame, fact_key: str | Column, dim_key: str,
                columns: Mapping[str, str], default: str | None = None) -> DataFrame:
    """Left-join a code table and add ``{output: dim column}``; unmatched rows
    get ``default`` (NULL when ``None``).  The fact's rows are never dropped
    or repeated as long as ``dim_key`` is unique."""
    tag = "__lk_"
    d = dim.select(F.col(dim_key).alias(tag + "key"),
                   *[F.col(src).alias(tag + out) for out, src in columns.items()])
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    joined = fact.join(d, key == F.col(tag + "key"), "left")
    fill = (lambda c: F.coalesce(c, F.lit(default))) if default is not None else (lambda c: c)
    return joined.select(*fact.columns, *[fill(F.col(tag + out)).alias(out) for out in columns])


def left_join_nonnull(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi-join that routes rows with a NULL key around the join.

    A NULL key never matches, but hash partitioning would send every such row
    to one task; here they skip the shuffle and get NULL right-side columns."""
    matched = left.where(F.col(left_key).isNotNull()).join(right, F.col(left_key) == F.col(right_key), "left")
    unmatched = left.where(F.col(left_key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.unionByName(unmatched)


def join_current(fact: DataFrame, versions: DataFrame, fact_key: str, version_key: str, flag: str,
                 values: Sequence[int] = (1, 2)) -> DataFrame:
    """Left join to the versions whose ``flag`` is in ``values`` (the filter is
    part of the join condition, so facts without a current version are kept);
    several current versions fan out."""
    return left_join_nonnull(fact, versions.where(F.col(flag).isin(*values)), fact_key, version_key)


def latest_per_key(child: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The child row with the highest ``order`` per ``key`` (aggregate based, so
    partial aggregation collapses hot keys before the shuffle)."""
    return keep_last(child, [key], order)


def join_latest(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                order: Sequence[str], prefix: str) -> DataFrame:
    """Left join each parent to its child row with the highest ``order`` (e.g. the
    highest id, not the latest time).  Child columns are prefixed with ``prefix``."""
    latest = latest_per_key(child, child_key, order)
    latest = latest.select(*[F.col(c).alias(prefix + c) for c in latest.columns])
    return parent.join(latest, F.col(parent_key) == F.col(prefix + child_key), "left")


def join_with_fallback(dim: DataFrame, measured: DataFrame, on: str, measure: str,
                       fallback: Column, flag: str = "is_estimated") -> DataFrame:
    """Keep every ``dim`` row; where ``measured`` has no row for it, take
    ``fallback`` instead and mark the row with ``flag``."""
    m = measured.select(F.col(on).alias("__fb_key"), F.col(measure).alias("__fb_val"))
    joined = dim.join(m, F.col(on) == F.col("__fb_key"), "left")
    return (joined
            .withColumn(flag, F.col("__fb_key").isNull())
            .withColumn(measure, F.when(F.col("__fb_key").isNull(), fallback).otherwise(F.col("__fb_val")))
            .drop("__fb_key", "__fb_val"))
