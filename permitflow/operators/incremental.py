"""High-water marks and delta selection for incremental loads.

A "mark" here is the extraction high-water mark read from the target (the
largest id or change time already loaded), not an event-time watermark.
Marks are one-row aggregates; only they and counts reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import to_day


def high_water_mark(target: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """One row: the independent maximum of each column plus the row count
    (NULL maxima and 0 rows for an empty target)."""
    aggs = [F.max(c).alias(c if isinstance(c, str) else f"max_{i}") for i, c in enumerate(cols)]
    return target.agg(*aggs, F.count(F.lit(1)).alias("rows"))


def rows_of_keys(child: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Child rows whose ``column`` is among ``keys`` (its only column).  Few keys
    are broadcast, so the other rows are dropped before any shuffle."""
    return child.join(keys.toDF("__wanted"), F.col(column) == F.col("__wanted"), "left_semi")


def delta_by_id(source: DataFrame, key: str, mark) -> DataFrame:
    """Rows with ``key > mark``; no mark means every row.  The comparison with a
    literal is pushed down to the Parquet or JDBC scan."""
    if mark is None:
        return source
    return source.where(F.col(key) > F.lit(mark))


def delta_range(source: DataFrame, key: str, mark, force_full: bool = False) -> DataFrame:
    """Plan of a range load: ``start_id`` is ``mark + 1`` (the source minimum on
    a cold or forced run), ``max_id`` the source maximum frozen now, and
    ``delta_rows`` the rows between them.  An empty source gives NULL, NULL, 0."""
    lo_hi = source.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).select(F.struct("*")).scalar()
    if mark is None or force_full:
        start = lo_hi["lo"]
    else:
        start = F.when(lo_hi["hi"].isNotNull(), F.lit(mark) + F.lit(1))
    counted = source.agg(F.count_if((F.col(key) >= start) & (F.col(key) <= lo_hi["hi"])).alias("delta_rows"))
    return counted.select(start.cast("long").alias("start_id"), lo_hi["hi"].cast("long").alias("max_id"),
                          "delta_rows")


def delta_by_date_or_id(df: DataFrame, date_col: str | Column, id_col: str | Column,
                        date_mark: dt.date | None, id_mark, force_full: bool = False,
                        inclusive: bool = False) -> DataFrame:
    """Rows changed after the day mark or above the id mark; everything when
    forced or when the day mark is missing.  ``inclusive`` also takes rows on
    the mark's day, which a strict comparison would miss."""
    if force_full or date_mark is None:
        return df
    day = to_day(date_col)
    by_date = (day >= F.lit(date_mark)) if inclusive else (day > F.lit(date_mark))
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    by_id = (id_c > F.lit(id_mark)) if id_mark is not None else F.lit(False)
    return df.where(by_date | by_id)


def delta_by_timestamp(source: DataFrame, column: str, mark: dt.datetime | None) -> DataFrame:
    """Rows whose ``column`` is strictly later than the saved mark; every row
    when there is no mark or no such column.  NULL times are never picked up
    incrementally."""
    if mark is None or column not in source.columns:
        return source
    return source.where(F.col(column) > F.lit(mark))


# ---------------------------------------------------------------- saved marks

MARK_SCHEMA = "mark timestamp_ntz"


def read_saved_mark(spark: SparkSession, path: str | None) -> dt.datetime | None:
    """The timestamp mark saved by the last successful run (``None`` if none)."""
    if path is None:
        return None
    from permitflow.sources.tables import path_exists
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(MARK_SCHEMA).parquet(path).agg(F.max("mark")).first()
    return row[0]


def save_mark(spark: SparkSession, path: str, mark: dt.datetime | None) -> None:
    """Save a new mark; call only after the load it covers has succeeded."""
    spark.createDataFrame([(mark,)], MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
