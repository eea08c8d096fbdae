"""Relational sources and sinks through Spark's JDBC data source.

Connection settings (URL, user, password, driver) always come from the
caller.  Key-range reads are split into parallel partitions; writes are
batched and keyed loads go through a staging table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.transform import nan_to_null


def _reader(spark: SparkSession, url: str, props: Mapping[str, str]):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in props.items():
        reader = reader.option(k, v)
    return reader


def scan_table(spark: SparkSession, url: str, table: str, props: Mapping[str, str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """A whole table, or the named columns (pruned in the generated query)."""
    df = _reader(spark, url, props).option("dbtable", table).load()
    return df.select(*columns) if columns else df


def scan_query(spark: SparkSession, url: str, sql: str, props: Mapping[str, str]) -> DataFrame:
    """The result of a query run at the source."""
    return _reader(spark, url, props).option("query", sql).load()


def scan_key_range(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int,
                   props: Mapping[str, str], partitions: int = 8) -> DataFrame:
    """Rows with ``lo <= key <= hi``, read as ``partitions`` parallel ranges.

    The partition bounds only split the read; the ``between`` filter is what
    restricts it, and it is pushed into every partition's query."""
    df = (_reader(spark, url, props).option("dbtable", table).option("partitionColumn", key)
          .option("lowerBound", lo).option("upperBound", hi + 1).option("numPartitions", partitions).load())
    return df.where(F.col(key).between(lo, hi))


def create_table(df: DataFrame, url: str, table: str, props: Mapping[str, str],
                 column_types: str | None = None) -> None:
    """Create the typed target if absent (no rows are written)."""
    writer = df.limit(0).write.format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def write_jdbc(df: DataFrame, url: str, table: str, props: Mapping[str, str], mode: str = "append",
               batch_size: int = 10_000, truncate: bool = False) -> None:
    """Batched write; ``mode='overwrite'`` with ``truncate`` keeps the table's DDL.
    NaN becomes NULL, since databases refuse it."""
    writer = (nan_to_null(df).write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", truncate))
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def stage_for_merge(df: DataFrame, url: str, staging_table: str, props: Mapping[str, str]) -> None:
    """Write a keyed batch to a staging table (replaced each run); the target
    database then applies it with one set-based merge statement."""
    write_jdbc(df, url, staging_table, props, mode="overwrite", truncate=True)
