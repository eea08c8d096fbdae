"""Copy applications with their histories and vouchers in chunks of about equal size.

Chunks are ranges of application ids.  Ids have gaps and applications have
different numbers of rows, so ranges of equal width would differ widely.  The
bounds come from a quantile sketch over the application ids of all rows of the
three tables instead: one small state per task, merged at the end.

Each chunk is a folder of its own in every copied table.  Copying a chunk again
replaces its folder, so a stopped copy can go on with the chunks it lacks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.session import new_work_dir
from permitflow.sources.tables import SourceTables

# Each copied table's column with the application's id.
TABLES = {"applications": "id", "application_histories": "application_id", "vouchers": "application_id"}
CHUNKS = 16
# The sketch's rank error is at most one part in this many.
ACCURACY = 10_000


def chunk_ends(t: SourceTables, chunks: int = CHUNKS) -> list[int]:
    """The last application id of every chunk but the final one."""
    ids = reduce(DataFrame.union, [t.get(name).select(F.col(key).alias("id")) for name, key in TABLES.items()])
    shares = [i / chunks for i in range(1, chunks)]
    highest, ends = ids.agg(F.max("id"), F.percentile_approx("id", shares, ACCURACY)).first()
    ends = sorted(set(ends or []) - {highest})
    if len(ends) < chunks - 1:  # applications with very many rows, or only a few applications
        few = [row["id"] for row in ids.distinct().limit(chunks + 1).collect()]
        if len(few) <= chunks:
            ends = sorted(few)[:-1]
    return ends


def copy_chunks(t: SourceTables, ends: Sequence[int], folder: str, only: Sequence[int] | None = None) -> None:
    """Copy the three tables to ``folder``, all chunks or ``only`` some of them, numbered from 1."""
    for name, key in TABLES.items():
        rows = t.get(name)
        if only is not None:
            bounds = [None, *ends, None]
            rows = rows.where(reduce(lambda a, b: a | b, [_between(key, bounds[i - 1], bounds[i]) for i in only]))
        chunk = reduce(lambda number, end: number + (F.col(key) > end).cast("int"), ends, F.lit(1))
        (rows.withColumn("chunk", chunk).hint("rebalance", "chunk").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if only is not None else "static")
         .partitionBy("chunk").parquet(f"{folder}/{name}"))


def _between(key: str, after: int | None, until: int | None):
    """Ids after one bound and up to another; such plain comparisons reach the Parquet scan."""
    inside = F.col(key).isNotNull()
    if after is not None:
        inside &= F.col(key) > after
    return inside if until is None else inside & (F.col(key) <= until)


def copied_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What the copies hold: each chunk's first and last application id and its rows of every table."""
    counted = [spark.read.parquet(f"{folder}/{name}").groupBy("chunk")
               .agg(F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count("*").alias("rows"))
               .withColumn("table", F.lit(name)) for name, key in TABLES.items()]

    def rows_of(name: str):
        return F.coalesce(F.sum(F.when(F.col("table") == name, F.col("rows"))), F.lit(0))

    return (reduce(DataFrame.union, counted).groupBy("chunk")
            .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"),
                 rows_of("applications").alias("application_rows"),
                 rows_of("application_histories").alias("history_rows"), rows_of("vouchers").alias("voucher_rows")))


def source_copy_in_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Copy the three tables in 16 chunks; returns the bounds and rows of each."""
    t = SourceTables(spark, root)
    folder = new_work_dir(spark, "chunked-copy")
    copy_chunks(t, chunk_ends(t), folder)
    return copied_rows(spark, folder)
