"""Ordered extracts: whole tables written in key order, with positions.

The table is range-partitioned on the key and sorted within partitions, so
file ``part-00000`` holds the smallest keys and the files read in name order
ascend by key.  Each row is numbered within its partition as it is written;
the partitions' row counts then turn into offsets.  No step orders the whole
table in a single task, and the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() holds the partition above this bit and the row number below.
ROW_BITS = 33
# Rows that a partition sorts at most, on average.
PARTITION_ROWS = 5_000_000


def write_ordered(df: DataFrame, keys: str | list[str], path: str, rows: int) -> DataFrame:
    """Write ``df`` in ascending ``keys`` order and return it read back with a
    1-based ``position`` column.

    ``rows`` is how many rows it has at most.  Adaptive execution merges small
    partitions but splits none here, so where the session's number of shuffle
    partitions is too low for them, a higher one is set."""
    keys = [keys] if isinstance(keys, str) else keys
    needed = -(-rows // PARTITION_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(*([needed] if needed > usual else []), *keys).sortWithinPartitions(*keys)
    ordered.withColumn("__row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.parquet(path).withColumn("__part", F.shiftright("__row", ROW_BITS))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition.
    offsets = written.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).select(
        F.col("__part").alias("__offset_part"), F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    placed = written.join(F.broadcast(offsets), F.col("__part") == F.col("__offset_part"))
    in_partition = F.col("__row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.select(*df.columns, (F.col("__offset") + in_partition + 1).alias("position"))
