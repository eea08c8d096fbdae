"""Idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure a batch may run again with
the same id.  The ledger overwrites the folder named after the batch id; the
upsert sink's merge is idempotent (newest row per key wins), so a replay
rewrites the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.dedup import keep_last
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import list_names, path_exists


class Ledger:
    """Append-only rows, stored as one folder per micro-batch (``batch=<id>``).
    Writing a batch reads no earlier one; to keep redelivered rows once, pass
    the stream through ``delivered_once`` first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame | None:
        """All finished batches; a batch that stopped while writing is not one."""
        if not path_exists(self.spark, self.path):
            return None
        folders = [f"{self.path}/{name}" for name in list_names(self.spark, self.path) if name.startswith("batch=")]
        finished = [folder for folder in folders if path_exists(self.spark, f"{folder}/_SUCCESS")]
        return self.spark.read.option("basePath", self.path).parquet(*finished) if finished else None

    def add(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def sink(self) -> Callable[[DataFrame, int], None]:
        return lambda df, batch_id: self.add(df, batch_id)


def newest_wins_merge(stored: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``batch`` into ``stored``: per key the row with the largest
    ``order`` wins, the batch's on ties; keys the batch does not touch keep
    their stored row.  Only stored rows of touched keys are shuffled."""
    b = keep_last(batch.withColumn("__prio", F.lit(1)), [key], [order, "__prio"])
    keys = b.select(F.col(key).alias("__k"))
    touched = stored.join(keys, F.col(key) == F.col("__k"), "left_semi").withColumn("__prio", F.lit(0))
    untouched = stored.join(keys, F.col(key) == F.col("__k"), "left_anti")
    winners = keep_last(touched.unionByName(b), [key], [order, "__prio"]).drop("__prio")
    return untouched.unionByName(winners.select(*stored.columns))


class RangeUpsertSink:
    """Upserts each micro-batch into a key-range table: per key the newest row
    wins.  A replayed batch merges the same rows again and changes nothing,
    and an interrupted publish is completed by the next batch."""

    def __init__(self, table: KeyRangeTable, key: str, order: str):
        self.table = table
        self.key = key
        self.order = order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = [c.split()[0] for c in self.table.schema.split(", ")]
        self.table.merge(batch.select(*columns),
                         lambda stored, b: newest_wins_merge(stored, b, self.key, self.order))
