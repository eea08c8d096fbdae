"""Merge targets partitioned by ranges of their key.

A keyed load usually touches a small part of a large target: new ids land
in the top ranges, and changes to old rows in a few others.  The table is
stored partitioned by ``key_range = floor(key / width)``; a merge reads only
the ranges its batch touches (Spark prunes the other partitions), merges
them, and replaces just those ranges with Spark's dynamic partition
overwrite.  The width follows from how densely the first rows fill their keys,
so that a range holds about ``ROWS_PER_RANGE`` rows; it is kept beside the table.

Publishing is staged: new content is first written to a staging folder, then
copied into the table, and a marker records that the copy finished.  A run
that finds a staged result without the marker publishes it again, as the full
or partial replacement it was, before anything else.  So a job stopped
mid-publish never leaves some ranges updated and others not (which could
otherwise move the high-water mark past unwritten rows).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.sources.tables import path_exists, touch

RANGE = "key_range"
# Marks the one row of a range that a merge left without rows: overwriting by range needs something to write.
PLACEHOLDER = "is_placeholder"
ROWS_PER_RANGE = 2_000_000


class KeyRangeTable:
    """A table at ``path`` partitioned by ranges of ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, width: int | None = None,
                 initial: DataFrame | None = None):
        """``initial`` is the content before the table's first write (for
        example an existing copy being taken over); it is never rewritten.
        ``width`` fixes the key values per range of a new table."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.width = width
        self.initial = initial
        self.staging = self.path + "__staging"
        self.full_staging = self.path + "__full"
        self.layout = self.path + "__width"
        self.touched = self.path + "__touched"
        self.checked = self.path + "__checked"

    def exists(self) -> bool:
        return path_exists(self.spark, self.path + "/_SUCCESS")

    def _stored(self, **options: str) -> DataFrame:
        return (self.spark.read.schema(f"{self.schema}, {PLACEHOLDER} boolean, {RANGE} bigint")
                .options(basePath=self.path, **options).parquet(self.path)
                .where(f"{PLACEHOLDER} is null").drop(PLACEHOLDER))

    def _stored_in(self, ranges: DataFrame) -> DataFrame:
        """The stored rows of some ranges."""
        lo, hi = ranges.agg(F.min(RANGE), F.max(RANGE)).first()
        # The bounds prune partitions when the read is planned, the join prunes
        # those in between as it runs.  Ranges are few: one for millions of rows.
        within = F.lit(False) if lo is None else F.col(RANGE).between(lo, hi)
        return self._stored().where(within).join(F.broadcast(ranges), RANGE, "left_semi").select(*self._columns())

    def read(self) -> DataFrame | None:
        """Current content without the range column; ``initial`` (or ``None``) before the first write."""
        self.recover()
        if self.exists():
            return self._stored().drop(RANGE)
        return self.initial

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def mark_checked(self) -> None:
        """Remember that the content as it is now passed its checks."""
        self.spark.range(1).write.mode("overwrite").parquet(self.checked)

    def read_unchecked(self) -> DataFrame:
        """The content of the ranges with files written since ``mark_checked``, by whatever job; all if it never ran."""
        current = self.read_or_empty()
        if not self.exists() or not path_exists(self.spark, self.checked + "/_SUCCESS"):
            return current
        marked = F.max("_metadata.file_modification_time").cast("string")
        since = self.spark.read.parquet(self.checked).select(marked).first()[0]
        return self._stored_in(self._stored(modifiedAfter=since).select(RANGE).distinct())

    # -------------------------------------------------------------- writing

    def _with_range(self, rows: DataFrame) -> DataFrame:
        """Rows with their range; those without a key share range 0."""
        width = self.spark.read.parquet(self.layout).first()["width"]
        return rows.withColumn(RANGE, F.coalesce(F.floor(F.col(self.key) / F.lit(width)), F.lit(0)).cast("long"))

    def _choose_width(self, rows: DataFrame) -> None:
        width = self.width
        if width is None:
            lo, hi, n = rows.agg(F.min(self.key), F.max(self.key), F.count(self.key)).first()
            width = max(1, (hi - lo + 1) * ROWS_PER_RANGE // n) if n else ROWS_PER_RANGE
        self.spark.range(1).select(F.lit(width).cast("long").alias("width")).write.mode("overwrite").parquet(self.layout)

    def _publish(self, full: bool) -> None:
        """Copy staged rows into the table.  Each range's rows are brought
        together first, so it gets a few files whatever the number of tasks."""
        staging = self.full_staging if full else self.staging
        rows = self.spark.read.schema(self.schema).parquet(staging)
        if full:
            self._choose_width(rows)
        rows = self._with_range(rows)
        if not full and path_exists(self.spark, self.touched):
            emptied = self.spark.read.parquet(self.touched).join(rows.select(RANGE).distinct(), RANGE, "left_anti")
            rows = rows.unionByName(emptied.withColumn(PLACEHOLDER, F.lit(True)), allowMissingColumns=True)
        (rows.hint("rebalance", RANGE).write.mode("overwrite")
         .option("partitionOverwriteMode", "static" if full else "dynamic").partitionBy(RANGE).parquet(self.path))
        touch(self.spark, staging + "/_PUBLISHED")

    def recover(self) -> None:
        """Finish a publish that was staged but not completed."""
        for full, staging in ((True, self.full_staging), (False, self.staging)):
            if path_exists(self.spark, staging + "/_SUCCESS") and not path_exists(self.spark, staging + "/_PUBLISHED"):
                self._publish(full)

    def _stage(self, rows: DataFrame, full: bool = False) -> None:
        rows.select(*self._columns()).write.mode("overwrite").parquet(self.full_staging if full else self.staging)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table with ``rows``, which may be read from the table itself."""
        self.recover()
        self._stage(rows, full=True)
        self._publish(full=True)
        return self.read()

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge ``batch`` with ``combine(stored rows of the touched ranges, batch)``,
        which must return the full new content of those ranges.

        The batch is computed once: it is written to a staging folder, and the
        touched ranges and the merge both read that copy."""
        self.recover()
        if not self.exists():
            return self.replace(combine(self.read_or_empty(), batch.select(*self._columns())))
        batch_path = self.staging + "__batch"
        batch.select(*self._columns()).write.mode("overwrite").parquet(batch_path)
        staged_batch = self.spark.read.schema(self.schema).parquet(batch_path)
        self._with_range(staged_batch).select(RANGE).distinct().write.mode("overwrite").parquet(self.touched)
        touched = self.spark.read.parquet(self.touched)
        if touched.isEmpty():
            return self.read()
        self._stage(combine(self._stored_in(touched), staged_batch))
        self._publish(full=False)
        return self.read()

    def _columns(self) -> list[str]:
        return [c.split()[0] for c in self.schema.split(", ")]
