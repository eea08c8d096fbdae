"""Target tables stored as numbered snapshot folders.

Without a transactional table format a merge cannot rewrite the folder it is
reading, so every load writes the next snapshot of the table and readers take
the newest complete one (a snapshot is complete once Spark has written its
``_SUCCESS`` marker).  A rerun of the same step writes the same snapshot
number again, which keeps replayed stream batches idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.sources.tables import list_names, path_exists

_PREFIX = "snapshot="


class SnapshotTable:
    """A table under ``base`` made of ``snapshot=<n>`` folders."""

    def __init__(self, spark: SparkSession, base: str, schema: str | None = None,
                 initial: DataFrame | None = None):
        """``initial`` is the table's content before its first snapshot (for
        example an existing table being taken over); it is never rewritten."""
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.initial = initial

    def path(self, version: int) -> str:
        return f"{self.base}/{_PREFIX}{version:010d}"

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots, ascending."""
        if not path_exists(self.spark, self.base):
            return []
        out = []
        for name in list_names(self.spark, self.base):
            if name.startswith(_PREFIX) and path_exists(self.spark, f"{self.base}/{name}/_SUCCESS"):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given snapshot, or the newest one; ``None`` when the table has none."""
        version = self.latest_version() if version is None else version
        if version is None:
            return self.initial
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path(version))

    def read_or_empty(self, version: int | None = None) -> DataFrame:
        df = self.read(version)
        if df is None:
            if not self.schema:
                raise ValueError(f"table {self.base} has no snapshot and no declared schema")
            return self.spark.createDataFrame([], self.schema)
        return df

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as snapshot ``version`` (default: the next one) and return it read back."""
        if version is None:
            latest = self.latest_version()
            version = 1 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.path(version))
        return self.read(version)
