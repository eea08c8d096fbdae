"""Streaming reads of table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.sources.tables import is_dir, path_exists


def delivered_once(stream: DataFrame, key: str) -> DataFrame:
    """The stream without rows whose ``key`` came before, in this batch or any earlier one.

    Spark's state store keeps the keys, by key and batch, so a batch costs the same however many came before
    it.  Keys are kept for good, as a row may be delivered again after any delay."""
    return stream.dropDuplicates([key])


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of files.  ``path`` is a folder of files, or
    a single file (streamed through its folder with a name filter)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_exists(spark, path) and not is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)
