"""Spark session helpers and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for timestamp_ntz arithmetic,
# adaptive execution for skewed joins and partition coalescing, and streams
# whose state may outgrow an executor's memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "permitflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables, merge targets and stream checkpoints live
    under it, so they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/permitflow/{job}-{uuid.uuid4().hex}"


def saved(rows: DataFrame, job: str) -> DataFrame:
    """``rows``, written once to a fresh folder of the shared folder and read again.

    Unlike a checkpoint, the copy tells the planner its real size, also after
    many steps, and a join on it starts from a plain shuffle, which adaptive
    execution can split where a key holds very many rows."""
    path = new_work_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint()`` at the shared folder if it is unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
