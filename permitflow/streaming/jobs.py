"""Streaming jobs over the source feeds.

Each job runs with ``trigger(availableNow=True)`` by default: it processes
everything that arrived since its checkpoint and stops; started again later
it resumes from the checkpoint without reprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.transform import filter_paid
from permitflow.operators.joins import join_lookup
from permitflow.session import new_work_dir
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, SourceTables, table_path
from permitflow.streaming.sinks import Ledger, RangeUpsertSink
from permitflow.streaming.sources import delivered_once, stream_table


def run_stream(stream: DataFrame, sink, checkpoint: str, available_now: bool = True,
               output_mode: str = "append") -> None:
    """Start a ``foreachBatch`` query with a checkpoint and wait for it to finish."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------ arms register change stream

def upsert_changes(spark: SparkSession, source_path: str, target: KeyRangeTable, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream arms register rows into ``target``: a row replaces the stored one
    when its ``updated_at`` is at least as recent.  Returns the target."""
    stream = stream_table(spark, source_path, SCHEMAS["arms_licences"], max_files_per_trigger)
    run_stream(stream, RangeUpsertSink(target, "id", "updated_at"), checkpoint)
    return target.read()


def change_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The arms mirror after streaming every source change into it."""
    t = SourceTables(spark, root)
    work = new_work_dir(spark, "arms_stream")
    target = KeyRangeTable(spark, work + "/target", "id", SCHEMAS["arms_licences"], initial=t.arms_mirror)
    return upsert_changes(spark, table_path(root, "arms_licences"), target, work + "/checkpoint")


# ------------------------------------------------ status history feed

def collect_history(spark: SparkSession, source_path: str, ledger: Ledger, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    stream = stream_table(spark, source_path, SCHEMAS["application_histories"], max_files_per_trigger)
    run_stream(delivered_once(stream, "id"), ledger.sink(), checkpoint)


def current_status(history: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per application: the history row with the highest id and the number of
    distinct history ids (partial aggregation, so a busy application is
    reduced on the map side)."""
    latest = history.groupBy("application_id").agg(
        F.max(F.struct("id", "status_id", "to_department_id", "updated_at")).alias("cur"),
        F.count(F.lit(1)).alias("history_rows"))
    flat = latest.select("application_id", F.col("cur.id").alias("history_id"),
                         F.col("cur.status_id").alias("status_id"),
                         F.col("cur.to_department_id").alias("to_department_id"),
                         F.col("cur.updated_at").alias("status_updated_at"), "history_rows")
    flat = join_lookup(flat, statuses, "status_id", "id", {"status_title": "title"})
    return flat.select("application_id", "history_id", "status_id", "status_title", "to_department_id",
                       "status_updated_at", "history_rows")


def history_stream_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status per application from the streamed history feed."""
    t = SourceTables(spark, root)
    work = new_work_dir(spark, "history_stream")
    ledger = Ledger(spark, work + "/ledger")
    collect_history(spark, table_path(root, "application_histories"), ledger, work + "/checkpoint")
    return current_status(ledger.read().drop("batch"), t.statuses)


# ------------------------------------------------ paid voucher feed

def collect_paid_vouchers(spark: SparkSession, source_path: str, ledger: Ledger, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    stream = stream_table(spark, source_path, SCHEMAS["vouchers"], max_files_per_trigger)
    paid = filter_paid(stream).select("id", "application_id", "payment_date", "total_amount")
    run_stream(delivered_once(paid, "id"), ledger.sink(), checkpoint)


def daily_collections(paid: DataFrame) -> DataFrame:
    """Paid vouchers, amounts and applications per payment day."""
    return paid.groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("paid_vouchers"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("paid_amount"),
        F.count_distinct("application_id").alias("applications"))


def paid_voucher_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid collections from the streamed voucher feed."""
    work = new_work_dir(spark, "voucher_stream")
    ledger = Ledger(spark, work + "/ledger")
    collect_paid_vouchers(spark, table_path(root, "vouchers"), ledger, work + "/checkpoint")
    return daily_collections(ledger.read().drop("batch"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

CHANGE_STREAM_UPSERT_SQL = """
SELECT * FROM arms_mirror m WHERE id NOT IN (SELECT id FROM arms_licences)
UNION ALL
SELECT s.* FROM arms_licences s LEFT JOIN arms_mirror m ON m.id = s.id
WHERE m.id IS NULL OR s.updated_at >= m.updated_at
UNION ALL
SELECT m.* FROM arms_mirror m JOIN arms_licences s ON m.id = s.id WHERE s.updated_at < m.updated_at
"""

HISTORY_STREAM_CURRENT_STATUS_SQL = """
WITH h AS (SELECT DISTINCT * FROM application_histories),
c AS (SELECT application_id, MAX(id) AS history_id, COUNT(*) AS history_rows FROM h GROUP BY 1)
SELECT c.application_id, c.history_id, h.status_id, st.title AS status_title, h.to_department_id,
       h.updated_at AS status_updated_at, c.history_rows
FROM c JOIN h ON h.id = c.history_id LEFT JOIN statuses st ON st.id = h.status_id
"""

PAID_VOUCHER_STREAM_DAILY_SQL = """
WITH v AS (SELECT DISTINCT * FROM vouchers WHERE voucher_payment_status = 'paid' AND payment_date IS NOT NULL)
SELECT payment_date, COUNT(*) AS paid_vouchers, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS paid_amount,
       COUNT(DISTINCT application_id) AS applications
FROM v GROUP BY 1
"""
