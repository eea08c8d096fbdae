"""Streaming follow-up of payments: the next status change after each paid voucher.

Vouchers and status changes arrive as two streams, in any order and however late.
Both are brought together by application in Spark's state store: the state of an
application is the set of its paid vouchers and status changes so far, so a
redelivered row changes nothing and no earlier batch is read again.  Whenever
either side gains a row, the application's vouchers go to the target with their
next step as known by then.

State is kept for every application, as a status change may come after any
delay.  For large feeds, let the state store keep it on disk (RocksDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import days_between, to_day
from permitflow.operators.load import upsert
from permitflow.operators.transform import filter_paid
from permitflow.session import new_work_dir
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, table_path
from permitflow.streaming.jobs import run_stream
from permitflow.streaming.sources import stream_table

KEY = "voucher_id"
NEXT_STEP_DDL = ("voucher_id bigint, application_id bigint, payment_date date, next_history_id bigint, "
                 "next_status_id int, days_to_next int")


def next_steps(vouchers: DataFrame, histories: DataFrame) -> DataFrame:
    """One row per paid voucher with the earliest status change on a later day than its payment; works on streams
    (output mode ``update``) and tables."""
    paid = filter_paid(vouchers).select("application_id", F.struct("id", "payment_date").alias("voucher"))
    changes = histories.select("application_id", F.struct("created_at", "id", "status_id").alias("change"))
    known = (paid.unionByName(changes, allowMissingColumns=True).groupBy("application_id")
             .agg(F.collect_set("voucher").alias("vouchers"), F.collect_set("change").alias("changes")))
    each = known.select("application_id", "changes", F.explode("vouchers").alias("voucher"))
    later = F.filter("changes", lambda change: to_day(change["created_at"]) > F.col("voucher.payment_date"))
    return (each.withColumn("next", F.array_min(later))
            .select(F.col("voucher.id").alias("voucher_id"), "application_id", "voucher.payment_date",
                    F.col("next.id").alias("next_history_id"), F.col("next.status_id").alias("next_status_id"),
                    days_between(to_day("next.created_at"), "voucher.payment_date").alias("days_to_next")))


def follow_payments(spark: SparkSession, vouchers_path: str, histories_path: str, target: KeyRangeTable, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what arrived since the last run and return the target."""
    vouchers = stream_table(spark, vouchers_path, SCHEMAS["vouchers"], max_files_per_trigger)
    histories = stream_table(spark, histories_path, SCHEMAS["application_histories"], max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch, lambda stored, rows: upsert(stored, rows, [KEY]))

    run_stream(next_steps(vouchers, histories), store, checkpoint, output_mode="update")
    return target.read_or_empty()


def payment_next_step_stream(spark: SparkSession, root: str) -> DataFrame:
    """For each paid voucher, the next status change of its application."""
    work = new_work_dir(spark, "payment-next-step")
    target = KeyRangeTable(spark, work + "/target", KEY, NEXT_STEP_DDL)
    return follow_payments(spark, table_path(root, "vouchers"), table_path(root, "application_histories"), target,
                           work + "/checkpoint")


# ------------------------------------------------ reference SQL (DuckDB dialect)

PAYMENT_NEXT_STEP_SQL = """
WITH v AS (SELECT DISTINCT id, application_id, payment_date FROM vouchers
           WHERE voucher_payment_status = 'paid' AND payment_date IS NOT NULL),
n AS (SELECT v.id, arg_min(h, (h.created_at, h.id)) AS h FROM v JOIN application_histories h
      ON h.application_id = v.application_id AND CAST(h.created_at AS DATE) > v.payment_date GROUP BY v.id)
SELECT v.id AS voucher_id, v.application_id, v.payment_date, n.h.id AS next_history_id, n.h.status_id AS next_status_id,
       CAST(CAST(n.h.created_at AS DATE) - v.payment_date AS INTEGER) AS days_to_next
FROM v LEFT JOIN n ON n.id = v.id
"""
