"""How long applications wait in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.operators.dedup import distinct_by_id
from permitflow.operators.joins import join_lookup
from permitflow.plans.extract import write_ordered
from permitflow.session import new_work_dir
from permitflow.sources.tables import SourceTables

MICROS_PER_DAY = 86_400_000_000


def stays(histories: DataFrame) -> DataFrame:
    """Every status an application entered, with the microseconds until its next
    history row; NULL for the last one.  Redelivered rows count once."""
    steps = distinct_by_id(histories.select("id", "application_id", "status_id", "created_at"))
    order = Window.partitionBy("application_id").orderBy("created_at", "id")
    return steps.select("id", "status_id", F.timestamp_diff(
        "MICROSECOND", F.col("created_at"), F.lead("created_at").over(order)).alias("micros"))


def waiting_times(steps: DataFrame, path: str, rows: int) -> DataFrame:
    """Per status: finished stays, their mean, median and 90th percentile in days, and
    the applications that are still there.

    The percentiles are exact.  The stays are written to ``path`` in order of
    status and duration, so each percentile is the row at a known position and
    no task has to hold all durations of a common status.  ``rows`` is the number of steps, or more."""
    placed = write_ordered(steps, ["status_id", "micros", "id"], path, rows)
    # Unfinished stays sort first, so the longest one has the status's last position.
    sums = placed.groupBy(F.col("status_id").alias("status")).agg(
        F.count("micros").alias("stays"), F.avg("micros").alias("mean"),
        F.count_if(F.col("micros").isNull()).alias("last_here"), F.max("position").alias("end"))
    ranked = placed.join(sums, F.col("status_id").eqNullSafe(F.col("status"))).withColumn(
        "rank", F.col("position") - F.col("end") + F.col("stays"))
    middle = F.col("rank").between(F.expr("(stays + 1) div 2"), F.expr("stays div 2 + 1"))
    days = lambda micros: micros / F.lit(MICROS_PER_DAY)
    return ranked.groupBy("status_id", "stays", "mean", "last_here").agg(
        days(F.avg(F.when(middle, F.col("micros")))).alias("median_days"),
        days(F.max(F.when(F.col("rank") == F.expr("(9 * stays + 9) div 10"), F.col("micros")))).alias("p90_days"),
    ).select("status_id", "stays", days(F.col("mean")).alias("avg_days"), "median_days", "p90_days", "last_here")


def status_waiting_times(spark: SparkSession, root: str) -> DataFrame:
    """Waiting times per status, to find where applications pile up."""
    t = SourceTables(spark, root)
    times = waiting_times(stays(t.application_histories), new_work_dir(spark, "waiting_times") + "/stays",
                          t.application_histories.count())
    return join_lookup(times, t.statuses, "status_id", "id", {"status_title": "title"}).select(
        "status_id", "status_title", "stays", "avg_days", "median_days", "p90_days", "last_here")


STATUS_WAITING_TIMES_SQL = """
WITH h AS (SELECT DISTINCT id, application_id, status_id, created_at FROM application_histories),
s AS (SELECT status_id, date_diff('microsecond', created_at, lead(created_at) OVER (
        PARTITION BY application_id ORDER BY created_at, id)) / 86400000000.0::DOUBLE AS days FROM h),
r AS (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY days NULLS LAST) AS rank,
             COUNT(days) OVER (PARTITION BY status_id) AS n FROM s)
SELECT r.status_id, st.title AS status_title, COUNT(days) AS stays, AVG(days) AS avg_days, median(days) AS median_days,
       MIN(days) FILTER (WHERE 10 * rank >= 9 * n) AS p90_days, COUNT(*) - COUNT(days) AS last_here
FROM r LEFT JOIN statuses st ON st.id = r.status_id GROUP BY r.status_id, st.title
"""
