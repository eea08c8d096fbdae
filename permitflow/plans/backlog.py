"""Backlogs: how many applications stood in each status at the end of a month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.operators.joins import join_lookup
from permitflow.sources.tables import SourceTables

FIRST_MONTH = dt.date(2023, 10, 1)
LAST_MONTH = dt.date(2026, 8, 1)


def month_end_status(histories: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """One row per application and month in which its status changed: ``application_id``, ``status_id`` and
    ``since`` of its latest row of that month, and the months ``from_month`` to ``to_month`` at whose end it still
    stood there.  Changes before the first month count as made in it; those after the last one don't count."""
    month = F.greatest(F.trunc("created_at", "month"), F.lit(first))
    changes = (histories.where(F.trunc("created_at", "month") <= F.lit(last))
               .groupBy("application_id", month.alias("from_month"))
               .agg(F.max(F.struct("created_at", "id", "status_id")).alias("latest")))
    next_change = F.lead("from_month").over(Window.partitionBy("application_id").orderBy("from_month"))
    return changes.select("application_id", "from_month",
                          F.coalesce(F.add_months(next_change, -1), F.lit(last)).alias("to_month"),
                          F.col("latest.status_id").alias("status_id"), F.col("latest.created_at").alias("since"))


def backlog(t: SourceTables, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Applications per month, system and status, with the earliest change that brought one of them there.

    Applications are counted by the months in which their status began and ended before these spans are spread over
    their months, so the spread rows are few however many applications there are."""
    systems = t.applications.join(t.services.select(F.col("id").alias("service_id"), "system"), "service_id", "left") \
        .select(F.col("id").alias("application_id"), "system")
    spans = (month_end_status(t.application_histories, first, last).join(systems, "application_id", "left")
             .groupBy(F.coalesce("system", F.lit("Unknown")).alias("system"), "status_id", "from_month", "to_month")
             .agg(F.count("*").alias("applications"), F.min("since").alias("since")))
    months = F.explode(F.sequence("from_month", "to_month", F.expr("interval 1 month")))
    by_month = (spans.withColumn("month", months)
                .groupBy(F.date_format("month", "yyyy-MM").alias("ym"), "system", "status_id")
                .agg(F.sum("applications").alias("applications"), F.min("since").alias("oldest_since")))
    return (join_lookup(by_month, t.statuses, "status_id", "id", {"status_title": "title"})
            .select("ym", "system", "status_id", "status_title", "applications", "oldest_since"))


def month_end_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Applications per system and status at the end of every month."""
    return backlog(SourceTables(spark, root))


# ------------------------------------------------ reference SQL (DuckDB dialect)

MONTH_END_BACKLOG_SQL = """
WITH months AS (SELECT unnest(generate_series(DATE '2023-10-01', DATE '2026-08-01', INTERVAL 1 MONTH)) AS m),
latest AS (SELECT m, arg_max(h, (h.created_at, h.id)) AS h
           FROM months JOIN application_histories h ON h.created_at < m + INTERVAL 1 MONTH GROUP BY m, h.application_id)
SELECT strftime(m, '%Y-%m') AS ym, COALESCE(s.system, 'Unknown') AS system, h.status_id AS status_id,
       any_value(st.title) AS status_title, COUNT(*) AS applications, MIN(h.created_at) AS oldest_since
FROM latest LEFT JOIN applications a ON a.id = h.application_id LEFT JOIN services s ON s.id = a.service_id
LEFT JOIN statuses st ON st.id = h.status_id
GROUP BY ALL
"""
