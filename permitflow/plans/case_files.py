"""One complete file per application, with its status changes and vouchers inside.

The three large tables are stored in buckets by application id, each bucket
sorted.  Tables of equal bucketing join, and are grouped, without a shuffle: the
cost of bringing an application's rows together is paid once, when they are
stored, and not again by each job that reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.session import new_work_dir, saved
from permitflow.sources.tables import SourceTables

KEY = "application_id"
BUCKETS = 64


def store_in_buckets(rows: DataFrame, name: str, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """``rows`` as a table of ``buckets`` sorted buckets by application id, under ``folder``.

    Rows of a bucket are brought together first, so that it is one file."""
    (rows.repartition(buckets, KEY).write.mode("overwrite").bucketBy(buckets, KEY).sortBy(KEY)
     .option("path", f"{folder}/{name}").saveAsTable(name))
    return rows.sparkSession.table(name)


def _listed(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Each application's distinct rows as one list in order of ``id``, the first field."""
    return rows.groupBy(KEY).agg(F.array_sort(F.collect_set(F.struct(*fields))).alias(name))


def case_files(applications: DataFrame, histories: DataFrame, vouchers: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per row of ``applications``; the first three tables hold ``application_id``."""
    titled = histories.join(statuses.select(F.col("id").alias("status_id"), F.col("title").alias("status_title")),
                            "status_id", "left")
    changes = _listed(titled, ["id", "status_id", "status_title", "to_department_title", "created_at", "updated_at"],
                      "status_changes")
    payments = _listed(vouchers, ["id", "total_amount", "payment_date", "voucher_payment_status", "payment_mode",
                                  "payment_nature", "created_at"], "vouchers")

    def or_empty(rows: DataFrame, name: str) -> Column:
        return F.coalesce(name, F.array().cast(rows.schema[name].dataType)).alias(name)

    return (applications.join(changes, KEY, "left").join(payments, KEY, "left")
            .select(KEY, "service_id", "district_id", "applicant_name", "cnic", "application_status", "created_at",
                    "updated_at", or_empty(changes, "status_changes"), or_empty(payments, "vouchers")))


def application_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Store the three tables in buckets, then write a case file for every application."""
    t = SourceTables(spark, root)
    folder, run = new_work_dir(spark, "case-tables"), uuid.uuid4().hex
    tables = [store_in_buckets(rows, f"{name}_{run}", folder) for name, rows in (
        ("applications", t.applications.withColumnRenamed("id", KEY)),
        ("application_histories", t.application_histories), ("vouchers", t.vouchers))]
    return saved(case_files(*tables, t.statuses), "case-files")


# ------------------------------------------------ reference SQL (DuckDB dialect)

APPLICATION_CASE_FILES_SQL = """
WITH h AS (
  SELECT application_id, list({'id': h.id, 'status_id': h.status_id, 'status_title': st.title,
                               'to_department_title': h.to_department_title, 'created_at': h.created_at,
                               'updated_at': h.updated_at} ORDER BY h.id) AS status_changes
  FROM (SELECT DISTINCT * FROM application_histories) h LEFT JOIN statuses st ON st.id = h.status_id GROUP BY 1),
v AS (
  SELECT application_id, list({'id': id, 'total_amount': total_amount, 'payment_date': payment_date,
                               'voucher_payment_status': voucher_payment_status, 'payment_mode': payment_mode,
                               'payment_nature': payment_nature, 'created_at': created_at} ORDER BY id) AS vouchers
  FROM (SELECT DISTINCT * FROM vouchers) GROUP BY 1)
SELECT a.id AS application_id, service_id, district_id, applicant_name, cnic, application_status, created_at, updated_at,
       COALESCE(status_changes, []) AS status_changes, COALESCE(vouchers, []) AS vouchers
FROM applications a LEFT JOIN h ON h.application_id = a.id LEFT JOIN v ON v.application_id = a.id
"""
