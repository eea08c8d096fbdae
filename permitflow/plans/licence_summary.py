"""Licence summary: counts, fees and processing days per district, licence
type and status, staged as CSV and upserted into the summary table (measures
are replaced per group; groups missing from a run stay as stored)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import as_of_date, days_between
from permitflow.operators.load import upsert_summary
from permitflow.plans.settings import REPORT_DATE
from permitflow.session import new_work_dir
from permitflow.sources.files import write_csv
from permitflow.sources.snapshots import SnapshotTable
from permitflow.sources.tables import SourceTables

DIMS = ["district_name", "license_type", "status"]
SUMMARY_DDL = ("district_name string, license_type string, status string, total_licenses int, "
               "total_fees_collected decimal(15,2), avg_processing_days decimal(5,2), report_date date")


def mean_half_up(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to 2 places, exactly: integer
    arithmetic on hundredths, so no intermediate rounding (NULL when n is 0)."""
    num = F.abs(total).cast("long") * F.lit(200) + n
    den = n * F.lit(2)
    # Integer division: the numerator minus its remainder divides exactly.
    hundredths = ((num - F.pmod(num, den)) / den).cast("long")
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, signed.cast("decimal(20,0)") * F.lit(Decimal("0.01")))


def license_summary(licences: DataFrame, as_of: dt.date | str | None = REPORT_DATE) -> DataFrame:
    """Per (district, type, status), compared exactly: licences, fee sum (NULL
    fees skipped), mean issue-minus-apply days over rows with both dates
    (half-up, 2 places; 0 when none) and the report date."""
    days = F.when(F.col("issued_date").isNotNull() & F.col("applied_date").isNotNull(),
                  days_between("issued_date", "applied_date"))
    grouped = licences.groupBy(*DIMS).agg(
        F.count(F.lit(1)).cast("int").alias("total_licenses"),
        F.coalesce(F.sum("licensing_fee"), F.lit(0)).cast("decimal(15,2)").alias("total_fees_collected"),
        F.sum(days.cast("long")).alias("__sum"), F.count(days).alias("__n"))
    avg = F.coalesce(mean_half_up(F.col("__sum"), F.col("__n")), F.lit(0)).cast("decimal(5,2)")
    return grouped.select(*DIMS, "total_licenses", "total_fees_collected", avg.alias("avg_processing_days"),
                          as_of_date(as_of).alias("report_date"))


def publish_summary(licences: DataFrame, target: SnapshotTable, staging_path: str,
                    as_of: dt.date | str | None = REPORT_DATE) -> DataFrame:
    """Stage the summary (Parquet, exact), export it as a CSV with a header
    beside it, then upsert the staged rows into ``target`` on the three
    dimensions.  Returns the new target."""
    spark = licences.sparkSession
    parquet_stage = staging_path.rstrip("/") + ".parquet"
    license_summary(licences, as_of).write.mode("overwrite").parquet(parquet_stage)
    staged = spark.read.schema(SUMMARY_DDL).parquet(parquet_stage)
    write_csv(staged, staging_path)
    return target.write(upsert_summary(target.read_or_empty(), staged, DIMS))


def license_summary_publish(spark: SparkSession, root: str) -> DataFrame:
    """First publication of the licence summary into an empty summary table."""
    work = new_work_dir(spark, "licence_summary")
    licences = SourceTables(spark, root).licences
    return publish_summary(licences, SnapshotTable(spark, work + "/summary", SUMMARY_DDL), work + "/staging.csv")


LICENSE_SUMMARY_PUBLISH_SQL = """
WITH g AS (
  SELECT district_name, license_type, status, CAST(COUNT(*) AS INTEGER) AS total_licenses,
         CAST(COALESCE(SUM(licensing_fee), 0) AS DECIMAL(15,2)) AS total_fees_collected,
         SUM(CASE WHEN issued_date IS NOT NULL AND applied_date IS NOT NULL
                  THEN CAST(issued_date - applied_date AS BIGINT) END) AS s,
         COUNT(CASE WHEN issued_date IS NOT NULL AND applied_date IS NOT NULL THEN 1 END) AS n
  FROM licences GROUP BY 1, 2, 3)
SELECT district_name, license_type, status, total_licenses, total_fees_collected,
       CAST(CASE WHEN n = 0 THEN 0
                 ELSE sign(s) * ((abs(s) * 200 + n) // (2 * n)) / 100.0 END AS DECIMAL(5,2)) AS avg_processing_days,
       DATE '2026-08-31' AS report_date
FROM g
"""
