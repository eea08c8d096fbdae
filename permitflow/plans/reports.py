"""Operational reports over applications, status history and vouchers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.operators.transform import filter_paid
from permitflow.functions.columns import age_years, as_of_date, decode_gender, national_id, period_key, to_day
from permitflow.operators.dedup import distinct_by_id
from permitflow.operators.joins import join_lookup
from permitflow.plans.cube import paid_revenue_by_application
from permitflow.plans.extract import write_ordered
from permitflow.plans.settings import REPORT_DATE, UNKNOWN
from permitflow.session import new_work_dir
from permitflow.sources.tables import SourceTables

MONEY = "decimal(38,2)"


def _with_system(apps: DataFrame, services: DataFrame) -> DataFrame:
    return join_lookup(apps, services, "service_id", "id", {"system": "system"}, UNKNOWN)


def _with_district(df: DataFrame, districts: DataFrame) -> DataFrame:
    return join_lookup(df, districts, "district_id", "district_id", {"district": "title"}, UNKNOWN)


def gender_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Male, female and other applications per system; the three add up to the
    system's applications."""
    t = SourceTables(spark, root)
    apps = _with_system(t.applications.select("service_id", "gender_id"), t.services)
    return apps.groupBy("system").agg(
        F.count_if(F.col("gender_id") == 1).alias("male_apps"),
        F.count_if(F.col("gender_id") == 2).alias("female_apps"),
        F.count_if(F.col("gender_id").isNull() | ~F.col("gender_id").isin(1, 2)).alias("other_apps"))


def current_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Applications per system and current status title."""
    t = SourceTables(spark, root)
    apps = _with_system(t.applications.select("service_id", "application_status"), t.services)
    apps = join_lookup(apps, t.statuses, "application_status", "id", {"status": "title"}, UNKNOWN)
    return apps.groupBy("system", "status").agg(F.count(F.lit(1)).alias("applications"))


def processing_days(applications: DataFrame, histories: DataFrame) -> DataFrame:
    """``(id, service_id, days)`` per application: calendar days from filing to
    its latest non-NULL status update; applications without one are skipped."""
    last = histories.groupBy("application_id").agg(F.max("updated_at").alias("last_update"))
    apps = applications.select("id", "service_id", "created_at")
    joined = apps.join(last, apps["id"] == last["application_id"], "inner").where(F.col("last_update").isNotNull())
    return joined.select("id", "service_id",
                         F.datediff(to_day("last_update"), to_day("created_at")).alias("days"))


def processing_days_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Average, shortest and longest processing days per service."""
    t = SourceTables(spark, root)
    days = join_lookup(processing_days(t.applications, t.application_histories), t.services,
                       "service_id", "id", {"service": "title"}, UNKNOWN)
    return days.groupBy("service").agg(
        F.count(F.lit(1)).alias("applications"), F.avg("days").cast("double").alias("avg_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"))


def approx_processing_days_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile processing days per service
    (a mergeable sketch per group, so no group is sorted in one task)."""
    t = SourceTables(spark, root)
    days = join_lookup(processing_days(t.applications, t.application_histories), t.services,
                       "service_id", "id", {"service": "title"}, UNKNOWN)
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return days.groupBy("service").agg(F.count(F.lit(1)).alias("applications"), q.alias("q")).select(
        "service", "applications", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def approx_distinct_citizens_by_district(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct citizens (normalised national ids) per district, from
    HyperLogLog++ sketches merged across partitions."""
    t = SourceTables(spark, root)
    apps = _with_district(t.applications.select("district_id", "cnic"), t.districts)
    return apps.groupBy("district").agg(
        F.approx_count_distinct(national_id("cnic"), rsd).cast("long").alias("citizens"))


def unpaid_backlog_aging(spark: SparkSession, root: str, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Applications without a paid voucher by district and age band at the report date."""
    t = SourceTables(spark, root)
    paid_apps = filter_paid(t.vouchers).select("application_id")
    backlog = t.applications.select("id", "district_id", "created_at").join(
        paid_apps, F.col("id") == F.col("application_id"), "left_anti")
    age = F.datediff(as_of_date(as_of), to_day("created_at"))
    band = (F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365").otherwise(">365"))
    backlog = _with_district(backlog, t.districts).withColumn("band", band)
    return backlog.groupBy("district", "band").agg(F.count(F.lit(1)).alias("applications"),
                                                   F.min("created_at").alias("oldest_created"))


def department_workload(spark: SparkSession, root: str) -> DataFrame:
    """Status changes and applications per receiving desk and month; redelivered
    copies count once."""
    t = SourceTables(spark, root)
    h = distinct_by_id(t.application_histories.select("id", "application_id", "to_department_id", "created_at"))
    return (h.withColumn("month", period_key("created_at"))
            .groupBy("to_department_id", "month")
            .agg(F.count(F.lit(1)).alias("status_changes"),
                 F.count_distinct("application_id").alias("applications")))


def voucher_collection_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Paid collections per payment channel and month (distinct voucher ids)."""
    t = SourceTables(spark, root)
    paid = distinct_by_id(filter_paid(t.vouchers).select("id", "payment_mode", "payment_date", "total_amount"))
    return (paid.withColumn("month", period_key("payment_date"))
            .groupBy("payment_mode", "month")
            .agg(F.count(F.lit(1)).alias("vouchers"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("amount")))


def paid_status_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Counts of vouchers with inconsistent status, date or amount; exactly six
    categories, computed in one pass over distinct voucher ids."""
    t = SourceTables(spark, root)
    v = distinct_by_id(t.vouchers.select("id", "voucher_payment_status", "payment_date", "total_amount"))
    status = F.col("voucher_payment_status")
    folded = F.lower(F.trim(status))
    counts = v.agg(
        F.count_if((folded == "paid") & (status != "paid")).alias("paid_variant"),
        F.count_if((status == "paid") & F.col("payment_date").isNull()).alias("paid_no_date"),
        F.count_if(F.col("payment_date").isNotNull() & (status.isNull() | (folded != "paid"))).alias("date_not_paid"),
        F.count_if(status.isNull()).alias("null_status"),
        F.count_if(F.col("total_amount") <= 0).alias("nonpositive_amount"),
        F.count_if(F.col("total_amount").isNull()).alias("null_amount"),
    )
    return counts.unpivot([], counts.columns, "category", "vouchers")


def orphan_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose application does not exist, per application id."""
    t = SourceTables(spark, root)
    h = t.application_histories.select("id", "application_id", "created_at")
    orphans = h.join(t.applications.select(F.col("id").alias("app_id")),
                     F.col("application_id") == F.col("app_id"), "left_anti")
    return orphans.groupBy("application_id").agg(F.count_distinct("id").alias("history_rows"),
                                                 F.min("created_at").alias("first_created_at"))


def applicant_age_bands(spark: SparkSession, root: str, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Applications by system, gender and age band at the report date."""
    t = SourceTables(spark, root)
    apps = _with_system(t.applications.select("service_id", "gender_id", "dob"), t.services)
    age = age_years("dob", as_of)
    band = (F.when(F.col("dob").isNull() | (age < 0) | (age > 100), "Unknown")
            .when(age < 18, "<18").when(age <= 29, "18-29").when(age <= 44, "30-44")
            .when(age <= 59, "45-59").otherwise("60-100"))
    gender = decode_gender("gender_id", "Other")
    gender = F.when(F.col("gender_id") == 3, "Other").otherwise(gender)
    return (apps.select("system", gender.alias("gender"), band.alias("band"))
            .groupBy("system", "gender", "band").agg(F.count(F.lit(1)).alias("applications")))


def repeat_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Citizens (normalised national id) who filed the same service more than once."""
    t = SourceTables(spark, root)
    apps = t.applications.select(national_id("cnic").alias("national_id"), "service_id", "created_at")
    return (apps.where(F.col("national_id").isNotNull())
            .groupBy("national_id", "service_id")
            .agg(F.count(F.lit(1)).alias("applications"), F.min("created_at").alias("first_created"),
                 F.max("created_at").alias("last_created"))
            .where(F.col("applications") >= 2))


def late_history_rows(spark: SparkSession, root: str, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """History rows that arrived (by id) after a row with a later ``created_at``.

    The running maximum of ``created_at`` in id order is computed in buckets
    of equally many rows: each bucket's own maximum feeds a prefix maximum over
    the small bucket table, and inside a bucket a framed window adds the rows
    before it.  No step orders the whole table in one task, however ids are spread.
    """
    t = SourceTables(spark, root)
    h = distinct_by_id(t.application_histories.select("id", "application_id", "created_at"))
    h = write_ordered(h, "id", new_work_dir(spark, "late_history") + "/ordered", t.application_histories.count())
    h = h.withColumn("bucket", F.floor(F.col("position") / rows_per_bucket))
    per_bucket = h.groupBy("bucket").agg(F.max("created_at").alias("bucket_max"))
    before = per_bucket.select("bucket", F.max("bucket_max").over(
        Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max"))
    in_bucket = F.max("created_at").over(
        Window.partitionBy("bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, -1))
    h = h.withColumn("inner_max", in_bucket).join(before, "bucket", "left")
    lead = F.greatest(F.col("inner_max"), F.col("prior_max"))
    late = h.withColumn("lead", lead).where(F.col("lead") > F.col("created_at"))
    return late.select("id", "application_id",
                       F.timestamp_diff("SECOND", F.col("created_at"), F.col("lead")).cast("long").alias("lateness_seconds"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

_SYSTEM = "COALESCE(s.system, 'Unknown')"

GENDER_BREAKDOWN_SQL = f"""
SELECT {_SYSTEM} AS system, COUNT(*) FILTER (WHERE gender_id = 1) AS male_apps,
       COUNT(*) FILTER (WHERE gender_id = 2) AS female_apps,
       COUNT(*) FILTER (WHERE gender_id IS NULL OR gender_id NOT IN (1, 2)) AS other_apps
FROM applications a LEFT JOIN services s ON a.service_id = s.id GROUP BY 1
"""

CURRENT_STATUS_DISTRIBUTION_SQL = f"""
SELECT {_SYSTEM} AS system, COALESCE(st.title, 'Unknown') AS status, COUNT(*) AS applications
FROM applications a LEFT JOIN services s ON a.service_id = s.id
LEFT JOIN statuses st ON a.application_status = st.id GROUP BY 1, 2
"""

_DAYS_SQL = """
WITH last AS (SELECT application_id, MAX(updated_at) AS last_update FROM application_histories GROUP BY 1),
days AS (SELECT a.id, a.service_id, CAST(CAST(l.last_update AS DATE) - CAST(a.created_at AS DATE) AS INTEGER) AS days
         FROM applications a JOIN last l ON l.application_id = a.id WHERE l.last_update IS NOT NULL)"""

PROCESSING_DAYS_BY_SERVICE_SQL = _DAYS_SQL + """
SELECT COALESCE(s.title, 'Unknown') AS service, COUNT(*) AS applications, AVG(days)::DOUBLE AS avg_days,
       MIN(days) AS min_days, MAX(days) AS max_days
FROM days d LEFT JOIN services s ON d.service_id = s.id GROUP BY 1
"""

UNPAID_BACKLOG_AGING_SQL = """
WITH paid AS (SELECT DISTINCT application_id FROM vouchers
              WHERE voucher_payment_status = 'paid' AND payment_date IS NOT NULL),
b AS (SELECT a.*, DATE '2026-08-31' - CAST(a.created_at AS DATE) AS age FROM applications a
      WHERE a.id NOT IN (SELECT application_id FROM paid))
SELECT COALESCE(d.title, 'Unknown') AS district,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' ELSE '>365' END AS band,
       COUNT(*) AS applications, MIN(created_at) AS oldest_created
FROM b LEFT JOIN districts d ON b.district_id = d.district_id GROUP BY 1, 2
"""

DEPARTMENT_WORKLOAD_SQL = """
SELECT to_department_id, strftime(created_at, '%Y-%m') AS month, COUNT(DISTINCT id) AS status_changes,
       COUNT(DISTINCT application_id) AS applications
FROM application_histories GROUP BY 1, 2
"""

VOUCHER_COLLECTION_BY_MODE_SQL = """
WITH v AS (SELECT DISTINCT * FROM vouchers WHERE voucher_payment_status = 'paid' AND payment_date IS NOT NULL)
SELECT payment_mode, strftime(payment_date, '%Y-%m') AS month, COUNT(*) AS vouchers,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS amount FROM v GROUP BY 1, 2
"""

PAID_STATUS_ANOMALIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM vouchers), s AS (SELECT *, lower(trim(voucher_payment_status)) AS f FROM v)
SELECT 'paid_variant' AS category,
       COUNT(*) FILTER (WHERE f = 'paid' AND voucher_payment_status <> 'paid') AS vouchers FROM s
UNION ALL SELECT 'paid_no_date', COUNT(*) FILTER (WHERE voucher_payment_status = 'paid' AND payment_date IS NULL) FROM s
UNION ALL SELECT 'date_not_paid', COUNT(*) FILTER (WHERE payment_date IS NOT NULL AND (f IS NULL OR f <> 'paid')) FROM s
UNION ALL SELECT 'null_status', COUNT(*) FILTER (WHERE voucher_payment_status IS NULL) FROM s
UNION ALL SELECT 'nonpositive_amount', COUNT(*) FILTER (WHERE total_amount <= 0) FROM s
UNION ALL SELECT 'null_amount', COUNT(*) FILTER (WHERE total_amount IS NULL) FROM s
"""

ORPHAN_HISTORY_ROWS_SQL = """
SELECT application_id, COUNT(DISTINCT id) AS history_rows, MIN(created_at) AS first_created_at
FROM application_histories WHERE application_id NOT IN (SELECT id FROM applications) GROUP BY 1
"""

_AGE_SQL = ("(((2026 * 10000 + 8 * 100 + 31) - (year(dob) * 10000 + month(dob) * 100 + day(dob))) // 10000)")

APPLICANT_AGE_BANDS_SQL = f"""
WITH a AS (SELECT a.*, {_AGE_SQL} AS age, {_SYSTEM} AS system
           FROM applications a LEFT JOIN services s ON a.service_id = s.id)
SELECT system, CASE gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Other' END AS gender,
       CASE WHEN dob IS NULL OR age < 0 OR age > 100 THEN 'Unknown' WHEN age < 18 THEN '<18'
            WHEN age <= 29 THEN '18-29' WHEN age <= 44 THEN '30-44' WHEN age <= 59 THEN '45-59'
            ELSE '60-100' END AS band,
       COUNT(*) AS applications
FROM a GROUP BY 1, 2, 3
"""

# Normalised national id of a raw column.
def national_id_sql(c: str) -> str:
    cleaned = f"regexp_replace({c}, '[ -]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({cleaned}, '[0-9]{{13}}') AND {cleaned} <> '0000000000000' "
            f"THEN {cleaned} END")


REPEAT_APPLICANTS_SQL = f"""
WITH a AS (SELECT {national_id_sql('cnic')} AS national_id, service_id, created_at FROM applications)
SELECT national_id, service_id, COUNT(*) AS applications, MIN(created_at) AS first_created,
       MAX(created_at) AS last_created
FROM a WHERE national_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

LATE_HISTORY_ROWS_SQL = """
WITH h AS (SELECT DISTINCT id, application_id, created_at FROM application_histories),
l AS (SELECT *, MAX(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead FROM h)
SELECT id, application_id, CAST(floor(epoch_us(lead - created_at) / 1000000) AS BIGINT) AS lateness_seconds
FROM l WHERE lead > created_at
"""


def service_target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Observed applications and paid revenue per service against the
    programme's targets for it, with the share of each target reached."""
    t = SourceTables(spark, root)
    rev = paid_revenue_by_application(t.vouchers)
    apps = t.applications.select("id", "service_id")
    per_service = (apps.join(rev, apps["id"] == rev["application_id"], "left")
                   .groupBy("service_id").agg(F.count(F.lit(1)).alias("applications"),
                                              F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("paid_revenue")))
    svc = t.services.select(F.col("id").alias("service_id"), "system", F.col("title").alias("service"),
                            "target_apps", "target_revenue")
    joined = svc.join(per_service, "service_id", "left").fillna(0, ["applications"])
    joined = joined.withColumn("paid_revenue", F.coalesce(F.col("paid_revenue"), F.lit(0).cast(MONEY)))
    return joined.select(
        "service_id", "system", "service", "target_apps", "applications",
        F.try_divide(F.col("applications").cast("double"), F.col("target_apps").cast("double")).alias("apps_attainment"),
        "target_revenue", "paid_revenue",
        F.try_divide(F.col("paid_revenue").cast("double"), F.col("target_revenue").cast("double")).alias(
            "revenue_attainment"))


SERVICE_TARGET_ATTAINMENT_SQL = """
WITH paid AS (
  SELECT application_id, id, any_value(total_amount) AS amount FROM vouchers
  WHERE voucher_payment_status = 'paid' AND payment_date IS NOT NULL GROUP BY application_id, id),
rev AS (SELECT application_id, COALESCE(SUM(amount), 0) AS revenue FROM paid GROUP BY application_id),
per AS (SELECT a.service_id, COUNT(*) AS applications, COALESCE(SUM(r.revenue), 0) AS paid_revenue
        FROM applications a LEFT JOIN rev r ON r.application_id = a.id GROUP BY a.service_id)
SELECT s.id AS service_id, s.system, s.title AS service, s.target_apps, COALESCE(p.applications, 0) AS applications,
       CASE WHEN s.target_apps = 0 THEN NULL ELSE COALESCE(p.applications, 0)::DOUBLE / s.target_apps END
         AS apps_attainment,
       s.target_revenue, CAST(COALESCE(p.paid_revenue, 0) AS DECIMAL(38,2)) AS paid_revenue,
       CASE WHEN s.target_revenue = 0 THEN NULL ELSE COALESCE(p.paid_revenue, 0)::DOUBLE / s.target_revenue END
         AS revenue_attainment
FROM services s LEFT JOIN per p ON p.service_id = s.id
"""
