"""Reports over the arms, driving, vehicle-owner and licence registers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import as_of_date, national_id, round_half_up
from permitflow.operators.aggregate import head_by_key
from permitflow.operators.joins import join_lookup
from permitflow.plans.reports import national_id_sql
from permitflow.plans.settings import REPORT_DATE, UNKNOWN
from permitflow.sources.tables import SourceTables

# The arms register's 0/1 flags, in column order.
ARMS_FLAGS = ["is_id_verified", "is_police_verified", "is_govt_employee", "is_lea_personnel", "is_eligible_by_dc",
              "is_rejected", "is_deficient", "is_payment_done", "is_printed", "is_application_closed"]


def flag_coverage(df: DataFrame, flags: list[str]) -> DataFrame:
    """Per flag: rows where it equals 1, all rows and the percentage (2 places,
    NULL for an empty table).  One pass: a single aggregate row, unpivoted."""
    counts = df.agg(F.count(F.lit(1)).alias("__total"), *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    long = counts.unpivot(["__total"], flags, "flag", "set_rows")
    pct = round_half_up(F.try_divide(F.col("set_rows") * F.lit(100.0), F.col("__total").cast("double")), 2)
    return long.select("flag", "set_rows", F.col("__total").alias("total_rows"), pct.cast("double").alias("pct"))


def arms_flag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many arms register rows have each 0/1 flag set."""
    return flag_coverage(SourceTables(spark, root).arms_licences, ARMS_FLAGS)


def arms_approval_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Arms applications per district through each approval stage."""
    t = SourceTables(spark, root)
    arms = join_lookup(t.arms_licences, t.districts, "district_id", "district_id", {"district": "title"}, UNKNOWN)
    stages = {"id_verified": "is_id_verified", "police_verified": "is_police_verified",
              "eligible": "is_eligible_by_dc", "paid": "is_payment_done", "printed": "is_printed",
              "closed": "is_application_closed", "rejected": "is_rejected"}
    return arms.groupBy("district").agg(F.count(F.lit(1)).alias("submitted"),
                                        *[F.count_if(F.col(c) == 1).alias(k) for k, c in stages.items()])


def arms_print_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Days (fractional) from payment to completed printing, per district."""
    t = SourceTables(spark, root)
    printed = t.arms_licences.where((F.col("is_printed") == 1) & F.col("payment_paid_at").isNotNull()
                                    & F.col("print_completed_at").isNotNull())
    printed = join_lookup(printed, t.districts, "district_id", "district_id", {"district": "title"}, UNKNOWN)
    days = F.timestamp_diff("MICROSECOND", F.col("payment_paid_at"), F.col("print_completed_at")) / F.lit(86_400_000_000.0)
    return (printed.withColumn("turnaround", days).groupBy("district")
            .agg(F.count(F.lit(1)).alias("printed"), F.avg("turnaround").alias("avg_days"),
                 F.max("turnaround").alias("max_days")))


def driving_expiry_due(spark: SparkSession, root: str, as_of: dt.date | str = REPORT_DATE,
                       days: int = 90) -> DataFrame:
    """Driving permits expiring within ``days`` after the report date, per
    district and normalised category."""
    t = SourceTables(spark, root)
    day = as_of_date(as_of)
    due = t.driving_licences.where((F.col("expiry_date") > day) & (F.col("expiry_date") <= F.date_add(day, days)))
    due = join_lookup(due, t.districts, "district_id", "district_id", {"district": "title"}, UNKNOWN)
    return (due.withColumn("category", F.upper(F.trim("category")))
            .groupBy("district", "category")
            .agg(F.count(F.lit(1)).alias("permits"), F.min("expiry_date").alias("earliest_expiry")))


def licence_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Licences whose issue date contradicts their application date or status;
    the first anomaly that applies is reported."""
    lic = SourceTables(spark, root).licences
    status = F.lower(F.trim("status"))
    both = F.col("issued_date").isNotNull() & F.col("applied_date").isNotNull()
    anomaly = (F.when(both & (F.col("issued_date") < F.col("applied_date")), "issued_before_applied")
               .when((status == "issued") & F.col("issued_date").isNull(), "issued_without_date")
               .when(F.col("issued_date").isNotNull() & (status.isNull() | (status != "issued")), "date_without_issue"))
    days = F.when(both, F.datediff("issued_date", "applied_date"))
    return lic.select("licence_id", anomaly.alias("anomaly"), days.alias("days")).where(F.col("anomaly").isNotNull())


def licence_totals(licences: DataFrame) -> DataFrame:
    """Count and fee sum per (district, type, status), compared exactly."""
    return licences.groupBy("district_name", "license_type", "status").agg(
        F.count(F.lit(1)).alias("total_licenses"),
        F.coalesce(F.sum("licensing_fee"), F.lit(0)).cast("decimal(25,2)").alias("total_fees_collected"))


def license_summary_basic(spark: SparkSession, root: str) -> DataFrame:
    """Fallback licence summary (count and fee sum) for sources without dates."""
    lic = SourceTables(spark, root).licences.select("district_name", "license_type", "status", "licensing_fee")
    return licence_totals(lic)


def current_owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles with two or more current owners, and how many applications name them."""
    t = SourceTables(spark, root)
    current = t.owners.where(F.col("is_current").isin(1, 2))
    conflicts = current.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("current_owners")).where(
        F.col("current_owners") >= 2)
    per_vehicle = (t.applications.where(F.col("vehicle_id").isNotNull())
                   .groupBy(F.col("vehicle_id").alias("v")).agg(F.count(F.lit(1)).alias("applications")))
    joined = conflicts.join(per_vehicle, conflicts["vehicle_id"] == per_vehicle["v"], "left")
    return joined.select("vehicle_id", "current_owners",
                         F.coalesce(F.col("applications"), F.lit(0)).cast("long").alias("applications"))


def party_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """How often a vehicle application's applicant is the vehicle's current owner."""
    t = SourceTables(spark, root)
    apps = t.applications.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", F.col("cnic").alias("a_cnic"))
    owners = t.owners.where(F.col("is_current").isin(1, 2)).select(
        F.col("vehicle_id").alias("o_vehicle"), F.col("cnic").alias("o_cnic"), F.lit(True).alias("has_owner"))
    pairs = apps.join(owners, apps["vehicle_id"] == owners["o_vehicle"], "left")
    outcome = (F.when(F.col("has_owner").isNull(), "no_owner")
               .when(F.col("a_cnic").isNull() | F.col("o_cnic").isNull(), "null_cnic")
               .when(F.col("a_cnic") == F.col("o_cnic"), "same").otherwise("different"))
    return pairs.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("pairs"))


def cross_system_citizens(spark: SparkSession, root: str) -> DataFrame:
    """Citizens found in at least two of: applications, arms register, driving register."""
    t = SourceTables(spark, root)
    ids = (t.applications.select(national_id("cnic").alias("national_id"), F.lit(1).alias("src"))
           .unionByName(t.arms_licences.select(national_id("applicant_cnic").alias("national_id"), F.lit(2).alias("src")))
           .unionByName(t.driving_licences.select(national_id("holder_cnic").alias("national_id"), F.lit(3).alias("src")))
           .where(F.col("national_id").isNotNull()))
    flags = ids.groupBy("national_id").agg(
        F.max(F.col("src") == 1).alias("in_applications"), F.max(F.col("src") == 2).alias("in_arms"),
        F.max(F.col("src") == 3).alias("in_driving"))
    sources = (F.col("in_applications").cast("int") + F.col("in_arms").cast("int") + F.col("in_driving").cast("int"))
    return flags.withColumn("sources", sources).where(F.col("sources") >= 2)


def first_rows_by_key(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` arms register rows with the smallest id, for a spot check."""
    cols = ["id", "arms_license_id", "applicant_cnic", "applicant_name", "applicant_father_name",
            "weapon_type_id", "bore_type_id", "application_created_at"]
    return head_by_key(SourceTables(spark, root).arms_licences, "id", n, cols)


# ------------------------------------------------ reference SQL (DuckDB dialect)

ARMS_FLAG_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS flag, COUNT(*) FILTER (WHERE {f} = 1) AS set_rows, COUNT(*) AS total_rows, "
    f"CASE WHEN COUNT(*) = 0 THEN NULL ELSE round(100.0 * COUNT(*) FILTER (WHERE {f} = 1) / COUNT(*), 2)::DOUBLE END AS pct "
    f"FROM arms_licences" for f in ARMS_FLAGS)

ARMS_APPROVAL_FUNNEL_SQL = """
SELECT COALESCE(d.title, 'Unknown') AS district, COUNT(*) AS submitted,
  COUNT(*) FILTER (WHERE is_id_verified = 1) AS id_verified, COUNT(*) FILTER (WHERE is_police_verified = 1) AS police_verified,
  COUNT(*) FILTER (WHERE is_eligible_by_dc = 1) AS eligible, COUNT(*) FILTER (WHERE is_payment_done = 1) AS paid,
  COUNT(*) FILTER (WHERE is_printed = 1) AS printed, COUNT(*) FILTER (WHERE is_application_closed = 1) AS closed,
  COUNT(*) FILTER (WHERE is_rejected = 1) AS rejected
FROM arms_licences a LEFT JOIN districts d ON a.district_id = d.district_id GROUP BY 1
"""

ARMS_PRINT_TURNAROUND_SQL = """
WITH p AS (SELECT a.*, epoch_us(print_completed_at - payment_paid_at) / 86400000000.0 AS t FROM arms_licences a
           WHERE is_printed = 1 AND payment_paid_at IS NOT NULL AND print_completed_at IS NOT NULL)
SELECT COALESCE(d.title, 'Unknown') AS district, COUNT(*) AS printed, AVG(t)::DOUBLE AS avg_days, MAX(t)::DOUBLE AS max_days
FROM p LEFT JOIN districts d ON p.district_id = d.district_id GROUP BY 1
"""

DRIVING_EXPIRY_DUE_SQL = """
SELECT COALESCE(d.title, 'Unknown') AS district, upper(trim(category)) AS category, COUNT(*) AS permits,
       MIN(expiry_date) AS earliest_expiry
FROM driving_licences l LEFT JOIN districts d ON l.district_id = d.district_id
WHERE expiry_date > DATE '2026-08-31' AND expiry_date <= DATE '2026-08-31' + INTERVAL 90 DAY GROUP BY 1, 2
"""

LICENCE_DATE_ANOMALIES_SQL = """
WITH l AS (SELECT *, lower(trim(status)) AS s FROM licences),
a AS (SELECT licence_id,
        CASE WHEN issued_date < applied_date THEN 'issued_before_applied'
             WHEN s = 'issued' AND issued_date IS NULL THEN 'issued_without_date'
             WHEN issued_date IS NOT NULL AND (s IS NULL OR s <> 'issued') THEN 'date_without_issue' END AS anomaly,
        CAST(issued_date - applied_date AS INTEGER) AS days FROM l)
SELECT * FROM a WHERE anomaly IS NOT NULL
"""

LICENSE_SUMMARY_BASIC_SQL = """
SELECT district_name, license_type, status, COUNT(*) AS total_licenses,
       CAST(COALESCE(SUM(licensing_fee), 0) AS DECIMAL(25,2)) AS total_fees_collected
FROM licences GROUP BY 1, 2, 3
"""

CURRENT_OWNER_CONFLICTS_SQL = """
WITH c AS (SELECT vehicle_id, COUNT(*) AS current_owners FROM owners WHERE is_current IN (1, 2)
           GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT c.vehicle_id, c.current_owners, (SELECT COUNT(*) FROM applications a WHERE a.vehicle_id = c.vehicle_id) AS applications
FROM c
"""

PARTY_MISMATCH_REPORT_SQL = """
SELECT CASE WHEN o.id IS NULL THEN 'no_owner' WHEN a.cnic IS NULL OR o.cnic IS NULL THEN 'null_cnic'
            WHEN a.cnic = o.cnic THEN 'same' ELSE 'different' END AS outcome, COUNT(*) AS pairs
FROM applications a LEFT JOIN owners o ON o.vehicle_id = a.vehicle_id AND o.is_current IN (1, 2)
WHERE a.vehicle_id IS NOT NULL GROUP BY 1
"""

CROSS_SYSTEM_CITIZENS_SQL = f"""
WITH a AS (SELECT DISTINCT {national_id_sql('cnic')} AS n FROM applications),
r AS (SELECT DISTINCT {national_id_sql('applicant_cnic')} AS n FROM arms_licences),
d AS (SELECT DISTINCT {national_id_sql('holder_cnic')} AS n FROM driving_licences),
u AS (SELECT n FROM a UNION SELECT n FROM r UNION SELECT n FROM d),
f AS (SELECT u.n AS national_id, u.n IN (SELECT n FROM a WHERE n IS NOT NULL) AS in_applications,
             u.n IN (SELECT n FROM r WHERE n IS NOT NULL) AS in_arms,
             u.n IN (SELECT n FROM d WHERE n IS NOT NULL) AS in_driving FROM u WHERE u.n IS NOT NULL)
SELECT *, CAST(in_applications AS INTEGER) + CAST(in_arms AS INTEGER) + CAST(in_driving AS INTEGER) AS sources
FROM f WHERE CAST(in_applications AS INTEGER) + CAST(in_arms AS INTEGER) + CAST(in_driving AS INTEGER) >= 2
"""

FIRST_ROWS_BY_KEY_SQL = """
SELECT id, arms_license_id, applicant_cnic, applicant_name, applicant_father_name, weapon_type_id, bore_type_id,
       application_created_at
FROM arms_licences ORDER BY id LIMIT 10
"""
