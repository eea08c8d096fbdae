"""The seven-dimension application cube and the dashboard reports over it.

The cube has one row per (system, month, district, gender, service, payment,
status) with the number of applications and their paid revenue.  It is built
from real applications and paid vouchers; all dashboard numbers are slices
and sums of it.  Its size is bounded by the dimensions (months x districts x
services x genders x 2), not by the number of applications, so reports over
it are cheap once it is built.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.functions.columns import decode_gender, period_key, year_of_period
from permitflow.functions.metrics import (DEFAULT_RATES, ImpactRates, impact_columns, money_text, quantity_text,
                                          rescale)
from permitflow.operators.aggregate import rank_rows, top_k
from permitflow.operators.joins import join_lookup, join_with_fallback
from permitflow.operators.transform import ALL, filter_paid, search_rows, slice_cube
from permitflow.plans.settings import UNKNOWN
from permitflow.session import new_work_dir
from permitflow.sources.files import read_json, write_json
from permitflow.sources.tables import SourceTables

CUBE_DDL = ("system string, ym string, district string, gender string, service string, "
            "payment string, status string, apps bigint, rev decimal(38,2)")
CUBE_SCHEMA = CUBE_DDL
CUBE_DIMS = ["system", "ym", "district", "gender", "service", "payment", "status"]

MONEY = "decimal(38,2)"

# Years that the dashboard charts.
YEARS = ("2023", "2024", "2025", "2026")


def paid_revenue_by_application(vouchers: DataFrame) -> DataFrame:
    """``(application_id, revenue)`` for applications with at least one paid voucher.

    Redelivered copies of a voucher count once: vouchers are first reduced to
    one row per (application, voucher id) and then summed per application,
    both with map-side partial aggregation.  NULL amounts are skipped; an
    application whose paid amounts are all NULL has revenue 0.
    """
    paid = filter_paid(vouchers).select("application_id", "id", "total_amount")
    per_voucher = paid.groupBy("application_id", "id").agg(F.first("total_amount").alias("amount"))
    return per_voucher.groupBy("application_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))


def classify_applications(applications: DataFrame, vouchers: DataFrame, services: DataFrame,
                          districts: DataFrame) -> DataFrame:
    """One row per application with its cube dimensions and paid revenue."""
    apps = applications.select("id", "service_id", "district_id", "gender_id", "created_at")
    apps = join_lookup(apps, services, "service_id", "id", {"system": "system", "service": "title"}, UNKNOWN)
    apps = join_lookup(apps, districts, "district_id", "district_id", {"district": "title"}, UNKNOWN)
    rev = paid_revenue_by_application(vouchers)
    joined = apps.join(rev, apps["id"] == rev["application_id"], "left")
    paid = F.col("application_id").isNotNull()
    return joined.select(
        "id",
        "system",
        period_key("created_at").alias("ym"),
        "district",
        decode_gender("gender_id", UNKNOWN).alias("gender"),
        "service",
        F.when(paid, "Paid").otherwise("Pending").alias("payment"),
        F.when(paid, "Completed").otherwise("In Progress").alias("status"),
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).alias("revenue"),
        "gender_id",
    )


def build_fact_cube(applications: DataFrame, vouchers: DataFrame, services: DataFrame,
                    districts: DataFrame) -> DataFrame:
    """Aggregate classified applications into cube cells."""
    classified = classify_applications(applications, vouchers, services, districts)
    return classified.groupBy(*CUBE_DIMS).agg(
        F.count(F.lit(1)).alias("apps"),
        F.sum("revenue").cast(MONEY).alias("rev"),
    )


def fact_cube_from(tables: SourceTables) -> DataFrame:
    return build_fact_cube(tables.applications, tables.vouchers, tables.services, tables.districts)


def filed_in(applications: DataFrame, period: str) -> DataFrame:
    """Applications filed in a year (``yyyy``) or month (``yyyy-MM``), as a range
    of ``created_at`` that reaches the scan; any other period keeps all."""
    if not re.fullmatch(r"[0-9]{4}(-(0[1-9]|1[0-2]))?", period):
        return applications
    year, month = int(period[:4]), int(period[5:] or 1)
    end = dt.datetime(year + 1, 1, 1) if len(period) == 4 or month == 12 else dt.datetime(year, month + 1, 1)
    return applications.where((F.col("created_at") >= F.lit(dt.datetime(year, month, 1)).cast("timestamp_ntz"))
                              & (F.col("created_at") < F.lit(end).cast("timestamp_ntz")))


def report_cube(spark: SparkSession, root: str, cube: DataFrame | None = None, period: str = ALL) -> DataFrame:
    """The cube a report reads: the given saved one, or one built from the
    fact tables, for a period only from its applications."""
    if cube is not None:
        return cube
    t = SourceTables(spark, root)
    return build_fact_cube(filed_in(t.applications, period), t.vouchers, t.services, t.districts)


def publish_fact_cube(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Build the cube, write it as JSON records to ``path`` and return it read
    back with the declared schema (so every report reads the written cube)."""
    write_json(fact_cube_from(SourceTables(spark, root)), path)
    return read_json(spark, path, CUBE_SCHEMA)


# ---------------------------------------------------------------- queries

def fact_cube(spark: SparkSession, root: str) -> DataFrame:
    """The cube, written as JSON records and read back."""
    return publish_fact_cube(spark, root, new_work_dir(spark, "fact_cube") + "/cube.json")


def cube_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cube records read from JSON files with the declared schema (no inference).
    A record missing a field reads as NULL there."""
    path = new_work_dir(spark, "cube_json") + "/cube.json"
    write_json(fact_cube_from(SourceTables(spark, root)), path)
    return read_json(spark, path, CUBE_SCHEMA)


def cube_slice(spark: SparkSession, root: str, system: str = "Vehicle", period: str = "2024",
               gender: str = "Female", service: str = ALL, payment: str = "Paid",
               district: str = ALL, cube: DataFrame | None = None) -> DataFrame:
    """Cube rows passing the dashboard's six controls (default view: paid
    vehicle applications by women in 2024)."""
    return slice_cube(report_cube(spark, root, cube, period), system, period, gender, service, payment, district)


def kpi_totals(cube: DataFrame) -> DataFrame:
    """One row: apps, revenue, male and non-male apps; zeros for an empty slice."""
    return cube.agg(
        F.coalesce(F.sum("apps"), F.lit(0)).cast("long").alias("apps"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("gender") == "Male", F.col("apps"))), F.lit(0)).cast("long").alias("male_apps"),
    ).withColumn("non_male_apps", F.col("apps") - F.col("male_apps"))


def impact_kpi_row(spark: SparkSession, root: str, system: str = ALL, period: str = "2025",
                   rates: ImpactRates = DEFAULT_RATES, cube: DataFrame | None = None) -> DataFrame:
    """The dashboard's KPI row for one slice: totals, the nine impact metrics
    (unrounded) and display texts."""
    totals = kpi_totals(slice_cube(report_cube(spark, root, cube, period), system=system, period=period))
    metrics = impact_columns("apps", "male_apps", rates, round_places=None)
    out = totals.withColumns(metrics)
    return out.select(
        "apps", "revenue", "male_apps", "non_male_apps", *metrics,
        money_text("revenue").alias("revenue_text"),
        money_text("out_of_pocket").alias("savings_text"),
        quantity_text("hours_saved", "hrs").alias("hours_text"),
    )


def totals_by_service(cube: DataFrame) -> DataFrame:
    """Applications and revenue per service name, across systems."""
    return cube.groupBy("service").agg(F.sum("apps").cast("long").alias("apps"), F.sum("rev").cast(MONEY).alias("rev"))


def totals_by_district(cube: DataFrame) -> DataFrame:
    """Applications per district."""
    return cube.groupBy("district").agg(F.sum("apps").cast("long").alias("apps"))


def top_services(spark: SparkSession, root: str, period: str = "2025", k: int = 8,
                 cube: DataFrame | None = None) -> DataFrame:
    """The ``k`` services with most applications in a period, summed across systems."""
    in_period = slice_cube(report_cube(spark, root, cube, period), period=period)
    return top_k(totals_by_service(in_period).drop("rev"), "service", "apps", k)


def yearly_series(spark: SparkSession, root: str,
                  years: tuple[str, ...] = YEARS, cube: DataFrame | None = None) -> DataFrame:
    """Apps and revenue per year of a fixed list; 0 for empty years, other years dropped."""
    per_year = (report_cube(spark, root, cube).withColumn("year", year_of_period("ym"))
                .groupBy("year").agg(F.sum("apps").alias("apps_"), F.sum("rev").alias("rev_")))
    year_list = spark.createDataFrame([(y,) for y in years], "year string")
    return (year_list.join(per_year, "year", "left")
            .select("year",
                    F.coalesce(F.col("apps_"), F.lit(0)).cast("long").alias("apps"),
                    F.coalesce(F.col("rev_"), F.lit(0)).cast(MONEY).alias("rev")))


def top_districts(spark: SparkSession, root: str, k: int = 15, cube: DataFrame | None = None) -> DataFrame:
    """The ``k`` districts with most applications.  Without a saved cube they are
    counted from the applications alone: vouchers do not change the count."""
    if cube is None:
        t = SourceTables(spark, root)
        cube = join_lookup(t.applications.select("district_id", F.lit(1).alias("apps")), t.districts, "district_id",
                           "district_id", {"district": "title"}, UNKNOWN)
    return top_k(totals_by_district(cube), "district", "apps", k)


def service_weights(spark: SparkSession, root: str, cube: DataFrame | None = None) -> DataFrame:
    """Observed apps and revenue per service name with their shares: the weights
    that proportional allocation uses."""
    cube = report_cube(spark, root, cube)
    per_service = totals_by_service(cube)
    whole = Window.partitionBy()
    return per_service.select(
        "service", "apps", "rev",
        (F.col("apps") / F.sum("apps").over(whole)).cast("double").alias("app_share"),
        F.try_divide(F.col("rev").cast("double"), F.sum("rev").over(whole).cast("double")).alias("rev_share"),
    ).withColumn("rev_share", F.when(F.col("rev_share").isNotNull() & ~F.isnan("rev_share"), F.col("rev_share")))


def monthly_system_trend(spark: SparkSession, root: str, cube: DataFrame | None = None) -> DataFrame:
    """Monthly applications, paid applications and paid revenue per system."""
    cube = report_cube(spark, root, cube)
    return (cube.groupBy("system", "ym").agg(
        F.sum("apps").cast("long").alias("apps"),
        F.coalesce(F.sum(F.when(F.col("payment") == "Paid", F.col("apps"))), F.lit(0)).cast("long").alias("paid_apps"),
        F.sum("rev").cast(MONEY).alias("rev"))
        .withColumn("paid_share", (F.col("paid_apps") / F.col("apps")).cast("double")))


def impact_metrics_by_system(spark: SparkSession, root: str, rates: ImpactRates = DEFAULT_RATES,
                             cube: DataFrame | None = None) -> DataFrame:
    """Impact metrics per system plus one combined 'ALL' row, in one pass over
    the cube (grouping sets: per system and overall)."""
    cube = report_cube(spark, root, cube)
    male = F.when(F.col("gender") == "Male", F.col("apps"))
    sums = (cube.rollup("system").agg(
        F.sum("apps").cast("long").alias("apps"),
        F.coalesce(F.sum(male), F.lit(0)).cast("long").alias("male_apps"),
        F.sum("rev").cast(MONEY).alias("revenue"),
        F.grouping("system").alias("__total")))
    sums = sums.withColumn("system", F.when(F.col("__total") == 1, F.lit(ALL)).otherwise(F.col("system")))
    m = impact_columns("apps", "male_apps", rates, round_places=None)
    return sums.select("system", "apps", "male_apps", "revenue",
                       *[m[k].alias(k) for k in ("out_of_pocket", "visits", "hours_saved",
                                                  "water_saved", "co2_saved", "km_saved")])


def dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's filter choices: services per system and the district list."""
    t = SourceTables(spark, root)
    services = t.services.select(F.lit("service").alias("dimension"), F.col("system"), F.col("title").alias("member"))
    districts = t.districts.select(F.lit("district").alias("dimension"), F.lit(None).cast("string").alias("system"),
                                   F.col("title").alias("member"))
    return services.unionByName(districts).distinct()


# ------------------------------------------------ district tables

def district_summary(applications: DataFrame, vouchers: DataFrame, districts: DataFrame,
                     rates: ImpactRates = DEFAULT_RATES) -> DataFrame:
    """Per district title ('Unknown' when NULL or unmatched): applications, paid
    revenue, male and female counts, the nine impact metrics (fractional ones
    rounded half-up to 2 places) and the rank by applications."""
    apps = applications.select("id", "district_id", "gender_id")
    apps = join_lookup(apps, districts, "district_id", "district_id", {"district": "title"}, UNKNOWN)
    rev = paid_revenue_by_application(vouchers)
    joined = apps.join(rev, apps["id"] == rev["application_id"], "left")
    grouped = joined.groupBy("district").agg(
        F.count(F.lit(1)).alias("apps"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_if(F.col("gender_id") == 1).alias("male_apps"),
        F.count_if(F.col("gender_id") == 2).alias("female_apps"),
    )
    metrics = impact_columns("apps", "male_apps", rates, round_places=2)
    ranked = rank_rows(grouped.withColumns(metrics), [F.col("apps").desc(), F.col("district").asc()])
    return ranked.select("rank", "district", "apps", "revenue", "male_apps", "female_apps", *metrics)


def district_impact_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-district applications, paid revenue, gender counts and impact metrics,
    ranked by applications."""
    t = SourceTables(spark, root)
    return district_summary(t.applications, t.vouchers, t.districts)


def district_search(spark: SparkSession, root: str, text: str = "KOT") -> DataFrame:
    """Rows of the district impact table whose name contains ``text`` (any case),
    keeping their original ranks."""
    table = district_impact_summary(spark, root)
    return search_rows(table, "district", text).select("rank", "district", "apps")


def district_explorer(spark: SparkSession, root: str, system: str = "Hunting", period: str = ALL,
                      gender: str = ALL, service: str = ALL, payment: str = ALL, district: str = ALL,
                      search: str = "", rates: ImpactRates = DEFAULT_RATES,
                      cube: DataFrame | None = None) -> DataFrame:
    """District impact table behind the dashboard's six controls and its search.

    Every district whose name contains ``search`` is listed, with its rank among all.  A district with cube rows in the slice shows
    their applications; one without shows its published baseline scaled to
    the system's target share (``is_estimated``).  Revenue is the baseline
    revenue prorated by applications, or a flat amount per application when
    that is 0.  Savings use the flat per-application rate."""
    t = SourceTables(spark, root)
    picked = slice_cube(report_cube(spark, root, cube, period), system, period, gender, service, payment, district)
    measured = picked.groupBy("district").agg(F.sum("apps").cast("long").alias("apps"))
    # System target and baseline total as scalar subqueries of the code tables.
    in_system = F.lit(True) if system == ALL else F.col("system") == system
    target = t.services.where(in_system).agg(F.sum("target_apps")).scalar()
    base = t.districts.agg(F.sum("baseline_apps")).scalar()
    dims = t.districts.select("title", "baseline_apps", "baseline_revenue")
    fallback = rescale(F.col("baseline_apps"), target, base)
    joined = join_with_fallback(dims, measured.withColumnRenamed("district", "title"), "title", "apps", fallback)
    prorated = F.col("baseline_revenue") * F.try_divide(F.col("apps").cast("double"),
                                                        F.col("baseline_apps").cast("double"))
    revenue = F.when(prorated.isNull() | F.isnan(prorated) | (prorated == 0),
                     F.col("apps") * F.lit(float(rates.revenue_per_app))).otherwise(prorated)
    m = impact_columns("apps", None, rates, round_places=None, flat_cost=True)
    ranked = rank_rows(joined, [F.col("baseline_apps").desc(), F.col("title").asc()])
    listed = search_rows(ranked, "title", search)
    return listed.select("rank", F.col("title").alias("district"), "apps", "is_estimated",
                         revenue.cast("double").alias("revenue"),
                         *[m[k].alias(k) for k in ("out_of_pocket", "visits", "hours_saved",
                                                    "water_saved", "co2_saved", "km_saved")])


def district_explorer_filtered(spark: SparkSession, root: str) -> DataFrame:
    """The district table for paid vehicle applications by women in 2025, searched for 'KOT'."""
    return district_explorer(spark, root, "Vehicle", period="2025", gender="Female", payment="Paid", search="KOT")


# ------------------------------------------------ reference SQL (DuckDB dialect)

# Paid revenue per application over distinct paid voucher ids.
_PAID_REVENUE_SQL = """
paid AS (
  SELECT application_id, id, any_value(total_amount) AS amount FROM vouchers
  WHERE voucher_payment_status = 'paid' AND payment_date IS NOT NULL
  GROUP BY application_id, id),
rev AS (SELECT application_id, COALESCE(SUM(amount), 0) AS revenue FROM paid GROUP BY application_id)"""

DISTRICT_IMPACT_SUMMARY_SQL = "WITH" + _PAID_REVENUE_SQL + """,
a AS (
  SELECT COALESCE(d.title, 'Unknown') AS district, a.gender_id, r.revenue
  FROM applications a LEFT JOIN districts d ON a.district_id = d.district_id
  LEFT JOIN rev r ON r.application_id = a.id),
g AS (
  SELECT district, COUNT(*) AS apps, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS revenue,
         COUNT(*) FILTER (WHERE gender_id = 1) AS male_apps,
         COUNT(*) FILTER (WHERE gender_id = 2) AS female_apps
  FROM a GROUP BY district)
SELECT CAST(row_number() OVER (ORDER BY apps DESC, district ASC) AS INTEGER) AS rank,
       district, apps, revenue, male_apps, female_apps,
       2500 * male_apps + 4000 * (apps - male_apps) AS out_of_pocket,
       2 * apps AS visits, 24 * apps AS hours_saved, 3 * apps AS paper_saved, 90 * apps AS water_saved,
       round((0.005::DOUBLE * (3 * apps) + 0.475::DOUBLE * (24 * apps)) / 1000.0, 2) AS co2_saved,
       round((3 * apps)::DOUBLE / 8333.0, 2) AS trees_saved,
       30 * apps AS km_saved,
       round(apps * 0.1::DOUBLE, 2) AS kwh_saved
FROM g
"""

FACT_CUBE_SQL = "WITH" + _PAID_REVENUE_SQL + """
SELECT COALESCE(s.system, 'Unknown') AS system, strftime(a.created_at, '%Y-%m') AS ym,
       COALESCE(d.title, 'Unknown') AS district,
       CASE a.gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' ELSE 'Unknown' END AS gender,
       COALESCE(s.title, 'Unknown') AS service,
       CASE WHEN r.application_id IS NOT NULL THEN 'Paid' ELSE 'Pending' END AS payment,
       CASE WHEN r.application_id IS NOT NULL THEN 'Completed' ELSE 'In Progress' END AS status,
       COUNT(*) AS apps, CAST(COALESCE(SUM(r.revenue), 0) AS DECIMAL(38,2)) AS rev
FROM applications a
LEFT JOIN services s ON a.service_id = s.id
LEFT JOIN districts d ON a.district_id = d.district_id
LEFT JOIN rev r ON r.application_id = a.id
GROUP BY ALL
"""

CUBE_SLICE_SQL = f"""
SELECT * FROM ({FACT_CUBE_SQL}) c
WHERE system = 'Vehicle' AND starts_with(ym, '2024') AND gender = 'Female' AND payment = 'Paid'
"""

TOP_SERVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY apps DESC, service) AS INTEGER) AS rank, service, apps FROM (
  SELECT service, CAST(SUM(apps) AS BIGINT) AS apps FROM ({FACT_CUBE_SQL}) c
  WHERE starts_with(ym, '2025') GROUP BY service) ORDER BY apps DESC, service LIMIT 8
"""

TOP_DISTRICTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY apps DESC, district) AS INTEGER) AS rank, district, apps FROM (
  SELECT district, CAST(SUM(apps) AS BIGINT) AS apps FROM ({FACT_CUBE_SQL}) c GROUP BY district)
ORDER BY apps DESC, district LIMIT 15
"""

YEARLY_SERIES_SQL = f"""
SELECT y.year, CAST(COALESCE(SUM(c.apps), 0) AS BIGINT) AS apps, CAST(COALESCE(SUM(c.rev), 0) AS DECIMAL(38,2)) AS rev
FROM (VALUES ('2023'), ('2024'), ('2025'), ('2026')) y(year)
LEFT JOIN ({FACT_CUBE_SQL}) c ON starts_with(c.ym, y.year)
GROUP BY y.year
"""

SERVICE_WEIGHTS_SQL = f"""
WITH s AS (SELECT service, CAST(SUM(apps) AS BIGINT) AS apps, CAST(SUM(rev) AS DECIMAL(38,2)) AS rev
           FROM ({FACT_CUBE_SQL}) c GROUP BY service)
SELECT service, apps, rev, apps::DOUBLE / SUM(apps) OVER () AS app_share,
       CASE WHEN SUM(rev) OVER () = 0 THEN NULL ELSE rev::DOUBLE / (SUM(rev) OVER ())::DOUBLE END AS rev_share
FROM s
"""

MONTHLY_SYSTEM_TREND_SQL = f"""
SELECT system, ym, CAST(SUM(apps) AS BIGINT) AS apps,
       CAST(COALESCE(SUM(apps) FILTER (WHERE payment = 'Paid'), 0) AS BIGINT) AS paid_apps,
       CAST(SUM(rev) AS DECIMAL(38,2)) AS rev,
       COALESCE(SUM(apps) FILTER (WHERE payment = 'Paid'), 0)::DOUBLE / SUM(apps)::DOUBLE AS paid_share
FROM ({FACT_CUBE_SQL}) c GROUP BY system, ym
"""

_IMPACT_BY_SYSTEM_COLUMNS = """
       2500 * m + 4000 * (n - m) AS out_of_pocket, 2 * n AS visits, 24 * n AS hours_saved, 90 * n AS water_saved,
       (3 * n * 0.005::DOUBLE + 24 * n * 0.475::DOUBLE) / 1000.0 AS co2_saved, 30 * n AS km_saved"""

IMPACT_METRICS_BY_SYSTEM_SQL = f"""
WITH c AS ({FACT_CUBE_SQL}),
s AS (SELECT system, CAST(SUM(apps) AS BIGINT) AS n,
             CAST(COALESCE(SUM(apps) FILTER (WHERE gender = 'Male'), 0) AS BIGINT) AS m,
             CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue FROM c GROUP BY system
      UNION ALL
      SELECT 'ALL', CAST(SUM(apps) AS BIGINT), CAST(COALESCE(SUM(apps) FILTER (WHERE gender = 'Male'), 0) AS BIGINT),
             CAST(SUM(rev) AS DECIMAL(38,2)) FROM c)
SELECT system, n AS apps, m AS male_apps, revenue, {_IMPACT_BY_SYSTEM_COLUMNS} FROM s
"""

DIMENSION_MEMBERS_SQL = """
SELECT DISTINCT 'service' AS dimension, system, title AS member FROM services
UNION ALL
SELECT DISTINCT 'district', NULL, title FROM districts
"""

DISTRICT_SEARCH_SQL = f"""
SELECT rank, district, apps FROM ({DISTRICT_IMPACT_SUMMARY_SQL}) t
WHERE contains(lower(district), lower('KOT'))
"""

def _explorer_sql(system: str, condition: str = "true") -> str:
    return f"""
WITH s AS (SELECT district, SUM(apps) AS apps FROM ({FACT_CUBE_SQL}) c WHERE system = '{system}' AND {condition} GROUP BY 1),
t AS (SELECT SUM(target_apps)::DOUBLE AS t FROM services WHERE system = '{system}'),
b AS (SELECT SUM(baseline_apps)::DOUBLE AS b FROM districts),
x AS (SELECT d.title, d.baseline_apps, d.baseline_revenue, s.apps IS NULL AS is_estimated,
             CAST(COALESCE(s.apps, floor(d.baseline_apps * (t.t / b.b) + 0.5)) AS BIGINT) AS apps
      FROM districts d LEFT JOIN s ON s.district = d.title, t, b)
SELECT CAST(row_number() OVER (ORDER BY baseline_apps DESC, title) AS INTEGER) AS rank, title AS district, apps,
       is_estimated,
       CASE WHEN baseline_revenue * (apps::DOUBLE / baseline_apps) = 0 OR baseline_apps = 0 THEN apps * 930.0
            ELSE baseline_revenue * (apps::DOUBLE / baseline_apps) END AS revenue,
       2500 * apps AS out_of_pocket, 2 * apps AS visits, 24 * apps AS hours_saved, 90 * apps AS water_saved,
       ((3 * apps) * 0.005 + (24 * apps) * 0.475) / 1000.0 AS co2_saved, 30 * apps AS km_saved
FROM x
"""


DISTRICT_EXPLORER_SQL = _explorer_sql("Hunting")

DISTRICT_EXPLORER_FILTERED_SQL = f"""
SELECT * FROM ({_explorer_sql("Vehicle", "starts_with(ym, '2025') AND gender = 'Female' AND payment = 'Paid'")}) t
WHERE contains(lower(district), 'kot')
"""


def _money_text_sql(cents: str) -> str:
    """'PKR x.xxB' / 'PKR x.xM' from an amount in cents, rounded half up in integers."""
    b = f"(({cents}) + 500000000) // 1000000000"
    m = f"(({cents}) + 5000000) // 10000000"
    return (f"'PKR ' || CASE WHEN ({cents}) >= 100000000000 "
            f"THEN CAST({b} // 100 AS VARCHAR) || '.' || lpad(CAST({b} % 100 AS VARCHAR), 2, '0') || 'B' "
            f"ELSE CAST({m} // 10 AS VARCHAR) || '.' || CAST({m} % 10 AS VARCHAR) || 'M' END")


IMPACT_KPI_ROW_SQL = f"""
WITH c AS (SELECT * FROM ({FACT_CUBE_SQL}) f WHERE starts_with(ym, '2025')),
t AS (SELECT CAST(COALESCE(SUM(apps), 0) AS BIGINT) AS n, CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,2)) AS revenue,
             CAST(COALESCE(SUM(apps) FILTER (WHERE gender = 'Male'), 0) AS BIGINT) AS m FROM c)
SELECT n AS apps, revenue, m AS male_apps, n - m AS non_male_apps, 2500 * m + 4000 * (n - m) AS out_of_pocket,
       2 * n AS visits, 24 * n AS hours_saved, 3 * n AS paper_saved, 90 * n AS water_saved,
       (0.005::DOUBLE * (3 * n) + 0.475::DOUBLE * (24 * n)) / 1000.0 AS co2_saved, (3 * n)::DOUBLE / 8333.0 AS trees_saved,
       30 * n AS km_saved, n * 0.1::DOUBLE AS kwh_saved,
       {_money_text_sql("CAST(revenue * 100 AS HUGEINT)")} AS revenue_text,
       {_money_text_sql("CAST(2500 * m + 4000 * (n - m) AS HUGEINT) * 100")} AS savings_text,
       CASE WHEN 24 * n >= 1000000
            THEN CAST((24 * n + 5000) // 1000000 AS VARCHAR) || '.'
                 || lpad(CAST(((24 * n + 5000) // 10000) % 100 AS VARCHAR), 2, '0') || 'M hrs'
            ELSE format('{{:,}}', 24 * n) || ' hrs' END AS hours_text
FROM t
"""
