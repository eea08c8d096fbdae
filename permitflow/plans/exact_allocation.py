"""Allocation of the programme's targets in whole applications that add up exactly.

Rounding every share down loses applications.  Here the units left over go to the
shares with the largest cut-off fractions, one each, on both levels: a system's
target to districts, and a district's total to its months and services.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.allocate import deal_exactly, dimension_grid, months_of_period
from permitflow.plans.settings import PERIOD_END, PERIOD_START
from permitflow.session import saved
from permitflow.sources.tables import SourceTables

# How much of a year's applications each of its months takes.
MONTH_WEIGHTS = {2023: 20, 2024: 35, 2025: 42, 2026: 27}


class TotalsDifferError(RuntimeError):
    """An allocation whose cells don't add up to what was to be dealt."""


def district_totals(services: DataFrame, districts: DataFrame) -> DataFrame:
    """``system, target, district_id, district, total``: each system's target dealt to the districts."""
    targets = services.groupBy("system").agg(F.sum("target_apps").alias("target"))
    shares = dimension_grid(targets, districts.select("district_id", F.col("title").alias("district"), "baseline_apps"))
    return (deal_exactly(shares, "target", "baseline_apps", ["system"], ["district_id"], "total")
            .drop("baseline_apps"))


def month_service_cells(totals: DataFrame, services: DataFrame, month_weights: dict[int, int] = MONTH_WEIGHTS,
                        start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Each district's total of a system dealt to its months and the system's services, as ``apps``."""
    weights = F.create_map(*[F.lit(x) for pair in month_weights.items() for x in pair])
    months = services.select("system", F.col("id").alias("service_id"), F.col("title").alias("service"), "target_apps",
                             F.explode(months_of_period(start, end)).alias("month"))
    cells = totals.join(months.withColumn("weight", weights[F.year("month")] * F.col("target_apps")), "system")
    return deal_exactly(cells, "total", "weight", ["system", "district_id"], ["month", "service_id"], "apps")


def allocate_exactly(services: DataFrame, districts: DataFrame) -> DataFrame:
    """The allocation of all systems, written and checked: cells add up to their district's total, and these to the
    system's target."""
    totals = saved(district_totals(services, districts), "district-totals")
    cells = saved(month_service_cells(totals, services), "exact-allocation")
    dealt = cells.groupBy("system", "district_id").agg(F.sum("apps").alias("dealt"))
    wrong = (totals.join(dealt, ["system", "district_id"], "left")
             .groupBy("system").agg(F.max("target").alias("target"), F.sum("dealt").alias("dealt"),
                                    F.count_if(~F.col("dealt").eqNullSafe(F.col("total"))).alias("districts"))
             .where("districts > 0 or not dealt <=> target"))
    if not wrong.isEmpty():
        raise TotalsDifferError(f"totals differ in {[row.system for row in wrong.collect()]}")
    return cells


def target_allocation_exact(spark: SparkSession, root: str) -> DataFrame:
    """Every system's target applications per district, month and service, in whole numbers."""
    t = SourceTables(spark, root)
    return allocate_exactly(t.services, t.districts).where("apps > 0").select(
        "system", "district_id", "district", F.date_format("month", "yyyy-MM").alias("ym"), "service_id", "service", "apps")


# ------------------------------------------------ reference SQL (DuckDB dialect)

TARGET_ALLOCATION_EXACT_SQL = """
WITH t AS (SELECT system, CAST(SUM(target_apps) AS HUGEINT) AS target FROM services GROUP BY 1),
d AS (SELECT system, target, district_id, title AS district, target * baseline_apps AS part,
             CAST(SUM(baseline_apps) OVER (PARTITION BY system) AS HUGEINT) AS whole FROM t, districts),
dt AS (SELECT *, part // whole + CAST(row_number() OVER (PARTITION BY system ORDER BY part % whole DESC, district_id)
                                      <= target - SUM(part // whole) OVER (PARTITION BY system) AS INTEGER) AS total FROM d),
m AS (SELECT CAST(x AS DATE) AS month, CASE year(x) WHEN 2023 THEN 20 WHEN 2024 THEN 35 WHEN 2025 THEN 42 ELSE 27 END AS w
      FROM generate_series(DATE '2023-10-01', DATE '2026-08-01', INTERVAL 1 MONTH) g(x)),
c AS (SELECT dt.system, district_id, district, total, month, s.id AS service_id, s.title AS service,
             CAST(total AS HUGEINT) * w * s.target_apps AS part,
             CAST(SUM(w * s.target_apps) OVER (PARTITION BY dt.system, district_id) AS HUGEINT) AS whole
      FROM dt JOIN services s ON s.system = dt.system, m),
a AS (SELECT *, part // whole + CAST(row_number() OVER (PARTITION BY system, district_id
                                                        ORDER BY part % whole DESC, month, service_id)
                                     <= total - SUM(part // whole) OVER (PARTITION BY system, district_id) AS INTEGER) AS apps
      FROM c)
SELECT system, district_id, district, strftime(month, '%Y-%m') AS ym, service_id, service, CAST(apps AS BIGINT) AS apps
FROM a WHERE apps > 0
"""
