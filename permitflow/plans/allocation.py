"""Allocated cube: each system's target applications and revenue pushed down
to district, month and service cells by proportional weights, and a raked
cube that fits observed counts to both target margins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.operators.allocate import (allocate_by_weight, dimension_grid, months_of_period, price_at_average,
                                           split_by_ratio, spread_over_months, union_systems)
from permitflow.plans.cube import fact_cube_from
from permitflow.plans.settings import PERIOD_END, PERIOD_START
from permitflow.session import ensure_checkpoint_dir, new_work_dir
from permitflow.sources.files import read_json, write_json
from permitflow.sources.tables import SourceTables

# The programme's share of applications per calendar year.
YEAR_WEIGHTS = {2023: 0.05, 2024: 0.35, 2025: 0.42, 2026: 0.18}
# Share of each cell's applications allocated as paid.
PAID_RATIO = 0.75

ALLOCATED_DDL = ("system string, ym string, district string, gender string, service string, payment string, "
                 "status string, apps bigint, rev double")


def allocate_system(services: DataFrame, districts: DataFrame, system: str,
                    year_weights: dict[int, float] = YEAR_WEIGHTS, paid_ratio: float = PAID_RATIO,
                    start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Cells of one system (without the ``system`` column)."""
    svc = services.where(F.col("system") == system)
    total = svc.agg(F.sum("target_apps")).scalar().cast("double")
    base = districts.agg(F.sum("baseline_apps")).scalar().cast("double")
    d = districts.select(F.col("title").alias("district"),
                         F.floor(total * (F.col("baseline_apps").cast("double") / base)).cast("long").alias("d"))
    weights = F.create_map(*[x for y, w in sorted(year_weights.items()) for x in (F.lit(y), F.lit(w))])
    months = months_of_period(start, end)
    years = F.array_distinct(F.transform(months, lambda m: F.year(m)))
    per_year = d.select("*", F.explode(years).alias("year"))
    per_year = per_year.withColumn("y", allocate_by_weight(F.col("d"), weights[F.col("year")], minimum=1))
    in_year = F.filter(months, lambda m: F.year(m) == F.col("year"))
    per_month = spread_over_months(per_year.select("district", "year", "y"), "y", in_year, "m").select(
        "district", "m", "month")
    shares = svc.select(F.col("title").alias("service"),
                        (F.col("target_apps").cast("double") / total).alias("share"))
    cells = dimension_grid(per_month, shares)
    cells = cells.withColumn("c", allocate_by_weight(F.col("m"), F.col("share"), minimum=1))
    split = split_by_ratio(cells, "c", paid_ratio).withColumnRenamed("n", "apps")
    priced = price_at_average(split, svc, "apps", paid=F.col("part") == 0)
    return priced.select(F.date_format("month", "yyyy-MM").alias("ym"), "district", F.lit("Male").alias("gender"),
                         "service", "payment", "status", "apps", "rev")


def build_allocated_cube(services: DataFrame, districts: DataFrame, **kw) -> DataFrame:
    """Cells of every system, each allocated on its own and tagged with its name."""
    systems = sorted(row.system for row in services.select("system").distinct().collect())
    cube = union_systems({system: allocate_system(services, districts, system, **kw) for system in systems})
    return cube.select("system", "ym", "district", "gender", "service", "payment", "status", "apps", "rev")


def allocated_cube(spark: SparkSession, root: str) -> DataFrame:
    """The allocated cube of all systems, written as JSON records and read back."""
    t = SourceTables(spark, root)
    path = new_work_dir(spark, "allocated_cube") + "/cube.json"
    write_json(build_allocated_cube(t.services, t.districts), path)
    return read_json(spark, path, ALLOCATED_DDL)


# ------------------------------------------------ margin raking

# Scalings between two looks at the margins.
ROUNDS_PER_CHECK = 8


def _scaled(cells: DataFrame, dimension: str, target: str) -> DataFrame:
    """Scale each member's cells to its target; a member has one cell per member of the other code table."""
    held = F.sum("fitted").over(Window.partitionBy(dimension))
    return cells.withColumn("fitted", F.col("fitted") * F.coalesce(F.try_divide(F.col(target), held), F.lit(0.0)))


def _worst_margin(cells: DataFrame) -> float:
    """Largest distance of a district or service sum from its target, as a share of the whole."""
    def off(dimension: str, target: str) -> Column:
        return F.abs(F.sum("fitted").over(Window.partitionBy(dimension)) - F.col(target))

    distances = cells.select("fitted", F.greatest(off("district", "row_target"), off("service", "col_target")).alias("off"))
    return distances.agg(F.try_divide(F.max("off"), F.sum("fitted"))).first()[0] or 0.0


def rake(cells: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Iterative proportional fitting of a district x service grid.

    ``cells`` holds ``district, service, fitted, row_target, col_target``, with
    the seed in ``fitted``.  Districts and services are scaled in turn until every
    margin is within ``tolerance`` of the whole.  Raises once scaling brings the
    margins no closer: the targets then contradict each other."""
    ensure_checkpoint_dir(cells.sparkSession)
    previous = float("inf")
    while True:
        for _ in range(ROUNDS_PER_CHECK):
            cells = _scaled(_scaled(cells, "district", "row_target"), "service", "col_target")
        cells = cells.checkpoint()
        worst = _worst_margin(cells)
        if worst <= tolerance:
            return cells
        if worst >= previous:
            raise ValueError(f"the targets contradict each other: margins stay {worst:.3g} of the whole apart")
        previous = worst


def rake_system(tables: SourceTables, system: str) -> DataFrame:
    """Observed applications per district and service of ``system`` fitted to
    the district baseline shares and the services' targets."""
    svc = tables.services.where(F.col("system") == system)
    total = svc.agg(F.sum("target_apps")).scalar().cast("double")
    base = tables.districts.agg(F.sum("baseline_apps")).scalar().cast("double")
    rows = tables.districts.select(F.col("title").alias("district"),
                                   (total * F.col("baseline_apps") / base).alias("row_target"))
    cols = svc.select(F.col("title").alias("service"), F.col("target_apps").cast("double").alias("col_target"))
    observed = (fact_cube_from(tables).where(F.col("system") == system)
                .groupBy(F.col("district").alias("o_district"), F.col("service").alias("o_service"))
                .agg(F.sum("apps").alias("observed")))
    grid = dimension_grid(rows, cols)
    grid = grid.join(observed, (F.col("district") == F.col("o_district")) & (F.col("service") == F.col("o_service")),
                     "left")
    return rake(grid.select("district", "service",
                            (F.coalesce(F.col("observed"), F.lit(0)) + F.lit(1)).cast("double").alias("fitted"),
                            "row_target", "col_target"))


def cube_margin_raking(spark: SparkSession, root: str, system: str = "Vehicle") -> DataFrame:
    """Vehicle applications per district and service raked to both margins."""
    return rake_system(SourceTables(spark, root), system).select("district", "service", "fitted")


ALLOCATED_CUBE_SQL = """
WITH tot AS (SELECT system, SUM(target_apps)::DOUBLE AS t FROM services GROUP BY 1),
b AS (SELECT SUM(baseline_apps)::DOUBLE AS b FROM districts),
d AS (SELECT tot.system, tot.t, dd.title AS district, floor(tot.t * (dd.baseline_apps::DOUBLE / b.b)) AS d
      FROM tot CROSS JOIN districts dd CROSS JOIN b),
m AS (SELECT CAST(x AS DATE) AS month FROM generate_series(DATE '2023-10-01', DATE '2026-08-01', INTERVAL 1 MONTH) g(x)),
mc AS (SELECT year(month) AS year, COUNT(*) AS n FROM m GROUP BY 1),
w AS (SELECT * FROM (VALUES (2023, 0.05::DOUBLE), (2024, 0.35::DOUBLE), (2025, 0.42::DOUBLE), (2026, 0.18::DOUBLE)) w(year, w)),
y AS (SELECT d.*, w.year, greatest(1, floor(d.d * w.w)) AS y FROM d JOIN w ON true JOIN mc ON mc.year = w.year),
mm AS (SELECT y.*, m.month, greatest(1, floor(y.y / mc.n)) AS m FROM y JOIN mc ON mc.year = y.year
       JOIN m ON year(m.month) = y.year),
c AS (SELECT mm.system, strftime(mm.month, '%Y-%m') AS ym, mm.district, s.title AS service,
             greatest(1, floor(mm.m * (s.target_apps::DOUBLE / mm.t))) AS c,
             s.target_revenue::DOUBLE / s.target_apps::DOUBLE AS price
      FROM mm JOIN services s ON s.system = mm.system),
p AS (SELECT *, floor(c * 0.75) AS p FROM c)
SELECT system, ym, district, 'Male' AS gender, service, 'Paid' AS payment, 'Completed' AS status,
       CAST(p AS BIGINT) AS apps, p * price AS rev FROM p WHERE p > 0
UNION ALL
SELECT system, ym, district, 'Male', service, 'Pending', 'In Progress', CAST(c - p AS BIGINT), 0.0 FROM p WHERE c - p > 0
"""
