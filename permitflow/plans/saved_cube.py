"""Jobs over a saved fact cube: the dashboard's charts and the monthly refresh.

The cube is saved once as a versioned table.  Charts read the saved copy, and
a refresh reads only the applications that a month's changes touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.functions.columns import year_of_period
from permitflow.operators.load import upsert
from permitflow.operators.transform import ALL, default_measures
from permitflow.plans.cube import CUBE_DDL, CUBE_DIMS, FACT_CUBE_SQL, MONEY, YEARS, build_fact_cube, fact_cube_from
from permitflow.session import new_work_dir
from permitflow.sources.snapshots import SnapshotTable
from permitflow.sources.tables import SourceTables, read_table

# Bars that a chart of each kind shows.
CHART_BARS = {"service": 8, "district": 6}


def save_cube(spark: SparkSession, root: str, job: str) -> SnapshotTable:
    """Build the cube from the fact tables and save it as the first version of a table."""
    saved = SnapshotTable(spark, new_work_dir(spark, job) + "/cube", CUBE_DDL)
    saved.write(fact_cube_from(SourceTables(spark, root)))
    return saved


def chart_pack(cube: DataFrame, years: tuple[str, ...] = YEARS) -> DataFrame:
    """Totals, yearly series and the largest services and districts of every
    dashboard tab: one for the whole cube and one per system.

    The cube is read once for the sums.  Totals and years are always listed,
    with zeros if need be; services and districts rank by applications.
    """
    tabs = F.explode(F.array_distinct(F.array(F.lit(ALL), "system"))).alias("system")
    label = lambda section, value: F.struct(F.lit(section).alias("section"), value.alias("label"))
    labels = F.array(label("total", F.lit(ALL)), label("year", year_of_period("ym")),
                     *[label(section, F.col(section)) for section in CHART_BARS])
    sums = (cube.select(tabs, labels.alias("labels"), "apps", "rev").select("system", F.inline("labels"), "apps", "rev")
            .groupBy("system", "section", "label").agg(F.sum("apps").alias("apps"), F.sum("rev").alias("rev")))

    always = [("total", 1, ALL), *[("year", i, year) for i, year in enumerate(years, 1)]]
    listed = F.array(*[F.struct(F.lit(s).alias("section"), F.lit(r).alias("rank"), F.lit(l).alias("label"))
                       for s, r, l in always])
    names = cube.select("system").unionByName(cube.sparkSession.range(1).select(F.lit(ALL).alias("system"))).distinct()
    fixed = names.select("system", F.inline(listed)).join(sums, ["system", "section", "label"], "left")

    order = Window.partitionBy("system", "section").orderBy(F.desc("apps"), "label")
    bars = F.create_map(*[F.lit(x) for item in CHART_BARS.items() for x in item])
    ranked = (sums.where(F.col("section").isin(*CHART_BARS)).withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= bars[F.col("section")]))
    return default_measures(fixed.unionByName(ranked), ["apps", "rev"]).select(
        "system", "section", F.col("rank").cast("int").alias("rank"), "label", "apps", F.col("rev").cast(MONEY).alias("rev"))


def refreshed_cube(cube: DataFrame, tables: SourceTables, application_changes: DataFrame,
                   voucher_changes: DataFrame) -> DataFrame:
    """``cube`` brought from ``tables`` to the same tables after changes, which
    replace the rows of equal id and add the others.

    Only applications that changed, or whose vouchers did, are classified: as
    they were, to take them out of their cells, and as they are now, to add
    them.  Cells left without applications disappear.
    """
    moved = tables.vouchers.join(voucher_changes.select("id"), "id", "left_semi")
    touched = (application_changes.select(F.col("id").alias("touched"))
               .union(voucher_changes.select("application_id")).union(moved.select("application_id")).distinct())
    applications = tables.applications.join(touched, F.col("id") == F.col("touched"), "left_semi")
    vouchers = tables.vouchers.join(touched, F.col("application_id") == F.col("touched"), "left_semi")
    before = build_fact_cube(applications, vouchers, tables.services, tables.districts)
    after = build_fact_cube(upsert(applications, application_changes, ["id"]),
                            upsert(vouchers, voucher_changes, ["id"]), tables.services, tables.districts)
    removed = before.withColumns({"apps": -F.col("apps"), "rev": -F.col("rev")})
    cells = cube.unionByName(after).unionByName(removed).groupBy(*CUBE_DIMS).agg(
        F.sum("apps").alias("apps"), F.sum("rev").cast(MONEY).alias("rev"))
    return cells.where(F.col("apps") > 0)


# ---------------------------------------------------------------- queries

def dashboard_chart_pack(spark: SparkSession, root: str) -> DataFrame:
    """Totals and charts of every dashboard tab, from a cube saved once."""
    return chart_pack(save_cube(spark, root, "chart_pack").read())


def fact_cube_monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The saved cube after a month of changed applications and vouchers."""
    saved = save_cube(spark, root, "cube_refresh")
    changes = [read_table(spark, root, name) for name in ("application_changes", "voucher_changes")]
    return saved.write(refreshed_cube(saved.read(), SourceTables(spark, root), *changes))


# ------------------------------------------------ reference SQL (DuckDB dialect)

DASHBOARD_CHART_PACK_SQL = f"""
WITH c AS ({FACT_CUBE_SQL}),
t AS (SELECT 'ALL' AS tab, * FROM c UNION ALL SELECT system, * FROM c),
n AS (SELECT 'ALL' AS tab UNION SELECT system FROM c),
y AS (SELECT * FROM (VALUES (1, '2023'), (2, '2024'), (3, '2025'), (4, '2026')) y(rank, year)),
s AS (SELECT tab, 'service' AS section, service AS label, SUM(apps) AS apps, SUM(rev) AS rev FROM t GROUP BY ALL
      UNION ALL SELECT tab, 'district', district, SUM(apps), SUM(rev) FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tab, section ORDER BY apps DESC, label) AS rank FROM s)
SELECT n.tab AS system, 'total' AS section, 1 AS rank, 'ALL' AS label, COALESCE(SUM(apps), 0) AS apps,
       COALESCE(SUM(rev), 0) AS rev FROM n LEFT JOIN t ON t.tab = n.tab GROUP BY n.tab
UNION ALL
SELECT n.tab, 'year', y.rank, y.year, COALESCE(SUM(apps), 0), COALESCE(SUM(rev), 0)
FROM n CROSS JOIN y LEFT JOIN t ON t.tab = n.tab AND starts_with(t.ym, y.year) GROUP BY n.tab, y.rank, y.year
UNION ALL
SELECT tab, section, rank, label, apps, rev FROM r WHERE rank <= CASE section WHEN 'service' THEN 8 ELSE 6 END
"""

# The cube's own definition over the tables as they are after the changes.
FACT_CUBE_MONTHLY_REFRESH_SQL = """
WITH applications_now AS (
  SELECT * FROM applications WHERE id NOT IN (SELECT id FROM application_changes)
  UNION ALL BY NAME SELECT * FROM application_changes),
vouchers_now AS (
  SELECT * FROM vouchers WHERE id NOT IN (SELECT id FROM voucher_changes)
  UNION ALL BY NAME SELECT * FROM voucher_changes),
""" + FACT_CUBE_SQL.removeprefix("WITH").replace("FROM applications", "FROM applications_now").replace(
    "FROM vouchers", "FROM vouchers_now")
