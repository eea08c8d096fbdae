"""How many different people the programme reaches, from a cube saved once.

Distinct people cannot be added up over cells: a citizen who files in two
districts would count twice.  So each cell of the cube keeps a theta sketch of
its national ids.  Sketches merge into those of larger slices, and two of them
intersect, so every total and every overlap comes from the saved cube alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import national_id
from permitflow.session import saved
from permitflow.sources.tables import SourceTables

# A sketch keeps up to 2**14 hashes (128 KB): counts are off by under 1 % as a rule, small ones are exact.
LOG_ENTRIES = 14
UNKNOWN = "Unknown"


def reach_cube(t: SourceTables) -> DataFrame:
    """Applications and a sketch of the national ids per ``system, district, year``."""
    services = t.services.select(F.col("id").alias("service_id"), "system")
    districts = t.districts.select("district_id", "title")
    return (t.applications.join(services, "service_id", "left").join(districts, "district_id", "left")
            .groupBy(F.coalesce("system", F.lit(UNKNOWN)).alias("system"), F.coalesce("title", F.lit(UNKNOWN)).alias("district"),
                     F.date_format("created_at", "yyyy").alias("year"))
            .agg(F.count("*").alias("applications"),
                 F.theta_sketch_agg(national_id("cnic"), LOG_ENTRIES).alias("citizens")))


def reach(cube: DataFrame) -> DataFrame:
    """``section, label, applications, citizens`` for the whole programme, each system, district and year, and what
    every two systems share."""

    def totals(section: str, label) -> DataFrame:
        return (cube.groupBy(label.alias("label"))
                .agg(F.sum("applications").alias("applications"),
                     F.theta_union_agg("citizens", LOG_ENTRIES).alias("citizens"))
                .select(F.lit(section).alias("section"), "label", "applications", "citizens"))

    systems = totals("system", F.col("system"))
    left, right = systems.alias("l"), systems.alias("r")
    shared = left.join(right, F.col("l.label") < F.col("r.label")).select(
        F.lit("shared").alias("section"), F.concat_ws(" + ", "l.label", "r.label").alias("label"),
        (F.col("l.applications") + F.col("r.applications")).alias("applications"),
        F.theta_intersection("l.citizens", "r.citizens").alias("citizens"))
    slices = (totals("all", F.lit("ALL")).union(systems).union(totals("district", F.col("district")))
              .union(totals("year", F.col("year"))).union(shared))
    return slices.withColumn("citizens", F.theta_sketch_estimate("citizens"))


def citizen_reach_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people per slice of the programme, within a small error, from a saved cube."""
    return reach(saved(reach_cube(SourceTables(spark, root)), "citizen-reach"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

# Exact numbers; the query's ``citizens`` are estimates of them.
CITIZEN_REACH_SQL = """
WITH a AS (
  SELECT COALESCE(s.system, 'Unknown') AS system, COALESCE(d.title, 'Unknown') AS district,
         strftime(a.created_at, '%Y') AS year, replace(replace(a.cnic, ' ', ''), '-', '') AS digits,
         CASE WHEN regexp_full_match(digits, '[0-9]{13}') AND digits != '0000000000000' THEN digits END AS citizen
  FROM applications a LEFT JOIN services s ON s.id = a.service_id LEFT JOIN districts d ON d.district_id = a.district_id),
systems AS (SELECT system, COUNT(*) AS n FROM a GROUP BY 1),
people AS (SELECT DISTINCT system, citizen FROM a WHERE citizen IS NOT NULL)
SELECT 'all' AS section, 'ALL' AS label, COUNT(*) AS applications, COUNT(DISTINCT citizen) AS citizens FROM a
HAVING COUNT(*) > 0
UNION ALL SELECT 'system', system, COUNT(*), COUNT(DISTINCT citizen) FROM a GROUP BY system
UNION ALL SELECT 'district', district, COUNT(*), COUNT(DISTINCT citizen) FROM a GROUP BY district
UNION ALL SELECT 'year', year, COUNT(*), COUNT(DISTINCT citizen) FROM a GROUP BY year
UNION ALL
SELECT 'shared', l.system || ' + ' || r.system, l.n + r.n,
       (SELECT COUNT(*) FROM people p JOIN people q ON p.citizen = q.citizen
        WHERE p.system = l.system AND q.system = r.system)
FROM systems l JOIN systems r ON l.system < r.system
"""
