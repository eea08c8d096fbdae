"""Compare registers with their mirrors by value, and repair what differs.

Equal row counts can hide changed values, and comparing every column of every
row of two large tables costs a full shuffle of both.  So each side is reduced to
one checksum per range of ids first.  Only ranges whose checksums differ are
read row by row, and only rows that differ are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.load import upsert
from permitflow.operators.quality import differing_ranges, differing_rows
from permitflow.operators.transform import add_lineage
from permitflow.session import new_work_dir, saved
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, SourceTables

KEY = "id"
RANGE_IDS = 50_000


class StillDifferentError(RuntimeError):
    """A repaired mirror that does not equal its source."""


def repair(source: DataFrame, mirror: KeyRangeTable, lineage: str | None = None, width: int = RANGE_IDS) -> DataFrame:
    """Make ``mirror`` equal to ``source`` where they differ and return what differed: one row per range of ``width``
    ids with the rows of both sides and the missing, extra and changed ids.

    ``lineage`` is the name that written rows get in the mirror's ``source_table``, which isn't compared."""
    stored = mirror.read_or_empty()
    ranges = saved(differing_ranges(source, stored.select(source.columns), KEY, width), "differing-ranges")
    rows = saved(differing_rows(source, stored.select(source.columns), KEY, width, ranges), "differing-rows")
    report = ranges.join(
        rows.groupBy("range_start").agg(*[F.count_if(F.col("kind") == kind).alias(kind)
                                          for kind in ("missing", "extra", "changed")]), "range_start")
    wanted = rows.where("kind != 'extra'").select("source.*")
    # Extra rows are in the batch too, so that their ranges are rewritten; then they are taken out.
    surplus = rows.where("kind = 'extra'").select("mirror.*")
    batch = wanted.unionByName(surplus)
    if lineage:
        batch = add_lineage(batch, lineage)
    mirror.merge(batch, lambda old, new: upsert(old, new, [KEY]).join(surplus.select(KEY), KEY, "left_anti")
                 .select(*old.columns))
    if not differing_ranges(source, mirror.read().select(source.columns), KEY, width).isEmpty():
        raise StillDifferentError(f"{mirror.path} differs from its source after the repair")
    return report


def mirror_value_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the mirrors of both registers; returns the id ranges that differed before."""
    t = SourceTables(spark, root)
    work = new_work_dir(spark, "mirror-repair")
    arms = KeyRangeTable(spark, work + "/arms", KEY, SCHEMAS["arms_mirror"], initial=t.arms_mirror)
    driving = KeyRangeTable(spark, work + "/driving", KEY, SCHEMAS["driving_mirror"], initial=t.driving_mirror)
    reports = {"arms": repair(t.arms_licences, arms), "driving": repair(t.driving_licences, driving, "driving_licences")}
    columns = ["range_start", "source_rows", "mirror_rows", "missing", "extra", "changed"]
    named = [report.select(F.lit(name).alias("register"), *columns) for name, report in reports.items()]
    return named[0].union(named[1])


# ------------------------------------------------ reference SQL (DuckDB dialect)

def _ranges_sql(register: str, source: str, mirror: str) -> str:
    columns = [c.split()[0] for c in SCHEMAS[source].split(", ")][1:]
    changed = " OR ".join(f"s.{c} IS DISTINCT FROM m.{c}" for c in columns)
    return f"""
SELECT '{register}' AS register, COALESCE(s.id, m.id) // 50000 * 50000 AS range_start, COUNT(s.id) AS source_rows,
       COUNT(m.id) AS mirror_rows, COUNT(*) FILTER (WHERE m.id IS NULL) AS missing,
       COUNT(*) FILTER (WHERE s.id IS NULL) AS extra,
       COUNT(*) FILTER (WHERE s.id IS NOT NULL AND m.id IS NOT NULL AND ({changed})) AS changed
FROM {source} s FULL OUTER JOIN {mirror} m ON s.id = m.id GROUP BY 2 HAVING missing + extra + changed > 0"""


MIRROR_VALUE_REPAIR_SQL = (_ranges_sql("arms", "arms_licences", "arms_mirror") + "\nUNION ALL"
                           + _ranges_sql("driving", "driving_licences", "driving_mirror"))
