"""The driving register mirror: a schema-gated, insert-only append of the
source register into its target with a lineage column.

Stored rows are never updated.  A normal run copies ids from the mirror's
mark + 1 up to the source maximum frozen at planning time; a forced run
inserts every source id the mirror lacks (filling gaps below the mark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.text import bulk_line, parsed_line
from permitflow.operators.incremental import delta_range
from permitflow.operators.load import insert_if_absent
from permitflow.operators.quality import check_schema, load_audit, schema_gate_passes
from permitflow.operators.transform import add_lineage
from permitflow.session import new_work_dir
from permitflow.sources.files import read_lines, write_lines
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, SourceTables, struct_of

KEY = "id"
LINEAGE = "driving_licences"


class SchemaGateError(RuntimeError):
    """The mirror's columns do not match the source's plus the lineage column."""


def plan_range(source: DataFrame, mirror: DataFrame | None, force_full: bool = False) -> DataFrame:
    """One row: mark, mirror rows, start id, frozen max id and rows in range."""
    if mirror is None:
        mark_row = (None, 0)
    else:
        mark_row = tuple(mirror.agg(F.max(KEY), F.count(F.lit(1))).first())
    rng = delta_range(source, KEY, mark_row[0], force_full)
    return rng.select(F.lit(mark_row[0]).cast("long").alias("mark"), F.lit(mark_row[1]).cast("long").alias("mirror_rows"),
                      "start_id", "max_id", "delta_rows")


def append_sync(source: DataFrame, mirror: KeyRangeTable, force_full: bool = False,
                dry_run: bool = False) -> dict:
    """Run one driving load; returns the new mirror, the plan and the audit.

    The gate runs before anything is written.  The range is planned once and
    its bounds are frozen, so rows arriving during the load wait for the next
    run.  Inserts skip ids already stored, so a rerun adds nothing."""
    current = mirror.read()
    if not schema_gate_passes(source, current):
        raise SchemaGateError("driving mirror columns do not match the source plus source_table")
    plan = plan_range(source, current, force_full)
    if dry_run:
        return {"plan": plan}
    p = plan.first()
    before = p["mirror_rows"]
    if p["start_id"] is None or p["max_id"] is None:
        extracted = source.limit(0)
    elif force_full:
        extracted = source
    else:
        extracted = source.where(F.col(KEY).between(p["start_id"], p["max_id"]))
    n_extracted = p["delta_rows"] if not force_full else source.count()
    batch = add_lineage(extracted, LINEAGE, "source_table")
    new = mirror.merge(batch, lambda stored, rows: insert_if_absent(stored, rows, [KEY])[0])
    after = new.count()
    # Every inserted row is new, so the loaded count is the growth of the mirror.
    loaded = after - before
    audit = load_audit(source.sparkSession, before, n_extracted, loaded, after)
    return {"target": new, "plan": plan, "audit": audit}


def _mirror(spark: SparkSession, t: SourceTables, job: str) -> KeyRangeTable:
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in t.driving_mirror.schema)
    return KeyRangeTable(spark, new_work_dir(spark, job) + "/driving", KEY, schema, initial=t.driving_mirror)


# ---------------------------------------------------------------- queries

def driving_schema_gate(spark: SparkSession, root: str) -> DataFrame:
    """Column-by-column check that the mirror matches the source plus source_table."""
    t = SourceTables(spark, root, declared=False)
    return check_schema(spark, t.driving_licences, t.driving_mirror)


def driving_delta_range(spark: SparkSession, root: str) -> DataFrame:
    """Plan of the next normal driving load; writes nothing."""
    t = SourceTables(spark, root, declared=False)
    return plan_range(t.driving_licences, t.driving_mirror)


def driving_append_sync(spark: SparkSession, root: str) -> DataFrame:
    """One normal driving load; returns the new mirror."""
    t = SourceTables(spark, root, declared=False)
    return append_sync(t.driving_licences, _mirror(spark, t, "driving_append"))["target"]


def driving_forced_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """One forced driving load: every missing source id is inserted."""
    t = SourceTables(spark, root, declared=False)
    return append_sync(t.driving_licences, _mirror(spark, t, "driving_forced"), force_full=True)["target"]


def driving_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Before/after audit of one normal driving load."""
    t = SourceTables(spark, root, declared=False)
    return append_sync(t.driving_licences, _mirror(spark, t, "driving_audit"))["audit"]


def export_bulk_text(df: DataFrame, path: str, key: str = KEY) -> DataFrame:
    """Write ``df`` as tab-separated bulk-load text and return ``(key, line)``."""
    lines = df.select(F.col(key), bulk_line(df).alias("line"))
    write_lines(lines, path)
    return lines


def load_bulk_text(spark: SparkSession, path: str, schema: str, target: str) -> DataFrame:
    """Load bulk-load text files into a typed Parquet table at ``target`` and return it."""
    read_lines(spark, path).select(*parsed_line(F.col("line"), struct_of(schema))).write.parquet(target)
    return spark.read.schema(schema).parquet(target)


def bulk_text_export(spark: SparkSession, root: str) -> DataFrame:
    """The driving register as bulk-load text lines, written as text files."""
    t = SourceTables(spark, root, declared=False)
    return export_bulk_text(t.driving_licences, new_work_dir(spark, "bulk_text") + "/driving_licences.tsv")


# ------------------------------------------------ reference SQL (DuckDB dialect)

_DRIVING_COLS = ", ".join(c.split()[0] for c in SCHEMAS["driving_licences"].split(", "))

DRIVING_DELTA_RANGE_SQL = """
WITH m AS (SELECT MAX(id) AS mark, COUNT(*) AS n FROM driving_mirror),
s AS (SELECT MIN(id) AS lo, MAX(id) AS hi FROM driving_licences),
r AS (SELECT m.mark, m.n, CASE WHEN s.hi IS NULL THEN NULL WHEN m.mark IS NULL THEN s.lo ELSE m.mark + 1 END AS start_id,
             s.hi AS max_id FROM m, s)
SELECT mark, n AS mirror_rows, start_id, max_id,
       (SELECT COUNT(*) FROM driving_licences WHERE id BETWEEN r.start_id AND r.max_id) AS delta_rows FROM r
"""

DRIVING_APPEND_SYNC_SQL = f"""
WITH m AS (SELECT MAX(id) AS mark FROM driving_mirror),
s AS (SELECT MIN(id) AS lo, MAX(id) AS hi FROM driving_licences),
r AS (SELECT CASE WHEN m.mark IS NULL THEN s.lo ELSE m.mark + 1 END AS start_id, s.hi AS max_id FROM m, s)
SELECT * FROM driving_mirror
UNION ALL
SELECT {_DRIVING_COLS}, 'driving_licences' FROM driving_licences, r
WHERE id BETWEEN r.start_id AND r.max_id AND id NOT IN (SELECT id FROM driving_mirror)
"""

DRIVING_FORCED_GAP_FILL_SQL = f"""
SELECT * FROM driving_mirror
UNION ALL
SELECT {_DRIVING_COLS}, 'driving_licences' FROM driving_licences WHERE id NOT IN (SELECT id FROM driving_mirror)
"""

DRIVING_LOAD_AUDIT_SQL = f"""
WITH b AS (SELECT COUNT(*) AS before FROM driving_mirror),
m AS (SELECT MAX(id) AS mark FROM driving_mirror),
s AS (SELECT MIN(id) AS lo, MAX(id) AS hi FROM driving_licences),
r AS (SELECT CASE WHEN m.mark IS NULL THEN s.lo ELSE m.mark + 1 END AS start_id, s.hi AS max_id FROM m, s),
e AS (SELECT COUNT(*) AS extracted,
             COUNT(*) FILTER (WHERE id NOT IN (SELECT id FROM driving_mirror)) AS loaded
      FROM driving_licences, r WHERE id BETWEEN r.start_id AND r.max_id)
SELECT before, extracted, extracted AS sent, loaded, 0 AS failed, GREATEST(0, extracted - loaded) AS skipped,
       before + loaded AS after, loaded AS net_new, extracted - loaded AS duplicate_skips, false AS shrank
FROM b, e
"""

DRIVING_SCHEMA_GATE_SQL = """
WITH e AS (SELECT column_name, CAST(ordinal_position AS INTEGER) AS expected_position
           FROM information_schema.columns WHERE table_name = 'driving_licences'
           UNION ALL
           SELECT 'source_table', CAST(COUNT(*) + 1 AS INTEGER) FROM information_schema.columns
           WHERE table_name = 'driving_licences'),
a AS (SELECT column_name, CAST(ordinal_position AS INTEGER) AS actual_position
      FROM information_schema.columns WHERE table_name = 'driving_mirror'),
j AS (SELECT COALESCE(e.column_name, a.column_name) AS column_name, expected_position, actual_position,
             CASE WHEN expected_position IS NULL THEN 'extra' WHEN actual_position IS NULL THEN 'missing'
                  WHEN expected_position = actual_position THEN 'ok' ELSE 'moved' END AS status
      FROM e FULL OUTER JOIN a ON e.column_name = a.column_name)
SELECT *, bool_and(status = 'ok') OVER () AS passed FROM j
"""


# chr(92) is a backslash; using it avoids escaping backslashes in SQL text.
_NULL_TEXT_SQL = "chr(92) || 'N'"


def _text_sql(c: str) -> str:
    escaped = c
    for char, letter in (("chr(92)", None), ("chr(9)", "t"), ("chr(10)", "n"), ("chr(13)", "r")):
        replacement = "chr(92) || chr(92)" if letter is None else f"chr(92) || '{letter}'"
        escaped = f"replace({escaped}, {char}, {replacement})"
    return escaped


def _byte_flag_sql(c: str) -> str:
    return (f"CASE WHEN octet_length({c}) = 1 THEN CASE WHEN {c} = unhex('00') THEN '0' ELSE '1' END "
            f"ELSE lower(hex({c})) END")


def _bulk_text_sql() -> str:
    parts = [
        "CAST(id AS VARCHAR)", _text_sql("licence_no"), _text_sql("holder_cnic"), _text_sql("holder_name"),
        "CAST(district_id AS VARCHAR)", _text_sql("category"),
        "CASE is_international WHEN true THEN '1' WHEN false THEN '0' END",
        _byte_flag_sql("is_printed"), _byte_flag_sql("photo_digest"),
        "strftime(issue_date, '%Y-%m-%d')", "strftime(expiry_date, '%Y-%m-%d')",
        "CASE WHEN isnan(fee) THEN 'nan' ELSE CAST(fee AS VARCHAR) END",
        _text_sql("remarks"),
        "strftime(created_at, '%Y-%m-%d %H:%M:%S')", "strftime(updated_at, '%Y-%m-%d %H:%M:%S')",
    ]
    fields = [f"COALESCE({expr}, {_NULL_TEXT_SQL})" for expr in parts]
    return "SELECT id, " + " || chr(9) || ".join(fields) + " AS line FROM driving_licences"


BULK_TEXT_EXPORT_SQL = _bulk_text_sql()
