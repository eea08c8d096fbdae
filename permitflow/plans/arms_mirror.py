"""The arms register mirror: full or incremental replication of the source
register into its target, dry-run planning, reconciliation and row-level diff.

The target is partitioned by id ranges: a full load replaces it, an
incremental load rewrites only the ranges its rows fall in.  The mark is
read from the published target, and an interrupted publish is completed
before the next run reads it, so a stopped run resumes from what was
actually written and never past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.incremental import delta_by_id
from permitflow.operators.load import batches, full_refresh, upsert
from permitflow.operators.quality import reconcile
from permitflow.session import new_work_dir
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, SourceTables

KEY = "id"
# Rows per write batch of the incremental load (sizes the plan's batch count).
BATCH_ROWS = 10_000


def target_mark(target: DataFrame | None) -> int | None:
    """Largest id in the target; ``None`` for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(KEY)).first()[0]


def sync_plan(source: DataFrame, target: DataFrame | None, mode: str = "incremental",
              batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Dry run: counts, mark, pending rows and batches.  Writes nothing."""
    empty_target = target is None
    mark = None if empty_target else target.agg(F.max(KEY)).scalar()
    pending_cond = F.lit(True) if (mode == "full" or mark is None) else (F.col(KEY) > mark) | mark.isNull()
    counts = source.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(pending_cond).alias("pending_rows"))
    target_rows = F.lit(0).cast("long") if empty_target else target.agg(F.count(F.lit(1))).scalar()
    mark_col = F.lit(None).cast("long") if mark is None else mark.cast("long")
    return counts.select(F.lit(mode).alias("mode"), "source_rows", target_rows.alias("target_rows"),
                         mark_col.alias("mark"), "pending_rows", batches("pending_rows", batch_rows).alias("batches"))


class RowsLostError(RuntimeError):
    """A full load whose target does not hold as many rows as its source."""


def mirror_sync(source: DataFrame, target: KeyRangeTable, mode: str = "incremental",
                dry_run: bool = False) -> dict[str, DataFrame]:
    """Replicate ``source`` into ``target``.

    ``full`` replaces the target wholesale (deleted and stale rows go away);
    ``incremental`` upserts source rows above the target's largest id and
    leaves rows at or below it exactly as stored.  Returns the new target,
    the plan and a count reconciliation, which is also saved beside the target;
    a dry run returns only the plan.

    A full load that is not in sync fails.  An incremental one only reports: it
    keeps ids deleted at the source and never fills gaps below its mark.
    """
    current = target.read()
    plan = sync_plan(source, current, mode)
    if dry_run:
        return {"plan": plan}
    if mode == "full":
        new = target.replace(full_refresh(source))
    elif mode == "incremental":
        pending = delta_by_id(source, KEY, target_mark(current))
        new = target.merge(pending, lambda stored, batch: upsert(stored, batch, [KEY]))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    comparison_path = target.path + "__reconcile"
    reconcile(source, new, KEY).write.mode("overwrite").parquet(comparison_path)
    comparison = source.sparkSession.read.parquet(comparison_path)
    outcome = comparison.first()
    if mode == "full" and outcome["verdict"] != "in_sync":
        raise RowsLostError(f"{outcome['source_rows']} source rows, {outcome['target_rows']} in the target")
    return {"target": new, "plan": plan, "reconcile": comparison}


def row_diff(source: DataFrame, mirror: DataFrame, key: str = KEY) -> DataFrame:
    """Ids not identical on both sides: missing (source only), extra (mirror
    only) or changed, with the number of differing columns (NULLs equal)."""
    others = [c for c in source.columns if c != key]
    s = source.select(F.col(key).alias("s_key"), *[F.col(c).alias(f"s_{c}") for c in others], F.lit(1).alias("__s"))
    m = mirror.select(F.col(key).alias("m_key"), *[F.col(c).alias(f"m_{c}") for c in others], F.lit(1).alias("__m"))
    joined = s.join(m, F.col("s_key") == F.col("m_key"), "full_outer")
    differing = sum((~F.col(f"s_{c}").eqNullSafe(F.col(f"m_{c}"))).cast("int") for c in others)
    kind = (F.when(F.col("__m").isNull(), "missing").when(F.col("__s").isNull(), "extra")
            .when(differing > 0, "changed"))
    mark = mirror.agg(F.max(key)).scalar()
    out = joined.select(F.coalesce("s_key", "m_key").alias(key), kind.alias("kind"),
                        F.when(kind == "changed", differing).alias("changed_columns"))
    return out.where(F.col("kind").isNotNull()).withColumn(
        "below_mark", F.coalesce(F.col(key) <= mark, F.lit(False)))


# ---------------------------------------------------------------- queries

def _target(spark: SparkSession, t: SourceTables, job: str) -> KeyRangeTable:
    return KeyRangeTable(spark, new_work_dir(spark, job) + "/arms", KEY, SCHEMAS["arms_licences"],
                         initial=t.arms_mirror)


def arms_mirror_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the arms target with the current source register."""
    t = SourceTables(spark, root)
    return mirror_sync(t.arms_licences, _target(spark, t, "arms_full"), "full")["target"]


def arms_mirror_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Upsert source rows above the target's largest id into the arms target."""
    t = SourceTables(spark, root)
    return mirror_sync(t.arms_licences, _target(spark, t, "arms_incremental"), "incremental")["target"]


def arms_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Both arms loads, each into its own target, and how its row count compares with the source."""
    t = SourceTables(spark, root)
    outcomes = [mirror_sync(t.arms_licences, _target(spark, t, f"arms_{mode}"), mode)["reconcile"]
                .select(F.lit(mode).alias("mode"), "source_rows", "target_rows", "delta", "verdict")
                for mode in ("full", "incremental")]
    return outcomes[0].unionByName(outcomes[1])


def arms_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """What an incremental arms load would move, without writing anything."""
    t = SourceTables(spark, root)
    return sync_plan(t.arms_licences, t.arms_mirror, "incremental")


def arms_mirror_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Count and key-range comparison of the arms source and its mirror."""
    t = SourceTables(spark, root)
    return reconcile(t.arms_licences, t.arms_mirror, KEY)


def arms_mirror_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row-level difference between the arms source and its mirror."""
    t = SourceTables(spark, root)
    return row_diff(t.arms_licences, t.arms_mirror)


# ------------------------------------------------ reference SQL (DuckDB dialect)

ARMS_MIRROR_FULL_REFRESH_SQL = "SELECT * FROM arms_licences"

ARMS_MIRROR_INCREMENTAL_SQL = """
WITH m AS (SELECT MAX(id) AS mark FROM arms_mirror),
p AS (SELECT s.* FROM arms_licences s, m WHERE m.mark IS NULL OR s.id > m.mark)
SELECT * FROM arms_mirror WHERE id NOT IN (SELECT id FROM p)
UNION ALL SELECT * FROM p
"""

ARMS_LOAD_RECONCILIATION_SQL = f"""
WITH s AS (SELECT COUNT(*) AS n FROM arms_licences),
t AS (SELECT 'full' AS mode, COUNT(*) AS n FROM ({ARMS_MIRROR_FULL_REFRESH_SQL})
      UNION ALL SELECT 'incremental', COUNT(*) FROM ({ARMS_MIRROR_INCREMENTAL_SQL}))
SELECT mode, s.n AS source_rows, t.n AS target_rows, s.n - t.n AS delta,
       CASE WHEN s.n = t.n THEN 'in_sync' WHEN s.n > t.n THEN 'missing' ELSE 'extra' END AS verdict
FROM s, t
"""

ARMS_SYNC_PLAN_SQL = """
WITH m AS (SELECT MAX(id) AS mark FROM arms_mirror)
SELECT 'incremental' AS mode, (SELECT COUNT(*) FROM arms_licences) AS source_rows,
       (SELECT COUNT(*) FROM arms_mirror) AS target_rows, m.mark,
       (SELECT COUNT(*) FROM arms_licences WHERE m.mark IS NULL OR id > m.mark) AS pending_rows,
       CAST(ceil((SELECT COUNT(*) FROM arms_licences WHERE m.mark IS NULL OR id > m.mark) / 10000.0) AS BIGINT) AS batches
FROM m
"""

ARMS_MIRROR_RECONCILE_SQL = """
WITH s AS (SELECT COUNT(*) AS n, COALESCE(MIN(id), 0) AS lo, COALESCE(MAX(id), 0) AS hi FROM arms_licences),
t AS (SELECT COUNT(*) AS n, COALESCE(MIN(id), 0) AS lo, COALESCE(MAX(id), 0) AS hi FROM arms_mirror)
SELECT s.n AS source_rows, s.lo AS source_min_id, s.hi AS source_max_id, t.n AS target_rows,
       t.lo AS target_min_id, t.hi AS target_max_id, s.n - t.n AS delta,
       CASE WHEN s.n = t.n THEN 'in_sync' WHEN s.n > t.n THEN 'missing' ELSE 'extra' END AS verdict
FROM s, t
"""


def _diff_sql() -> str:
    cols = [c.split()[0] for c in SCHEMAS["arms_licences"].split(", ")][1:]
    differing = " + ".join(f"CAST(s.{c} IS DISTINCT FROM m.{c} AS INTEGER)" for c in cols)
    return f"""
WITH j AS (SELECT COALESCE(s.id, m.id) AS id, s.id IS NOT NULL AS in_s, m.id IS NOT NULL AS in_m, {differing} AS d
           FROM arms_licences s FULL OUTER JOIN arms_mirror m ON s.id = m.id),
k AS (SELECT id, CASE WHEN NOT in_m THEN 'missing' WHEN NOT in_s THEN 'extra' WHEN d > 0 THEN 'changed' END AS kind, d FROM j)
SELECT id, kind, CASE WHEN kind = 'changed' THEN d END AS changed_columns,
       COALESCE(id <= (SELECT MAX(id) FROM arms_mirror), false) AS below_mark
FROM k WHERE kind IS NOT NULL
"""


ARMS_MIRROR_DIFF_SQL = _diff_sql()
