"""Status-history fact of paid applications (one row per application, status
and update day), kept current by a keyed, null-safe upsert into a target partitioned by application id ranges.

Each run reads its marks from the target (latest status day and highest
application id), selects source rows changed on or after the day mark or
above the id mark, reduces them to one row per key (highest history id, then
highest voucher id) and merges them into a new snapshot of the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.transform import blank_to_null, filter_paid, null_placeholders
from permitflow.functions.columns import age_years, decode_gender, to_day
from permitflow.operators.dedup import keep_first, keep_last
from permitflow.operators.incremental import delta_by_date_or_id, delta_by_id, high_water_mark, rows_of_keys
from permitflow.operators.load import batches, upsert_columns
from permitflow.operators.quality import load_audit
from permitflow.plans.settings import REPORT_DATE
from permitflow.session import new_work_dir
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SourceTables

FACT_DDL = (
    "application_id bigint, user_id bigint, application_type_id int, age int, permanent_address string, "
    "gender string, application_start_date date, application_last_updated date, status_id int, "
    "status_title string, status_created_date date, status_update_date date, district_id int, "
    "district_title string, citizen_id string, profession_id int, profession_title string, "
    "qualification string, total_amount decimal(18,2), payment_date date, voucher_payment_status string"
)
FACT_COLUMNS = [c.split()[0] for c in FACT_DDL.split(", ")]
# Columns that the source cannot supply.
PLACEHOLDERS = {"district_id": "int", "district_title": "string", "citizen_id": "string", "profession_id": "int",
                "profession_title": "string", "qualification": "string"}
KEYS = ["application_id", "status_id", "status_update_date"]
# Rows per write batch (sizes the plan's batch count).
BATCH_ROWS = 500


def candidate_rows(applications: DataFrame, histories: DataFrame, vouchers: DataFrame,
                   statuses: DataFrame, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """Applications x their history rows (or one row without) x their paid
    vouchers, with the fact's columns plus the history and voucher ids that
    order survivors and the raw history update time that the day mark filters."""
    a = applications.select("id", "user_id", "application_type_id", "dob", "permanent_address", "gender_id",
                            "created_at")
    h = histories.select(F.col("id").alias("h_id"), F.col("application_id").alias("h_app"),
                         F.col("status_id").alias("h_status"), F.col("created_at").alias("h_created"),
                         F.col("updated_at").alias("h_updated"))
    v = filter_paid(vouchers).select(F.col("id").alias("v_id"), F.col("application_id").alias("v_app"),
                                         "total_amount", "payment_date", "voucher_payment_status")
    st = statuses.select(F.col("id").alias("st_id"), F.col("title").alias("st_title"))
    joined = (a.join(h, a["id"] == h["h_app"], "left")
              .join(v, a["id"] == v["v_app"], "inner")
              .join(st, F.col("h_status") == F.col("st_id"), "left"))
    return null_placeholders(blank_to_null(joined, ["permanent_address"]), PLACEHOLDERS).select(
        F.col("id").alias("application_id"), "user_id", "application_type_id",
        age_years("dob", as_of).alias("age"),
        "permanent_address",
        decode_gender("gender_id").alias("gender"),
        to_day("created_at").alias("application_start_date"),
        to_day("h_updated").alias("application_last_updated"),
        F.col("st_id").alias("status_id"), F.col("st_title").alias("status_title"),
        to_day("h_created").alias("status_created_date"),
        to_day("h_updated").alias("status_update_date"),
        *PLACEHOLDERS,
        "total_amount", "payment_date", "voucher_payment_status",
        "h_id", "v_id", "h_updated",
    )


def read_marks(target: DataFrame | None) -> tuple[dt.date | None, int | None, int]:
    """(latest status day, highest application id, rows) of the target."""
    if target is None:
        return None, None, 0
    return tuple(marks_row(target).first())


def marks_row(target: DataFrame) -> DataFrame:
    """One row: date_mark, id_mark and target_rows (NULL, NULL, 0 when empty)."""
    return high_water_mark(target, ["status_update_date", "application_id"]).toDF("date_mark", "id_mark", "target_rows")


def changed_applications(applications: DataFrame, histories: DataFrame, date_mark: dt.date, id_mark: int) -> DataFrame:
    """Ids of the applications that hold rows past either mark."""
    return (histories.where(to_day("updated_at") >= F.lit(date_mark)).select("application_id")
            .union(delta_by_id(applications, "id", id_mark).select("id")).distinct())


def select_changes(candidates: DataFrame, date_mark, id_mark, force_full: bool = False) -> DataFrame:
    """Candidate rows changed on or after the day mark, or above the id mark."""
    return delta_by_date_or_id(candidates, "h_updated", "application_id", date_mark, id_mark,
                               force_full=force_full, inclusive=True)


def key_rows(selected: DataFrame) -> DataFrame:
    """One row per key (NULLs equal): the highest history id, then voucher id."""
    survivors = keep_last(selected, KEYS, ["h_id", "v_id"])
    return survivors.select(*FACT_COLUMNS)


def repair_duplicate_keys(target: DataFrame) -> DataFrame:
    """Keep one row per key in a target that holds duplicates (the smallest row
    by its non-key values, so repeated repairs agree)."""
    return keep_first(target, KEYS, []).select(*FACT_COLUMNS)


def plan(candidates: DataFrame, date_mark, id_mark, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Dry run: marks, rows and applications selected, and write batches."""
    selected = select_changes(candidates, date_mark, id_mark)
    counts = selected.agg(F.count(F.lit(1)).alias("selected_rows"),
                          F.count_distinct("application_id").alias("selected_applications"))
    return counts.select(F.lit(date_mark).cast("date").alias("date_mark"),
                         F.lit(id_mark).cast("long").alias("id_mark"),
                         "selected_rows", "selected_applications",
                         batches("selected_rows", batch_rows).alias("batches"))


def repair_target(target: KeyRangeTable) -> None:
    """Collapse duplicate keys.  Only ranges written since the last sync are
    read: a sync leaves one row per key in those that it writes."""
    unchecked = target.read_unchecked()
    if not unchecked.groupBy(*KEYS).count().where("count > 1").isEmpty():
        target.merge(repair_duplicate_keys(unchecked), lambda stored, repaired: repaired)


def history_sync(tables: SourceTables, target: KeyRangeTable, as_of: dt.date | str = REPORT_DATE,
                 force_full: bool = False, dry_run: bool = False) -> dict:
    """One incremental run into ``target``; returns the new target and its audit."""
    if not dry_run:
        repair_target(target)
    current = target.read()
    date_mark, id_mark, before = read_marks(current)
    applications, histories, vouchers = tables.applications, tables.application_histories, tables.vouchers
    if date_mark is not None and id_mark is not None and not force_full:
        # Join only applications with changes, not the whole history of the programme.
        changed = changed_applications(applications, histories, date_mark, id_mark)
        applications, histories, vouchers = (rows_of_keys(applications, "id", changed),
                                             rows_of_keys(histories, "application_id", changed),
                                             rows_of_keys(vouchers, "application_id", changed))
    candidates = candidate_rows(applications, histories, vouchers, tables.statuses, as_of)
    if dry_run:
        return {"plan": plan(candidates, date_mark, id_mark)}
    # Count the batch while the merge writes it instead of computing it twice.
    seen = Observation("history_batch")
    batch = key_rows(select_changes(candidates, date_mark, id_mark, force_full)).observe(
        seen, F.count(F.lit(1)).alias("rows"))
    if current is None:
        # New target: the batch already holds one row per key.
        new = target.replace(batch)
    else:
        new = target.merge(batch, lambda stored, rows: upsert_columns(stored, rows, KEYS))
    target.mark_checked()
    after = new.count()
    extracted = seen.get["rows"]
    audit = load_audit(tables.spark, before, extracted, extracted, after)
    return {"target": new, "audit": audit}


def _target(spark: SparkSession, job: str) -> KeyRangeTable:
    return KeyRangeTable(spark, new_work_dir(spark, job) + "/history_fact", "application_id", FACT_DDL)


# ---------------------------------------------------------------- queries

def hunting_history_sync(spark: SparkSession, root: str) -> DataFrame:
    """First run of the history fact into an empty target."""
    return history_sync(SourceTables(spark, root), _target(spark, "history_fact"))["target"]


def history_sync_marks(spark: SparkSession, root: str) -> DataFrame:
    """The marks the next history run would read after a first run (whose rows are counted, not written)."""
    t = SourceTables(spark, root)
    return marks_row(key_rows(candidate_rows(t.applications, t.application_histories, t.vouchers, t.statuses)))


def history_duplicate_repair(spark: SparkSession, root: str) -> DataFrame:
    """A history table with one row per natural key (application, status,
    update day; NULLs equal), keeping the row with the smallest id."""
    h = SourceTables(spark, root).application_histories
    keyed = h.withColumn("__day", to_day("updated_at"))
    kept = keep_first(keyed, ["application_id", "status_id", "__day"], ["id"])
    return kept.select(*h.columns)


# ------------------------------------------------ reference SQL (DuckDB dialect)

_AGE = "(((2026 * 10000 + 8 * 100 + 31) - (year(a.dob) * 10000 + month(a.dob) * 100 + day(a.dob))) // 10000)"

CANDIDATES_SQL = f"""
SELECT a.id AS application_id, a.user_id, a.application_type_id, CAST({_AGE} AS INTEGER) AS age,
       NULLIF(a.permanent_address, '') AS permanent_address,
       CASE a.gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
       CAST(a.created_at AS DATE) AS application_start_date, CAST(h.updated_at AS DATE) AS application_last_updated,
       st.id AS status_id, st.title AS status_title, CAST(h.created_at AS DATE) AS status_created_date,
       CAST(h.updated_at AS DATE) AS status_update_date, NULL::INTEGER AS district_id, NULL::VARCHAR AS district_title,
       NULL::VARCHAR AS citizen_id, NULL::INTEGER AS profession_id, NULL::VARCHAR AS profession_title,
       NULL::VARCHAR AS qualification, v.total_amount, v.payment_date, v.voucher_payment_status,
       h.id AS h_id, v.id AS v_id, h.updated_at AS h_updated
FROM applications a
LEFT JOIN application_histories h ON h.application_id = a.id
JOIN vouchers v ON v.application_id = a.id AND v.voucher_payment_status = 'paid' AND v.payment_date IS NOT NULL
LEFT JOIN statuses st ON st.id = h.status_id
"""

HUNTING_HISTORY_SYNC_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY application_id, status_id, status_update_date
                               ORDER BY h_id DESC NULLS LAST, v_id DESC) AS rn
  FROM ({CANDIDATES_SQL}) c) WHERE rn = 1
"""

HISTORY_SYNC_MARKS_SQL = f"""
SELECT MAX(status_update_date) AS date_mark, MAX(application_id) AS id_mark, COUNT(*) AS target_rows
FROM ({HUNTING_HISTORY_SYNC_SQL}) t
"""

HISTORY_DUPLICATE_REPAIR_SQL = """
SELECT DISTINCT id, application_id, status_id, to_department_id, to_department_title, created_at, updated_at FROM (
  SELECT *, min(id) OVER (PARTITION BY application_id, status_id, CAST(updated_at AS DATE)) AS keep FROM application_histories)
WHERE id = keep
"""
