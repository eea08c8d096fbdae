"""Current state of every application: its own fields with its highest-id
history row and highest-id voucher (paid or not), tolerant of source schema
drift.  Loaded by upsert on ``application_id`` into its own target; rows that
cannot be stored are set aside with a reason instead of failing the batch.

Incremental runs pick up applications whose ``updated_at`` is later than the
saved timestamp mark; the new mark (the largest loaded ``updated_at``) is
saved only after the load succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import age_years, decode_gender, to_day
from permitflow.operators.incremental import delta_by_timestamp, read_saved_mark, rows_of_keys, save_mark
from permitflow.operators.joins import join_latest, join_lookup
from permitflow.operators.load import batches, load_with_rejects, reject_reason, upsert
from permitflow.operators.quality import load_audit
from permitflow.operators.transform import align_to_schema, blank_to_null, typed_null
from permitflow.plans.extract import write_ordered
from permitflow.plans.history_fact import FACT_COLUMNS, FACT_DDL
from permitflow.plans.settings import REPORT_DATE
from permitflow.session import new_work_dir
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import path_exists, read_table, struct_of, table_path, touch

KEY = "application_id"
# Longest text a target column stores (characters, not bytes).
MAX_TEXT = 255
# Rows per write batch (sizes the plan's batch count).
BATCH_ROWS = 500
# Marks a run's rejects as those of a finished run.
FINISHED = "_FINISHED"
STRING_COLUMNS = [c.split()[0] for c in FACT_DDL.split(", ") if c.split()[1] == "string"]


# What the job reads of each table, in types it can rely on.
APPLICATION_DDL = ("id bigint, user_id bigint, application_type_id int, dob date, permanent_address string, "
                   "gender_id int, created_at timestamp_ntz, updated_at timestamp_ntz, application_status int, "
                   "district_id int, cnic string")
HISTORY_DDL = "id bigint, application_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
VOUCHER_DDL = ("id bigint, application_id bigint, total_amount decimal(18,2), payment_date date, "
               "voucher_payment_status string")


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A source table as found, or ``None`` when it is absent."""
    if not path_exists(spark, table_path(root, name)):
        return None
    return read_table(spark, root, name, declared=False)


def candidate_rows(applications: DataFrame, histories: DataFrame | None, vouchers: DataFrame | None,
                   statuses: DataFrame | None, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """One row per application in the fact's 21 columns (plus ``updated_at`` for
    the mark).  Absent tables skip their join; absent columns become typed NULLs."""
    spark = applications.sparkSession

    def found(table: DataFrame | None, ddl: str) -> DataFrame:
        return spark.createDataFrame([], ddl) if table is None else align_to_schema(table, struct_of(ddl))

    base = blank_to_null(found(applications, APPLICATION_DDL), ["permanent_address"])
    base = join_latest(base, found(histories, HISTORY_DDL), "id", "application_id", ["id"], "h_")
    base = join_latest(base, found(vouchers, VOUCHER_DDL), "id", "application_id", ["id"], "v_")
    base = join_lookup(base, found(statuses, "id int, title string"), "application_status", "id",
                       {"status_title": "title"})
    null = typed_null
    return base.select(
        F.col("id").alias("application_id"), "user_id", "application_type_id",
        age_years("dob", as_of).alias("age"), "permanent_address",
        decode_gender("gender_id").alias("gender"),
        to_day("created_at").alias("application_start_date"),
        to_day("updated_at").alias("application_last_updated"),
        F.col("application_status").alias("status_id"), "status_title",
        to_day("h_created_at").alias("status_created_date"), to_day("h_updated_at").alias("status_update_date"),
        "district_id", null("string").alias("district_title"), F.col("cnic").alias("citizen_id"),
        null("int").alias("profession_id"), null("string").alias("profession_title"),
        null("string").alias("qualification"),
        F.col("v_total_amount").alias("total_amount"), F.col("v_payment_date").alias("payment_date"),
        F.col("v_voucher_payment_status").alias("voucher_payment_status"), "updated_at",
    )


def reject_rules(columns: list[str] = STRING_COLUMNS, limit: int = MAX_TEXT) -> list[tuple[str, Column]]:
    """A row is rejected for the first text column (in output order) longer
    than ``limit`` characters."""
    return [(f"too_long:{c}", F.char_length(F.col(c)) > limit) for c in columns]


def split_rejects(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    return load_with_rejects(candidates, reject_rules())


def current_state_sync(spark: SparkSession, root: str, target: KeyRangeTable, state_path: str,
                       rejects_path: str, incremental: bool = True, as_of: dt.date | str = REPORT_DATE,
                       dry_run: bool = False) -> dict:
    """One run: select changed applications, set rejects aside, upsert the rest,
    then save the new mark.  The run's rejects stay on record under its number,
    see ``reject_ledger``."""
    saved = read_saved_mark(spark, state_path) if incremental else None
    apps = read_optional(spark, root, "applications")
    if apps is None:
        raise FileNotFoundError(table_path(root, "applications"))
    pending = delta_by_timestamp(apps, "updated_at", saved)
    if dry_run:
        return {"plan": plan(apps, saved)}
    children = [read_optional(spark, root, name) for name in ("application_histories", "vouchers")]
    if saved is not None:
        # Few applications are pending: drop the rows of all others before the joins.
        children = [rows_of_keys(child, "application_id", pending.select("id"))
                    if child is not None and "application_id" in child.columns else child for child in children]
    candidates = candidate_rows(pending, *children, read_optional(spark, root, "statuses"), as_of)
    # Candidates are computed once: written with their reject reason, then
    # read back as good rows and rejects (which also cuts the lineage).
    staged_path = rejects_path.rstrip("/") + "-staged"
    candidates.withColumn("reason", reject_reason(reject_rules())).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    counts = staged.agg(F.count_if(F.col("reason").isNull()).alias("good"),
                        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                        F.max(F.when(F.col("reason").isNull(), F.col("updated_at"))).alias("mark")).first()
    runs = finished_runs(spark, rejects_path)
    rejects = record_rejects(spark, staged, rejects_path, runs)
    current = target.read()
    before = 0 if current is None else current.count()
    good = staged.where(F.col("reason").isNull()).select(*FACT_COLUMNS)
    if current is None:
        # New target: one candidate row per application already.
        new = target.replace(good)
    else:
        new = target.merge(good, lambda stored, rows: upsert(stored, rows, [KEY]))
    after = new.count()
    loaded, n_rejects, new_mark = counts["good"], counts["rejected"], counts["mark"]
    if new_mark is not None and (saved is None or new_mark > saved):
        save_mark(spark, state_path, new_mark)
    touch(spark, f"{run_path(rejects_path, runs + 1)}/{FINISHED}")
    audit = load_audit(spark, before, loaded + n_rejects, loaded, after, failed=n_rejects)
    return {"target": new, "rejects": rejects, "audit": audit}


def run_path(rejects_path: str, run: int) -> str:
    return f"{rejects_path.rstrip('/')}/run={run}"


def finished_runs(spark: SparkSession, rejects_path: str) -> int:
    """How many runs have finished; one that stopped on the way is repeated under its number."""
    runs = 0
    while path_exists(spark, f"{run_path(rejects_path, runs + 1)}/{FINISHED}"):
        runs += 1
    return runs


def record_rejects(spark: SparkSession, staged: DataFrame, rejects_path: str, runs: int) -> DataFrame:
    """Write the rejects of the run after the first ``runs`` and return them.

    Good rows of applications that an earlier run rejected are recorded too, without a reason: they are repaired."""
    entries = staged.select(KEY, "reason").where("reason is not null")
    if runs:
        earlier = read_entries(spark, rejects_path, runs).where("reason is not null").select(KEY).distinct()
        repaired = staged.where("reason is null").join(earlier, KEY, "left_semi").select(KEY, "reason")
        entries = entries.unionByName(repaired)
    path = run_path(rejects_path, runs + 1)
    entries.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).where("reason is not null")


def read_entries(spark: SparkSession, rejects_path: str, runs: int) -> DataFrame:
    """``application_id, reason, run`` of the first ``runs`` runs."""
    paths = [run_path(rejects_path, run) for run in range(1, runs + 1)]
    return (spark.read.schema(f"{KEY} bigint, reason string, run int").option("basePath", rejects_path)
            .parquet(*paths))


def reject_ledger(spark: SparkSession, rejects_path: str, target: DataFrame) -> DataFrame:
    """``run, application_id, reason, outcome`` of every row that any run rejected.

    The outcome is ``repaired`` if a later run loaded the application, else ``stale`` if ``target`` still holds the row
    of an earlier one, else ``absent``."""
    entries = read_entries(spark, rejects_path, finished_runs(spark, rejects_path))
    last_repair = entries.where("reason is null").groupBy(KEY).agg(F.max("run").alias("repaired_by"))
    held = target.select(KEY, F.lit(True).alias("is_held"))
    outcome = F.when(F.col("repaired_by") > F.col("run"), "repaired").when(F.col("is_held"), "stale").otherwise("absent")
    return (entries.where("reason is not null").join(last_repair, KEY, "left").join(held, KEY, "left")
            .select("run", KEY, "reason", outcome.alias("outcome")))


def plan(applications: DataFrame, saved_mark: dt.datetime | None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Dry run: all applications, those after the saved mark, batches; the mark is echoed."""
    pending = F.lit(True) if saved_mark is None else (F.col("updated_at") > F.lit(saved_mark))
    counts = applications.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(pending).alias("pending_rows"))
    return counts.select(F.lit(saved_mark).cast("timestamp_ntz").alias("mark"), "source_rows", "pending_rows",
                         batches("pending_rows", batch_rows).alias("batches"))


def changed_since(applications: DataFrame, saved_mark: dt.datetime | None) -> DataFrame:
    """Applications after the saved mark, with the mark the run would save next."""
    picked = delta_by_timestamp(applications.select("id", "updated_at"), "updated_at", saved_mark)
    picked = picked.where(F.col("updated_at").isNotNull())
    return picked.withColumn("new_mark", picked.agg(F.max("updated_at")).scalar())


def _run(spark: SparkSession, root: str, job: str) -> dict:
    work = new_work_dir(spark, job)
    target = KeyRangeTable(spark, work + "/target", KEY, FACT_DDL)
    return current_state_sync(spark, root, target, work + "/mark", work + "/rejects", incremental=False)


# ---------------------------------------------------------------- queries

def application_current_state(spark: SparkSession, root: str) -> DataFrame:
    """First full run: one current row per application (rejects excluded)."""
    return _run(spark, root, "current_state")["target"]


def current_state_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows the first full run set aside, each with its reason."""
    return _run(spark, root, "current_state_rejects")["rejects"]


def applications_changed_since(spark: SparkSession, root: str, state_path: str) -> DataFrame:
    """Applications an incremental run would pick up after the mark saved at ``state_path``."""
    apps = read_table(spark, root, "applications")
    return changed_since(apps, read_saved_mark(spark, state_path))


def current_state_sync_plan(spark: SparkSession, root: str, state_path: str) -> DataFrame:
    """Dry run of the incremental load after the mark saved at ``state_path``;
    nothing is written and the mark is not advanced."""
    apps = read_table(spark, root, "applications")
    return plan(apps, read_saved_mark(spark, state_path))


def ordered_extract(spark: SparkSession, root: str) -> DataFrame:
    """The current-state extract written in application id order; returns each
    row's 1-based position with a few of its columns."""
    state = application_current_state(spark, root)
    path = new_work_dir(spark, "ordered_extract") + "/current_state"
    positioned = write_ordered(state, KEY, path, state.count())
    return positioned.select(KEY, "position", "status_id", "total_amount")


# ------------------------------------------------ reference SQL (DuckDB dialect)

_AGE = "(((2026 * 10000 + 8 * 100 + 31) - (year(a.dob) * 10000 + month(a.dob) * 100 + day(a.dob))) // 10000)"

CANDIDATES_SQL = f"""
WITH h AS (SELECT * FROM application_histories WHERE id IN (
             SELECT MAX(id) FROM application_histories GROUP BY application_id)),
hh AS (SELECT DISTINCT application_id, created_at, updated_at FROM h),
v AS (SELECT DISTINCT application_id, total_amount, payment_date, voucher_payment_status FROM vouchers
      WHERE id IN (SELECT MAX(id) FROM vouchers GROUP BY application_id))
SELECT a.id AS application_id, a.user_id, a.application_type_id, CAST({_AGE} AS INTEGER) AS age,
       NULLIF(a.permanent_address, '') AS permanent_address,
       CASE a.gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
       CAST(a.created_at AS DATE) AS application_start_date, CAST(a.updated_at AS DATE) AS application_last_updated,
       a.application_status AS status_id, st.title AS status_title,
       CAST(hh.created_at AS DATE) AS status_created_date, CAST(hh.updated_at AS DATE) AS status_update_date,
       a.district_id, NULL::VARCHAR AS district_title, a.cnic AS citizen_id, NULL::INTEGER AS profession_id,
       NULL::VARCHAR AS profession_title, NULL::VARCHAR AS qualification,
       v.total_amount, v.payment_date, v.voucher_payment_status
FROM applications a
LEFT JOIN hh ON hh.application_id = a.id
LEFT JOIN v ON v.application_id = a.id
LEFT JOIN statuses st ON st.id = a.application_status
"""

_FIRST_TOO_LONG = "CASE " + " ".join(
    f"WHEN length({c}) > 255 THEN 'too_long:{c}'" for c in STRING_COLUMNS) + " END"

APPLICATION_CURRENT_STATE_SQL = f"SELECT * FROM ({CANDIDATES_SQL}) c WHERE ({_FIRST_TOO_LONG}) IS NULL"

CURRENT_STATE_REJECTS_SQL = f"""
SELECT application_id, reason FROM (SELECT application_id, {_FIRST_TOO_LONG} AS reason FROM ({CANDIDATES_SQL}) c)
WHERE reason IS NOT NULL
"""

ORDERED_EXTRACT_SQL = f"""
SELECT application_id, row_number() OVER (ORDER BY application_id) AS position, status_id, total_amount
FROM ({APPLICATION_CURRENT_STATE_SQL}) s
"""
