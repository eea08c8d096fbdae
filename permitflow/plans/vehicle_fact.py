"""Vehicle-service fact: every application with history, by each of its
history rows, each paid voucher and each current owner of its vehicle, with
the party resolved between applicant and owner.  Appended past the target's
highest application id; the fact has no key, so repeated input rows repeat
output rows.

Summing ``total_amount`` over this fact counts a voucher once per history row
and owner; revenue must come from distinct vouchers (see
``fact_revenue_inflation``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import age_years, days_between, decode_gender, to_day
from permitflow.operators.incremental import delta_by_id, high_water_mark
from permitflow.operators.joins import join_current
from permitflow.operators.load import append, batches
from permitflow.operators.quality import load_audit
from permitflow.operators.transform import filter_paid, resolve_party, unique_columns
from permitflow.plans.settings import REPORT_DATE
from permitflow.session import new_work_dir
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SourceTables

FACT_DDL = (
    "application_id bigint, user_id bigint, service_id int, service_type_id int, applicant_name string, "
    "father_name string, cnic string, applicant_contact string, gender_id int, current_address string, dob date, "
    "age int, permanent_address string, gender string, application_start_date date, "
    "application_last_updated date, service_master_id int, service_name string, status_id int, "
    "status_title string, status_created_date date, status_update_date date, days int, to_department_id int, "
    "to_department_title string, district_id int, district_title string, citizen_id string, profession_id int, "
    "profession_title string, qualification string, total_amount decimal(18,2), payment_date date, "
    "voucher_payment_status string, payment_mode string, payment_nature string"
)
FACT_COLUMNS = [c.split()[0] for c in FACT_DDL.split(", ")]
# Rows per write batch (sizes the plan's batch count).
BATCH_ROWS = 20_000

# Party fields resolved between applicant (a_) and owner (o_), output name -> source column.
PARTY = {"applicant_name": "applicant_name", "father_name": "father_name", "cnic": "cnic",
         "applicant_contact": "contact", "gender_id": "gender_id", "current_address": "current_address",
         "dob": "dob", "permanent_address": "permanent_address"}


def fact_rows(t: SourceTables, as_of: dt.date | str = REPORT_DATE, above_id: int | None = None) -> DataFrame:
    """The fact's rows, optionally only for applications above ``above_id``."""
    apps = delta_by_id(t.applications, "id", above_id)
    a = apps.select(*[F.col(c).alias(f"a_{c}") for c in apps.columns])
    h = delta_by_id(t.application_histories, "application_id", above_id)
    # Latest update per application (NULL when every update time is NULL).
    latest = h.groupBy(F.col("application_id").alias("l_app")).agg(F.max("updated_at").alias("l_updated"))
    hh = h.select(*[F.col(c).alias(f"h_{c}") for c in h.columns])
    v = filter_paid(delta_by_id(t.vouchers, "application_id", above_id))
    vv = v.select(*[F.col(c).alias(f"v_{c}") for c in v.columns])
    o = t.owners.select(*[F.col(c).alias(f"o_{c}") for c in t.owners.columns])
    s = t.services.select(F.col("id").alias("s_id"), F.col("title").alias("s_title"))
    st = t.statuses.select(F.col("id").alias("st_id"), F.col("title").alias("st_title"))
    d = t.districts.select(F.col("district_id").alias("d_id"), F.col("title").alias("d_title"))

    # Owners join the applications before the history x voucher fan-out, so
    # only one row per (application, owner) is shuffled on the vehicle id.
    j = join_current(a, o, "a_vehicle_id", "o_vehicle_id", "o_is_current")
    j = (j.join(latest, F.col("a_id") == F.col("l_app"), "inner")
         .join(hh, F.col("a_id") == F.col("h_application_id"), "inner")
         .join(vv, F.col("a_id") == F.col("v_application_id"), "inner"))
    j = (j.join(s, F.col("a_service_id") == F.col("s_id"), "left")
         .join(st, F.col("h_status_id") == F.col("st_id"), "left")
         .join(d, F.col("a_district_id") == F.col("d_id"), "left"))

    same = (F.col("a_cnic"), F.col("o_cnic"))
    party = {out: resolve_party(*same, F.col(f"a_{src}"), F.col(f"o_{src}")) for out, src in PARTY.items()}
    null = lambda t_: F.lit(None).cast(t_)
    cols = {
        "application_id": F.col("a_id"), "user_id": F.col("a_user_id"), "service_id": F.col("a_service_id"),
        "service_type_id": F.col("a_service_type_id"),
        **{k: party[k] for k in ("applicant_name", "father_name", "cnic", "applicant_contact", "gender_id",
                                 "current_address", "dob")},
        "age": age_years(party["dob"], as_of),
        "permanent_address": party["permanent_address"],
        "gender": decode_gender(party["gender_id"]),
        "application_start_date": to_day("a_created_at"),
        "application_last_updated": to_day("h_updated_at"),
        "service_master_id": F.col("s_id"), "service_name": F.col("s_title"),
        "status_id": F.col("st_id"), "status_title": F.col("st_title"),
        "status_created_date": to_day("h_created_at"), "status_update_date": to_day("h_updated_at"),
        "days": days_between(to_day("l_updated"), to_day("h_created_at")),
        "to_department_id": F.col("h_to_department_id"), "to_department_title": F.col("h_to_department_title"),
        "district_id": F.col("d_id"), "district_title": F.col("d_title"),
        "citizen_id": null("string"), "profession_id": null("int"), "profession_title": null("string"),
        "qualification": null("string"),
        "total_amount": F.col("v_total_amount"), "payment_date": F.col("v_payment_date"),
        "voucher_payment_status": F.col("v_voucher_payment_status"), "payment_mode": F.col("v_payment_mode"),
        "payment_nature": F.col("v_payment_nature"),
    }
    return j.select(*[c.alias(k) for k, c in cols.items()])


def vehicle_append(t: SourceTables, target: KeyRangeTable, as_of: dt.date | str = REPORT_DATE) -> dict[str, DataFrame]:
    """Append the fact rows of applications above the target's mark; returns
    the new target and an audit with the number of appended rows.  Only the id
    ranges of the new applications are rewritten."""
    mark, before = high_water_mark(target.read_or_empty(), ["application_id"]).first()
    new = target.merge(unique_columns(fact_rows(t, as_of, above_id=mark)), append)
    after = new.count()
    appended = after - before
    return {"target": new, "audit": load_audit(t.spark, before, appended, appended, after)}


def sync_plan(source_rows: DataFrame, target: DataFrame | None, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Dry run of the append: mark, fact rows, rows at or below the mark, pending rows, batches."""
    mark = None if target is None else target.agg(F.max("application_id")).scalar()
    pending = F.lit(True) if mark is None else ((F.col("application_id") > mark) | mark.isNull())
    counts = source_rows.agg(F.count(F.lit(1)).alias("source_rows"), F.count_if(pending).alias("pending_rows"))
    mark_col = F.lit(None).cast("long") if mark is None else mark.cast("long")
    return counts.select(mark_col.alias("mark"), "source_rows",
                         (F.col("source_rows") - F.col("pending_rows")).alias("target_rows"),
                         "pending_rows", batches("pending_rows", batch_rows).alias("batches"))


def revenue_inflation(fact: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Per service name: fact rows, revenue summed over the fact, revenue over
    distinct paid vouchers of the applications in it, and the overstatement."""
    money = lambda total: F.coalesce(F.sum(total), F.lit(0)).cast("decimal(38,2)")
    # The fact is read once: summed per application first, then per service.
    applications = fact.groupBy("service_name", "application_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_amount").alias("fact_revenue"))
    paid = filter_paid(vouchers).groupBy("application_id", "id").agg(F.first("total_amount").alias("amount"))
    per_app = paid.groupBy("application_id").agg(F.sum("amount").alias("voucher_revenue"))
    return (applications.join(per_app, "application_id", "left").groupBy("service_name")
            .agg(F.sum("fact_rows").alias("fact_rows"), money("fact_revenue").alias("fact_revenue"),
                 money("voucher_revenue").alias("voucher_revenue"))
            .withColumn("inflation", (F.col("fact_revenue") - F.col("voucher_revenue")).cast("decimal(38,2)")))


# ---------------------------------------------------------------- queries

def vehicle_fact_append(spark: SparkSession, root: str) -> DataFrame:
    """First append of the vehicle fact into an empty target."""
    t = SourceTables(spark, root)
    target = KeyRangeTable(spark, new_work_dir(spark, "vehicle_fact") + "/fact", "application_id", FACT_DDL)
    return vehicle_append(t, target)["target"]


def fact_revenue_inflation(spark: SparkSession, root: str) -> DataFrame:
    """How much summing the vehicle fact overstates revenue, per service."""
    t = SourceTables(spark, root)
    return revenue_inflation(fact_rows(t), t.vouchers)


# ------------------------------------------------ reference SQL (DuckDB dialect)

def _party(col: str) -> str:
    return f"CASE WHEN a.cnic = o.cnic THEN a.{col} ELSE o.{col} END"


_AGE_OF = ("(((2026 * 10000 + 8 * 100 + 31) - (year({d}) * 10000 + month({d}) * 100 + day({d}))) // 10000)")

VEHICLE_FACT_APPEND_SQL = f"""
WITH l AS (SELECT application_id, MAX(updated_at) AS lu FROM application_histories GROUP BY 1)
SELECT a.id AS application_id, a.user_id, a.service_id, a.service_type_id,
       {_party('applicant_name')} AS applicant_name, {_party('father_name')} AS father_name,
       {_party('cnic')} AS cnic, {_party('contact')} AS applicant_contact, {_party('gender_id')} AS gender_id,
       {_party('current_address')} AS current_address, {_party('dob')} AS dob,
       CAST({_AGE_OF.format(d=_party('dob'))} AS INTEGER) AS age, {_party('permanent_address')} AS permanent_address,
       CASE {_party('gender_id')} WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
       CAST(a.created_at AS DATE) AS application_start_date, CAST(h.updated_at AS DATE) AS application_last_updated,
       s.id AS service_master_id, s.title AS service_name, st.id AS status_id, st.title AS status_title,
       CAST(h.created_at AS DATE) AS status_created_date, CAST(h.updated_at AS DATE) AS status_update_date,
       CAST(CAST(l.lu AS DATE) - CAST(h.created_at AS DATE) AS INTEGER) AS days,
       h.to_department_id, h.to_department_title, d.district_id, d.title AS district_title,
       NULL::VARCHAR AS citizen_id, NULL::INTEGER AS profession_id, NULL::VARCHAR AS profession_title,
       NULL::VARCHAR AS qualification, v.total_amount, v.payment_date, v.voucher_payment_status,
       v.payment_mode, v.payment_nature
FROM applications a
JOIN l ON l.application_id = a.id
JOIN application_histories h ON h.application_id = a.id
JOIN vouchers v ON v.application_id = a.id AND v.voucher_payment_status = 'paid' AND v.payment_date IS NOT NULL
LEFT JOIN owners o ON o.vehicle_id = a.vehicle_id AND o.is_current IN (1, 2)
LEFT JOIN services s ON s.id = a.service_id
LEFT JOIN statuses st ON st.id = h.status_id
LEFT JOIN districts d ON d.district_id = a.district_id
"""

FACT_REVENUE_INFLATION_SQL = f"""
WITH f AS ({VEHICLE_FACT_APPEND_SQL}),
fs AS (SELECT service_name, COUNT(*) AS fact_rows, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS fact_revenue
       FROM f GROUP BY 1),
pv AS (SELECT DISTINCT application_id, id, total_amount FROM vouchers
       WHERE voucher_payment_status = 'paid' AND payment_date IS NOT NULL),
va AS (SELECT DISTINCT service_name, application_id FROM f),
vs AS (SELECT va.service_name, SUM(pv.total_amount) AS vr FROM va JOIN pv ON pv.application_id = va.application_id
       GROUP BY 1)
SELECT fs.service_name, fact_rows, fact_revenue, CAST(COALESCE(vr, 0) AS DECIMAL(38,2)) AS voucher_revenue,
       CAST(fact_revenue - COALESCE(vr, 0) AS DECIMAL(38,2)) AS inflation
FROM fs LEFT JOIN vs ON fs.service_name IS NOT DISTINCT FROM vs.service_name
"""
