"""Citizens across registers: what each national id holds, and which ids share
phone numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators.transform import filter_paid
from permitflow.functions.columns import as_of_date, contact_number, national_id, to_day
from permitflow.operators.graph import connected_components
from permitflow.plans.reports import national_id_sql
from permitflow.plans.settings import REPORT_DATE
from permitflow.session import ensure_checkpoint_dir
from permitflow.sources.tables import SourceTables


def identity_links(applications: DataFrame, owners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ids, links)``: every kept national id, and id-to-contact links from
    rows holding both a kept id and a kept contact."""
    rows = (applications.select(national_id("cnic").alias("node"), contact_number("contact").alias("link"))
            .unionByName(owners.select(national_id("cnic").alias("node"), contact_number("contact").alias("link"))))
    rows = rows.where(F.col("node").isNotNull())
    return rows.select("node").distinct(), rows.where(F.col("link").isNotNull())


def identity_clusters(applications: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per kept national id with its cluster (smallest id of its
    component) and the cluster's size.

    Only contacts shared by two or more ids can join ids, so the iterative
    component search runs on those links alone; every other id is a cluster
    of one without entering the loop."""
    ids, links = identity_links(applications, owners)
    links = links.distinct()
    shared = (links.groupBy(F.col("link").alias("__link")).agg(F.count(F.lit(1)).alias("__ids"))
              .where(F.col("__ids") > 1))
    # Written once to the checkpoint folder: every round reads these edges,
    # and none should re-normalise the source tables.
    ensure_checkpoint_dir(applications.sparkSession)
    linked = links.join(shared, F.col("link") == F.col("__link"), "left_semi").checkpoint()
    comp = connected_components(linked.select("node").distinct(), linked)
    sizes = comp.groupBy(F.col("component").alias("c")).agg(F.count(F.lit(1)).alias("size"))
    grouped = comp.join(sizes, comp["component"] == sizes["c"]).select(
        F.col("node").alias("g_node"), "component", "size")
    out = ids.join(grouped, ids["node"] == grouped["g_node"], "left")
    return out.select(F.col("node").alias("national_id"),
                      F.coalesce("component", "node").alias("cluster_id"),
                      F.coalesce("size", F.lit(1)).cast("long").alias("cluster_size"))


def citizen_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters of national ids linked through shared contact numbers."""
    t = SourceTables(spark, root)
    return identity_clusters(t.applications, t.owners)


PROFILE_COUNTS = ["applications", "services_used", "current_vehicles", "arms_printed", "valid_permits"]


def service_profiles(t: SourceTables, as_of: dt.date | str = REPORT_DATE) -> DataFrame:
    """One row per national id found in any register, with its applications,
    payments, current vehicles, printed arms licences and valid driving permits.

    Each register is summed per id first, so the rows that meet in the last
    step are at most one per id and register."""
    def by_citizen(table: DataFrame, column: str) -> DataFrame:
        return table.withColumn("national_id", national_id(column)).where(F.col("national_id").isNotNull())

    applications = by_citizen(t.applications, "cnic")
    filed = applications.groupBy("national_id").agg(
        F.count(F.lit(1)).alias("applications"), F.count_distinct("service_id").alias("services_used"),
        F.min(to_day("created_at")).alias("first_filed"), F.max(to_day("created_at")).alias("last_filed"))
    paid = filter_paid(t.vouchers).select("application_id", F.col("id").alias("voucher_id"), "total_amount")
    # Copies of a voucher count once.
    payments = (applications.select("national_id", "id").join(paid, F.col("id") == F.col("application_id"))
                .groupBy("national_id", "voucher_id").agg(F.first("total_amount").alias("amount"))
                .groupBy("national_id").agg(F.sum("amount").alias("paid_total")))
    vehicles = by_citizen(t.owners, "cnic").groupBy("national_id").agg(
        F.count_distinct(F.when(F.col("is_current").isin(1, 2), F.col("vehicle_id"))).alias("current_vehicles"))
    arms = by_citizen(t.arms_licences, "applicant_cnic").groupBy("national_id").agg(
        F.count_if(F.col("is_printed") == 1).alias("arms_printed"))
    permits = by_citizen(t.driving_licences, "holder_cnic").groupBy("national_id").agg(
        F.count_if(F.col("expiry_date") >= as_of_date(as_of)).alias("valid_permits"))
    parts = filed
    for part in (payments, vehicles, arms, permits):
        parts = parts.unionByName(part, allowMissingColumns=True)
    count = {name: F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in PROFILE_COUNTS}
    return parts.groupBy("national_id").agg(
        count["applications"], count["services_used"], F.max("first_filed").alias("first_filed"),
        F.max("last_filed").alias("last_filed"),
        F.coalesce(F.sum("paid_total"), F.lit(0)).cast("decimal(38,2)").alias("paid_total"),
        count["current_vehicles"], count["arms_printed"], count["valid_permits"])


def citizen_service_profile(spark: SparkSession, root: str) -> DataFrame:
    """Everything each citizen holds across all systems."""
    return service_profiles(SourceTables(spark, root))


CITIZEN_SERVICE_PROFILE_SQL = f"""
WITH a AS (SELECT *, {national_id_sql('cnic')} AS n FROM applications),
o AS (SELECT *, {national_id_sql('cnic')} AS n FROM owners),
r AS (SELECT *, {national_id_sql('applicant_cnic')} AS n FROM arms_licences),
d AS (SELECT *, {national_id_sql('holder_cnic')} AS n FROM driving_licences),
ids AS (SELECT n FROM a UNION SELECT n FROM o UNION SELECT n FROM r UNION SELECT n FROM d),
af AS (SELECT n, COUNT(*) AS apps, COUNT(DISTINCT service_id) AS services, MIN(CAST(created_at AS DATE)) AS first_filed,
              MAX(CAST(created_at AS DATE)) AS last_filed FROM a GROUP BY n),
v AS (SELECT n, SUM(amount) AS paid FROM (
        SELECT DISTINCT a.n, v.id, v.total_amount AS amount FROM a JOIN vouchers v ON v.application_id = a.id
        WHERE v.voucher_payment_status = 'paid' AND v.payment_date IS NOT NULL) GROUP BY n),
ov AS (SELECT n, COUNT(DISTINCT vehicle_id) AS vehicles FROM o WHERE is_current IN (1, 2) GROUP BY n),
rp AS (SELECT n, COUNT(*) AS printed FROM r WHERE is_printed = 1 GROUP BY n),
dv AS (SELECT n, COUNT(*) AS valid FROM d WHERE expiry_date >= DATE '2026-08-31' GROUP BY n)
SELECT ids.n AS national_id, COALESCE(apps, 0) AS applications, COALESCE(services, 0) AS services_used, first_filed,
       last_filed, COALESCE(paid, 0) AS paid_total, COALESCE(vehicles, 0) AS current_vehicles,
       COALESCE(printed, 0) AS arms_printed, COALESCE(valid, 0) AS valid_permits
FROM ids LEFT JOIN af USING (n) LEFT JOIN v USING (n) LEFT JOIN ov USING (n) LEFT JOIN rp USING (n) LEFT JOIN dv USING (n)
WHERE ids.n IS NOT NULL
"""
