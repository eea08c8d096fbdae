"""Planning insights: demand forecasts per district and service, and the
risk that an open application's voucher is never paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.columns import as_of_date, is_paid, period_key, to_day
from permitflow.operators.joins import join_lookup
from permitflow.plans.settings import REPORT_DATE, UNKNOWN
from permitflow.sources.tables import SourceTables

# Vouchers of this age and more are one group.
OLD_WEEKS = 12


def monthly_series(applications: DataFrame, services: DataFrame, districts: DataFrame) -> DataFrame:
    """Dense monthly counts per (district, service): every month from the
    series' first month to the last month with data, zeros included."""
    apps = join_lookup(applications.select("district_id", "service_id", "created_at"), districts,
                       "district_id", "district_id", {"district": "title"}, UNKNOWN)
    apps = join_lookup(apps, services, "service_id", "id", {"service": "title"}, UNKNOWN)
    counts = (apps.withColumn("month", F.trunc(to_day("created_at"), "month"))
              .groupBy("district", "service", "month").agg(F.count(F.lit(1)).alias("apps")))
    last = counts.agg(F.max("month")).scalar()
    spans = counts.groupBy("district", "service").agg(F.min("month").alias("first"))
    grid = spans.select("district", "service", "first",
                        F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = grid.join(counts, ["district", "service", "month"], "left").fillna(0, ["apps"])
    return dense.withColumn("t", F.months_between("month", "first").cast("int")).drop("first")


def linear_trend(series: DataFrame) -> DataFrame:
    """Least-squares line ``apps = a + b·t`` per series from five sums (one
    partial-aggregated group-by; no series is collected)."""
    s = series.groupBy("district", "service").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("sx"), F.sum("apps").alias("sy"),
        F.sum(F.col("t") * F.col("apps")).alias("sxy"), F.sum(F.col("t") * F.col("t")).alias("sxx"),
        F.max("month").alias("last_month"), F.max("t").alias("last_t"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    s = s.withColumn("slope", slope.cast("double"))
    return s.withColumn("intercept", ((F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")).cast("double"))


def forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months per series from its linear trend, never below 0."""
    model = linear_trend(series)
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    value = F.greatest(F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step")), F.lit(0.0))
    return steps.select("district", "service",
                        period_key(F.add_months("last_month", F.col("step"))).alias("ym"),
                        F.col("step").cast("int").alias("step"), value.alias("forecast"),
                        F.col("n").cast("int").alias("history_months"), "slope")


def monthly_demand_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Applications forecast for the next months per district and service."""
    t = SourceTables(spark, root)
    return forecast(monthly_series(t.applications, t.services, t.districts), horizon)


# ------------------------------------------------ payment default risk

def open_applications(applications: DataFrame, vouchers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Applications without a payment as known at the end of the day ``as_of``:
    service, age, and ``voucher_state``, the age of the newest voucher in weeks
    (``none`` without one).  ``next_payment`` is the first payment after that
    day; it is what the model learns, never an input."""
    day = as_of_date(as_of)
    paid_on = F.when(is_paid(), F.col("payment_date"))
    known = vouchers.groupBy("application_id").agg(
        F.max(F.when(to_day("created_at") <= day, to_day("created_at"))).alias("issued"),
        F.min(paid_on).alias("first_payment"))
    weeks = F.floor(F.datediff(day, "issued") / 7)
    state = (F.when(F.col("issued").isNull(), "none").when(weeks >= OLD_WEEKS, f"{OLD_WEEKS} weeks or more")
             .otherwise(F.concat(weeks.cast("string"), F.lit(" weeks"))))
    apps = (applications.where(F.coalesce(to_day("created_at") <= day, F.lit(True)))
            .select(F.col("id").alias("application_id"), "service_id", "created_at"))
    return (apps.join(known, "application_id", "left")
            .where(F.coalesce(F.col("first_payment") > day, F.lit(True)))
            .select("application_id", "service_id", state.alias("voucher_state"),
                    F.datediff(day, to_day("created_at")).alias("age_days"),
                    F.col("first_payment").alias("next_payment")))


def application_outcomes(applications: DataFrame, vouchers: DataFrame, as_of: dt.date | str,
                         days: int = 90) -> DataFrame:
    """Applications open ``days`` before ``as_of``, as known then, and whether
    they were paid (``any_paid``) by ``as_of``."""
    end = dt.date.fromisoformat(str(as_of))
    opened = open_applications(applications, vouchers, end - dt.timedelta(days=days))
    return opened.withColumn("any_paid", F.coalesce(F.col("next_payment") <= F.lit(end), F.lit(False)))


def fit_default_rates(labelled: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Never-paid share per (service, voucher state), shrunk towards the
    service's share and that towards the overall share with ``prior_weight``
    pseudo-applications.  Returns ``(service_id, voucher_state, risk)`` for
    every observed cell plus a service-level row (``voucher_state`` NULL) and
    an overall row (both NULL) for cells not seen in training."""
    unpaid = (~F.col("any_paid")).cast("int")
    k = F.lit(prior_weight)
    overall = labelled.agg(F.avg(unpaid)).scalar()
    base = F.coalesce(overall, F.lit(0.0))
    per_service = labelled.groupBy("service_id").agg(F.count(F.lit(1)).alias("ns"), F.sum(unpaid).alias("us"))
    service_rate = (F.col("us") + k * base) / (F.col("ns") + k)
    per_cell = (labelled.groupBy("service_id", "voucher_state").agg(F.count(F.lit(1)).alias("nc"),
                                                                   F.sum(unpaid).alias("uc"))
                .join(per_service, "service_id"))
    cells = per_cell.select("service_id", "voucher_state",
                            ((F.col("uc") + k * service_rate) / (F.col("nc") + k)).cast("double").alias("risk"))
    services = per_service.select("service_id", F.lit(None).cast("string").alias("voucher_state"),
                                  service_rate.cast("double").alias("risk"))
    everything = labelled.sparkSession.range(1).select(F.lit(None).cast("int").alias("service_id"),
                                                       F.lit(None).cast("string").alias("voucher_state"),
                                                       base.cast("double").alias("risk"))
    return cells.unionByName(services).unionByName(everything)


def score_applications(apps: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the risk of each application's cell, falling back to its service
    and then to the overall share."""
    cell = rates.where(F.col("voucher_state").isNotNull()).select(
        "service_id", "voucher_state", F.col("risk").alias("cell_risk"))
    service = rates.where(F.col("voucher_state").isNull() & F.col("service_id").isNotNull()).select(
        "service_id", F.col("risk").alias("service_risk"))
    overall = rates.where(F.col("service_id").isNull()).agg(F.max("risk")).scalar()
    scored = apps.join(cell, ["service_id", "voucher_state"], "left").join(service, "service_id", "left")
    return scored.withColumn("risk", F.coalesce("cell_risk", "service_risk", overall)).drop("cell_risk", "service_risk")


def default_risk(applications: DataFrame, vouchers: DataFrame, services: DataFrame,
                 as_of: dt.date | str = REPORT_DATE, days: int = 90, prior_weight: float = 20.0) -> DataFrame:
    """Score applications without a paid voucher.

    The risk is learnt from the applications that were open ``days`` before
    the report date: the share not paid since, per service and age of the
    voucher at that time, smoothed (see ``fit_default_rates``).  Each
    application open now gets the share of its cell."""
    rates = fit_default_rates(application_outcomes(applications, vouchers, as_of, days), prior_weight)
    scored = score_applications(open_applications(applications, vouchers, as_of), rates)
    band = F.when(F.col("risk") >= 0.66, "high").when(F.col("risk") >= 0.33, "medium").otherwise("low")
    scored = join_lookup(scored, services, "service_id", "id", {"service": "title"}, UNKNOWN)
    return scored.select("application_id", "service", "voucher_state", "age_days", "risk", band.alias("band"))


def payment_default_risk(spark: SparkSession, root: str) -> DataFrame:
    """Open applications scored by the likelihood their voucher is never paid."""
    t = SourceTables(spark, root)
    return default_risk(t.applications, t.vouchers, t.services)
