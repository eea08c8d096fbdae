"""Forecast and default-risk scores against brute-force pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from permitflow.plans import insights
from permitflow.sources.tables import table_path
from tests.conftest import data_root


def _load(root, name):
    return pd.read_parquet(table_path(root, name))


def test_forecast_matches_polyfit(spark):
    root = data_root("sf0.01")
    apps, services, districts = _load(root, "applications"), _load(root, "services"), _load(root, "districts")
    a = apps.merge(districts[["district_id", "title"]], on="district_id", how="left").rename(columns={"title": "district"})
    a = a.merge(services[["id", "title"]], left_on="service_id", right_on="id", how="left", suffixes=("", "_s"))
    a["district"] = a["district"].fillna("Unknown")
    a["service"] = a["title"].fillna("Unknown")
    a["month"] = a["created_at"].dt.to_period("M")
    last = a["month"].max()
    got = insights.monthly_demand_forecast(spark, root).toPandas()
    assert len(got) == 3 * a.groupby(["district", "service"]).ngroups
    for (d, s), g in list(a.groupby(["district", "service"]))[:40]:
        counts = g.groupby("month").size()
        months = pd.period_range(counts.index.min(), last, freq="M")
        y = counts.reindex(months, fill_value=0).to_numpy(dtype=float)
        t = np.arange(len(y), dtype=float)
        slope, intercept = np.polyfit(t, y, 1) if len(y) > 1 else (0.0, y[0])
        mine = got[(got.district == d) & (got.service == s)].sort_values("step")
        for step, value in zip(mine["step"], mine["forecast"]):
            assert math.isclose(value, max(0.0, intercept + slope * (len(y) - 1 + step)), abs_tol=1e-6)
        assert list(mine["ym"]) == [str(last + k) for k in (1, 2, 3)]


def test_risk_scores_open_applications_only(spark):
    root = data_root("odd")
    got = insights.payment_default_risk(spark, root).toPandas()
    v = _load(root, "vouchers")
    paid = set(v[(v.voucher_payment_status == "paid") & v.payment_date.notna()].application_id)
    apps = _load(root, "applications")
    open_ids = set(apps.id) - paid
    assert set(got.application_id) == open_ids and len(got) == len(open_ids)
    assert got.risk.between(0, 1).all()
    assert set(got.band) <= {"low", "medium", "high"}


def test_risk_model_beats_base_rate_on_held_out_applications(spark):
    from pyspark.sql import functions as F

    from permitflow.sources.tables import SourceTables
    t = SourceTables(spark, data_root("sf0.1"))
    train = insights.application_outcomes(t.applications, t.vouchers, "2026-02-28")
    held_out = insights.application_outcomes(t.applications, t.vouchers, "2026-08-31")  # the following months
    rates = insights.fit_default_rates(train)
    scored = insights.score_applications(held_out, rates)
    base = train.agg(F.avg((~F.col("any_paid")).cast("double"))).first()[0]
    label = (~F.col("any_paid")).cast("double")
    row = scored.agg(F.avg((F.col("risk") - label) ** 2).alias("model"),
                     F.avg((F.lit(base) - label) ** 2).alias("base"), F.count(F.lit(1)).alias("n")).first()
    assert row["n"] > 1000
    assert row["model"] < 0.8 * row["base"]


def test_risk_inputs_do_not_change_with_later_payments(spark):
    from pyspark.sql import functions as F

    from permitflow.sources.tables import SourceTables
    t = SourceTables(spark, data_root("sf0.01"))
    day = "2026-03-31"
    later = F.col("payment_date") > F.lit(day)
    unpaid = t.vouchers.withColumn("voucher_payment_status", F.when(later, "unpaid").otherwise(F.col("voucher_payment_status")))
    inputs = ["application_id", "service_id", "voucher_state", "age_days"]
    known = insights.open_applications(t.applications, t.vouchers, day).select(inputs)
    blind = insights.open_applications(t.applications, unpaid, day).select(inputs)
    assert known.exceptAll(blind).count() == blind.exceptAll(known).count() == 0 < known.count()
