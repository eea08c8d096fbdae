"""Physical-plan properties: filters reach the Parquet scans, projections
prune columns, and code tables join without shuffling the facts."""

from __future__ import annotations

from permitflow.operators.incremental import delta_by_id
from permitflow.plans import cube
from permitflow.sources.tables import SourceTables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_id_mark_is_pushed_into_the_scan(spark):
    t = SourceTables(spark, data_root("sf0.01"))
    plan = _plan(delta_by_id(t.arms_licences, "id", 40000000500))
    assert "GreaterThan(id,40000000500)" in plan


def test_flagship_reads_only_the_columns_it_uses(spark):
    plan = _plan(cube.district_impact_summary(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<id:bigint,district_id:int,gender_id:int>" in plan
    assert "EqualTo(voucher_payment_status,paid)" in plan


def test_code_tables_are_broadcast(spark):
    df = cube.district_impact_summary(spark, data_root("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
