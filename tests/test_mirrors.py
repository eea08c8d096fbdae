"""Arms and driving mirror jobs: results against the reference SQL, plus the
load laws (idempotent reruns, insert-only, gate before write)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from permitflow.plans import arms_mirror as arms
from permitflow.plans import driving_mirror as driving
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, SourceTables
from tests.compare import assert_query_matches, rows_of
from tests.conftest import data_root, duck

CASES = [
    (arms.arms_mirror_full_refresh, arms.ARMS_MIRROR_FULL_REFRESH_SQL),
    (arms.arms_mirror_incremental, arms.ARMS_MIRROR_INCREMENTAL_SQL),
    (arms.arms_sync_plan, arms.ARMS_SYNC_PLAN_SQL),
    (arms.arms_mirror_reconcile, arms.ARMS_MIRROR_RECONCILE_SQL),
    (arms.arms_mirror_diff, arms.ARMS_MIRROR_DIFF_SQL),
    (arms.arms_load_reconciliation, arms.ARMS_LOAD_RECONCILIATION_SQL),
    (driving.driving_delta_range, driving.DRIVING_DELTA_RANGE_SQL),
    (driving.driving_append_sync, driving.DRIVING_APPEND_SYNC_SQL),
    (driving.driving_forced_gap_fill, driving.DRIVING_FORCED_GAP_FILL_SQL),
    (driving.driving_load_audit, driving.DRIVING_LOAD_AUDIT_SQL),
    (driving.driving_schema_gate, driving.DRIVING_SCHEMA_GATE_SQL),
    (driving.bulk_text_export, driving.BULK_TEXT_EXPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, sql):
    root = data_root(dataset)
    assert_query_matches(query(spark, root), duck(root), sql)


def test_incremental_twice_equals_once(spark, scratch):
    t = SourceTables(spark, data_root("sf0.01"))
    target = KeyRangeTable(spark, scratch + "/arms", "id", SCHEMAS["arms_licences"], initial=t.arms_mirror)
    once = rows_of(arms.mirror_sync(t.arms_licences, target, "incremental")["target"])
    twice = rows_of(arms.mirror_sync(t.arms_licences, target, "incremental")["target"])
    assert sorted(once, key=str) == sorted(twice, key=str)


def test_dry_run_writes_nothing(spark, scratch):
    t = SourceTables(spark, data_root("sf0.01"))
    target = KeyRangeTable(spark, scratch + "/arms", "id", SCHEMAS["arms_licences"], initial=t.arms_mirror)
    out = arms.mirror_sync(t.arms_licences, target, "incremental", dry_run=True)
    out["plan"].collect()
    assert set(out) == {"plan"} and not target.exists()


def test_reconcile_after_full_refresh_is_in_sync(spark, scratch):
    t = SourceTables(spark, data_root("odd"))
    target = KeyRangeTable(spark, scratch + "/arms", "id", SCHEMAS["arms_licences"], initial=t.arms_mirror)
    out = arms.mirror_sync(t.arms_licences, target, "full")
    assert out["reconcile"].first()["verdict"] == "in_sync"


def test_empty_tables_reconcile_in_sync(spark):
    empty = spark.createDataFrame([], "id bigint")
    row = arms.reconcile(empty, empty).first()
    assert (row["source_rows"], row["source_min_id"], row["verdict"]) == (0, 0, "in_sync")


def test_driving_rerun_adds_nothing_and_keeps_stored_rows(spark, scratch):
    t = SourceTables(spark, data_root("odd"), declared=False)
    mirror = KeyRangeTable(spark, scratch + "/driving", "id", SCHEMAS["driving_mirror"], initial=t.driving_mirror)
    first = driving.append_sync(t.driving_licences, mirror)
    second = driving.append_sync(t.driving_licences, mirror)
    assert second["audit"].first()["loaded"] == 0
    assert first["target"].count() == second["target"].count()
    stored = t.driving_mirror.select(F.col("id"), F.sha2(F.to_json(F.struct("*")), 256).alias("h"))
    kept = second["target"].select(F.col("id"), F.sha2(F.to_json(F.struct("*")), 256).alias("h"))
    assert stored.subtract(kept).count() == 0


def test_schema_gate_fails_before_write(spark, scratch):
    t = SourceTables(spark, data_root("sf0.01"), declared=False)
    bad = t.driving_mirror.select(*reversed(t.driving_mirror.columns))
    mirror = KeyRangeTable(spark, scratch + "/driving", "id", SCHEMAS["driving_mirror"], initial=bad)
    with pytest.raises(driving.SchemaGateError):
        driving.append_sync(t.driving_licences, mirror)
    assert not mirror.exists()
    gate = driving.check_schema(spark, t.driving_licences, bad)
    assert gate.where("status = 'moved'").count() > 0 and not gate.first()["passed"]


def test_schema_gate_passes_on_matching_tables(spark):
    t = SourceTables(spark, data_root("sf0.01"), declared=False)
    rows = driving.driving_schema_gate(spark, data_root("sf0.01")).collect()
    assert all(r["status"] == "ok" and r["passed"] for r in rows)
    assert len(rows) == len(t.driving_licences.columns) + 1


def test_incremental_into_empty_target_equals_full_refresh(spark, scratch):
    t = SourceTables(spark, data_root("odd"))
    full = KeyRangeTable(spark, scratch + "/full", "id", SCHEMAS["arms_licences"])
    incr = KeyRangeTable(spark, scratch + "/incr", "id", SCHEMAS["arms_licences"])
    a = rows_of(arms.mirror_sync(t.arms_licences, full, "full")["target"])
    b = rows_of(arms.mirror_sync(t.arms_licences, incr, "incremental")["target"])
    assert sorted(a, key=str) == sorted(b, key=str)


def test_driving_append_into_empty_mirror_copies_the_source(spark, scratch):
    t = SourceTables(spark, data_root("sf0.01"), declared=False)
    empty = spark.createDataFrame([], t.driving_mirror.schema)
    mirror = KeyRangeTable(spark, scratch + "/driving", "id", SCHEMAS["driving_mirror"], initial=empty)
    out = driving.append_sync(t.driving_licences, mirror)
    assert out["target"].count() == t.driving_licences.count()
    assert out["target"].where(F.col("source_table") != "driving_licences").count() == 0
    audit = out["audit"].first()
    assert (audit["before"], audit["loaded"], audit["skipped"]) == (0, t.driving_licences.count(), 0)


def test_column_added_to_both_driving_tables_is_loaded(spark, scratch):
    t = SourceTables(spark, data_root("sf0.001"), declared=False)
    source = t.driving_licences.selectExpr("*", "'new' AS channel")
    mirror = t.driving_mirror.selectExpr("* except (source_table)", "'old' AS channel", "source_table")
    t._cache |= {"driving_licences": source, "driving_mirror": mirror}
    loaded = driving.append_sync(source, driving._mirror(spark, t, "driving_added_column"))["target"]
    assert loaded.where("channel = 'new'").count() > 0 and loaded.columns == mirror.columns


def test_full_load_that_loses_rows_fails(spark, scratch, monkeypatch):
    t = SourceTables(spark, data_root("sf0.001"))
    target = KeyRangeTable(spark, scratch + "/arms", "id", SCHEMAS["arms_licences"])
    monkeypatch.setattr(arms, "full_refresh", lambda source: source.limit(1))
    with pytest.raises(arms.RowsLostError):
        arms.mirror_sync(t.arms_licences, target, "full")
    assert spark.read.parquet(scratch + "/arms__reconcile").first()["verdict"] == "missing"
