"""The three denormalising jobs (history fact, vehicle fact, current state)
against the reference SQL, plus their load laws."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from permitflow.plans import current_state, extract, history_fact, vehicle_fact
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SourceTables
from tests.compare import assert_query_matches, rows_of
from tests.conftest import data_root, duck

CASES = [
    (history_fact.hunting_history_sync, history_fact.HUNTING_HISTORY_SYNC_SQL),
    (history_fact.history_sync_marks, history_fact.HISTORY_SYNC_MARKS_SQL),
    (history_fact.history_duplicate_repair, history_fact.HISTORY_DUPLICATE_REPAIR_SQL),
    (vehicle_fact.vehicle_fact_append, vehicle_fact.VEHICLE_FACT_APPEND_SQL),
    (vehicle_fact.fact_revenue_inflation, vehicle_fact.FACT_REVENUE_INFLATION_SQL),
    (current_state.application_current_state, current_state.APPLICATION_CURRENT_STATE_SQL),
    (current_state.current_state_rejects, current_state.CURRENT_STATE_REJECTS_SQL),
    (current_state.ordered_extract, current_state.ORDERED_EXTRACT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, sql):
    root = data_root(dataset)
    assert_query_matches(query(spark, root), duck(root), sql)


def test_history_rerun_changes_nothing(spark, scratch):
    t = SourceTables(spark, data_root("odd"))
    target = KeyRangeTable(spark, scratch + "/fact", "application_id", history_fact.FACT_DDL)
    first = rows_of(history_fact.history_sync(t, target)["target"])
    second = history_fact.history_sync(t, target)
    assert sorted(first, key=str) == sorted(rows_of(second["target"]), key=str)
    audit = second["audit"].first()
    assert audit["net_new"] == 0 and not audit["shrank"]


def test_history_repair_is_idempotent(spark):
    root = data_root("odd")
    once = history_fact.history_duplicate_repair(spark, root)
    keyed = once.withColumn("__day", once["updated_at"].cast("date"))
    twice = history_fact.keep_first(keyed, ["application_id", "status_id", "__day"], ["id"]).drop("__day")
    assert sorted(rows_of(once), key=str) == sorted(rows_of(twice), key=str)


def test_vehicle_append_past_mark_adds_nothing_on_rerun(spark, scratch):
    t = SourceTables(spark, data_root("sf0.01"))
    target = KeyRangeTable(spark, scratch + "/vehicle", "application_id", vehicle_fact.FACT_DDL)
    first = vehicle_fact.vehicle_append(t, target)
    rows = first["target"].count()
    assert first["audit"].first()["loaded"] == rows > 0
    again = vehicle_fact.vehicle_append(t, target)
    assert again["audit"].first()["loaded"] == 0 and again["target"].count() == rows


def test_current_state_rejects_partition_candidates(spark, scratch):
    root = data_root("odd")
    t = SourceTables(spark, root)
    candidates = current_state.candidate_rows(t.applications, t.application_histories, t.vouchers, t.statuses)
    good, rejects = current_state.split_rejects(candidates)
    assert good.count() + rejects.count() == candidates.count() == t.applications.count()
    assert good.join(rejects, "application_id", "inner").count() == 0


def test_current_state_tolerates_missing_tables_and_columns(spark, scratch):
    root = data_root("sf0.01")
    t = SourceTables(spark, root)
    apps = t.applications.drop("permanent_address", "dob")
    out = current_state.candidate_rows(apps, None, None, None).drop("updated_at")
    assert out.columns == history_fact.FACT_COLUMNS
    row = out.where("status_update_date IS NOT NULL OR total_amount IS NOT NULL").count()
    assert row == 0 and out.count() == apps.count()


def test_current_state_mark_saved_after_success(spark, scratch):
    root = data_root("sf0.01")
    target = KeyRangeTable(spark, scratch + "/state", "application_id", history_fact.FACT_DDL)
    out = current_state.current_state_sync(spark, root, target, scratch + "/mark", scratch + "/rejects")
    mark = current_state.read_saved_mark(spark, scratch + "/mark")
    assert mark == SourceTables(spark, root).applications.agg({"updated_at": "max"}).first()[0]
    again = current_state.current_state_sync(spark, root, target, scratch + "/mark", scratch + "/rejects")
    assert again["audit"].first()["loaded"] == 0
    assert out["target"].count() == again["target"].count()


def test_ordered_extract_files_ascend(spark):
    state = current_state.application_current_state(spark, data_root("sf0.01"))
    import tempfile
    path = tempfile.mkdtemp(prefix="permitflow-extract-") + "/out"
    from permitflow.plans.extract import write_ordered
    positioned = write_ordered(state, "application_id", path, state.count())
    ids = []
    for f in sorted(glob.glob(path + "/part-*.parquet")):
        ids.extend(pq.read_table(f, columns=["application_id"]).column(0).to_pylist())
    assert ids == sorted(ids) and len(ids) == state.count()
    assert sorted(r[0] for r in positioned.select("position").collect()) == list(range(1, len(ids) + 1))


def test_rejects_stay_after_later_runs(spark, scratch):
    root = data_root("sf0.01")
    target = KeyRangeTable(spark, scratch + "/state", "application_id", history_fact.FACT_DDL)
    first = current_state.current_state_sync(spark, root, target, scratch + "/mark", scratch + "/rejects")
    rejected = sorted(rows_of(first["rejects"]))
    again = current_state.current_state_sync(spark, root, target, scratch + "/mark", scratch + "/rejects")
    assert rejected and not rows_of(again["rejects"])
    ledger = current_state.reject_ledger(spark, scratch + "/rejects", target.read())
    assert sorted(rows_of(ledger.select("application_id", "reason"))) == rejected


def test_history_sync_repairs_duplicates_in_every_range(spark, scratch):
    t = SourceTables(spark, data_root("sf0.001"))
    target = KeyRangeTable(spark, scratch + "/fact", "application_id", history_fact.FACT_DDL, width=1000)
    clean = history_fact.history_sync(t, target)["target"]
    expected = clean.count()
    target.replace(clean.unionByName(clean))
    assert history_fact.history_sync(t, target)["target"].count() == expected


def test_history_sync_checks_only_ranges_written_since(spark, scratch):
    t = SourceTables(spark, data_root("sf0.001"))
    target = KeyRangeTable(spark, scratch + "/fact", "application_id", history_fact.FACT_DDL, width=50)
    rows = history_fact.history_sync(t, target)["target"]
    total = rows.count()
    assert target.read_unchecked().count() == 0
    last = rows.where(rows.application_id == rows.agg({"application_id": "max"}).first()[0])
    target.merge(last, lambda stored, batch: stored.unionByName(batch))  # repeats keys in one range
    unchecked = target.read_unchecked()
    assert 0 < unchecked.count() < total
    assert "PartitionFilters: [isnotnull(key_range" in unchecked._jdf.queryExecution().executedPlan().toString()
    assert history_fact.history_sync(t, target)["target"].count() == total


def test_ordered_writes_grow_with_their_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(extract, "PARTITION_ROWS", 50)
    rows = spark.range(1000).selectExpr("999 - id as id")
    placed = extract.write_ordered(rows, "id", scratch + "/out", 1000)
    assert 15 <= len(glob.glob(scratch + "/out/part-*.parquet")) <= 20  # more than the session's 8
    assert placed.where("position != id + 1").isEmpty() and placed.count() == 1000
