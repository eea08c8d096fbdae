"""Streaming jobs: whole-table results against the reference SQL, and the
laws that batch boundaries, restarts and redelivered rows do not matter."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, SourceTables, table_path
from permitflow.streaming import jobs
from permitflow.streaming.sinks import Ledger
from tests.compare import assert_query_matches, assert_same_rows, rows_of
from tests.conftest import data_root, duck

CASES = [
    (jobs.change_stream_upsert, jobs.CHANGE_STREAM_UPSERT_SQL),
    (jobs.history_stream_current_status, jobs.HISTORY_STREAM_CURRENT_STATUS_SQL),
    (jobs.paid_voucher_stream_daily, jobs.PAID_VOUCHER_STREAM_DAILY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, sql):
    root = data_root(dataset)
    assert_query_matches(query(spark, root), duck(root), sql)


def _split(src: str, folder: str, parts: int, redeliver: bool = False) -> list[str]:
    """Write a table as ``parts`` files; with ``redeliver`` the last file repeats
    rows of the first one, as a feed that delivers some rows twice."""
    import os
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    n = table.num_rows
    step = -(-n // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if redeliver and i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, min(step, n) // 2)])
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    return files


def test_history_stream_is_independent_of_batches_and_restarts(spark, scratch):
    root = data_root("odd")
    feed = scratch + "/feed"
    _split(table_path(root, "application_histories"), feed, 4, redeliver=True)
    ledger = Ledger(spark, scratch + "/ledger")
    # First run sees two files, one per micro-batch, then stops.
    import os
    hidden = [f for f in sorted(os.listdir(feed))[2:]]
    for f in hidden:
        os.rename(f"{feed}/{f}", f"{scratch}/{f}")
    jobs.collect_history(spark, feed, ledger, scratch + "/ck", max_files_per_trigger=1)
    for f in hidden:
        os.rename(f"{scratch}/{f}", f"{feed}/{f}")
    jobs.collect_history(spark, feed, ledger, scratch + "/ck", max_files_per_trigger=1)
    jobs.collect_history(spark, feed, ledger, scratch + "/ck", max_files_per_trigger=1)
    t = SourceTables(spark, root)
    streamed = jobs.current_status(ledger.read().drop("batch"), t.statuses)
    assert_query_matches(streamed, duck(root), jobs.HISTORY_STREAM_CURRENT_STATUS_SQL)


def test_change_stream_in_many_batches_equals_one(spark, scratch):
    root = data_root("sf0.01")
    t = SourceTables(spark, root)
    feed = scratch + "/feed"
    _split(table_path(root, "arms_licences"), feed, 5)
    # Small id ranges, so batches touch some ranges and leave others alone.
    target = KeyRangeTable(spark, scratch + "/target", "id", SCHEMAS["arms_licences"], width=50,
                           initial=t.arms_mirror)
    out = jobs.upsert_changes(spark, feed, target, scratch + "/ck", max_files_per_trigger=1)
    assert_query_matches(out, duck(root), jobs.CHANGE_STREAM_UPSERT_SQL)
    again = jobs.upsert_changes(spark, feed, target, scratch + "/ck", max_files_per_trigger=1)
    assert_same_rows(rows_of(out), rows_of(again))


def test_voucher_stream_counts_redelivered_rows_once(spark, scratch):
    root = data_root("odd")
    feed = scratch + "/feed"
    _split(table_path(root, "vouchers"), feed, 3, redeliver=True)
    ledger = Ledger(spark, scratch + "/ledger")
    jobs.collect_paid_vouchers(spark, feed, ledger, scratch + "/ck", max_files_per_trigger=1)
    assert_query_matches(jobs.daily_collections(ledger.read().drop("batch")), duck(root),
                         jobs.PAID_VOUCHER_STREAM_DAILY_SQL)


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    from permitflow.streaming.sinks import RangeUpsertSink
    t = SourceTables(spark, data_root("sf0.01"))
    target = KeyRangeTable(spark, scratch + "/target", "id", SCHEMAS["arms_licences"], initial=t.arms_mirror)
    sink = RangeUpsertSink(target, "id", "updated_at")
    batch = t.arms_licences.where("updated_at < TIMESTAMP '2025-06-01 00:00:00'")
    sink(batch, 0)
    once = rows_of(target.read())
    sink(batch, 0)
    assert sorted(once, key=str) == sorted(rows_of(target.read()), key=str)
    ledger = Ledger(spark, scratch + "/ledger")
    ledger.add(t.vouchers, 0)
    ledger.add(t.vouchers, 0)
    assert ledger.read().count() == t.vouchers.count()


def test_redelivered_rows_are_known_without_earlier_batches(spark, scratch):
    """The second run writes to a new ledger, so only the stream's own state can tell which rows came before."""
    feed = scratch + "/feed"
    histories = SourceTables(spark, data_root("sf0.01")).application_histories
    first = histories.where("id % 3 != 0")
    first.write.parquet(feed)
    jobs.collect_history(spark, feed, Ledger(spark, scratch + "/first"), scratch + "/ck")
    histories.write.mode("append").parquet(feed)
    later = Ledger(spark, scratch + "/later")
    jobs.collect_history(spark, feed, later, scratch + "/ck")
    fresh = histories.where("id % 3 = 0").select("id").distinct()
    assert_same_rows(rows_of(later.read().select("id")), rows_of(fresh))


def test_ledger_restarts_after_an_unfinished_first_batch(spark, scratch):
    import os
    os.makedirs(scratch + "/ledger/batch=0/_temporary")
    ledger = Ledger(spark, scratch + "/ledger")
    rows = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    assert ledger.read() is None
    ledger.add(rows.where("id < 3"), 0)
    ledger.add(rows.where("id = 3"), 1)
    assert_same_rows(rows_of(ledger.read().select("id")), rows_of(rows))
