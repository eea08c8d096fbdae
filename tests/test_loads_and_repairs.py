"""Value repair, growing tables, bulk text, chunked copies, reject ledgers and payment follow-up: whole results against
reference SQL, and the laws each of them keeps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from permitflow.plans import chunked_copy, current_state, driving_mirror, mirror_repair
from permitflow.functions.text import escape_text, unescape_text
from permitflow.operators.load import upsert
from permitflow.operators.quality import count_changes
from permitflow.plans.history_fact import FACT_DDL
from permitflow.sources.counted import CountedTable
from permitflow.sources.growing import GrowingTable
from permitflow.sources.ranged import KeyRangeTable
from permitflow.sources.tables import SCHEMAS, SourceTables, table_path
from permitflow.streaming import next_step
from tests.compare import assert_query_matches, assert_same_rows, rows_of
from tests.conftest import data_root, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_differing_ranges_match_reference_sql(spark, dataset):
    root = data_root(dataset)
    assert_query_matches(mirror_repair.mirror_value_repair(spark, root), duck(root), mirror_repair.MIRROR_VALUE_REPAIR_SQL)


def test_repair_finds_changes_among_equal_counts(spark, scratch):
    source = spark.range(0, 2000, 2).select("id", F.lit("a").alias("x"), F.lit(None).cast("string").alias("y"))
    # A changed value, a value moved to the next column, and one row for another; a whole range only in the mirror.
    stored = (source.where("id != 700").withColumns({"y": F.when(F.col("id") == 20, "a"),
                                                     "x": F.expr("case id when 10 then 'b' when 20 then null else x end")})
              .union(spark.sql("select 701L, 'a', null")).union(spark.sql("select 5000L, 'a', null")))
    mirror = KeyRangeTable(spark, scratch + "/mirror", "id", "id bigint, x string, y string", width=100)
    mirror.replace(stored)
    report = sorted(map(tuple, mirror_repair.repair(source, mirror, width=100).collect()))
    assert report == [(0, 50, 50, 0, 0, 2), (700, 50, 50, 1, 1, 0), (5000, 0, 1, 0, 1, 0)]
    assert_same_rows(rows_of(mirror.read()), rows_of(source))
    assert mirror_repair.repair(source, mirror, width=100).isEmpty()


def test_merge_that_empties_a_range_leaves_no_old_rows(spark, scratch):
    table = KeyRangeTable(spark, scratch + "/t", "id", "id bigint, x string", width=10)
    table.replace(spark.range(30).select("id", F.lit("old").alias("x")))
    batch = spark.range(10, 20).select("id", F.lit("gone").alias("x"))
    table.merge(batch, lambda stored, rows: upsert(stored, rows, ["id"]).where("x != 'gone'"))
    assert sorted(r.id for r in table.read().collect()) == [*range(10), *range(20, 30)]
    table.merge(spark.sql("select 12L as id, 'new' as x"), lambda stored, rows: upsert(stored, rows, ["id"]))
    assert table.read().where("x = 'new'").count() == 1 and table.read().count() == 21


def test_growing_table_keeps_new_columns(spark, scratch):
    table = GrowingTable(spark, scratch + "/t", "id")
    table.load(spark.sql("select 1L as id, 'a' as x union all select 2L, 'b'"))
    second = spark.sql("select 2L as id, date'2026-01-02' as day, cast(null as string) as x, 1.50BD as fee "
                       "union all select 3L, null, 'c', null")
    assert table.load(second) == ["day", "fee"]
    assert table.load(second) == []
    assert table.load(spark.sql("select 4L as id, true as flag")) == ["flag"]
    rows = {r.id: r.asDict() for r in table.read().collect()}
    assert rows[1] == {"id": 1, "x": "a", "day": None, "fee": None, "flag": None}
    assert rows[2]["day"] == dt.date(2026, 1, 2) and str(rows[2]["fee"]) == "1.50" and rows[2]["x"] is None
    assert rows[4]["flag"] is True and len(rows) == 4
    assert dict(table.read().dtypes)["fee"] == "decimal(3,2)"


def test_bulk_text_reads_back(spark, scratch):
    root = data_root("sf0.01")
    register = SourceTables(spark, root).driving_licences
    lines = driving_mirror.export_bulk_text(register, scratch + "/lines")
    loaded = driving_mirror.load_bulk_text(spark, scratch + "/lines", SCHEMAS["driving_licences"], scratch + "/loaded")
    again = driving_mirror.export_bulk_text(loaded, scratch + "/again")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, lines.collect()))
    assert_same_rows(rows_of(loaded.select("id", "remarks", "photo_digest")),
                     rows_of(register.select("id", "remarks", "photo_digest")))
    texts = ["", "\\N", "\\", "\\\\t", "\\\t\n", "a\\nb", "\\\\\\n", " \r\n "]
    odd = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in odd.select(unescape_text(escape_text(F.col("t")))).collect()] == texts


def test_chunks_are_even_whole_and_repeatable(spark, scratch):
    t = SourceTables(spark, data_root("sf0.01"))
    ends = chunked_copy.chunk_ends(t)
    chunked_copy.copy_chunks(t, ends, scratch)
    chunks = sorted(map(tuple, chunked_copy.copied_rows(spark, scratch).collect()))
    share = sum(sum(c[3:]) for c in chunks) / 16
    assert len(chunks) == 16 and all(abs(sum(c[3:]) - share) <= 0.2 * share for c in chunks)
    assert all(a[2] < b[1] for a, b in zip(chunks, chunks[1:]))
    chunked_copy.copy_chunks(t, ends, scratch, only=[1, 7, 16])
    for name in chunked_copy.TABLES:
        assert_same_rows(rows_of(spark.read.parquet(f"{scratch}/{name}").drop("chunk")), rows_of(t.get(name)))


def test_few_applications_get_a_chunk_each(spark, scratch):
    for name in chunked_copy.TABLES:
        key = chunked_copy.TABLES[name]
        rows = spark.range(40).select((F.when(F.col("id") < 30, 5).otherwise(F.col("id"))).cast("long").alias(key))
        rows.write.parquet(table_path(scratch, name))
    assert chunked_copy.chunk_ends(SourceTables(spark, scratch)) == [5, *range(30, 39)]


def test_rejects_of_every_run_stay_on_record(spark, scratch):
    # Made-up applications whose address is too long in some runs.
    target = KeyRangeTable(spark, scratch + "/target", "application_id", FACT_DDL)

    def run(number: int, lengths: dict[int, int]) -> None:
        root = f"{scratch}/source{number}"
        spark.createDataFrame([(i, "x" * n, dt.datetime(2026, number, 1)) for i, n in lengths.items()],
                              "id long, permanent_address string, updated_at timestamp_ntz") \
            .write.parquet(table_path(root, "applications"))
        current_state.current_state_sync(spark, root, target, scratch + "/mark", scratch + "/rejects")

    run(1, {1: 9, 2: 300, 3: 300, 4: 300})
    run(2, {1: 300, 2: 9, 3: 300})
    run(3, {2: 300})
    found = current_state.reject_ledger(spark, scratch + "/rejects", target.read())
    assert {(r.run, r.application_id): r.outcome for r in found.collect()} == {
        (1, 2): "repaired", (1, 3): "absent", (1, 4): "absent", (2, 1): "stale", (2, 3): "absent", (3, 2): "stale"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_next_steps_match_reference_sql(spark, dataset):
    root = data_root(dataset)
    assert_query_matches(next_step.payment_next_step_stream(spark, root), duck(root), next_step.PAYMENT_NEXT_STEP_SQL)


def test_next_steps_do_not_depend_on_order_restarts_or_copies(spark, scratch):
    root = data_root("odd")
    t = SourceTables(spark, root)
    target = KeyRangeTable(spark, scratch + "/target", "voucher_id", next_step.NEXT_STEP_DDL)
    for late in (False, True):  # the second run brings the other halves, and some rows again
        for name, is_late in (("vouchers", F.col("id") % 2 == 0), ("application_histories", F.col("id") % 3 != 0)):
            rows = t.get(name).where(is_late if late else ~is_late | (F.col("id") % 5 == 0))
            rows.repartition(2).write.mode("append").parquet(f"{scratch}/{name}")
        found = next_step.follow_payments(spark, scratch + "/vouchers", scratch + "/application_histories", target,
                                          scratch + "/checkpoint", max_files_per_trigger=1)
    assert_query_matches(found, duck(root), next_step.PAYMENT_NEXT_STEP_SQL)


def test_changes_are_counted_by_key(spark):
    nan = float("nan")
    schema = "id bigint, day int, x double, y string"
    old = [(1, 1, nan, None), (1, None, 1.0, "a"), (2, 1, 1.0, "a"), (3, 1, 1.0, "a"), (4, 1, 1.0, "a"), (4, 1, 1.0, "a")]
    new = [(1, 1, nan, None), (1, None, 1.0, None), (2, 1, 1.0, "a"), (None, 1, 1.0, "a"), (4, 1, 1.0, "a")]
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    assert count_changes(before, after, ["id", "day"]).first()[:] == (1, 2, 1)
    assert count_changes(before, before, ["id", "day"]).first()[:] == (0, 0, 0)
    assert count_changes(before.limit(0), after, ["id", "day"]).first()[:] == (5, 0, 0)


def test_repeated_rows_of_a_key_are_compared_as_a_whole(spark):
    def table(*values):
        return spark.createDataFrame([(1, v) for v in values], "id bigint, x string")

    for old, new, updated in (("aab", "baa", 0), ("aa", "bb", 1), ("aab", "abb", 1), ("abd", "acd", 1), ("aa", "a", 1)):
        assert count_changes(table(*old), table(*new), ["id"]).first()[:] == (0, updated, 0)


def test_counting_changes_groups_both_states_in_one_shuffle(spark, capsys):
    before, after = (spark.range(1000).selectExpr("id", f"id + {n} as x") for n in range(2))
    count_changes(before, after, ["id"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_a_counted_table_adds_up_its_loads(spark, scratch):
    def load(ids, x):
        table.merge(spark.createDataFrame([(i, x) for i in ids], table.schema), lambda old, new: upsert(old, new, ["id"]))
        return table.changes

    taken_over = spark.createDataFrame([(1, "a"), (2, "a")], "id bigint, x string")
    table = CountedTable(spark, scratch + "/t", "id", "id bigint, x string", width=10, initial=taken_over, row_key=["id"])
    assert load([2, 3], "b") == {"inserted": 1, "updated": 1, "removed": 0}
    assert load([3, 50], "b") == {"inserted": 2, "updated": 1, "removed": 0}
    assert load([], "b") == {"inserted": 2, "updated": 1, "removed": 0}
    table.replace(table.read().where("id > 1"))
    assert table.changes == {"inserted": 2, "updated": 1, "removed": 1}
