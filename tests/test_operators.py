"""Operators on small rows built by the tests, including odd rows (NULL keys,
ties, empty tables), and independence from the partition count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from permitflow.functions.columns import age_years, national_id
from permitflow.operators.dedup import keep_first, keep_last
from permitflow.operators.incremental import delta_by_date_or_id, delta_range
from permitflow.operators.load import insert_if_absent, load_with_rejects, upsert, upsert_columns
from permitflow.operators.transform import blank_to_null, slice_cube, unique_names
from permitflow.plans import cube
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root


def test_unique_names_skips_taken_names():
    assert unique_names(["a", "b", "a", "a_2", "a"]) == ["a", "b", "a_3", "a_2", "a_4"]


def test_keep_last_and_first_treat_null_keys_as_equal(spark):
    df = spark.createDataFrame([(None, 1, "x"), (None, 3, "y"), (1, 2, "z"), (1, 2, "w")], "k int, o int, v string")
    assert sorted(rows_of(keep_last(df, ["k"], ["o"])), key=str) == sorted([(None, 3, "y"), (1, 2, "z")], key=str)
    assert sorted(rows_of(keep_first(df, ["k"], ["o"])), key=str) == sorted([(None, 1, "x"), (1, 2, "w")], key=str)


def test_upsert_overwrites_with_nulls_and_keeps_other_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    batch = spark.createDataFrame([(2, None), (3, "c")], "id int, v string")
    assert sorted(rows_of(upsert(target, batch, ["id"])), key=str) == sorted([(1, "a"), (2, None), (3, "c")], key=str)


def test_upsert_columns_null_safe_composite_key(spark):
    target = spark.createDataFrame([(1, None, "old", "keep")], "a int, b int, v string, w string")
    batch = spark.createDataFrame([(1, None, None, "new"), (2, 5, "n", "n")], "a int, b int, v string, w string")
    out = sorted(rows_of(upsert_columns(target, batch, ["a", "b"], ["v"])), key=str)
    assert out == sorted([(1, None, None, "keep"), (2, 5, "n", "n")], key=str)
    again = upsert_columns(upsert_columns(target, batch, ["a", "b"]), batch, ["a", "b"])
    assert sorted(rows_of(again), key=str) == sorted(rows_of(upsert_columns(target, batch, ["a", "b"])), key=str)


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([(1, "stored")], "id int, v string")
    batch = spark.createDataFrame([(1, "source"), (2, "new")], "id int, v string")
    new, inserted = insert_if_absent(target, batch, ["id"])
    assert sorted(rows_of(new)) == [(1, "stored"), (2, "new")] and rows_of(inserted) == [(2, "new")]


def test_rejects_take_first_rule(spark):
    df = spark.createDataFrame([(1, "x" * 300, "y" * 300), (2, "ok", None)], "id int, a string, b string")
    good, rejects = load_with_rejects(df, [("too_long:a", F.length("a") > 255), ("too_long:b", F.length("b") > 255)])
    assert rows_of(good) == [(2, "ok", None)]
    assert rows_of(rejects.select("id", "reason")) == [(1, "too_long:a")]


def test_delta_range_empty_and_cold(spark):
    empty = spark.createDataFrame([], "id bigint")
    assert rows_of(delta_range(empty, "id", 5)) == [(None, None, 0)]
    src = spark.createDataFrame([(0,), (3,), (9,)], "id bigint")
    assert rows_of(delta_range(src, "id", None)) == [(0, 9, 3)]
    assert rows_of(delta_range(src, "id", 3)) == [(4, 9, 1)]
    assert rows_of(delta_range(src, "id", 9)) == [(10, 9, 0)]


def test_day_mark_inclusive_and_forced(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 6, 30, 12)), (2, dt.datetime(2026, 6, 29)), (3, None)],
                               "id bigint, ts timestamp_ntz")
    mark = dt.date(2026, 6, 30)
    assert [r[0] for r in delta_by_date_or_id(df, "ts", "id", mark, 2, inclusive=True).collect()] == [1, 3]
    assert [r[0] for r in delta_by_date_or_id(df, "ts", "id", mark, 5).collect()] == []
    assert delta_by_date_or_id(df, "ts", "id", mark, 5, force_full=True).count() == 3


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (None,), (dt.date(1900, 1, 1),)], "dob date")
    ages = [r[0] for r in df.select(age_years("dob", "2027-02-28")).collect()]
    assert ages == [26, None, 127]
    assert df.select(age_years("dob", "2027-03-01")).first()[0] == 27


def test_national_id_normalisation(spark):
    # Made-up national ids for the test.
    df = spark.createDataFrame([("12345-1234567-1",), (" 1234512345671 ",), ("0000000000000",), ("123",), (None,)],
                               "c string")
    assert [r[0] for r in df.select(national_id("c")).collect()] == ["1234512345671", "1234512345671", None, None, None]


def test_blank_to_null_keeps_whitespace(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "s string")
    assert [r[0] for r in blank_to_null(df).collect()] == [None, " ", None]


def test_slice_is_exact_and_period_is_prefix(spark):
    rows = [("Vehicle", "2024-01", "d", "Female", "s", "Paid", "Completed", 1, 0),
            ("vehicle", "2024-02", "d", "Female", "s", "Paid", "Completed", 1, 0),
            ("Vehicle", "2023-12", "d", "Female", "s", "Paid", "Completed", 1, 0)]
    df = spark.createDataFrame(rows, cube.CUBE_DDL.replace("decimal(38,2)", "int"))
    assert slice_cube(df, system="Vehicle", period="2024").count() == 1


def test_results_do_not_depend_on_partition_count(spark):
    root = data_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = cube.district_impact_summary(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = cube.district_impact_summary(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, ordered=False)


def test_price_at_average_and_split(spark):
    from permitflow.operators.allocate import allocate_by_weight, price_at_average, split_by_ratio
    services = spark.createDataFrame([("s", 10, 5000), ("z", 0, 100)], "title string, target_apps bigint, target_revenue bigint")
    cells = spark.createDataFrame([("s", 7), ("z", 1)], "service string, c bigint")
    split = split_by_ratio(cells, "c", 0.75).withColumnRenamed("n", "apps")
    priced = price_at_average(split, services, default_price=5000.0)
    got = sorted((r["service"], r["payment"], r["apps"], r["rev"]) for r in priced.collect())
    assert got == [("s", "Paid", 5, 2500.0), ("s", "Pending", 2, 0.0), ("z", "Pending", 1, 0.0)]
    assert spark.range(1).select(allocate_by_weight(F.lit(180), F.lit(0.35), 1)).first()[0] == 62


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    from permitflow.operators.graph import connected_components
    # Made-up graph: node i and i+1 share link i, for a chain of 200 nodes,
    # plus two isolated nodes and one pair sharing a link.
    chain = [(f"n{i:04d}", f"l{i}") for i in range(199)] + [(f"n{i + 1:04d}", f"l{i}") for i in range(199)]
    pair = [("p1", "x"), ("p0", "x")]
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(200)] + [("solo1",), ("solo2",), ("p0",), ("p1",)],
                                  "node string")
    edges = spark.createDataFrame(chain + pair, "node string, link string")
    comp = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(comp[f"n{i:04d}"] == "n0000" for i in range(200))
    assert comp["solo1"] == "solo1" and comp["solo2"] == "solo2" and comp["p1"] == "p0"


def test_party_comes_from_owner_unless_national_ids_are_equal(spark):
    from permitflow.operators.transform import resolve_party
    # Made-up applicant and owner rows: equal ids, different ids, a NULL id, no owner.
    df = spark.createDataFrame([("1", "1", "A", "O"), ("1", "2", "A", "O"), (None, None, "A", "O"), ("1", None, "A", None)],
                               "a_cnic string, o_cnic string, a_name string, o_name string")
    got = [r[0] for r in df.select(resolve_party(F.col("a_cnic"), F.col("o_cnic"), F.col("a_name"),
                                                 F.col("o_name"))).collect()]
    assert got == ["A", "O", "O", None]


def test_report_texts_round_half_up_at_thresholds(spark):
    from decimal import Decimal

    from permitflow.functions.metrics import money_text, quantity_text
    values = [Decimal("0"), Decimal("1250000.00"), Decimal("1249999.99"), Decimal("999999999.99"),
              Decimal("1000000000.00"), Decimal("1234999999.99"), Decimal("1235000000.00"), Decimal("98765432101.50")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(38,2)")
    got = [r[0] for r in df.select(money_text("x")).collect()]
    assert got == ["PKR 0.0M", "PKR 1.3M", "PKR 1.2M", "PKR 1000.0M", "PKR 1.00B", "PKR 1.23B", "PKR 1.24B",
                   "PKR 98.77B"]
    hours = spark.createDataFrame([(0,), (999999,), (1000000,), (1234999,), (1235000,)], "h bigint")
    assert [r[0] for r in hours.select(quantity_text("h", "hrs")).collect()] == [
        "0 hrs", "999,999 hrs", "1.00M hrs", "1.23M hrs", "1.24M hrs"]


def test_mean_half_up_is_exact(spark):
    from decimal import Decimal

    from permitflow.plans.licence_summary import mean_half_up
    # 1/201 = 0.004975... rounds to 0.00, which rounding to 4 places first would turn into 0.01.
    df = spark.createDataFrame([(1, 201), (-1, 201), (2009, 2000), (5, 2), (-5, 2), (7, 0)], "s bigint, n bigint")
    got = [r[0] for r in df.select(mean_half_up(F.col("s"), F.col("n")).cast("decimal(5,2)")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("1.00"), Decimal("2.50"), Decimal("-2.50"), None]


def test_command_line_lists_the_jobs():
    from permitflow.__main__ import runnable
    jobs = runnable()
    assert {"district_impact_summary", "fact_cube", "arms_mirror_incremental", "hunting_history_sync",
            "change_stream_upsert", "payment_default_risk"} <= set(jobs)
    assert "applications_changed_since" not in jobs


def test_projection_helpers(spark):
    from permitflow.operators.transform import (align_to_schema, default_measures, nan_to_null, null_placeholders)
    from permitflow.sources.tables import struct_of
    df = spark.createDataFrame([(1, "a", float("nan")), (2, None, 1.5)], "id bigint, s string, x double")
    placed = null_placeholders(df, {"citizen_id": "string", "profession_id": "int"})
    assert placed.schema["profession_id"].dataType.simpleString() == "int"
    assert placed.where("citizen_id IS NOT NULL").count() == 0
    assert [r["x"] for r in nan_to_null(df).orderBy("id").collect()] == [None, 1.5]
    aligned = align_to_schema(df, struct_of("x double, missing date, id int"))
    assert aligned.columns == ["x", "missing", "id"] and aligned.schema["id"].dataType.simpleString() == "int"
    filled = default_measures(spark.createDataFrame([(1, None)], "apps bigint, rev bigint"), ["rev", "absent"])
    assert filled.first()["rev"] == 0 and filled.first()["absent"] == 0


def test_join_helpers(spark):
    from permitflow.operators.joins import join_latest
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    child = spark.createDataFrame([(10, 1, "a"), (11, 1, "b"), (12, 2, "c")], "cid bigint, pid bigint, v string")
    latest = {r["id"]: r["c_v"] for r in join_latest(parent, child, "id", "pid", ["cid"], "c_").collect()}
    assert latest == {1: "b", 2: "c", 3: None}


def test_counts_months_and_heads(spark):
    import datetime as dt

    from permitflow.operators.aggregate import head_by_key
    from permitflow.operators.allocate import months_of_period, spread_over_months
    df = spark.createDataFrame([(3,), (1,), (2,), (None,)], "k bigint")
    assert [r[0] for r in head_by_key(df.where("k IS NOT NULL"), "k", 2).collect()] == [1, 2]
    year = spark.createDataFrame([(25,)], "total bigint")
    spread = spread_over_months(year, "total", months_of_period(dt.date(2023, 10, 1), dt.date(2023, 12, 31)), "m")
    assert [(r["month"].month, r["m"]) for r in spread.orderBy("month").collect()] == [(10, 8), (11, 8), (12, 8)]
    tiny = spread_over_months(spark.createDataFrame([(1,)], "total bigint"), "total",
                              months_of_period(dt.date(2024, 1, 1), dt.date(2024, 12, 1)), "m")
    assert tiny.count() == 12 and tiny.agg(F.min("m")).first()[0] == 1
