"""Backlogs, reach, exact allocation, address search and case files against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from permitflow.operators.allocate import deal_exactly
from permitflow.plans import address_search, backlog, case_files, citizen_reach, exact_allocation
from permitflow.sources.tables import SourceTables
from tests.compare import assert_query_matches
from tests.conftest import data_root, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (backlog.month_end_backlog, backlog.MONTH_END_BACKLOG_SQL),
    (exact_allocation.target_allocation_exact, exact_allocation.TARGET_ALLOCATION_EXACT_SQL),
    (address_search.applicant_address_search, address_search.APPLICANT_ADDRESS_SEARCH_SQL)],
    ids=["month_end_backlog", "target_allocation_exact", "applicant_address_search"])
def test_matches_reference_sql(spark, dataset, query, sql):
    root = data_root(dataset)
    assert_query_matches(query(spark, root), duck(root), sql)


def test_reach_is_close_to_exact_counts(spark):
    root = data_root("sf0.01")
    exact = {r[:2]: r[2:] for r in duck(root).execute(citizen_reach.CITIZEN_REACH_SQL).fetchall()}
    found = {(r.section, r.label): (r.applications, r.citizens)
             for r in citizen_reach.citizen_reach_cube(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k][0] == exact[k][0] and abs(found[k][1] - exact[k][1]) <= 0.05 * exact[k][1] for k in exact)


def test_sketches_stay_close_beyond_their_size(spark):
    people = spark.range(300_000).select(
        F.when(F.col("id") < 200_000, "A").otherwise("B").alias("system"), F.lit("d").alias("district"),
        F.lit("2026").alias("year"), (F.col("id") % 150_000).alias("person"))
    cube = people.groupBy("system", "district", "year").agg(
        F.count("*").alias("applications"), F.theta_sketch_agg("person", citizen_reach.LOG_ENTRIES).alias("citizens"))
    found = {r.label: r.citizens for r in citizen_reach.reach(cube).collect()}
    assert abs(found["ALL"] - 150_000) < 7_500 and abs(found["A + B"] - 100_000) < 7_500


def test_dealing_loses_no_unit(spark):
    shares = spark.createDataFrame([("a", 10, 1, 1), ("a", 10, 2, 1), ("a", 10, 3, 1), ("b", 1, 1, 0), ("b", 1, 2, 5)],
                                   "g string, total long, id int, weight long")
    dealt = deal_exactly(shares, "total", "weight", ["g"], ["id"], "n").orderBy("g", "id").collect()
    assert [r.n for r in dealt] == [4, 3, 3, 0, 1]


def test_address_search_reads_only_matching_lists(spark, scratch):
    index = address_search.AddressIndex(spark, scratch).build(SourceTables(spark, data_root("sf0.01")).applications)
    plan = index.candidates("Street 7,")._jdf.queryExecution().toString()
    assert "PushedFilters: [In(gram" in plan and "StringStartsWith(gram" in \
        index.candidates("7,")._jdf.queryExecution().toString()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_case_files_hold_every_distinct_row(spark, dataset):
    root = data_root(dataset)
    found = {r.application_id: r for r in case_files.application_case_files(spark, root).collect()}
    exact = duck(root).execute(case_files.APPLICATION_CASE_FILES_SQL).fetchall()
    assert len(found) == len(exact)
    for row in exact:
        file = found[row[0]]
        assert tuple(file[:8]) == row[:8]
        assert [tuple(c) for c in file.status_changes] == [tuple(c.values()) for c in row[8]]
        assert [tuple(v) for v in file.vouchers] == [tuple(v.values()) for v in row[9]]


def test_bucketed_tables_join_without_a_shuffle(spark, scratch):
    t = SourceTables(spark, data_root("sf0.01"))
    tables = [case_files.store_in_buckets(rows, f"plan_test_{name}", scratch, 4) for name, rows in (
        ("applications", t.applications.withColumnRenamed("id", "application_id")),
        ("histories", t.application_histories), ("vouchers", t.vouchers))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
        plan = case_files.case_files(*tables, t.statuses.hint("broadcast"))._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for name in ("applications", "histories", "vouchers"):
            spark.sql(f"drop table plan_test_{name}")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
