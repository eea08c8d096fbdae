"""Saved cube: charts and refreshes agree with the fact tables without reading them again."""

from __future__ import annotations

import pytest

from permitflow.operators.load import upsert
from permitflow.plans import cube, saved_cube
from permitflow.sources.tables import SourceTables, read_table
from tests.compare import assert_query_matches, assert_same_rows, rows_of
from tests.conftest import data_root, duck


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_charts_and_refresh_match_reference_sql(spark, dataset):
    root = data_root(dataset)
    con = duck(root)
    for table in ("application_changes", "voucher_changes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    assert_query_matches(saved_cube.dashboard_chart_pack(spark, root), con, saved_cube.DASHBOARD_CHART_PACK_SQL)
    assert_query_matches(saved_cube.fact_cube_monthly_refresh(spark, root), con,
                         saved_cube.FACT_CUBE_MONTHLY_REFRESH_SQL)
    assert_query_matches(cube.district_explorer_filtered(spark, root), con, cube.DISTRICT_EXPLORER_FILTERED_SQL)


def test_charts_of_an_empty_cube_are_zeros(spark):
    rows = rows_of(saved_cube.chart_pack(spark.createDataFrame([], cube.CUBE_DDL)))
    assert sorted(rows) == [("ALL", "total", 1, "ALL", 0, 0.0),
                            *[("ALL", "year", i, y, 0, 0.0) for i, y in enumerate(cube.YEARS, 1)]]


def test_repeated_refresh_changes_nothing(spark):
    root = data_root("sf0.001")
    t = SourceTables(spark, root)
    changes = [read_table(spark, root, name) for name in ("application_changes", "voucher_changes")]
    first = saved_cube.refreshed_cube(cube.fact_cube_from(t), t, *changes)
    t._cache.update(applications=upsert(t.applications, changes[0], ["id"]),
                    vouchers=upsert(t.vouchers, changes[1], ["id"]))
    assert_same_rows(rows_of(first), rows_of(saved_cube.refreshed_cube(first, t, *changes)))


def test_reports_read_the_given_cube_and_push_the_period(spark, scratch):
    root = data_root("sf0.001")
    saved = cube.publish_fact_cube(spark, root, scratch + "/cube")
    for report in (cube.impact_kpi_row, cube.top_services, cube.top_districts, cube.cube_slice):
        given = report(spark, root, cube=saved)
        assert "applications" not in plan_of(given) and "vouchers" not in plan_of(given)
        assert_same_rows(rows_of(given), rows_of(report(spark, root)))
    assert "GreaterThanOrEqual(created_at" in plan_of(cube.impact_kpi_row(spark, root))
