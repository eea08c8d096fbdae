"""The fact cube and the dashboard reports over it, checked against the
reference SQL on the small and the odd data sets."""

from __future__ import annotations

import pytest

from permitflow.plans import cube
from tests.compare import assert_query_matches
from tests.conftest import data_root, duck

CASES = [
    (cube.district_impact_summary, cube.DISTRICT_IMPACT_SUMMARY_SQL),
    (cube.fact_cube, cube.FACT_CUBE_SQL),
    (cube.cube_json_ingest, cube.FACT_CUBE_SQL),
    (cube.cube_slice, cube.CUBE_SLICE_SQL),
    (cube.impact_kpi_row, cube.IMPACT_KPI_ROW_SQL),
    (cube.top_services, cube.TOP_SERVICES_SQL),
    (cube.top_districts, cube.TOP_DISTRICTS_SQL),
    (cube.yearly_series, cube.YEARLY_SERIES_SQL),
    (cube.service_weights, cube.SERVICE_WEIGHTS_SQL),
    (cube.monthly_system_trend, cube.MONTHLY_SYSTEM_TREND_SQL),
    (cube.impact_metrics_by_system, cube.IMPACT_METRICS_BY_SYSTEM_SQL),
    (cube.dimension_members, cube.DIMENSION_MEMBERS_SQL),
    (cube.district_search, cube.DISTRICT_SEARCH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, sql):
    root = data_root(dataset)
    assert_query_matches(query(spark, root), duck(root), sql, rel=1e-9, abs_tol=1e-6)


def test_flagship_schema(spark):
    df = cube.district_impact_summary(spark, data_root("sf0.001"))
    assert [f.simpleString() for f in df.schema.fields] == [
        "rank:int", "district:string", "apps:bigint", "revenue:decimal(38,2)", "male_apps:bigint",
        "female_apps:bigint", "out_of_pocket:bigint", "visits:bigint", "hours_saved:bigint",
        "paper_saved:bigint", "water_saved:bigint", "co2_saved:double", "trees_saved:double",
        "km_saved:bigint", "kwh_saved:double"]
    assert df.count() > 0
