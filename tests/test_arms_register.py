"""The wide arms fact against reference SQL."""

from __future__ import annotations

import pytest

from permitflow.plans import arms_register
from tests.compare import assert_query_matches
from tests.conftest import data_root, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, dataset):
    root = data_root(dataset)
    con = duck(root)
    con.execute(f"CREATE VIEW arms_titles AS SELECT * FROM read_parquet('{root}/arms_titles.parquet')")
    wide = arms_register.arms_register_denormal(spark, root)
    sql = f"SELECT {', '.join(wide.columns)} FROM ({arms_register.ARMS_REGISTER_DENORMAL_SQL})"
    assert_query_matches(wide, con, sql)
    assert wide.columns[6:8] == ["applicant_gender_id", "applicant_gender_title"] and len(wide.columns) == 33
