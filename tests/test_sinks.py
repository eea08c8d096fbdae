"""Sinks read back what they wrote; the schema listing matches the declared types."""

from __future__ import annotations

import glob
import json
from decimal import Decimal

from permitflow.plans import cube, inventory
from permitflow.sources.files import read_csv, read_json, write_csv, write_json
from permitflow.sources.tables import DDL
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_root


def test_json_round_trip_and_missing_field(spark, scratch):
    df = spark.createDataFrame([("Arms", "2024-01", 3, Decimal("10.50")), ("Arms", None, 1, None)],
                               "system string, ym string, apps bigint, rev decimal(38,2)")
    write_json(df, scratch + "/j")
    back = read_json(spark, scratch + "/j", "system string, ym string, apps bigint, rev decimal(38,2)")
    assert_same_rows(rows_of(df), rows_of(back))
    # A record without some fields reads as NULL there.
    with open(scratch + "/extra.json", "w") as fh:
        fh.write(json.dumps({"system": "Hunting", "apps": 2}) + "\n")
    one = read_json(spark, scratch + "/extra.json", cube.CUBE_SCHEMA).first()
    assert one["system"] == "Hunting" and one["apps"] == 2 and one["ym"] is None and one["rev"] is None


def test_json_array_files(spark, scratch):
    with open(scratch + "/arr.json", "w") as fh:
        json.dump([{"system": "Arms", "apps": 1}, {"system": "Vehicle", "apps": 2}], fh)
    rows = read_json(spark, scratch + "/arr.json", "system string, apps bigint", multiline=True).collect()
    assert sorted(tuple(r) for r in rows) == [("Arms", 1), ("Vehicle", 2)]


def test_csv_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([(" Kohat ", 1), ("", 2), (None, 3)], "district_name string, n int")
    write_csv(df, scratch + "/c")
    assert glob.glob(scratch + "/c/*.csv")
    header = open(sorted(glob.glob(scratch + "/c/*.csv"))[0]).readline().strip()
    assert header == "district_name,n"
    back = read_csv(spark, scratch + "/c", "district_name string, n int")
    assert sorted(rows_of(back), key=lambda r: r[1]) == [(" Kohat ", 1), (None, 2), (None, 3)]
    text = "".join(open(f).read() for f in sorted(glob.glob(scratch + "/c/*.csv")))
    assert '""' in text and " Kohat " in text


def test_fact_cube_files_are_json_records(spark):
    df = cube.fact_cube(spark, data_root("sf0.001"))
    files = [f for f in df.inputFiles()]
    assert files and all(".json" in f for f in files)


def test_table_schema_listing_matches_declared_types(spark):
    listing = inventory.table_schema_listing(spark, data_root("sf0.01")).collect()
    for table, ddl in DDL.items():
        got = [(r["position"], r["column_name"], r["data_type"]) for r in listing if r["table_name"] == table]
        want = [(i + 1, c.split()[0], c.split()[1]) for i, c in enumerate(ddl.split(", "))]
        assert sorted(got) == want, table
