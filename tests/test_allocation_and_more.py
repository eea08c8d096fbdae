"""Allocation, raking, KPI texts, district explorer, identity clusters,
approximate reports, bulk text and the licence summary."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from permitflow.plans import allocation, citizens, cube, licence_summary, reports
from permitflow.plans import driving_mirror as driving
from permitflow.sources.tables import table_path
from tests.compare import assert_query_matches, assert_same_rows
from tests.conftest import data_root, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_allocated_cube_matches_reference_sql(spark, dataset):
    root = data_root(dataset)
    assert_query_matches(allocation.allocated_cube(spark, root), duck(root), allocation.ALLOCATED_CUBE_SQL)


def test_raking_refuses_contradicting_targets(spark):
    cells = spark.createDataFrame([("a", "x", 1.0, 5.0, 3.0), ("b", "x", 1.0, 5.0, 3.0)],
                                  "district string, service string, fitted double, row_target double, col_target double")
    with pytest.raises(ValueError, match="contradict"):
        allocation.rake(cells)


def test_raking_fits_both_margins(spark):
    root = data_root("sf0.01")
    con = duck(root)
    fitted = {(r["district"], r["service"]): r["fitted"] for r in allocation.cube_margin_raking(spark, root).collect()}
    districts = con.execute("SELECT title, baseline_apps FROM districts").fetchall()
    services = con.execute("SELECT title, target_apps FROM services WHERE system = 'Vehicle'").fetchall()
    total = sum(t for _, t in services)
    base = sum(b for _, b in districts)
    assert len(fitted) == len(districts) * len(services)
    for d, b in districts:
        assert math.isclose(sum(fitted[(d, s)] for s, _ in services), total * b / base, rel_tol=1e-6)
    for s, t in services:
        assert math.isclose(sum(fitted[(d, s)] for d, _ in districts), t, rel_tol=1e-6)
    # Independent fit from the same seeds: the limit is unique.
    seeds = dict(con.execute(f"""
        SELECT d.title || '|' || s.title, COALESCE(c.apps, 0) + 1 FROM districts d, services s
        LEFT JOIN (SELECT district, service, SUM(apps) AS apps FROM ({cube.FACT_CUBE_SQL}) f
                   WHERE system = 'Vehicle' GROUP BY 1, 2) c ON c.district = d.title AND c.service = s.title
        WHERE s.system = 'Vehicle'""").fetchall())
    rows = [d for d, _ in districts]
    cols = [s for s, _ in services]
    x = np.array([[float(seeds[f"{d}|{s}"]) for s in cols] for d in rows])
    rt = np.array([total * b / base for _, b in districts])
    ct = np.array([float(t) for _, t in services])
    for _ in range(5000):
        x *= (rt / x.sum(axis=1))[:, None]
        x *= (ct / x.sum(axis=0))[None, :]
    for i, d in enumerate(rows):
        for j, s in enumerate(cols):
            assert math.isclose(fitted[(d, s)], x[i, j], rel_tol=1e-6)


def _text_money(x: Decimal) -> str:
    if x >= Decimal(1_000_000_000):
        return "PKR " + str((x / Decimal(1_000_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP)) + "B"
    return "PKR " + str((x / Decimal(1_000_000)).quantize(Decimal("0.1"), ROUND_HALF_UP)) + "M"


def test_impact_kpi_row(spark):
    root = data_root("sf0.01")
    row = cube.impact_kpi_row(spark, root).first()
    n, rev, m = duck(root).execute(f"""
        SELECT COALESCE(SUM(apps), 0), COALESCE(SUM(rev), 0), COALESCE(SUM(apps) FILTER (WHERE gender = 'Male'), 0)
        FROM ({cube.FACT_CUBE_SQL}) c WHERE starts_with(ym, '2025')""").fetchone()
    assert (row["apps"], row["male_apps"], row["non_male_apps"]) == (n, m, n - m)
    assert row["revenue"] == rev
    assert row["out_of_pocket"] == 2500 * m + 4000 * (n - m)
    assert math.isclose(row["co2_saved"], (0.005 * 3 * n + 0.475 * 24 * n) / 1000)
    assert row["revenue_text"] == _text_money(Decimal(rev))
    assert row["savings_text"] == _text_money(Decimal(2500 * m + 4000 * (n - m)))
    hours = 24 * n
    expected = (str((Decimal(hours) / Decimal(1_000_000)).quantize(Decimal("0.01"), ROUND_HALF_UP)) + "M hrs"
                if hours >= 1_000_000 else f"{hours:,} hrs")
    assert row["hours_text"] == expected


def test_impact_kpi_row_empty_slice_is_zero(spark):
    row = cube.impact_kpi_row(spark, data_root("sf0.01"), period="1999").first()
    assert (row["apps"], row["revenue"], row["visits"], row["revenue_text"], row["hours_text"]) == (
        0, 0, 0, "PKR 0.0M", "0 hrs")





@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_district_explorer(spark, dataset):
    root = data_root(dataset)
    assert_query_matches(cube.district_explorer(spark, root), duck(root), cube.DISTRICT_EXPLORER_SQL)


def _components(pairs, ids):
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    by_link = {}
    for i, link in pairs:
        if link in by_link:
            ra, rb = find(i), find(by_link[link])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_link[link] = i
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, dataset):
    root = data_root(dataset)
    con = duck(root)
    nid = reports.national_id_sql("cnic")
    contact = "CASE WHEN length(regexp_replace(contact, '[^0-9]', '', 'g')) = 11 THEN regexp_replace(contact, '[^0-9]', '', 'g') END"
    rows = con.execute(f"""SELECT {nid}, {contact} FROM applications UNION ALL SELECT {nid}, {contact} FROM owners""").fetchall()
    ids = {i for i, _ in rows if i is not None}
    pairs = [(i, c) for i, c in rows if i is not None and c is not None]
    expected = _components(pairs, ids)
    got = citizens.citizen_identity_clusters(spark, root).collect()
    assert len(got) == len(ids)
    for r in got:
        assert (r["cluster_id"], r["cluster_size"]) == expected[r["national_id"]]


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_approx_distinct_within_five_percent(spark, dataset):
    root = data_root(dataset)
    exact = dict(duck(root).execute(f"""
        SELECT COALESCE(d.title, 'Unknown'), COUNT(DISTINCT {reports.national_id_sql('a.cnic')})
        FROM applications a LEFT JOIN districts d ON a.district_id = d.district_id GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_citizens_by_district(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == 0) if v == 0 else abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, dataset):
    root = data_root(dataset)
    con = duck(root)
    days = {}
    for s, d in con.execute(reports._DAYS_SQL + " SELECT COALESCE(s.title, 'Unknown'), d.days FROM days d "
                            "LEFT JOIN services s ON d.service_id = s.id").fetchall():
        days.setdefault(s, []).append(d)
    for r in reports.approx_processing_days_quantiles(spark, root).collect():
        values = sorted(days[r["service"]])
        n = len(values)
        assert r["applications"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def _canonical(v, kind):
    if v is None:
        return "\\N"
    if kind == "bool":
        return "1" if v else "0"
    if kind == "binary":
        return ("0" if v == b"\x00" else "1") if len(v) == 1 else v.hex()
    if kind == "ts":
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if kind == "date":
        return v.isoformat()
    if kind == "float":
        return "nan" if v != v else repr(float(v))
    if kind == "text":
        return v.replace("\\", "\\\\").replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r")
    return str(v)


def test_bulk_text_matches_line_by_line_formatting(spark):
    root = data_root("odd")
    table = pq.read_table(table_path(root, "driving_licences")).to_pylist()
    kinds = {"is_international": "bool", "is_printed": "binary", "photo_digest": "binary", "issue_date": "date",
             "expiry_date": "date", "fee": "float", "created_at": "ts", "updated_at": "ts", "licence_no": "text",
             "holder_cnic": "text", "holder_name": "text", "category": "text", "remarks": "text"}
    cols = list(table[0].keys())
    expected = [(r["id"], "\t".join(_canonical(r[c], kinds.get(c, "int")) for c in cols)) for r in table]
    got = [tuple(r) for r in driving.bulk_text_export(spark, root).collect()]
    assert_same_rows(got, expected)


def test_bulk_text_keeps_null_empty_and_backslash_n_apart(spark):
    # Made-up remarks for the test: NULL, empty text and the two characters \N.
    df = spark.createDataFrame([(1, None), (2, ""), (3, "\\N")], "id bigint, remarks string")
    lines = dict(tuple(r) for r in df.select("id", driving.bulk_line(df).alias("line")).collect())
    assert lines == {1: "1\t\\N", 2: "2\t", 3: "3\t\\\\N"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_license_summary_publish(spark, dataset):
    root = data_root(dataset)
    assert_query_matches(licence_summary.license_summary_publish(spark, root), duck(root),
                         licence_summary.LICENSE_SUMMARY_PUBLISH_SQL)


def test_license_summary_republish_replaces_measures_and_keeps_groups(spark, scratch):
    from permitflow.sources.snapshots import SnapshotTable
    from permitflow.sources.tables import SourceTables
    lic = SourceTables(spark, data_root("sf0.01")).licences
    target = SnapshotTable(spark, scratch + "/summary", licence_summary.SUMMARY_DDL)
    first = licence_summary.publish_summary(lic, target, scratch + "/s1.csv")
    part = lic.where("applied_date >= DATE '2025-01-01'")
    second = licence_summary.publish_summary(part, target, scratch + "/s2.csv")
    assert second.count() == first.count()
    again = licence_summary.publish_summary(part, target, scratch + "/s3.csv")
    assert_same_rows(second.collect(), again.collect())


def test_license_summary_keeps_empty_and_null_districts_apart(spark, scratch):
    from permitflow.sources.snapshots import SnapshotTable
    # Made-up licences: an empty district name and a NULL one are separate groups.
    lic = spark.createDataFrame(
        [(1, "", "Arms", "Issued", Decimal("10.00"), dt.date(2024, 1, 1), dt.date(2024, 1, 3)),
         (2, None, "Arms", "Issued", None, dt.date(2024, 1, 1), None),
         (3, " Kohat", "Arms", "Issued", Decimal("5.00"), None, None)],
        "licence_id bigint, district_name string, license_type string, status string, licensing_fee decimal(15,2), "
        "applied_date date, issued_date date")
    target = SnapshotTable(spark, scratch + "/summary", licence_summary.SUMMARY_DDL)
    rows = {r["district_name"]: r for r in licence_summary.publish_summary(lic, target, scratch + "/s.csv").collect()}
    assert set(rows) == {"", None, " Kohat"}
    assert rows[""]["avg_processing_days"] == Decimal("2.00") and rows[None]["total_fees_collected"] == 0
    assert rows[" Kohat"]["avg_processing_days"] == 0


def test_float_text_of_very_small_and_large_values(spark):
    from pyspark.sql import functions as F

    from permitflow.functions.text import float_text
    expected = {1e-19: "0." + "0" * 18 + "1", 1e21: "1" + "0" * 21 + ".0", -1.25e-5: "-0.0000125", 1.5e7: "15000000.0",
                12345678.5: "12345678.5", 3000.0: "3000.0", 1.7976931348623157e308: "17976931348623157" + "0" * 292 + ".0"}
    df = spark.createDataFrame([(x,) for x in expected], "x double")
    assert dict(df.select("x", float_text(F.col("x"))).collect()) == expected
