"""Operational, register and inventory reports against the reference SQL."""

from __future__ import annotations

import pytest

from permitflow.plans import citizens, inventory, registers, reports, waiting
from tests.compare import assert_query_matches
from tests.conftest import data_root, duck

CASES = [
    (reports.gender_breakdown, reports.GENDER_BREAKDOWN_SQL),
    (reports.current_status_distribution, reports.CURRENT_STATUS_DISTRIBUTION_SQL),
    (reports.processing_days_by_service, reports.PROCESSING_DAYS_BY_SERVICE_SQL),
    (reports.unpaid_backlog_aging, reports.UNPAID_BACKLOG_AGING_SQL),
    (reports.department_workload, reports.DEPARTMENT_WORKLOAD_SQL),
    (reports.voucher_collection_by_mode, reports.VOUCHER_COLLECTION_BY_MODE_SQL),
    (reports.paid_status_anomalies, reports.PAID_STATUS_ANOMALIES_SQL),
    (reports.orphan_history_rows, reports.ORPHAN_HISTORY_ROWS_SQL),
    (reports.applicant_age_bands, reports.APPLICANT_AGE_BANDS_SQL),
    (reports.repeat_applicants, reports.REPEAT_APPLICANTS_SQL),
    (reports.late_history_rows, reports.LATE_HISTORY_ROWS_SQL),
    (reports.service_target_attainment, reports.SERVICE_TARGET_ATTAINMENT_SQL),
    (waiting.status_waiting_times, waiting.STATUS_WAITING_TIMES_SQL),
    (citizens.citizen_service_profile, citizens.CITIZEN_SERVICE_PROFILE_SQL),
    (registers.arms_flag_coverage, registers.ARMS_FLAG_COVERAGE_SQL),
    (registers.arms_approval_funnel, registers.ARMS_APPROVAL_FUNNEL_SQL),
    (registers.arms_print_turnaround, registers.ARMS_PRINT_TURNAROUND_SQL),
    (registers.driving_expiry_due, registers.DRIVING_EXPIRY_DUE_SQL),
    (registers.licence_date_anomalies, registers.LICENCE_DATE_ANOMALIES_SQL),
    (registers.license_summary_basic, registers.LICENSE_SUMMARY_BASIC_SQL),
    (registers.current_owner_conflicts, registers.CURRENT_OWNER_CONFLICTS_SQL),
    (registers.party_mismatch_report, registers.PARTY_MISMATCH_REPORT_SQL),
    (registers.cross_system_citizens, registers.CROSS_SYSTEM_CITIZENS_SQL),
    (registers.first_rows_by_key, registers.FIRST_ROWS_BY_KEY_SQL),
    (inventory.key_profile, inventory.KEY_PROFILE_SQL),
    (inventory.source_row_counts, inventory.SOURCE_ROW_COUNTS_SQL),
    (inventory.duplicate_key_report, inventory.DUPLICATE_KEY_REPORT_SQL),
    (inventory.table_schema_listing, inventory.TABLE_SCHEMA_LISTING_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, query, sql):
    root = data_root(dataset)
    assert_query_matches(query(spark, root), duck(root), sql, rel=1e-9, abs_tol=1e-6)


def test_waiting_times_of_few_stays(spark, scratch):
    # Ten stays of 1 to 10 days in status 1, one of them still open in status 2.
    day = waiting.MICROS_PER_DAY
    rows = [(i, 1, i * day) for i in range(1, 11)] + [(11, 2, None)]
    out = waiting.waiting_times(spark.createDataFrame(rows, "id bigint, status_id int, micros bigint"), scratch + "/s", len(rows))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 5.5, 5.5, 9.0, 0), (2, 0, None, None, None, 1)]


def test_late_rows_across_buckets_and_gaps_in_ids(spark, scratch):
    day = "timestamp_ntz'2024-01-{:02d} 00:00:00'"
    times = {1: 5, 2: 6, 1_000_000_000: 3, 1_000_000_001: 7, 1_000_000_002: 6}
    rows = " UNION ALL ".join(f"SELECT {i}L AS id, 1L AS application_id, {day.format(d)} AS created_at" for i, d in times.items())
    spark.sql(rows).write.parquet(scratch + "/application_histories.parquet")
    late = {r["id"]: r["lateness_seconds"] for r in reports.late_history_rows(spark, scratch, rows_per_bucket=2).collect()}
    assert late == {1_000_000_000: 3 * 86400, 1_000_000_002: 86400}
    spark.sql(rows).limit(0).write.mode("overwrite").parquet(scratch + "/application_histories.parquet")
    assert reports.late_history_rows(spark, scratch).count() == 0
