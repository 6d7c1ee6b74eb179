"""Quality jobs against expected-result SQL at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import datetime as dt

import pytest

from epipanel.plans import quality as Q
from tests.oracle import check_against_sql

CASES = [
    ("ingest_vaccination_feed", Q.ingest_vaccination_feed, Q.INGEST_VACCINATION_FEED_SQL,
     ["location", "date"]),
    ("quarantine_invalid_reports", Q.quarantine_invalid_reports,
     Q.QUARANTINE_INVALID_REPORTS_SQL, ["report_id"]),
    ("duplicate_report_audit", Q.duplicate_report_audit, Q.DUPLICATE_REPORT_AUDIT_SQL,
     ["location"]),
    ("revision_diff", Q.revision_diff, Q.REVISION_DIFF_SQL, ["location", "date"]),
    ("cumulative_consistency_check", Q.cumulative_consistency_check,
     Q.CUMULATIVE_CONSISTENCY_CHECK_SQL, ["location", "date"]),
    ("negative_counts_report", Q.negative_counts_report, Q.NEGATIVE_COUNTS_REPORT_SQL,
     ["source", "location", "date", "measure"]),
    ("column_completeness_profile", Q.column_completeness_profile,
     Q.COLUMN_COMPLETENESS_PROFILE_SQL, ["table_name", "column_name"]),
    ("outlier_case_spikes", Q.outlier_case_spikes, Q.OUTLIER_CASE_SPIKES_SQL,
     ["location", "date"]),
    ("population_change_audit", Q.population_change_audit, Q.POPULATION_CHANGE_AUDIT_SQL,
     ["location"]),
    ("vaccination_reporting_gaps", Q.vaccination_reporting_gaps,
     Q.VACCINATION_REPORTING_GAPS_SQL, ["location", "gap_start"]),
    ("reporting_latency_stats", Q.reporting_latency_stats, Q.REPORTING_LATENCY_STATS_SQL,
     ["location"]),
    ("case_matrix_header_matching", Q.case_matrix_header_matching,
     Q.CASE_MATRIX_HEADER_MATCHING_SQL, ["table_name", "column_name"]),
    ("source_metadata_consistency", Q.source_metadata_consistency,
     Q.SOURCE_METADATA_CONSISTENCY_SQL, ["problem", "location", "feed_iso_code"]),
    ("world_total_reconciliation", Q.world_total_reconciliation,
     Q.WORLD_TOTAL_RECONCILIATION_SQL, ["date"]),
    ("panel_span_summary", Q.panel_span_summary, Q.PANEL_SPAN_SUMMARY_SQL, ["location"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, keys):
    check_against_sql(job(spark, sf001), sf001, sql, keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql, keys):
    odd = f"{data_root}/odd"
    check_against_sql(job(spark, odd), odd, sql, keys)


def test_validation_rules_apply_in_order(spark):
    # Made-up reports for the test, one per rule plus a valid one.
    ts = dt.datetime(2021, 1, 2, 23, 0)
    rows = [
        (1, "A", "AAA", dt.date(2021, 1, 3), ts, -1.0, 5.0, 9.0, None),
        (2, "A", "AAA", dt.date(2021, 1, 1), ts, -1.0, 5.0, 9.0, None),
        (3, "A", "AAA", dt.date(2021, 1, 1), ts, 10.0, 5.0, 9.0, None),
        (4, "A", "AAA", dt.date(2021, 1, 1), ts, 4.0, 5.0, 1.0, None),
        (5, "A", "AAA", dt.date(2021, 1, 1), ts, None, 5.0, 1.0, None),
    ]
    df = spark.createDataFrame(rows, "report_id long, location string, iso_code string, "
                               "date date, published_at timestamp, total_vaccinations double, "
                               "people_vaccinated double, people_fully_vaccinated double, "
                               "total_boosters double")
    got = {r["report_id"]: r["reason"] for r in Q.quarantine_frame(df).collect()}
    assert got == {1: "date_after_publication", 2: "negative_count",
                   3: "fully_exceeds_vaccinated", 4: "vaccinated_exceeds_total"}
