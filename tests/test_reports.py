"""Reports against expected-result SQL at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from epipanel.plans import reports as R
from tests.oracle import check_against_sql

LD = ["location", "date"]
CASES = [
    ("rolling_7day_cases", R.rolling_7day_cases, R.ROLLING_7DAY_CASES_SQL, LD),
    ("peak_case_day", R.peak_case_day, R.PEAK_CASE_DAY_SQL, ["location"]),
    ("weekly_cases_per_100k", R.weekly_cases_per_100k, R.WEEKLY_CASES_PER_100K_SQL,
     ["location", "week_start"]),
    ("week_over_week_change", R.week_over_week_change, R.WEEK_OVER_WEEK_CHANGE_SQL,
     ["location", "week_start"]),
    ("continent_daily_totals", R.continent_daily_totals, R.CONTINENT_DAILY_TOTALS_SQL,
     ["continent", "date"]),
    ("country_daily_totals", R.country_daily_totals, R.COUNTRY_DAILY_TOTALS_SQL,
     ["country", "date"]),
    ("continent_weekly_report", R.continent_weekly_report, R.CONTINENT_WEEKLY_REPORT_SQL,
     ["continent", "week_start"]),
    ("weekly_positivity", R.weekly_positivity, R.WEEKLY_POSITIVITY_SQL,
     ["location", "week_start"]),
    ("hospital_load_per_million", R.hospital_load_per_million,
     R.HOSPITAL_LOAD_PER_MILLION_SQL, LD),
    ("testing_units_summary", R.testing_units_summary, R.TESTING_UNITS_SUMMARY_SQL,
     ["tests_units"]),
    ("case_fatality_ratio", R.case_fatality_ratio, R.CASE_FATALITY_RATIO_SQL, ["location"]),
    ("weekly_doses_by_continent", R.weekly_doses_by_continent,
     R.WEEKLY_DOSES_BY_CONTINENT_SQL, ["continent", "week_start"]),
    ("continent_coverage_daily", R.continent_coverage_daily, R.CONTINENT_COVERAGE_DAILY_SQL,
     ["continent", "date"]),
    ("top_coverage_locations", R.top_coverage_locations, R.TOP_COVERAGE_LOCATIONS_SQL,
     ["continent", "rank"]),
    ("booster_uptake", R.booster_uptake, R.BOOSTER_UPTAKE_SQL, ["location"]),
    ("second_dose_backlog", R.second_dose_backlog, R.SECOND_DOSE_BACKLOG_SQL, ["location"]),
    ("coverage_milestones", R.coverage_milestones, R.COVERAGE_MILESTONES_SQL, ["location"]),
    ("vaccine_usage_counts", R.vaccine_usage_counts, R.VACCINE_USAGE_COUNTS_SQL, ["vaccine"]),
    ("vaccine_mix_coverage", R.vaccine_mix_coverage, R.VACCINE_MIX_COVERAGE_SQL, ["vaccine"]),
    ("source_host_summary", R.source_host_summary, R.SOURCE_HOST_SUMMARY_SQL, ["host"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, keys):
    check_against_sql(job(spark, sf001), sf001, sql, keys, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql, keys):
    odd = f"{data_root}/odd"
    check_against_sql(job(spark, odd), odd, sql, keys, rtol=1e-9, atol=1e-6)
