"""Study queries: expected-result SQL where the result is exact, brute force otherwise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from epipanel.plans import panels, study
from tests.oracle import check_against_sql, run_sql

CASES = [
    ("band_future_case_rates", study.band_future_case_rates, study.BAND_FUTURE_CASE_RATES_SQL,
     ["vaccination_level"]),
    ("coverage_future_rate_correlation", study.coverage_future_rate_correlation,
     study.COVERAGE_FUTURE_RATE_CORRELATION_SQL, ["continent"]),
    ("band_rate_rollup", study.band_rate_rollup, study.BAND_RATE_ROLLUP_SQL,
     ["level", "continent", "vaccination_level"]),
    ("calendar_lead_panel", study.calendar_lead_panel, study.CALENDAR_LEAD_PANEL_SQL,
     ["location", "date"]),
    ("interpolated_vaccination_panel", study.interpolated_vaccination_panel,
     study.INTERPOLATED_VACCINATION_PANEL_SQL, ["location", "date"]),
    ("asof_coverage_for_cases", study.asof_coverage_for_cases,
     study.ASOF_COVERAGE_FOR_CASES_SQL, ["location", "date"]),
    ("lagged_coverage_outcome_correlation", study.lagged_coverage_outcome_correlation,
     study.LAGGED_COVERAGE_OUTCOME_CORRELATION_SQL, ["lag_days"]),
    ("stringency_reproduction_correlation", study.stringency_reproduction_correlation,
     study.STRINGENCY_REPRODUCTION_CORRELATION_SQL, ["continent"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, keys):
    check_against_sql(job(spark, sf001), sf001, sql, keys, rtol=1e-7, atol=1e-7)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql, keys):
    odd = f"{data_root}/odd"
    check_against_sql(job(spark, odd), odd, sql, keys, rtol=1e-7, atol=1e-7)


def test_regression_matches_least_squares(spark, sf001):
    got = {r["term"]: r for r in study.future_rate_regression(spark, sf001).collect()}
    panel = run_sql(sf001, panels.ONE_SHOT_PANEL_SQL)
    panel = panel[panel.population > 0]
    X = np.column_stack([np.ones(len(panel)), panel.people_vaccinated_per_hundred,
                         panel.new_cases_per_100k])
    y = panel.future_cases_per_100k.to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    for term, b in zip(study.REGRESSION_TERMS, beta):
        assert got[term]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[term]["n"] == len(panel)
        assert got[term]["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_regression_singular_design_gives_nulls(spark):
    rows = [(float(i), 5.0, float(i * 2)) for i in range(5)]
    df = spark.createDataFrame(rows, "people_vaccinated_per_hundred double, "
                               "new_cases_per_100k double, future_cases_per_100k double")
    df = df.withColumn("population", df.people_vaccinated_per_hundred * 0 + 1.0)
    got = study.future_rate_regression_frame(df).collect()
    assert all(r["coefficient"] is None for r in got)


def test_percentiles_within_rank_bound(spark, sf001):
    got = {r["continent"]: r for r in study.approx_case_rate_percentiles(spark, sf001).collect()}
    sql = f"""
      WITH p AS ({panels.LATEST_POPULATION_SQL})
      SELECT d.continent, d.new_cases / p.population * 100000 AS rate
      FROM (SELECT DISTINCT iso_code, date, continent, new_cases FROM covid_daily
            WHERE continent IS NOT NULL AND new_cases IS NOT NULL) d
      JOIN p USING (iso_code) WHERE p.population > 0"""
    rates = run_sql(sf001, sql)
    assert set(got) == set(rates.continent)
    for continent, group in rates.groupby("continent"):
        values = np.sort(group.rate.to_numpy())
        n = len(values)
        assert got[continent]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.ceil(q * n) - math.ceil(0.01 * n))
            hi = min(n, math.ceil(q * n) + math.ceil(0.01 * n))
            assert values[lo - 1] <= got[continent][col] <= values[hi - 1]


def test_weekly_locations_within_five_percent(spark, sf001):
    got = {r["week_start"]: r["reporting_locations"]
           for r in study.approx_weekly_reporting_locations(spark, sf001).collect()}
    exact = run_sql(sf001, """SELECT CAST(date_trunc('week', date) AS DATE) AS w,
                                     count(DISTINCT location) AS n FROM vaccinations GROUP BY 1""")
    assert len(got) == len(exact)
    for w, n in zip(exact.w, exact.n):
        assert abs(got[w.date() if hasattr(w, "date") else w] - n) <= round(0.05 * n)


def test_sample_is_reproducible_and_sized(spark, sf001):
    panel = panels.one_shot_panel(spark, sf001)
    n = panel.count()
    f = 0.05
    a = study.sampled_frame(panel, f, seed=3)
    rows_a = sorted((r["location"], r["date"]) for r in a.select("location", "date").collect())
    rows_b = sorted((r["location"], r["date"]) for r in
                    study.sampled_frame(panel, f, seed=3).select("location", "date").collect())
    assert rows_a == rows_b
    assert len(set(rows_a)) == len(rows_a)
    assert abs(len(rows_a) - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert a.subtract(panel).count() == 0


def test_asof_never_uses_a_later_report(spark):
    # Made-up case rows and reports for the test, one of them revised later.
    daily = spark.createDataFrame(
        [("A", dt.date(2021, 1, d), 1.0) for d in (1, 2, 3, 5)],
        "location string, date date, new_cases double")
    feed = spark.createDataFrame(
        [(1, "A", dt.date(2021, 1, 2), dt.datetime(2021, 1, 9), 10.0),
         (2, "A", dt.date(2021, 1, 4), dt.datetime(2021, 1, 4), 20.0),
         (3, "A", dt.date(2021, 1, 2), dt.datetime(2021, 1, 3), 99.0)],
        "report_id long, location string, date date, published_at timestamp, "
        "people_vaccinated_per_hundred double")
    got = {r["date"].day: (r["coverage"], r["coverage_date"])
           for r in study.asof_coverage_frame(daily, feed).collect()}
    assert got[1] == (None, None)
    assert got[2] == (10.0, dt.date(2021, 1, 2))
    assert got[3] == (10.0, dt.date(2021, 1, 2))
    assert got[5] == (20.0, dt.date(2021, 1, 4))
