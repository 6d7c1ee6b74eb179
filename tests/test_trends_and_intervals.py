"""Trend breaks, forecasts and intervals against small independent versions."""

from __future__ import annotations

import datetime as dt
import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from epipanel.plans import effects, outcomes, trends, uncertainty
from epipanel.sources import tables as S
from tests.oracle import assert_same_rows, run_sql

MONDAY = dt.date(2021, 1, 4)


def every_cut(x, y):
    """The cheapest cut found by trying all of them."""
    def misfit(i, j):
        if j - i < 2:
            return 0
        line = np.polyfit(x[i:j], y[i:j], 1)
        return ((y[i:j] - np.polyval(line, x[i:j])) ** 2).sum()

    found = []
    for count in range(len(x) // 4):
        for breaks in itertools.combinations(range(4, len(x) - 3), count):
            runs = list(itertools.pairwise((0, *breaks, len(x))))
            if all(j - i >= 4 for i, j in runs):
                found.append((round(sum(4 + misfit(i, j) for i, j in runs), 8), count, breaks, runs))
    return min(found)[3] if found else [(0, len(x))]


def test_cuts_equal_the_best_of_all():
    draw = np.random.default_rng(5)
    for size in [*range(1, 18)] * 3:
        x = np.sort(draw.choice(30, size, replace=False)).astype(float)
        y = np.round(draw.normal(0, 3, size).cumsum(), 1) * (draw.random() < 0.8)
        assert trends.split_trend(x, y) == every_cut(x, y)


def test_a_task_holds_the_weeks_of_one_location_at_a_time(monkeypatch):
    monkeypatch.setattr(trends, "split_trend", lambda x, y: [(0, len(x))])
    weeks = [{"week": n, "level": n / 2} for n in range(160)]
    batch = pa.RecordBatch.from_pylist([{"location": str(n), "weeks": weeks} for n in range(1000)])
    tracemalloc.start()
    try:
        found = next(trends._split_series(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.column("slope").to_pylist() == pytest.approx([0.5] * 1000)
    assert most < 4_000_000


def test_trends_of_a_made_up_epidemic(spark):
    cases = [10 * 2 ** n - 1 for n in range(8)] + [1280 / 2 ** n - 1 for n in range(1, 9)]
    rows = [("A", MONDAY + dt.timedelta(7 * n), float(c)) for n, c in enumerate(cases)]
    rows += [("B", MONDAY, -5.0), ("C", MONDAY, None)]
    weekly = spark.createDataFrame(rows, "location string, week_start date, weekly_new_cases double")
    got = [tuple(r) for r in trends.trend_breaks_frame(weekly).orderBy("location", "trend").collect()]
    assert [r[:2] for r in got] == [("A", 1), ("A", 2), ("B", 1)]
    assert got[0][2] == MONDAY and got[1][3] == MONDAY + dt.timedelta(7 * 15)
    assert got[0][5] == pytest.approx(100) and got[1][5] == pytest.approx(-50)
    assert got[0][4] + got[1][4] == 16 and got[2][4:] == (1, None)


def test_forecasts_add_up_and_beat_repeating_the_last_week(spark, sf001):
    got = trends.reconciled_case_forecast(spark, sf001).toPandas()
    assert got.forecast.notna().all() and (got.forecast >= 0).all()
    key = ["origin", "horizon"]
    sums = got.groupby(["level", *key]).forecast.sum().unstack(0)
    assert np.allclose(sums["area"], sums["all"]) and np.allclose(sums["continent"], sums["all"])
    week = got[got.horizon == 1].assign(origin=lambda r: r.origin + dt.timedelta(7)).rename(
        columns={"actual": "last"})[["origin", "level", "name", "last"]]
    both = got.merge(week, on=["origin", "level", "name"]).dropna()
    misses = both.assign(own=abs(both.forecast - both.actual), naive=abs(both["last"] - both.actual))
    for _, level in misses.groupby("level"):
        assert level.own.sum() < 0.9 * level.naive.sum()
    span = run_sql(sf001, "SELECT min(date) AS lo, max(date) AS hi FROM covid_daily").iloc[0]
    first = span.lo.date() + dt.timedelta(-span.lo.weekday() % 7 + 25 * 7)
    last = span.hi.date() - dt.timedelta((span.hi.weekday() + 1) % 7 + 6)
    assert (got.origin.min(), got.origin.max()) == (first, last)
    assert got[got.actual.isna()].origin.min() == last - dt.timedelta(21)


def test_later_cases_do_not_change_a_forecast(spark, sf0001):
    daily = S.read_daily(spark, sf0001)
    areas = effects.area_continents(daily)
    cut = dt.date(2021, 6, 6)
    early = trends.reconciled_forecast_frame(daily.where(daily.date <= cut), areas).toPandas()
    whole = trends.reconciled_forecast_frame(daily, areas).toPandas()
    whole = whole[whole.origin <= early.origin.max()]
    key = ["origin", "level", "name", "horizon"]
    assert_same_rows(early.drop(columns="actual"), whole.drop(columns="actual"), key)


def test_intervals_cover_the_middle_of_all_draws(spark):
    # Made-up locations: 30 in both bands, some in one, with unlike numbers of rows.
    draw = np.random.default_rng(6)
    rows = [(f"L{n}", band, float(draw.gamma(2, 50 + 40 * high)))
            for n in range(30) for high, band in enumerate((uncertainty.BANDS[0], uncertainty.BANDS[2]))
            if n % 5 or high for _ in range(1 + n % 4)]
    panel = spark.createDataFrame([*rows, ("X", None, 5.0), ("Y", uncertainty.BANDS[1], None)],
                                  "location string, vaccination_level string, future_cases_per_100k double")
    got = {r.vaccination_level: r for r in uncertainty.band_intervals_frame(panel).collect()}
    assert set(got) == {uncertainty.BANDS[0], uncertainty.BANDS[2]}
    sums = np.zeros((30, 2, 2))
    for name, band, rate in rows:
        sums[int(name[1:]), int(band == uncertainty.BANDS[2])] += rate, 1
    drawn = sums[draw.integers(0, 30, (40_000, 30))].sum(axis=1)
    means = drawn[:, :, 0] / drawn[:, :, 1]
    low, high = got[uncertainty.BANDS[0]], got[uncertainty.BANDS[2]]
    assert (low.difference, low.difference_lower, low.difference_upper) == (0, 0, 0)
    for values, lower, upper in ((means[:, 0], low.lower, low.upper), (means[:, 1], high.lower, high.upper),
                                 (means[:, 1] - means[:, 0], high.difference_lower, high.difference_upper)):
        assert 0.01 < (values < lower).mean() < 0.04 and 0.01 < (values > upper).mean() < 0.04


def test_intervals_do_not_depend_on_blocks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(uncertainty, "LOCATIONS_PER_TASK", 3)
    got = {r.vaccination_level: r for r in uncertainty.band_rate_intervals(spark, sf0001).collect()}
    means = run_sql(sf0001, outcomes.BAND_CALENDAR_FUTURE_CASE_RATES_SQL)
    assert set(got) == set(means.vaccination_level)
    for r in means.itertuples():
        own = got[r.vaccination_level]
        assert own.mean_future_cases_per_100k == pytest.approx(r.mean_future_cases_per_100k)
        assert own.lower <= own.mean_future_cases_per_100k <= own.upper
