"""Effects of coverage against small independent versions."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest

from epipanel.plans import effects, outcomes, reports
from tests.oracle import check_against_sql, run_sql

ROWS = "location string, date date, x double, y double"


def with_dummies(rows: pd.DataFrame) -> tuple[float, float]:
    """Coefficient and clustered error by least squares on one column per location and week."""
    week = pd.to_datetime(rows.date).dt.to_period("W-SUN").astype(str)
    constants = pd.concat([pd.get_dummies(rows.location), pd.get_dummies(week)], axis=1).to_numpy(float)
    left = lambda c: c - constants @ np.linalg.lstsq(constants, c, rcond=None)[0]
    u, v = left(rows.x.to_numpy()), left(rows.y.to_numpy())
    slope = u @ v / (u @ u)
    sums = pd.Series(u * (v - slope * u)).groupby(rows.location.to_numpy()).sum()
    return slope, np.sqrt((sums ** 2).sum()) / (u @ u)


def made_up(areas=12, days=90):
    """Areas with gaps, levels of their own and a common course; the effect of x is -3."""
    draw = np.random.default_rng(4)
    rows = [(f"A{a}", dt.date(2021, 1, 1) + dt.timedelta(d), float(x := min(100, a * 3 + d / 2 + draw.normal())),
             float(500 * a + 40 * np.sin(d / 9) - 3 * x + draw.normal(0, 5)))
            for a in range(areas) for d in range(days) if draw.random() < 0.6]
    return rows


def test_effect_within_areas_equals_least_squares(spark):
    rows = made_up()
    got = effects.within_area_frame(spark.createDataFrame(rows, ROWS)).first()
    slope, error = with_dummies(pd.DataFrame(rows, columns=["location", "date", "x", "y"]))
    assert got.coefficient == pytest.approx(slope, rel=1e-8)
    assert got.standard_error == pytest.approx(error, rel=1e-7)
    assert (got.row_count, got.location_count) == (len(rows), 12)
    moved = [(a, d, x, y + 1000 * (a == "A3") + 300 * (dt.date(2021, 2, 1) <= d <= dt.date(2021, 2, 7)))
             for a, d, x, y in rows]
    again = effects.within_area_frame(spark.createDataFrame(moved, ROWS)).first()
    assert again.coefficient == pytest.approx(got.coefficient, rel=1e-8)


def test_effect_is_unknown_where_constants_tell_coverage(spark):
    rows = [(a, d, 7.0 * (a == "A1") + (d > dt.date(2021, 1, 17)), y) for a, d, _, y in made_up(3, 30)]
    got = effects.within_area_frame(spark.createDataFrame(rows, ROWS)).first()
    assert got.coefficient is None and got.standard_error is None and got.row_count == len(rows)
    nothing = effects.within_area_frame(spark.createDataFrame([], ROWS)).first()
    assert tuple(nothing) == (None, None, 0, 0)


def test_effect_within_areas_on_tables(spark, sf0001):
    got = effects.within_area_coverage_effect(spark, sf0001).first()
    rows = run_sql(sf0001, f"""
      SELECT location, date, people_vaccinated_per_hundred AS x, future_cases_per_100k AS y
      FROM ({outcomes.CORRECTED_ONE_SHOT_PANEL_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL
        AND location IN (SELECT location FROM covid_daily WHERE continent IS NOT NULL)""")
    slope, error = with_dummies(rows)
    assert (got.row_count, got.location_count) == (len(rows), rows.location.nunique())
    assert got.coefficient == pytest.approx(slope, rel=1e-7)
    assert got.standard_error == pytest.approx(error, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matched_days_equal_all_pairs(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    check_against_sql(effects.matched_coverage_comparison(spark, data), data,
                      effects.MATCHED_COVERAGE_COMPARISON_SQL, ["continent"], rtol=1e-8, atol=1e-8)


def test_days_are_sorted_once_per_location(spark, sf0001):
    matched = effects.matched_coverage_comparison(spark, sf0001)
    plan = matched._jdf.queryExecution().executedPlan().toString()
    sorts = re.findall(r"Sort \[location#\d+ ASC NULLS FIRST, .*", plan)
    assert len([s for s in sorts if "__side" in s]) == 1
    assert not [s for s in sorts if ", _w" in s]


@pytest.mark.parametrize("donors", [1, 3, 40, 900])
def test_donor_weights_meet_the_conditions_of_the_minimum(donors):
    draw = np.random.default_rng(donors)
    rates, course = draw.gamma(1, 100, (donors, 26)), draw.gamma(1, 100, 26)
    weights = effects.donor_weights(course, rates)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    slope = 2 * (weights - rates @ (course - weights @ rates))
    used = weights > 0
    # All donors in use have the same slope, and no other has a lower one.
    assert np.ptp(slope[used]) <= 1e-6 * np.abs(slope).max()
    assert slope.min() >= slope[used].max() - 1e-6 * np.abs(slope).max()


def test_areas_against_their_donors(spark, sf001):
    got = {r.location: r for r in effects.synthetic_control_effect(spark, sf001).collect()}
    rates = run_sql(sf001, reports.WEEKLY_CASES_PER_100K_SQL).pivot(
        index="location", columns="week_start", values="cases_per_100k")
    reached = run_sql(sf001, f"""SELECT location, date_40 FROM ({reports.COVERAGE_MILESTONES_SQL})
      WHERE location IN (SELECT location FROM covid_daily WHERE continent IS NOT NULL)""")
    weeks = dict(zip(reached.location, reached.date_40.dt.to_period("W-SUN").dt.start_time))
    expected = 0
    for area, start in weeks.items():
        if pd.isna(start) or area not in rates.index:
            continue
        around = [start + pd.Timedelta(weeks=k) for k in (*range(-26, 0), *range(1, 9))]
        known = rates.reindex(columns=around).dropna()
        others = [a for a in known.index if a in weeks and (
            pd.isna(weeks[a]) or weeks[a] > start + pd.Timedelta(weeks=8))]
        if area not in known.index or not others:
            assert area not in got
            continue
        expected += 1
        before, after = known.loc[others].to_numpy()[:, :26], known.loc[others].to_numpy()[:, 26:]
        own = known.loc[area].to_numpy()
        weights = effects.donor_weights(own[:26], before)
        assert got[area].donor_count == len(others)
        assert got[area].fit_error == pytest.approx(np.sqrt(((own[:26] - weights @ before) ** 2).mean()))
        assert got[area].effect == pytest.approx((own[26:] - weights @ after).mean())
    assert expected == len(got) > 0
