"""The feed as of past days, and areas compared: against expected-result SQL and worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from epipanel.plans import areas, history
from epipanel.sources import tables as S
from tests.oracle import assert_same_rows, check_against_sql

CASES = [
    (history.panel_as_known_on, history.PANEL_AS_KNOWN_ON_SQL, ["location", "date"]),
    (history.reporting_delay_nowcast, history.REPORTING_DELAY_NOWCAST_SQL, ["date"]),
    (areas.time_to_coverage_survival, areas.TIME_TO_COVERAGE_SURVIVAL_SQL, ["continent", "threshold", "day"]),
    (areas.area_profile_correlations, areas.AREA_PROFILE_CORRELATIONS_SQL, ["measure", "outcome"]),
]
REPORTS = "report_id long, location string, date date, published_at timestamp, {} double"


def day(n):
    return dt.date(2021, 1, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, keys):
    data = f"{data_root}/{folder}"
    check_against_sql(job(spark, data), data, sql, keys)


def test_known_coverage_follows_publication(spark):
    # Made-up reports: day 3 comes late, day 2 is revised to 12 and then withdrawn.
    at = lambda n, hour=12: dt.datetime(2021, 1, n, hour)
    feed = spark.createDataFrame([
        (1, "A", day(1), at(1), 5.0), (2, "A", day(2), at(2), 10.0), (3, "A", day(2), at(4), 12.0),
        (4, "A", day(2), at(6), None), (5, "A", day(3), at(8), 20.0), (6, "A", day(9), at(7), 40.0)],
        REPORTS.format("people_vaccinated_per_hundred"))
    daily = spark.createDataFrame([("A", day(n)) for n in range(1, 11)], "location string, date date")
    rows = history.known_on_frame(daily, feed).orderBy("date").collect()
    assert [r.known_coverage for r in rows] == [5, 10, 10, 12, 12, 5, 5, 20, 40, 40]
    assert [r.coverage for r in rows] == [5, 5, 20, 20, 20, 20, 20, 20, 40, 40]
    assert rows[8].known_level == "Medium (40–69%)" and rows[8].known_coverage_date == day(9)


def test_later_publications_do_not_change_a_nowcast(spark, sf0001):
    feed, daily = S.read_feed(spark, sf0001), S.read_daily(spark, sf0001)
    as_of = dt.date(2021, 9, 1)
    places = history.area_continents(daily)
    cut = feed.where(feed.published_at < dt.datetime(2021, 9, 2))
    whole = history.nowcast_frame(feed, places, as_of).toPandas()
    assert len(whole) and (whole.expected_doses >= 0).all()
    assert_same_rows(history.nowcast_frame(cut, places, as_of).toPandas(), whole, ["date"])


def test_nowcast_of_a_day_half_reported(spark):
    # Made-up reports: each day's second half comes two days late, as the last day's will.
    rows = [(2 * n + late, f"P{late}", day(n), dt.datetime(2021, 1, n + 2 * late, 9), 50.0)
            for n in range(1, 9) for late in (0, 1)]
    feed = spark.createDataFrame(rows, REPORTS.format("daily_vaccinations"))
    places = spark.createDataFrame([("P0",), ("P1",)], "location string")
    got = {r.date.day: r for r in history.nowcast_frame(feed, places, day(9)).collect()}
    assert {n: r.reported_doses for n, r in got.items()} == {8: 50, **{n: 100 for n in range(1, 8)}}
    assert {r.expected_doses for r in got.values()} == {100}
