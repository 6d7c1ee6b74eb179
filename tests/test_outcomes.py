"""The corrected panels against expected-result SQL, and their written tables."""

from __future__ import annotations

import pytest

from epipanel.plans import outcomes
from tests.oracle import check_against_sql

KEYS = ["location", "date"]

CASES = [
    (outcomes.corrected_one_shot_panel, outcomes.CORRECTED_ONE_SHOT_PANEL_SQL, KEYS),
    (outcomes.band_calendar_future_case_rates, outcomes.BAND_CALENDAR_FUTURE_CASE_RATES_SQL,
     ["vaccination_level"]),
    (outcomes.location_day_coverage_panel, outcomes.LOCATION_DAY_COVERAGE_PANEL_SQL, KEYS),
    (outcomes.lagged_fatality_by_coverage, outcomes.LAGGED_FATALITY_BY_COVERAGE_SQL,
     ["vaccination_level"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, keys):
    data = f"{data_root}/{folder}"
    check_against_sql(job(spark, data), data, sql, keys)


def test_panel_is_written_to_the_named_folder(spark, sf0001, scratch):
    panel = outcomes.corrected_one_shot_panel(spark, sf0001, f"{scratch}/panel")
    assert panel.count() == spark.read.parquet(f"{scratch}/panel").count() > 0
