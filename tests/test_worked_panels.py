"""Panels over a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import pytest

from epipanel.plans import panels

# Out of order, without 4 January, with one unwanted column and two optional ones missing.
VACCINATIONS = """\
location,iso_code,date,people_vaccinated,people_fully_vaccinated,total_vaccinations,daily_vaccinations,people_vaccinated_per_hundred
A,AAA,2021-01-05,700,300,1000,150,70.0
A,AAA,2021-01-01,,,,,
A,AAA,2021-01-02,400,100,500,500,40.0
A,AAA,2021-01-03,,,,200,
A,AAA,2021-01-06,1010,,1310,310,101.0
B,BBB,2021-01-01,10,,10,10,69.99
NA,CCC,2021-01-01,5,,5,5,39.99
"""
# The last known population of A is neither its first nor its largest.
DAILY = """\
location,date,population,new_cases,total_cases
A,2021-01-01,1100,1,1
A,2021-01-02,1000,2,3
A,2021-01-03,,NA,3
A,2021-01-04,,4,7
A,2021-01-05,,5,12
B,2021-01-01,,7,7
NA,2021-01-01,0,3,3
"""
SHOWN = ["people_vaccinated", "population", "new_cases", "unvaccinated", "unvaccinated_per_hundred",
         "vaccination_level", "new_cases_per_100k"]
LOW, MEDIUM, HIGH = "Low (<40%)", "Medium (40–69%)", "High (>=70%)"
PANEL = {
    ("A", 1): (0, 1000, 1, 1000, 100, LOW, 100),
    ("A", 2): (400, 1000, 2, 600, 60, MEDIUM, 200),
    ("A", 3): (400, 1000, 0, 600, 100, LOW, 0),
    ("A", 5): (700, 1000, 5, 300, 30, HIGH, 500),
    ("A", 6): (1010, 1000, 0, -10, -1, HIGH, 0),
    ("B", 1): (10, 0, 7, 0, 30.01, MEDIUM, 0),
    ("NA", 1): (5, 0, 3, -5, 60.01, LOW, 0),
}


@pytest.fixture()
def files(tmp_path):
    (tmp_path / "vaccinations.csv").write_text(VACCINATIONS, encoding="utf-8")
    (tmp_path / "daily.csv").write_text(DAILY, encoding="utf-8")
    return tmp_path


def test_panel_from_csv_files(spark, files):
    got = panels.one_shot_panel_from_csv(spark, f"{files}/vaccinations.csv", f"{files}/daily.csv",
                                         f"{files}/panel")
    assert "total_vaccinations_per_hundred" not in got.columns
    rows = {(r["location"], r["date"].day): r for r in got.collect()}
    assert rows.keys() == PANEL.keys()
    for key, expected in PANEL.items():
        assert [rows[key][c] for c in SHOWN] == [
            x if isinstance(x, str) else pytest.approx(x, abs=1e-9) for x in expected], key


def test_look_ahead_counts_rows(spark, files):
    kinds = "location string, iso_code string, date date, " + ", ".join(
        f"{c} double" for c in VACCINATIONS.split("\n")[0].split(",")[3:])
    feed = spark.read.csv(f"{files}/vaccinations.csv", kinds, header=True)
    daily = spark.read.csv(f"{files}/daily.csv", "location string, date date, population double, "
                           "new_cases double, total_cases double", header=True, nullValue="NA")
    got = panels.one_shot_panel_frame(feed, daily, lead=2).where("location = 'A'")
    ahead = {r["date"].day: r["future_new_cases"] for r in got.collect()}
    assert ahead == {1: 0, 2: 5, 3: 0, 5: 0, 6: 0}


@pytest.mark.parametrize("old,new", [("people_vaccinated,", "vaccinated,"), ("2021-01-05", "soon"),
                                     ("1310", "many")])
def test_missing_column_or_unreadable_value_fails(spark, files, old, new):
    (files / "vaccinations.csv").write_text(VACCINATIONS.replace(old, new, 1), encoding="utf-8")
    with pytest.raises(Exception, match="missing columns|CAST_INVALID_INPUT|CANNOT_PARSE"):
        panels.one_shot_panel_from_csv(spark, f"{files}/vaccinations.csv",
                                       f"{files}/daily.csv").collect()
