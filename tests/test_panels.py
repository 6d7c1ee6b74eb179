"""The panels against expected-result SQL at sf0.01, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from epipanel.operators.panel import attach_by_key
from epipanel.plans import panels
from tests.oracle import check_against_sql

KEYS = ["location", "date"]

CASES = [
    ("clean_vaccinations", panels.clean_vaccinations, panels.CLEAN_VACCINATIONS_SQL, KEYS),
    ("add_population", panels.add_population, panels.ADD_POPULATION_SQL, KEYS),
    ("combine_case_matrices", panels.combine_case_matrices, panels.COMBINE_CASE_MATRICES_SQL,
     KEYS),
    ("one_shot_panel", panels.one_shot_panel, panels.ONE_SHOT_PANEL_SQL, KEYS),
    ("staged_panel", panels.staged_panel, panels.STAGED_PANEL_SQL, KEYS),
    ("latest_population", panels.latest_population, panels.LATEST_POPULATION_SQL,
     ["location"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, keys):
    check_against_sql(job(spark, sf001), sf001, sql, keys)


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql, keys):
    odd = f"{data_root}/odd"
    check_against_sql(job(spark, odd), odd, sql, keys)


def test_one_shot_panel_moves_its_rows_once(spark, sf0001):
    """Reports and cases are dealt out by location together, also without the recommended settings."""
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "true",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = panels.one_shot_panel(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # The second exchange is that of the populations, one row per location.
    assert plan.count("Exchange hashpartitioning(") == 2, plan


def test_attach_by_key_matches_as_a_left_join(spark):
    left = spark.createDataFrame([("A", 1, 5.0), ("A", 1, 6.0), ("A", 2, 7.0), (None, 1, 8.0)],
                                 "place string, day int, x double")
    right = spark.createDataFrame([("A", 1, 10.0), ("A", 1, 10.0), ("B", 2, 20.0), (None, 1, 30.0)],
                                  "place string, day int, y double")
    got = attach_by_key(left, right, ["place", "day"], ["y"], partition=["place"])
    assert got.columns == ["place", "day", "x", "y"]
    assert {tuple(r) for r in got.collect()} == {
        ("A", 1, 5.0, 10.0), ("A", 1, 6.0, 10.0), ("A", 2, 7.0, None), (None, 1, 8.0, None)}
