"""Declared tables and key checks against expected-result SQL, plus injected violations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epipanel.plans import tables
from tests.oracle import check_against_sql

DAY = ["iso_code", "date"]

CASES = [
    ("publish_flat_table", tables.publish_flat_table, tables.PUBLISH_FLAT_TABLE_SQL,
     ["location", "date"]),
    ("build_location_table", tables.build_location_table, tables.BUILD_LOCATION_TABLE_SQL,
     ["iso_code"]),
    ("build_case_stats_table", tables.build_case_stats_table,
     tables.BUILD_CASE_STATS_TABLE_SQL, DAY),
    ("build_testing_stats_table", tables.build_testing_stats_table,
     tables.BUILD_TESTING_STATS_TABLE_SQL, DAY),
    ("build_vaccination_stats_table", tables.build_vaccination_stats_table,
     tables.BUILD_VACCINATION_STATS_TABLE_SQL, DAY),
    ("build_vaccination_derived_table", tables.build_vaccination_derived_table,
     tables.BUILD_VACCINATION_DERIVED_TABLE_SQL, DAY),
    ("check_primary_keys", tables.check_primary_keys, tables.CHECK_PRIMARY_KEYS_SQL,
     ["table_name", "iso_code", "date"]),
    ("check_foreign_keys", tables.check_foreign_keys, tables.CHECK_FOREIGN_KEYS_SQL,
     ["table_name", "iso_code"]),
    ("load_keyed_tables", tables.load_keyed_tables, tables.LOAD_KEYED_TABLES_SQL, ["table_name"]),
    ("latest_vaccination_snapshot", tables.latest_vaccination_snapshot,
     tables.LATEST_VACCINATION_SNAPSHOT_SQL, ["location"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, keys):
    check_against_sql(job(spark, sf001), sf001, sql, keys)


def test_loading_twice_leaves_the_same_tables(spark, sf0001, scratch):
    first, second = (tables.load_keyed_tables(spark, sf0001, f"{scratch}/db").collect()
                     for _ in range(2))
    assert first == second and len(first) == 5
    stats = spark.read.parquet(f"{scratch}/db/vaccination_stats")
    assert stats.count() == stats.select(*DAY).distinct().count() == first[3]["loaded_rows"]


def test_rows_of_unknown_areas_are_kept_apart(spark, sf0001, scratch):
    feed, daily = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("vaccinations", "covid_daily"))
    reporting = feed.join(daily, "iso_code", "left_semi").agg({"iso_code": "min"}).first()[0]
    feed.write.parquet(f"{scratch}/in/vaccinations.parquet")
    daily.where(daily.iso_code != reporting).write.parquet(f"{scratch}/in/covid_daily.parquet")
    report = {r["table_name"]: r for r in tables.load_keyed_tables(
        spark, f"{scratch}/in", f"{scratch}/db").collect()}
    areas = spark.read.parquet(f"{scratch}/db/location").select("iso_code")
    for name in ("vaccination_stats", "vaccination_derived_stats"):
        loaded = spark.read.parquet(f"{scratch}/db/{name}")
        apart = spark.read.parquet(f"{scratch}/db/rejected/{name}")
        assert loaded.join(areas, "iso_code", "left_anti").count() == 0
        assert apart.join(areas, "iso_code", "left_semi").count() == 0
        assert apart.count() == report[name]["rejected_rows"] > 0 and apart.columns == loaded.columns


@pytest.mark.parametrize("job", [tables.build_location_table, tables.build_case_stats_table,
                                 tables.build_testing_stats_table,
                                 tables.build_vaccination_stats_table,
                                 tables.build_vaccination_derived_table])
def test_tables_are_written(spark, sf0001, scratch, job):
    written = job(spark, sf0001, f"{scratch}/out")
    assert written.inputFiles()[0].startswith("file:") and scratch in written.inputFiles()[0]
    assert written.count() == job(spark, sf0001).count() > 0


def test_primary_key_check_reports_injected_violations(spark):
    # Made-up keys for the test: a repeat, a null code and a null date.
    rows = [("AAA", dt.date(2021, 1, 1)), ("AAA", dt.date(2021, 1, 1)),
            ("AAA", dt.date(2021, 1, 2)), (None, dt.date(2021, 1, 3)),
            ("BBB", None)]
    df = spark.createDataFrame(rows, "iso_code string, date date")
    got = {tuple(r) for r in tables.primary_key_violations(df, "t").collect()}
    assert got == {("t", "AAA", dt.date(2021, 1, 1), 2), ("t", None, dt.date(2021, 1, 3), 1),
                   ("t", "BBB", None, 1)}


def test_foreign_key_check_reports_orphans(spark):
    fact = spark.createDataFrame([("AAA",), ("ZZZ",), ("ZZZ",), ("aaa",), (None,)],
                                 "iso_code string")
    dim = spark.createDataFrame([("AAA",)], "iso_code string")
    got = {tuple(r) for r in tables.foreign_key_orphans(fact, dim, "f").collect()}
    assert got == {("f", "ZZZ", 2), ("f", "aaa", 1)}


def test_declared_length_fails_the_job(spark):
    from epipanel.functions.metrics import check_max_length
    df = spark.createDataFrame([("x" * 11,)], "iso_code string")
    with pytest.raises(Exception, match="longer than 10"):
        df.select(check_max_length("iso_code", 10, "iso_code")).collect()


def test_flat_table_recomputes_generated_columns(spark):
    panel = spark.createDataFrame(
        [("A", dt.date(2021, 1, 3), 400.0, 0.0, 500.0, 0.0, 0.0, 0.0, 0.0, 1000.0, 0.0, 3.0,
          600.0, 100.0, "Low (<40%)", 0.0, 0.0, 0.0),
         ("B", dt.date(2021, 1, 1), 10.5, 0.0, 10.0, 10.0, 69.99, 0.0, 0.0, 0.0, 7.0, 7.0,
          0.0, 30.01, "Medium (40–69%)", 0.0, 0.0, 0.0)],
        ", ".join(f"{c} {'string' if c in ('location', 'vaccination_level') else 'date' if c == 'date' else 'double'}"
                  for c in tables.FLAT_COLUMNS))
    got = {r["location"]: r for r in tables.publish_flat_table_frame(panel).collect()}
    assert got["A"]["unvaccinated"] == 600 and got["A"]["unvaccinated_per_hundred"] == 60.0
    assert got["B"]["people_vaccinated"] == 11
    assert got["B"]["unvaccinated"] == -11 and got["B"]["unvaccinated_per_hundred"] is None
