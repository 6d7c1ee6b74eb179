"""Publishing: CSV round trip and order, refusal of an input folder, partitions."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pytest

from epipanel.plans import panels, publish
from epipanel.sources import csv as C
from tests.oracle import assert_same_rows, run_sql


def test_panel_csv_round_trip_and_order(spark, sf0001, tmp_path):
    out = str(tmp_path / "csv")
    back = publish.export_panel_csv(spark, sf0001, output=out)
    assert_same_rows(back.toPandas(), run_sql(sf0001, panels.ONE_SHOT_PANEL_SQL),
                     ["location", "date"])
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    frames = [pd.read_csv(p, keep_default_na=False, dtype=str) for p in parts]
    rows = pd.concat(frames)
    assert list(rows.columns) == panels.ONE_SHOT_COLUMNS
    keys = list(zip(rows.location, rows.date))
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))
    assert any("–" in v for v in rows.vaccination_level)


def test_csv_quotes_nulls_and_tokens(spark, tmp_path):
    # Made-up rows for the test: a comma, a quote, an en dash, a null and a 12.0 count.
    df = spark.createDataFrame(
        [("St. X, North", dt.date(2021, 1, 1), 12.0, 'say "hi"'),
         ("Medium – band", dt.date(2021, 1, 2), None, None)],
        "location string, date date, count double, note string")
    out = str(tmp_path / "q")
    C.csv_sink(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert '"St. X, North"' in text and '"say ""hi"""' in text
    back = C.csv_scan(spark, out, publish.T.StructType([
        publish.T.StructField("note", publish.T.StringType()),
        publish.T.StructField("count", publish.T.LongType()),
        publish.T.StructField("location", publish.T.StringType()),
        publish.T.StructField("date", publish.T.DateType())]))
    got = {r["location"]: r for r in back.collect()}
    assert got["St. X, North"]["count"] == 12 and got["St. X, North"]["note"] == 'say "hi"'
    assert got["Medium – band"]["count"] is None and got["Medium – band"]["note"] is None


def test_output_that_is_an_input_is_refused(spark, tmp_path):
    src = str(tmp_path / "in")
    spark.range(3).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError, match="also an input"):
        C.csv_sink(df, src)
    assert spark.read.parquet(src).count() == 3


def test_partitioned_panel_reads_one_partition(spark, sf0001, tmp_path):
    out = str(tmp_path / "parts")
    table = publish.publish_partitioned_panel(spark, sf0001, output=out)
    expected = run_sql(sf0001, publish.PUBLISH_PARTITIONED_PANEL_SQL)
    assert_same_rows(table.toPandas(), expected, ["location", "date"])
    some = expected.dropna(subset=["continent"]).iloc[0]
    one = spark.read.parquet(f"{out}/continent={some.continent}/year={some.year}")
    want = expected[(expected.continent == some.continent) & (expected.year == some.year)]
    assert one.count() == len(want)
    nulls = publish.read_partitioned_panel(spark, out).where("continent IS NULL").count()
    assert nulls == expected.continent.isna().sum()


def test_wide_export_round_trips_the_daily_values(spark, sf0001):
    wide = publish.export_case_matrices_wide(spark, sf0001)
    long = wide.unpivot(["measure", "date"], [c for c in wide.columns
                                              if c not in ("measure", "date")], "form", "value")
    got = long.where("value IS NOT NULL").count()
    expected = run_sql(sf0001, """
        SELECT count(*) FILTER (WHERE new_cases IS NOT NULL)
             + count(*) FILTER (WHERE total_cases IS NOT NULL) AS n
        FROM (SELECT DISTINCT location, date, new_cases, total_cases FROM covid_daily)""")
    assert got == expected.n[0]


def test_wide_rows_are_built_apart_and_hold_each_cell(spark):
    """Made-up areas, with a repeated row, an unknown value and a day without a row."""
    day = dt.date(2021, 3, 1)
    later = dt.date(2021, 3, 2)
    daily = spark.createDataFrame(
        [("B b", day, 2.0, None), ("Á a", day, 1.0, 10.0), ("Á a", day, 1.0, 10.0), ("Á a", later, -3.0, 7.0)],
        "location string, date date, new_cases double, total_cases double")
    wide = publish.case_matrices_wide_frame(daily)
    assert wide.columns == ["measure", "date", "a_a", "b_b"]
    assert sorted(map(tuple, wide.collect()), key=lambda r: r[:2]) == [
        ("new_cases", day, 1.0, 2.0), ("new_cases", later, -3.0, None),
        ("total_cases", day, 10.0, None), ("total_cases", later, 7.0, None)]
    # No hash table of wide rows: it would grow with the areas times the days.
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "pivotfirst" not in plan.lower()
