"""Small hand-made cases: paths, file layouts, names and delays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epipanel.functions import metrics, text
from epipanel.plans import reports
from epipanel.sources import csv
from epipanel.streaming import refresh


def test_output_over_an_input_is_refused_for_any_spelling(spark, tmp_path):
    folder = tmp_path / "my données"
    spark.range(3).write.parquet(str(folder))
    read = spark.read.parquet(str(folder))
    for spelling in (str(folder), f"file:{folder}", f"{tmp_path}/my données/", str(tmp_path)):
        with pytest.raises(ValueError):
            csv.csv_sink(read, spelling)
    assert read.count() == 3


def test_names_that_look_like_missing_values_survive_csv(spark, tmp_path):
    rows = spark.createDataFrame([("None", 1.0), ("NA", None), (None, 2.0)], "location string, n double")
    csv.csv_sink(rows, str(tmp_path / "out"))
    back = csv.csv_scan(spark, str(tmp_path / "out"), rows.schema)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in rows.collect()}


def test_delay_counts_parts_of_a_second(spark):
    row = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date").select(metrics.hours_after_day_start(
        F.expr("timestamp_micros(1609632000500000)"), "d")).first()
    assert row[0] > 48.0


def test_header_form_keeps_only_letters_and_digits():
    assert text.header_form_text("Área ²") == "area"


def test_a_batch_shows_only_once_committed(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path / "panel")
    feed, daily = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("vaccinations", "covid_daily"))
    ends = refresh.yearly_boundaries(feed)
    before = refresh.refresh_panel(spark, feed, daily, root, ends, max_batches=1).count()
    # What a stop between writing a batch and committing it leaves behind.
    refresh.read_panel(spark, root).write.parquet(f"{root}/panel/batch-1-stopped")
    assert refresh.read_panel(spark, root).count() == before


def test_vaccine_that_only_aggregates_list_keeps_its_row(spark, sf0001):
    sources = spark.createDataFrame([("AGG_X", "World", ["Zeta"]), ("A1", "Here", ["Eta"])],
                                    "iso_code string, location string, vaccines array<string>")
    got = {r.vaccine: tuple(r)[1:] for r in reports.vaccine_mix_frame(
        sources, spark.read.parquet(f"{sf0001}/vaccinations.parquet")).collect()}
    assert got == {"Zeta": (0, None), "Eta": (1, None)}
