"""The CSV source: what is missing, what is inferred, what fails, and how files are split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from epipanel.plans import panels
from epipanel.sources.csv import csv_scan

# Made-up rows: tokens that mean a missing number, but are names in a text column.
ROWS = """\
name,count,rate,day,empty,code
NA,12,1.5,2021-01-01,,007
None,NA,NaN,2021-01-02,NA,n/a
"St. X, ""North"" ",,2e3,,NaN,12
,-3,.5,2021-01-04,,
"""


@pytest.fixture()
def file(tmp_path):
    def write(text):
        (tmp_path / "rows.csv").write_text(text, encoding="utf-8")
        return f"{tmp_path}/rows.csv"
    return write


def test_types_are_inferred_from_every_row(spark, file):
    got = csv_scan(spark, file(ROWS), date_columns=("day",))
    assert [f.dataType for f in got.schema] == [T.StringType(), T.LongType(), T.DoubleType(),
                                                T.DateType(), T.DoubleType(), T.StringType()]
    assert [tuple(r) for r in got.collect()] == [
        ("NA", 12, 1.5, dt.date(2021, 1, 1), None, "007"),
        ("None", None, None, dt.date(2021, 1, 2), None, "n/a"),
        ('St. X, "North" ', None, 2000.0, None, None, "12"), (None, -3, 0.5, dt.date(2021, 1, 4), None, None)]


@pytest.mark.parametrize("field", ["None", "N/A", "null", "#N/A", "nan", "-", "12d", "1,5"])
def test_other_tokens_are_no_numbers(spark, file, field):
    schema = T.StructType([T.StructField("count", T.DoubleType())])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|unreadable number"):
        csv_scan(spark, file(f'name,count\nA,"{field}"\n'), schema).collect()


@pytest.mark.parametrize("field,message", [("NA", "CAST_INVALID_INPUT"), ("soon", "CAST_INVALID_INPUT"),
                                           ("", "missing date")])
def test_unreadable_or_missing_days_fail(spark, file, field, message):
    schema = T.StructType([T.StructField("date", T.DateType(), nullable=False)])
    with pytest.raises(Exception, match=message):
        csv_scan(spark, file(f"name,date\nA,{field}\n"), schema).collect()


def test_a_large_file_is_read_by_many_tasks(spark, file):
    path = file("name,count\n" + "".join(f'"Area, {n}",{n}\n' for n in range(60_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        rows = csv_scan(spark, path)
        assert rows.rdd.getNumPartitions() >= 4
        assert rows.agg({"count": "sum"}).first()[0] == sum(range(60_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_breaks_in_fields(spark, file):
    got = csv_scan(spark, file('name,note\nA,"two\nlines"\n'), line_breaks=True).collect()
    assert [tuple(r) for r in got] == [("A", "two\nlines")]


def test_rows_without_location_have_no_population(spark):
    daily = spark.createDataFrame(
        [(None, dt.date(2021, 1, 2), 5.0), ("A", dt.date(2021, 1, 1), 7.0), ("A", dt.date(2021, 1, 2), None)],
        "location string, date date, population double")
    assert [tuple(r) for r in panels.latest_population_frame(daily).collect()] == [
        ("A", 7.0, dt.date(2021, 1, 1))]
