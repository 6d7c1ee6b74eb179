"""Publishing the panel and the case matrices for downstream readers."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.text import header_form
from epipanel.operators.panel import q, sort_panel
from epipanel.plans import panels
from epipanel.plans.reports import location_continents
from epipanel.session import fresh_dir
from epipanel.sources import csv as C
from epipanel.sources import tables as S

PANEL_SCHEMA = T.StructType(
    [T.StructField("location", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.StringType() if c == "vaccination_level" else T.DoubleType())
       for c in panels.ONE_SHOT_COLUMNS[2:]])

PARTITIONED_SCHEMA = T.StructType(PANEL_SCHEMA.fields + [
    T.StructField("continent", T.StringType()), T.StructField("year", T.IntegerType())])


def export_panel_csv_frame(panel: DataFrame, output: str) -> None:
    """Write the panel as headed CSV files, ordered by location then date.

    The global sort range-partitions the rows, so part files in name order
    hold consecutive key ranges; no single task sorts everything.
    """
    C.refuse_input_overlap(panel, output)
    C.csv_sink(sort_panel(panel), output)


def with_continent_and_year(panel: DataFrame, daily: DataFrame) -> DataFrame:
    return panel.join(location_continents(daily), "location", "left").withColumn(
        "year", F.year("date"))


def publish_partitioned_frame(panel: DataFrame, daily: DataFrame, output: str) -> None:
    """Write the panel partitioned by continent then year, replacing the folder.

    Rows are rebalanced by partition value, which leaves few files; a value
    with a large share of the data is split over several tasks.
    """
    rows = with_continent_and_year(panel, daily).hint("rebalance", "continent", "year")
    C.refuse_input_overlap(rows, output)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("continent", "year").parquet(output))


def read_partitioned_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path)


def _wide_row(width: int):
    """Aggregate: the values at their places in a row of ``width`` cells, null where there is none.

    Repeated rows agree in their values, so the largest is the value itself.  NaN
    stands for null within pandas, and Spark reads it back as such.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def row(place: pd.Series, value: pd.Series) -> np.ndarray:
        cells = np.full(width, np.nan)
        np.fmax.at(cells, place.to_numpy(), value.to_numpy(dtype=float, na_value=np.nan))
        return cells
    return row


def case_matrices_wide_frame(daily: DataFrame) -> DataFrame:
    """New and total cases as wide matrices: a row per (measure, date), a column
    per location named by its header form.

    The column set is data-dependent: the distinct header forms (one per
    location) are collected to name the pivot columns, which bounds the
    collected list by the number of areas, not by the number of rows.

    A wide row is as long as there are areas, so each is built on its own, from the
    cells of its date brought together, and no task holds many of them at a time.
    """
    forms = daily.select("location").distinct().withColumn("form", header_form("location"))
    names = sorted(r["form"] for r in forms.select("form").distinct().collect())
    places = forms.join(F.broadcast(daily.sparkSession.createDataFrame(
        list(enumerate(names)), "place int, form string")), "form").select("location", "place")
    cells = (daily.select("location", "date", "new_cases", "total_cases").repartition("date")
             .join(F.broadcast(places), "location")
             .select("place", "date", F.explode(F.array(
                 F.struct(F.lit("new_cases").alias("measure"), q("new_cases").alias("value")),
                 F.struct(F.lit("total_cases").alias("measure"), q("total_cases").alias("value"))
             )).alias("m")))
    rows = (cells.select("place", "date", F.col("m.measure").alias("measure"),
                         F.col("m.value").alias("value"))
            .groupBy("measure", "date").agg(_wide_row(len(names))("place", "value").alias("row")))
    # Given as text, thousands of columns reach Spark in one call instead of several each.
    return rows.selectExpr("measure", "date", *[f"row[{i}]" for i in range(len(names))]).toDF(
        "measure", "date", *names)


# Entry points over a data folder.

def export_panel_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the one-shot panel as CSV and return the rows read back from it."""
    target = output or fresh_dir(spark, "panel-csv")
    export_panel_csv_frame(panels.one_shot_panel(spark, data_dir), target)
    return C.csv_scan(spark, target, PANEL_SCHEMA)


def publish_partitioned_panel(spark: SparkSession, data_dir: str,
                              output: str | None = None) -> DataFrame:
    """Write the partitioned panel and return the table read back."""
    target = output or fresh_dir(spark, "panel-partitioned")
    publish_partitioned_frame(panels.one_shot_panel(spark, data_dir),
                              S.read_daily(spark, data_dir), target)
    return read_partitioned_panel(spark, target)


def export_case_matrices_wide(spark: SparkSession, data_dir: str,
                              output: str | None = None) -> DataFrame:
    """The wide matrices; with ``output``, written as one CSV folder per measure."""
    wide = case_matrices_wide_frame(S.read_daily(spark, data_dir))
    if output:
        for measure in ("new_cases", "total_cases"):
            C.csv_sink(wide.where(q("measure") == measure).drop("measure").orderBy("date"),
                       os.path.join(output, f"{measure}_wide"))
    return wide


PUBLISH_PARTITIONED_PANEL_SQL = f"""
SELECT p.*, c.continent, CAST(year(p.date) AS INTEGER) AS year
FROM ({panels.ONE_SHOT_PANEL_SQL}) p
LEFT JOIN (SELECT location, max(continent) AS continent FROM covid_daily
           WHERE continent IS NOT NULL GROUP BY location) c USING (location)
"""
