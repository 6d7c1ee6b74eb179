"""Weekly cases: where their trend changed, and where they are going."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import q
from epipanel.plans import reports
from epipanel.plans.effects import area_continents, week_number
from epipanel.sources import tables as S

# A stretch has this many weeks at least, and costs this much besides its misfit.
LEAST_WEEKS, STRETCH_COST = 4, 4.0
# Costs that differ by less are equal; the rest is rounding error.
DIGITS = 9


def _misfits(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line through rows i to j - 1, for all i < j."""
    x, y = x - x.mean(), y - y.mean()
    upto = np.vstack([np.zeros(6), np.cumsum(np.stack([np.ones(len(x)), x, y, x * x, x * y, y * y], 1), 0)])
    n, sx, sy, sxx, sxy, syy = np.moveaxis(upto[None, :, :] - upto[:-1, None, :], 2, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        xx, xy, yy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
        return np.where(n > 1, np.maximum(yy - xy * xy / xx, 0), 0)


def split_trend(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """The cheapest cut of a series into stretches, each fitted by a line of its own.

    Works backwards: the best cut from row i on is a first stretch and the best
    cut after it.  Among equals the one with fewest stretches holds, then the
    one whose first differing break is earlier.
    """
    size = len(x)
    if size < 2 * LEAST_WEEKS:
        return [(0, size)]
    misfits = _misfits(x, y)
    cost, runs, end = np.full(size + 1, np.inf), np.zeros(size + 1), np.zeros(size + 1, int)
    cost[size] = 0
    for i in range(size - LEAST_WEEKS, -1, -1):
        ends = np.arange(i + LEAST_WEEKS, size + 1)
        total = np.round(STRETCH_COST + misfits[i, ends] + cost[ends], DIGITS)
        best = np.lexsort((ends, runs[ends], total))[0]
        cost[i], runs[i], end[i] = total[best], runs[ends[best]] + 1, ends[best]
    cuts, at = [], 0
    while at < size:
        cuts.append((at, int(end[at])))
        at = int(end[at])
    return cuts


TRENDS = pa.schema([("location", pa.string()), ("trend", pa.int32()), ("first", pa.int32()),
                    ("last", pa.int32()), ("weeks", pa.int32()), ("slope", pa.float64())])


def _split_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each location's weeks; weeks stay Arrow numbers until their location's turn."""
    for batch in batches:
        rows = []
        for location, weeks in zip(*batch.columns):
            x, y = (weeks.values.field(c).to_numpy().astype(float) for c in ("week", "level"))
            for number, (start, end) in enumerate(split_trend(x, y), 1):
                off = x[start:end] - x[start:end].mean()
                slope = float(off @ y[start:end] / (off @ off)) if end - start > 1 else None
                rows.append((location.as_py(), number, int(x[start]), int(x[end - 1]), end - start, slope))
        yield pa.RecordBatch.from_pylist([dict(zip(TRENDS.names, row)) for row in rows], schema=TRENDS)


def trend_breaks_frame(weekly: DataFrame) -> DataFrame:
    """Stretches of steady growth or decline of weekly_new_cases per location.

    Lines are fitted to ln(1 + cases) over the calendar; negative totals count as
    none.  A task holds one location's weeks at a time, a number per week.
    """
    known = weekly.where(q("weekly_new_cases").isNotNull())
    series = known.groupBy("location").agg(F.sort_array(F.collect_list(F.struct(
        week_number("week_start").alias("week"),
        F.log1p(F.greatest("weekly_new_cases", F.lit(0.0))).alias("level")))).alias("weeks"))

    found = series.mapInArrow(
        _split_series, "location string, trend int, first int, last int, weeks int, slope double")
    monday = lambda week: F.date_from_unix_date(q(week) * 7 - 3)
    return found.select("location", "trend", monday("first").alias("start_week"),
                        monday("last").alias("end_week"), "weeks",
                        (F.expm1("slope") * 100).alias("weekly_growth_percent"))


# Forecasts that add up.

FIRST_ORIGIN, HORIZONS = 26, 4
# Each further week keeps this share of the week before's growth; it stays within bounds.
DAMPING, MOST_GROWTH = 0.6, 3.0


def _grown(base: Column, now: Column, before: Column, horizon: Column) -> Column:
    """``base``, the mean of two weeks, carried on from their middle by their damped growth."""
    growth = F.when(before > 0, F.least(F.greatest(now / before, F.lit(1 / MOST_GROWTH)),
                                        F.lit(MOST_GROWTH))).otherwise(1.0)
    steps = F.lit(DAMPING) * (1 - F.pow(F.lit(DAMPING), horizon)) / (1 - DAMPING) + DAMPING / 2
    return base * F.pow(growth, steps)


def reconciled_forecast_frame(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Weekly cases 1 to 4 weeks ahead of every past week, for areas, continents and all of them.

    The total grows as it last did, damped.  Continents share it by their own such
    forecasts, and areas their continent's by their last two weeks.  Larger sums are
    steadier, so each level lends its trend to the one below, and all levels add
    up.  Only weeks up to the origin are used.  ``areas`` has location and continent.
    """
    span = daily.agg(F.min("date"), F.max("date")).first()
    schema = ("origin date, level string, name string, horizon int, forecast double, actual double")
    bounds = daily.sparkSession.range(1).select(
        (week_number(F.date_add(F.lit(span[0]), 6))).alias("first"),
        (week_number(F.date_add(F.lit(span[1]), 1)) - 1).alias("last")).first() if span[0] else None
    if bounds is None or bounds["last"] - bounds["first"] + 1 < FIRST_ORIGIN:
        return daily.sparkSession.createDataFrame([], schema)
    first, last = bounds
    cases = reports.weekly_cases_frame(daily).select(
        "location", week_number("week_start").alias("week"), "weekly_new_cases")
    grid = areas.select("location", "continent", F.explode(
        F.sequence(F.lit(first), F.lit(last))).alias("week"))
    by_week = Window.partitionBy("location").orderBy("week")
    filled = F.coalesce("weekly_new_cases", F.lit(0.0))
    weeks = grid.join(cases, ["location", "week"], "left").withColumn("cases", filled).withColumns({
        "now": F.greatest("cases", F.lit(0.0)),
        "before": F.greatest(F.lag("cases").over(by_week), F.lit(0.0)),
        "ahead": F.array(*[F.lead("cases", h).over(by_week) for h in range(1, HORIZONS + 1)]),
    }).where(q("week") >= first + FIRST_ORIGIN - 1).withColumn("base", (q("now") + q("before")) / 2)

    sums = [F.sum(c).alias(c) for c in ("base", "now", "before")]
    horizon = F.explode(F.sequence(F.lit(1), F.lit(HORIZONS))).alias("horizon")
    grown = _grown(q("base"), q("now"), q("before"), q("horizon"))
    continents = weeks.groupBy("week", "continent").agg(*sums)
    # One row per week and horizon for all areas, and one for each continent.
    total = continents.groupBy("week").agg(*sums).select("*", horizon).select(
        "week", "horizon", grown.alias("total"))
    shares = (continents.select("*", horizon).withColumn("own", grown)
              .withColumn("together", F.sum("own").over(Window.partitionBy("week", "horizon")))
              .join(total, ["week", "horizon"])
              .select("week", "continent", "horizon", M.safe_ratio(
                  q("own") * M.safe_ratio("total", "together"), "base").alias("per_case")))
    forecasts = weeks.join(shares, ["week", "continent"]).select(
        "week", "horizon", "continent", "location",
        (q("base") * F.coalesce("per_case", F.lit(0.0))).alias("forecast"),
        F.get("ahead", q("horizon") - 1).alias("actual"))
    up = [F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual")]
    of_continents = forecasts.groupBy("week", "horizon", "continent").agg(*up)
    of_all = of_continents.groupBy("week", "horizon").agg(*up)

    def level(rows: DataFrame, kind: str, name: Column) -> DataFrame:
        return rows.select(F.date_from_unix_date(q("week") * 7 - 3).alias("origin"),
                           F.lit(kind).alias("level"), name.alias("name"), "horizon", "forecast", "actual")

    return (level(forecasts, "area", q("location")).unionByName(
        level(of_continents, "continent", q("continent"))).unionByName(level(of_all, "all", F.lit("all"))))


# Entry points over a data folder.

def case_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_breaks_frame(reports.weekly_cases_frame(S.read_daily(spark, data_dir)))


def reconciled_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = S.read_daily(spark, data_dir)
    return reconciled_forecast_frame(daily, area_continents(daily))
