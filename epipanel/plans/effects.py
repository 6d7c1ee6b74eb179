"""What vaccination coverage did to case rates, comparing like with like.

Three answers to the study question that do not compare unlike areas:
``within_area_coverage_effect`` follows each area's own changes,
``matched_coverage_comparison`` pairs days with the same case rate, and
``synthetic_control_effect`` sets an area against a weighted mix of others that had
followed the same course.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import latest_values, q
from epipanel.plans import outcomes, reports
from epipanel.session import stored
from epipanel.sources import tables as S


def area_continents(daily: DataFrame) -> DataFrame:
    """(location, continent) of every reporting area, as in the location table; aggregates are left out."""
    latest = latest_values(daily.select("iso_code", "date", "location", "continent"), ["iso_code"],
                           ["location", "continent"])
    return latest.where(q("continent").isNotNull()).select("location", "continent")


def week_number(date: Column | str) -> Column:
    """Weeks from Monday to Sunday, counted without gaps."""
    return F.floor((F.unix_date(date) + 3) / 7).cast("int")


# Each area against itself.

# Below this share of a column's mean square, what is left of it is rounding error.
NOTHING_LEFT = 1e-16


def _week_equations(cells: DataFrame, weeks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Normal equations of the weekly constants, with the areas' constants eliminated.

    Every task adds up its areas in one matrix, a row and column per week.
    """
    size = len(weeks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, right = np.zeros((size, size)), np.zeros((size, 2))
        for batch in batches:
            for area in batch.column("cells"):
                week, n, x, y = (area.values.field(c).to_numpy() for c in ("week", "n", "x", "y"))
                at, n, means = np.searchsorted(weeks, week), n.astype(float), np.stack([x, y], 1)
                matrix[at, at] += n
                matrix[np.ix_(at, at)] -= np.outer(n, n) / n.sum()
                right[at] += n[:, None] * (means - n @ means / n.sum())
        whole = np.hstack([matrix, right])
        i, j = whole.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(whole[i, j])],
                                         ["i", "j", "value"])

    by_area = cells.groupBy("location").agg(
        F.collect_list(F.struct("week", "n", "x", "y")).alias("cells")).select("cells")
    sums = (by_area.mapInArrow(add_up, "i long, j long, value double")
            .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    whole = np.zeros((size, size + 2))
    whole[sums["i"], sums["j"]] = sums["value"]
    return whole[:, :size], whole[:, size:]


def _week_constants(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    scale = 1 / np.sqrt(np.maximum(matrix.diagonal(), 1e-300))
    scale[matrix.diagonal() <= 0] = 0
    found = np.linalg.lstsq(matrix * np.outer(scale, scale), right * scale[:, None], rcond=1e-11)[0]
    return found * scale[:, None]


def within_area_frame(rows: DataFrame) -> DataFrame:
    """Least squares of ``y`` on ``x`` with a constant per location and per week.

    ``rows`` has location, date, x and y, none of them null.  They are reduced to
    one cell per location and week.  The areas' constants are eliminated from
    the normal equations, which leaves one unknown per calendar week; only those
    reach the driver.  The standard error allows for correlation within a location.
    """
    spark = rows.sparkSession
    n = F.count(F.lit(1))
    cells = stored(rows.groupBy("location", week_number("date").alias("week")).agg(
        n.alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
        (F.var_pop("x") * n).alias("xx"), (F.covar_pop("x", "y") * n).alias("xy")), "area-weeks")
    weeks = sorted(r["week"] for r in cells.select("week").distinct().collect())
    if not weeks:
        return spark.createDataFrame([(None, None, 0, 0)], "coefficient double, standard_error double, "
                                     "row_count bigint, location_count bigint")
    constants = _week_constants(*_week_equations(cells, weeks))
    by_week = spark.createDataFrame([(w, float(x), float(y)) for w, (x, y) in zip(weeks, constants)],
                                    "week int, week_x double, week_y double")
    # One row per calendar week, however large the data.
    net = cells.join(F.broadcast(by_week), "week").withColumns(
        {"u": q("x") - q("week_x"), "v": q("y") - q("week_y")})
    own = Window.partitionBy("location")
    less_mean = lambda c: q(c) - F.sum(q(c) * q("n")).over(own) / F.sum("n").over(own)
    net = net.withColumns({"u": less_mean("u"), "v": less_mean("v")})
    areas = stored(net.groupBy("location").agg(
        F.sum("n").alias("n"), F.sum(q("n") * q("x") * q("x") + q("xx")).alias("square"),
        F.sum(q("xx") + q("n") * q("u") * q("u")).alias("uu"),
        F.sum(q("xy") + q("n") * q("u") * q("v")).alias("uv")), "area-residuals")
    uu, uv, square = areas.agg(F.sum("uu"), F.sum("uv"), F.sum("square")).first()
    known = uu > NOTHING_LEFT * square
    slope = uv / uu if known else None
    error = F.sqrt(F.sum(F.pow(q("uv") - F.lit(slope) * q("uu"), F.lit(2)))) / F.lit(uu)
    return areas.agg(F.lit(slope).cast("double").alias("coefficient"),
                     (error if known else F.lit(None).cast("double")).alias("standard_error"),
                     F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("location_count"))


# Like days of like areas.

TOLERANCE = 0.1


def matched_frame(days: DataFrame) -> DataFrame:
    """Future case rates of highly covered days against barely covered ones with the same rate now.

    ``days`` has location, date, continent, coverage, rate and future, none null.
    A match is a day of the same date and continent whose rate is within
    ``TOLERANCE`` of the high one's.  No pairs are formed: per date and continent
    the low days are summed up in order of their rates, and each high day takes
    the difference of the running sums at both ends of its range.
    """
    group = ["continent", "date"]
    reach = F.abs("rate") * TOLERANCE

    def step(at: Column, side: int, sign: int) -> Column:
        return F.struct(at.alias("at"), F.lit(side).alias("side"), F.lit(sign).alias("sign"))

    # At equal rates, a range begins before the low days and ends after them.
    steps = days.select(*group, "location", "future", F.explode(
        F.when(q("coverage") >= M.HIGH_THRESHOLD, F.array(step(q("rate") - reach, 0, -1), step(q("rate") + reach, 2, 1)))
        .when(q("coverage") < M.MEDIUM_THRESHOLD, F.array(step(q("rate"), 1, 0)))).alias("e")).select(
        *group, F.when(F.col("e.sign") != 0, q("location")).alias("location"), "future", "e.*")
    upto = (Window.partitionBy(*group).orderBy("at", "side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    add = F.when(q("sign") == 0, q("future"))
    sums = steps.withColumns({
        "count": F.count(add).over(upto), "sum": F.coalesce(F.sum(add).over(upto), F.lit(0.0))})
    found = sums.where("sign != 0").groupBy(*group, "location").agg(
        F.max("future").alias("future"), F.sum(q("count") * q("sign")).alias("matches"),
        F.sum(q("sum") * q("sign")).alias("total"))
    matched = q("matches") > 0
    return found.groupBy("continent").agg(
        F.count(F.lit(1)).alias("high_days"), F.count_if(matched).alias("matched_days"),
        F.avg(F.when(matched, q("future"))).alias("future_rate"),
        F.avg(F.when(matched, q("total") / q("matches"))).alias("comparison_rate"),
    ).withColumn("difference", q("future_rate") - q("comparison_rate"))


# An area against a mix of others.

WEEKS_BEFORE, WEEKS_AFTER = 26, 8
AREAS_PER_TASK = 256
EFFECTS = "location string, date_40 date, donor_count bigint, fit_error double, effect double"


def donor_weights(course: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Weights w >= 0 with sum 1 that minimise |course - w donors|^2 + |w|^2.

    Newton steps on the dual problem, which has one unknown per week and one for
    the sum, however many donors there are.
    """
    rows = np.hstack([donors, np.ones((len(donors), 1))])
    target = np.append(course, 1.0)
    ridge = np.append(np.ones(len(course)), 0.0)
    at = np.zeros(len(target))
    at[-1] = 1 / len(donors)

    def value(point: np.ndarray) -> float:
        active = np.maximum(rows @ point, 0)
        return (ridge * point) @ point / 2 - target @ point + active @ active / 2

    for _ in range(500):
        weights = np.maximum(rows @ at, 0)
        slope = ridge * at - target + weights @ rows
        active = rows[weights > 0]
        step = np.linalg.lstsq(np.diag(ridge) + active.T @ active, -slope, rcond=1e-15)[0]
        size, now = 1.0, value(at)
        while size > 1e-12 and value(at + size * step) > now + 1e-4 * size * (slope @ step):
            size /= 2
        if size <= 1e-12 or np.abs(size * step).max() <= 1e-13 * np.abs(at).max():
            break
        at = at + size * step
    weights = np.maximum(rows @ at, 0)
    return weights / weights.sum()


def _effects(treated: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
    found = []
    if len(donors):
        before, after = (np.stack(donors[c]) for c in ("before", "after"))
        for area in treated.itertuples():
            weights = donor_weights(np.array(area.before), before)
            misfit = np.array(area.before) - weights @ before
            found.append((area.location, area.date_40, len(donors), float(np.sqrt((misfit ** 2).mean())),
                          float((np.array(area.after) - weights @ after).mean())))
    return pd.DataFrame(found, columns=["location", "date_40", "donor_count", "fit_error", "effect"])


def synthetic_control_frame(weekly: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per area that reached 40 per hundred, its cases against those of its weighted donors.

    ``weekly`` has location, week_start and cases_per_100k, ``milestones`` location
    and date_40 of the areas that take part.  Areas of the same week share their
    donors; a task holds the rates of all donors of one week, 34 numbers each,
    and solves for ``AREAS_PER_TASK`` areas or so.
    """
    starts = sorted(r["week"] for r in milestones.where("date_40 is not null").select(
        week_number("date_40").alias("week")).distinct().collect())
    if not starts:
        return weekly.sparkSession.createDataFrame([], EFFECTS)
    first = starts[0] - WEEKS_BEFORE
    rates = weekly.where(q("cases_per_100k").isNotNull()).groupBy("location").agg(F.map_from_entries(
        F.collect_list(F.struct(week_number("week_start"), "cases_per_100k"))).alias("known"))
    course = F.transform(F.sequence(F.lit(first), F.lit(starts[-1] + WEEKS_AFTER)),
                         lambda week: F.try_element_at("known", week))
    before = F.slice("course", q("week") - F.lit(first + WEEKS_BEFORE - 1), F.lit(WEEKS_BEFORE))
    after = F.slice("course", q("week") - F.lit(first - 2), F.lit(WEEKS_AFTER))
    complete = lambda c: ~F.exists(c, lambda rate: rate.isNull())
    own = week_number("date_40")
    courses = stored(
        milestones.select("location", "date_40").join(rates, "location")
        .select("location", "date_40", course.alias("course"))
        .withColumn("week", F.explode(F.array(*[F.lit(week) for week in starts])))
        .where(q("date_40").isNull() | (own == q("week")) | (own > q("week") + WEEKS_AFTER))
        .select("week", "location", "date_40", before.alias("before"), after.alias("after"))
        .where(complete("before") & complete("after")), "area-courses")
    same_week = Window.partitionBy("week")
    parts = F.ceil(F.count(F.lit(1)).over(same_week) / AREAS_PER_TASK)
    treated = courses.where(own == q("week")).withColumn(
        "part", F.pmod(F.xxhash64("location"), parts).cast("int"))
    donors = (courses.where(q("date_40").isNull() | (own > q("week")))
              .join(treated.select("week", "part").distinct(), "week"))
    donors = donors.toDF(*donors.columns)
    return (treated.groupBy("week", "part").cogroup(donors.groupBy("week", "part"))
            .applyInPandas(_effects, EFFECTS))


# Entry points over a data folder.

def within_area_coverage_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = S.read_daily(spark, data_dir)
    panel = outcomes.corrected_panel_frame(S.read_feed(spark, data_dir), daily)
    rows = panel.select("location", "date", q("people_vaccinated_per_hundred").alias("x"),
                        q("future_cases_per_100k").alias("y")).dropna()
    return within_area_frame(rows.join(reports.location_continents(daily), "location", "left_semi"))


def matched_coverage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = S.read_daily(spark, data_dir)
    later = outcomes.LOOK_AHEAD_DAYS
    days = outcomes.days_with_past_week(daily, S.read_feed(spark, data_dir)).withColumn("cases_ahead", F.expr(
        f"max(cases_7d) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN {later} FOLLOWING AND {later} FOLLOWING)"))
    rows = outcomes.with_area_population(days, daily).select(
        "location", "date", "coverage", M.per_100k("cases_7d", "population").alias("rate"),
        M.per_100k("cases_ahead", "population").alias("future")).dropna()
    return matched_frame(rows.join(area_continents(daily), "location"))


def synthetic_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = S.read_daily(spark, data_dir)
    milestones = reports.coverage_milestones_frame(S.read_feed(spark, data_dir)).join(
        area_continents(daily), "location", "left_semi")
    return synthetic_control_frame(reports.weekly_cases_frame(daily), milestones)


# Expected-result SQL (DuckDB dialect), over views named after the tables.

MATCHED_COVERAGE_COMPARISON_SQL = f"""
WITH days AS ({outcomes.LOCATION_DAY_COVERAGE_PANEL_SQL}),
areas AS (SELECT location, arg_max(continent, date) AS continent FROM covid_daily
          WHERE continent IS NOT NULL GROUP BY location),
r AS (SELECT d.location, d.date, d.coverage, d.weekly_cases_per_100k AS rate,
        f.weekly_cases_per_100k AS future, a.continent
      FROM days d JOIN days f ON f.location = d.location AND f.date = d.date + 14
        JOIN areas a ON a.location = d.location
      WHERE d.coverage IS NOT NULL AND d.weekly_cases_per_100k IS NOT NULL
        AND f.weekly_cases_per_100k IS NOT NULL),
m AS (SELECT h.continent, h.location, h.date, h.future, avg(l.future) AS others
      FROM r h LEFT JOIN r l ON l.date = h.date AND l.continent = h.continent AND l.coverage < 40
        AND abs(l.rate - h.rate) <= 0.1 * abs(h.rate)
      WHERE h.coverage >= 70 GROUP BY ALL)
SELECT continent, count(*) AS high_days, count(others) AS matched_days,
  avg(future) FILTER (WHERE others IS NOT NULL) AS future_rate, avg(others) AS comparison_rate,
  future_rate - comparison_rate AS difference
FROM m GROUP BY continent
"""
