"""Coverage and what followed it, with unknown values left unknown.

The corrected panel carries per-hundred measures forward like the counts and
looks ahead by calendar days, not rows; the location-day panel gives every
area's day the coverage known by then.  Both leave what is not known null, so
that a day without a report never counts as a day without cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import forward_fill, q
from epipanel.plans import panels
from epipanel.plans.reports import location_continents
from epipanel.plans.study import ASOF_COVERAGE_FOR_CASES_SQL, asof_coverage_frame
from epipanel.plans.tables import write_table
from epipanel.session import fresh_dir
from epipanel.sources import tables as S

KEYS = panels.KEYS
LOOK_AHEAD_DAYS = 14
CARRIED = panels.FILLED_COUNTS + ["people_vaccinated_per_hundred",
                                  "people_fully_vaccinated_per_hundred",
                                  "total_vaccinations_per_hundred"]


def known_band(coverage: str) -> Column:
    """The coverage band; null where coverage is not known."""
    return F.when(q(coverage).isNotNull(), M.coverage_band(coverage))


def with_days_ahead(daily: DataFrame, now: list[str], ahead: dict[str, str],
                    days: int = LOOK_AHEAD_DAYS) -> DataFrame:
    """Per location and date, columns ``now`` of that day and ``ahead`` of ``days`` later.

    ``ahead`` maps new names to columns.  Every row of the daily file speaks
    for two dates, so one aggregation serves both and no self-join is needed.
    """
    unknown = F.lit(None).cast("double")
    today = F.struct(q("date").alias("date"), *[q(c).alias(c) for c in now],
                     *[unknown.alias(name) for name in ahead])
    earlier = F.struct(F.date_sub("date", days).alias("date"), *[unknown.alias(c) for c in now],
                       *[q(c).alias(name) for name, c in ahead.items()])
    return (daily.select("location", F.explode(F.array(today, earlier)).alias("r"))
            .select("location", "r.*").groupBy(*KEYS)
            .agg(*[F.max(c).alias(c) for c in [*now, *ahead]]))


def corrected_panel_frame(feed: DataFrame, daily: DataFrame) -> DataFrame:
    """The one-shot panel's columns with gaps carried forward and unknowns null."""
    reports = feed.select(*panels.CLEAN_COLUMNS, "published_at", "report_id")
    current = panels.current_reports(reports.repartition(q("location")))
    filled = forward_fill(current, CARRIED, partition=["location"], order=["date"])
    population = panels.latest_population_frame(daily).select("location", "population")
    cases = with_days_ahead(daily.repartition(q("location")), ["new_cases", "total_cases"],
                            {"future_new_cases": "new_cases"})
    joined = filled.join(population, "location", "left").join(cases, KEYS, "left")
    return joined.withColumns({
        "unvaccinated": M.unvaccinated_count("population", "people_vaccinated"),
        "unvaccinated_per_hundred": M.unvaccinated_complement("people_vaccinated_per_hundred"),
        "vaccination_level": known_band("people_vaccinated_per_hundred"),
        "new_cases_per_100k": M.per_100k("new_cases", "population"),
        "future_cases_per_100k": M.per_100k("future_new_cases", "population"),
    }).select(*panels.ONE_SHOT_COLUMNS)


def band_outcomes_frame(panel: DataFrame) -> DataFrame:
    """Per band, the mean case rate two weeks ahead over the rows where it is known."""
    known = panel.where(q("vaccination_level").isNotNull() & q("future_cases_per_100k").isNotNull())
    return known.groupBy("vaccination_level").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("location").alias("location_count"),
        F.avg("future_cases_per_100k").alias("mean_future_cases_per_100k"))


def days_with_past_week(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Every location's days with the coverage known by then and the past week's cases.

    Windows by location and date share one sort, also those that follow.  Their
    ranges of days are in SQL, as ``rangeBetween`` takes no date order.
    """
    week = "OVER (PARTITION BY location ORDER BY date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return asof_coverage_frame(daily, feed).withColumns({
        "cases_7d": F.expr(f"sum(new_cases) {week}"),
        "days_reported": F.expr(f"count(new_cases) {week}").cast("int")})


def with_area_population(days: DataFrame, daily: DataFrame) -> DataFrame:
    """The days of reporting areas, with the last known population."""
    # An inner join: a semi join would be moved below the windows, which then sort again.
    areas = location_continents(daily).select("location")
    population = panels.latest_population_frame(daily).select("location", "population")
    return days.join(areas, "location").join(population, "location", "left")


def location_day_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Every area's days with the coverage known by then and the past week's case rate."""
    return with_area_population(days_with_past_week(daily, feed), daily).select(
        *KEYS, "coverage", "coverage_date", known_band("coverage").alias("vaccination_level"),
        "cases_7d", "days_reported", M.per_100k("cases_7d", "population").alias("weekly_cases_per_100k"))


def lagged_fatality_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Deaths two weeks after the cases, per coverage band; null is before any coverage."""
    outcomes = with_days_ahead(daily, ["new_cases"], {"deaths_ahead": "new_deaths"}).where(
        q("new_cases").isNotNull() & q("deaths_ahead").isNotNull())
    bands = location_day_frame(daily, feed).select(*KEYS, "vaccination_level")
    return bands.join(outcomes, KEYS).groupBy("vaccination_level").agg(
        F.count(F.lit(1)).alias("area_days"), F.sum("new_cases").alias("cases"),
        F.sum("deaths_ahead").alias("deaths")).withColumn(
        "fatality_percent", F.when(q("cases") > 0, q("deaths") / q("cases") * 100))


# Entry points over a data folder.

def _published(df: DataFrame, output: str | None, label: str) -> DataFrame:
    """Write to ``output``, or a new folder in the shared one, and read it back."""
    path = output or fresh_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corrected_one_shot_panel(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    panel = corrected_panel_frame(S.read_feed(spark, data_dir), S.read_daily(spark, data_dir))
    return _published(panel, output, "corrected-panel")


def band_calendar_future_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_outcomes_frame(corrected_panel_frame(S.read_feed(spark, data_dir),
                                                     S.read_daily(spark, data_dir)))


def location_day_coverage_panel(spark: SparkSession, data_dir: str,
                                output: str | None = None) -> DataFrame:
    panel = location_day_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))
    return _published(panel, output, "location-days")


def lagged_fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged_fatality_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


# Expected-result SQL (DuckDB dialect), over views named after the tables.

_DAYS_SQL = "SELECT DISTINCT location, date, new_cases, total_cases, new_deaths FROM covid_daily"


def _known_band_sql(c: str) -> str:
    return (f"CASE WHEN {c} >= 70 THEN 'High (>=70%)' WHEN {c} >= 40 THEN 'Medium (40–69%)' "
            f"WHEN {c} < 40 THEN 'Low (<40%)' END")


CORRECTED_ONE_SHOT_PANEL_SQL = f"""
WITH cur AS ({panels.CURRENT_REPORTS_SQL}), pop AS ({panels.LATEST_POPULATION_SQL}),
days AS ({_DAYS_SQL}),
f AS (SELECT location, date, daily_vaccinations,
  {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in CARRIED)}
  FROM cur WINDOW w AS (PARTITION BY location ORDER BY date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT f.location, f.date, people_vaccinated, people_fully_vaccinated, total_vaccinations,
  daily_vaccinations, people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred,
  total_vaccinations_per_hundred, population, n.new_cases, n.total_cases,
  population - people_vaccinated AS unvaccinated,
  100 - people_vaccinated_per_hundred AS unvaccinated_per_hundred,
  {_known_band_sql("people_vaccinated_per_hundred")} AS vaccination_level,
  a.new_cases AS future_new_cases,
  n.new_cases / nullif(population, 0) * 100000 AS new_cases_per_100k,
  a.new_cases / nullif(population, 0) * 100000 AS future_cases_per_100k
FROM f LEFT JOIN pop ON pop.location = f.location
  LEFT JOIN days n ON n.location = f.location AND n.date = f.date
  LEFT JOIN days a ON a.location = f.location AND a.date = f.date + 14
"""

BAND_CALENDAR_FUTURE_CASE_RATES_SQL = f"""
SELECT vaccination_level, count(*) AS row_count, count(DISTINCT location) AS location_count,
  avg(future_cases_per_100k) AS mean_future_cases_per_100k
FROM ({CORRECTED_ONE_SHOT_PANEL_SQL})
WHERE vaccination_level IS NOT NULL AND future_cases_per_100k IS NOT NULL GROUP BY ALL
"""

LOCATION_DAY_COVERAGE_PANEL_SQL = f"""
WITH c AS ({ASOF_COVERAGE_FOR_CASES_SQL}), pop AS ({panels.LATEST_POPULATION_SQL}),
w AS (SELECT *, sum(new_cases) OVER week AS cases_7d, count(new_cases) OVER week AS days_reported
  FROM c WINDOW week AS (PARTITION BY location ORDER BY date
                         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT w.location, w.date, coverage, coverage_date, {_known_band_sql("coverage")} AS vaccination_level,
  cases_7d, days_reported, cases_7d / nullif(population, 0) * 100000 AS weekly_cases_per_100k
FROM w LEFT JOIN pop ON pop.location = w.location
WHERE w.location IN (SELECT location FROM covid_daily WHERE continent IS NOT NULL)
"""

LAGGED_FATALITY_BY_COVERAGE_SQL = f"""
WITH days AS ({_DAYS_SQL})
SELECT vaccination_level, count(*) AS area_days, sum(n.new_cases) AS cases,
  sum(a.new_deaths) AS deaths,
  CASE WHEN sum(n.new_cases) > 0 THEN sum(a.new_deaths) / sum(n.new_cases) * 100 END
    AS fatality_percent
FROM ({LOCATION_DAY_COVERAGE_PANEL_SQL}) p
  JOIN days n ON n.location = p.location AND n.date = p.date
  JOIN days a ON a.location = p.location AND a.date = p.date + 14
WHERE n.new_cases IS NOT NULL AND a.new_deaths IS NOT NULL GROUP BY ALL
"""
