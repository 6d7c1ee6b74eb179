"""The study of coverage against later infection rates.

Summaries of the one-shot panel by coverage band and continent, correlations
of coverage with later case rates, a corrected calendar-day look-ahead, an
as-of attach of coverage to daily case rows, a linear interpolation of
first-dose counts, a least-squares fit, approximate summaries with bounded
memory, and a reproducible row sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import distinct_rows, q
from epipanel.plans import panels
from epipanel.plans.reports import location_continents
from epipanel.sources import tables as S

MAX_LAG_DAYS = 28


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation, null for fewer than two rows or a zero variance."""
    x, y = (F.col(x) if isinstance(x, str) else x), (F.col(y) if isinstance(y, str) else y)
    pairs = F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))
    return F.when((pairs >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y))


def _with_population(panel: DataFrame) -> DataFrame:
    return panel.where(q("population") > 0)


def band_future_case_rates_frame(panel: DataFrame) -> DataFrame:
    """Per coverage band: rows, locations and mean current and look-ahead case rates."""
    return _with_population(panel).groupBy("vaccination_level").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("location").alias("location_count"),
        F.avg("new_cases_per_100k").alias("mean_new_cases_per_100k"),
        F.avg("future_cases_per_100k").alias("mean_future_cases_per_100k"))


def _panel_with_continent(panel: DataFrame, daily: DataFrame) -> DataFrame:
    return _with_population(panel).join(location_continents(daily), "location", "left")


def coverage_future_rate_correlation_frame(panel: DataFrame, daily: DataFrame) -> DataFrame:
    rows = _panel_with_continent(panel, daily)
    return rows.groupBy("continent").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("people_vaccinated_per_hundred", "future_cases_per_100k").alias("correlation"))


def band_rate_rollup_frame(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean look-ahead case rate by continent and band, with subtotals and a total."""
    rows = _panel_with_continent(panel, daily)
    rolled = rows.rollup("continent", "vaccination_level").agg(
        F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("row_count"),
        F.avg("future_cases_per_100k").alias("mean_future_cases_per_100k"))
    level = (F.when(q("__gid") == 0, F.lit("continent_band"))
             .when(q("__gid") == 1, F.lit("continent")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "continent", "vaccination_level", "row_count",
                         "mean_future_cases_per_100k")


def calendar_lead_frame(panel: DataFrame, daily: DataFrame, days: int = 14) -> DataFrame:
    """New cases exactly ``days`` calendar days after each panel row; nulls kept."""
    cases = distinct_rows(daily.select("location", "date", "new_cases"), ["location", "date"],
                          ["new_cases"]).select(
        "location", F.col("date").alias("__target"),
        F.col("new_cases").alias("future_new_cases_14d"))
    population = panels.latest_population_frame(daily).select("location", "population")
    rows = panel.select("location", "date", "vaccination_level").withColumn(
        "__target", F.date_add("date", days))
    joined = (rows.join(cases, ["location", "__target"], "left")
              .join(population, "location", "left"))
    return joined.select("location", "date", "vaccination_level", "future_new_cases_14d",
                         M.per_100k("future_new_cases_14d", "population").alias(
                             "future_cases_per_100k_14d"))


def interpolated_frame(feed: DataFrame) -> DataFrame:
    """Daily people_vaccinated per location, linear between consecutive reports.

    Each reported day emits itself and the days up to the next report, so the
    work per location is its calendar span and nothing crosses locations.
    """
    current = panels.current_reports(feed.select("location", "date", "published_at",
                                                 "report_id", "people_vaccinated"))
    reported = current.where(q("people_vaccinated").isNotNull()).select(
        "location", "date", "people_vaccinated")
    w = Window.partitionBy("location").orderBy("date")
    spans = reported.withColumns({"__d1": F.lead("date").over(w),
                                  "__v1": F.lead("people_vaccinated").over(w)})
    last_day = F.coalesce(F.date_sub("__d1", 1), q("date"))
    days = spans.withColumn("__day", F.explode(F.sequence(q("date"), last_day)))
    offset = F.datediff("__day", "date")
    width = F.datediff("__d1", "date")
    value = F.when(offset == 0, q("people_vaccinated")).otherwise(
        q("people_vaccinated") + (q("__v1") - q("people_vaccinated")) * offset / width)
    return days.select("location", F.col("__day").alias("date"),
                       value.alias("people_vaccinated"), (offset != 0).alias("interpolated"))


def asof_coverage_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Attach the latest coverage reported on or before each daily case row.

    An as-of join written as one window per location: case rows and coverage
    reports are unioned, ordered by date with reports first on the same day,
    and each case row takes the last report seen so far.  No value from after
    a row's date can reach it.
    """
    cases = distinct_rows(daily.select("location", "date", "new_cases"), ["location", "date"],
                          ["new_cases"])
    current = panels.current_reports(feed.select("location", "date", "published_at",
                                                 "report_id", "people_vaccinated_per_hundred"))
    reports = current.where(q("people_vaccinated_per_hundred").isNotNull())
    tagged = cases.select("location", "date", "new_cases",
                          F.lit(None).cast("struct<v:double,d:date>").alias("__report"),
                          F.lit(1).alias("__side")).unionByName(
        reports.select("location", "date", F.lit(None).cast("double").alias("new_cases"),
                       F.struct(F.col("people_vaccinated_per_hundred").alias("v"),
                                F.col("date").alias("d")).alias("__report"),
                       F.lit(0).alias("__side")))
    w = (Window.partitionBy("location").orderBy("date", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = tagged.withColumn("__last", F.last("__report", ignorenulls=True).over(w))
    return carried.where(q("__side") == 1).select(
        "location", "date", "new_cases", F.col("__last.v").alias("coverage"),
        F.col("__last.d").alias("coverage_date"))


def lagged_correlation_frame(daily: DataFrame, feed: DataFrame,
                             max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Correlation of coverage on day t with the case rate on day t + k, k = 0..max_lag.

    One window per location, ordered by day number, collects the known case
    rates of days t..t + max_lag for every row: at most max_lag + 1 entries,
    since a location has one row per day.  Exploding them in place yields the
    (x, y) pairs of every lag without a join or an extra shuffle; they are
    then aggregated by lag.
    """
    areas = location_continents(daily).select("location")
    population = panels.latest_population_frame(daily).select("location", "population")
    series = (asof_coverage_frame(daily, feed).join(areas, "location", "inner")
              .join(population, "location", "left"))
    rate = F.when(q("population") > 0, q("new_cases") / q("population") * M.PER_100K)
    series = series.withColumns({"__y": rate, "__day": F.unix_date("date")})
    frame = Window.partitionBy("location").orderBy("__day").rangeBetween(0, max_lag)
    ahead = series.withColumn("__ahead", F.collect_list(
        F.when(q("__y").isNotNull(), F.struct("__day", "__y"))).over(frame))
    pairs = ahead.where(q("coverage").isNotNull()).select(
        "coverage", "__day", F.explode("__ahead").alias("a")).select(
        (F.col("a.__day") - q("__day")).cast("int").alias("lag_days"),
        F.col("coverage").alias("x"), F.col("a.__y").alias("y"))
    lags = pairs.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    stats = pairs.groupBy("lag_days").agg(F.count(F.lit(1)).alias("pairs"),
                                          pearson("x", "y").alias("correlation"))
    return lags.join(stats, "lag_days", "left").select(
        "lag_days", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "correlation")


def stringency_correlation_frame(daily: DataFrame) -> DataFrame:
    rows = distinct_rows(daily.where(q("continent").isNotNull()).select(
        "iso_code", "date", "continent", "stringency_index", "reproduction_rate"),
        ["iso_code", "date"], ["continent", "stringency_index", "reproduction_rate"])
    both = rows.where(q("stringency_index").isNotNull() & q("reproduction_rate").isNotNull())
    return both.groupBy("continent").agg(
        F.count(F.lit(1)).alias("n"),
        pearson("stringency_index", "reproduction_rate").alias("correlation"))


REGRESSION_TERMS = ["intercept", "people_vaccinated_per_hundred", "new_cases_per_100k"]


def future_rate_regression_frame(panel: DataFrame) -> DataFrame:
    """Ordinary least squares of the look-ahead rate on coverage and the current rate.

    One distributed aggregation yields the means and centred second moments;
    the 2x2 normal equations are solved in closed form in the same plan, so
    no row reaches the driver.  A singular design gives null coefficients.
    """
    rows = _with_population(panel).select(
        F.col("people_vaccinated_per_hundred").alias("x1"),
        F.col("new_cases_per_100k").alias("x2"), F.col("future_cases_per_100k").alias("y"))
    m = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
                 F.avg("y").alias("my"), F.var_pop("x1").alias("s11"),
                 F.var_pop("x2").alias("s22"), F.covar_pop("x1", "x2").alias("s12"),
                 F.covar_pop("x1", "y").alias("s1y"), F.covar_pop("x2", "y").alias("s2y"),
                 F.var_pop("y").alias("syy"))
    det = q("s11") * q("s22") - q("s12") * q("s12")
    unique = (q("n") >= 3) & (det > F.lit(1e-12) * q("s11") * q("s22")) & (q("s11") > 0) \
        & (q("s22") > 0)
    b1 = F.when(unique, (q("s22") * q("s1y") - q("s12") * q("s2y")) / det)
    b2 = F.when(unique, (q("s11") * q("s2y") - q("s12") * q("s1y")) / det)
    solved = m.select("n", "m1", "m2", "my", "s1y", "s2y", "syy", b1.alias("b1"),
                      b2.alias("b2"))
    r2 = F.when(q("syy") > 0, (q("b1") * q("s1y") + q("b2") * q("s2y")) / q("syy"))
    intercept = q("my") - q("b1") * q("m1") - q("b2") * q("m2")
    terms = F.array(
        F.struct(F.lit(REGRESSION_TERMS[0]).alias("term"), intercept.alias("coefficient")),
        F.struct(F.lit(REGRESSION_TERMS[1]).alias("term"), q("b1").alias("coefficient")),
        F.struct(F.lit(REGRESSION_TERMS[2]).alias("term"), q("b2").alias("coefficient")))
    return solved.select(F.explode(terms).alias("t"), "n", r2.alias("r2")).select(
        F.col("t.term").alias("term"), F.col("t.coefficient").alias("coefficient"), "n", "r2")


def approx_case_rate_percentiles_frame(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of daily case rates per continent.

    ``percentile_approx`` keeps a mergeable sketch per continent with rank
    error about 1/accuracy of the row count.
    """
    rows = distinct_rows(daily.where(q("continent").isNotNull()).select(
        "iso_code", "date", "continent", "new_cases"), ["iso_code", "date"],
        ["continent", "new_cases"]).where(q("new_cases").isNotNull())
    population = panels.latest_population_frame(daily, ("iso_code",)).select("iso_code", "population")
    rates = rows.join(population, "iso_code", "inner").where(q("population") > 0).select(
        "continent", (q("new_cases") / q("population") * M.PER_100K).alias("rate"))
    pct = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    return rates.groupBy("continent").agg(F.count(F.lit(1)).alias("n"), pct.alias("__p")).select(
        "continent", "n", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"),
        F.col("__p")[2].alias("p99"))


def approx_weekly_reporting_locations_frame(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting locations per week, estimated with HyperLogLog++."""
    return feed.groupBy(M.week_start("date").alias("week_start")).agg(
        F.approx_count_distinct("location", rsd).alias("reporting_locations"))


def sampled_frame(panel: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so it does not depend
    on partitioning or task retries, and a rerun with the same seed gives the
    same rows.
    """
    draw = F.pmod(F.xxhash64("location", "date", F.lit(seed)), F.lit(2 ** 53)) \
        / F.lit(float(2 ** 53))
    return panel.where(draw < F.lit(fraction))


# Entry points over a data folder.

def _panel(spark, data_dir):
    return panels.one_shot_panel(spark, data_dir)


def band_future_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_future_case_rates_frame(_panel(spark, data_dir))


def coverage_future_rate_correlation(spark, data_dir):
    return coverage_future_rate_correlation_frame(_panel(spark, data_dir),
                                                  S.read_daily(spark, data_dir))


def band_rate_rollup(spark, data_dir):
    return band_rate_rollup_frame(_panel(spark, data_dir), S.read_daily(spark, data_dir))


def calendar_lead_panel(spark, data_dir):
    return calendar_lead_frame(_panel(spark, data_dir), S.read_daily(spark, data_dir))


def interpolated_vaccination_panel(spark, data_dir):
    return interpolated_frame(S.read_feed(spark, data_dir))


def asof_coverage_for_cases(spark, data_dir):
    return asof_coverage_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


def lagged_coverage_outcome_correlation(spark, data_dir):
    return lagged_correlation_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


def stringency_reproduction_correlation(spark, data_dir):
    return stringency_correlation_frame(S.read_daily(spark, data_dir))


def future_rate_regression(spark, data_dir):
    return future_rate_regression_frame(_panel(spark, data_dir))


def approx_case_rate_percentiles(spark, data_dir):
    return approx_case_rate_percentiles_frame(S.read_daily(spark, data_dir))


def approx_weekly_reporting_locations(spark, data_dir):
    return approx_weekly_reporting_locations_frame(S.read_feed(spark, data_dir))


def sampled_panel(spark, data_dir, fraction: float = 0.01, seed: int = 17):
    return sampled_frame(_panel(spark, data_dir), fraction, seed)


# Expected-result SQL (DuckDB dialect) for the study queries.

_PANEL = panels.ONE_SHOT_PANEL_SQL
_CONT = ("SELECT location, max(continent) AS continent FROM covid_daily "
         "WHERE continent IS NOT NULL GROUP BY location")


def _pearson_sql(x: str, y: str) -> str:
    return (f"CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0 "
            f"THEN corr({x}, {y}) END")


BAND_FUTURE_CASE_RATES_SQL = f"""
SELECT vaccination_level, count(*) AS row_count, count(DISTINCT location) AS location_count,
  avg(new_cases_per_100k) AS mean_new_cases_per_100k,
  avg(future_cases_per_100k) AS mean_future_cases_per_100k
FROM ({_PANEL}) WHERE population > 0 GROUP BY vaccination_level
"""

COVERAGE_FUTURE_RATE_CORRELATION_SQL = f"""
SELECT c.continent, count(*) AS n,
  {_pearson_sql('p.people_vaccinated_per_hundred', 'p.future_cases_per_100k')} AS correlation
FROM ({_PANEL}) p LEFT JOIN ({_CONT}) c USING (location) WHERE p.population > 0
GROUP BY c.continent
"""

BAND_RATE_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(c.continent, p.vaccination_level) = 0 THEN 'continent_band'
            WHEN grouping(c.continent, p.vaccination_level) = 1 THEN 'continent'
            ELSE 'all' END AS level,
  c.continent, p.vaccination_level, count(*) AS row_count,
  avg(p.future_cases_per_100k) AS mean_future_cases_per_100k
FROM ({_PANEL}) p LEFT JOIN ({_CONT}) c USING (location) WHERE p.population > 0
GROUP BY ROLLUP (c.continent, p.vaccination_level)
"""

CALENDAR_LEAD_PANEL_SQL = f"""
WITH d AS (SELECT DISTINCT location, date, new_cases FROM covid_daily)
SELECT p.location, p.date, p.vaccination_level, d.new_cases AS future_new_cases_14d,
  d.new_cases / nullif(pop.population, 0) * 100000 AS future_cases_per_100k_14d
FROM ({_PANEL}) p LEFT JOIN d ON d.location = p.location AND d.date = p.date + 14
LEFT JOIN ({panels.LATEST_POPULATION_SQL}) pop ON pop.location = p.location
"""

INTERPOLATED_VACCINATION_PANEL_SQL = f"""
WITH r AS (SELECT location, date, people_vaccinated FROM ({panels.CURRENT_REPORTS_SQL})
           WHERE people_vaccinated IS NOT NULL),
span AS (SELECT location, min(date) AS lo, max(date) AS hi FROM r GROUP BY location),
cal AS (SELECT location, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
        FROM span)
SELECT cal.location, cal.date,
  CASE WHEN r.date IS NOT NULL THEN r.people_vaccinated
       ELSE p.people_vaccinated + (n.people_vaccinated - p.people_vaccinated)
            * (cal.date - p.date) / (n.date - p.date) END AS people_vaccinated,
  r.date IS NULL AS interpolated
FROM cal LEFT JOIN r USING (location, date)
ASOF LEFT JOIN r p ON p.location = cal.location AND p.date <= cal.date
ASOF LEFT JOIN r n ON n.location = cal.location AND n.date >= cal.date
"""

ASOF_COVERAGE_FOR_CASES_SQL = f"""
WITH d AS (SELECT DISTINCT location, date, new_cases FROM covid_daily),
r AS (SELECT location, date, people_vaccinated_per_hundred FROM ({panels.CURRENT_REPORTS_SQL})
      WHERE people_vaccinated_per_hundred IS NOT NULL)
SELECT d.location, d.date, d.new_cases, r.people_vaccinated_per_hundred AS coverage,
  r.date AS coverage_date
FROM d ASOF LEFT JOIN r ON r.location = d.location AND r.date <= d.date
"""

LAGGED_COVERAGE_OUTCOME_CORRELATION_SQL = f"""
WITH a AS ({ASOF_COVERAGE_FOR_CASES_SQL}),
x AS (SELECT a.location, a.date, a.coverage FROM a JOIN ({_CONT}) c USING (location)
      WHERE a.coverage IS NOT NULL),
y AS (SELECT d.location, d.date, d.new_cases / p.population * 100000 AS rate
      FROM (SELECT DISTINCT location, date, new_cases FROM covid_daily) d
      JOIN ({panels.LATEST_POPULATION_SQL}) p USING (location)
      WHERE d.new_cases IS NOT NULL AND p.population > 0),
lags AS (SELECT CAST(range AS INTEGER) AS lag_days FROM range(0, 29)),
pairs AS (SELECT lags.lag_days, x.coverage AS x, y.rate AS y FROM lags CROSS JOIN x
          JOIN y ON y.location = x.location AND y.date = x.date + lags.lag_days)
SELECT lags.lag_days, count(pairs.x) AS pairs,
  CASE WHEN count(pairs.x) >= 2 AND var_pop(pairs.x) > 0 AND var_pop(pairs.y) > 0
       THEN corr(pairs.x, pairs.y) END AS correlation
FROM lags LEFT JOIN pairs USING (lag_days) GROUP BY lags.lag_days
"""

STRINGENCY_REPRODUCTION_CORRELATION_SQL = f"""
SELECT continent, count(*) AS n, {_pearson_sql('stringency_index', 'reproduction_rate')}
  AS correlation
FROM (SELECT DISTINCT iso_code, date, continent, stringency_index, reproduction_rate
      FROM covid_daily WHERE continent IS NOT NULL AND stringency_index IS NOT NULL
        AND reproduction_rate IS NOT NULL)
GROUP BY continent
"""
