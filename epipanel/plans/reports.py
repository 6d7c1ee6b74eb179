"""Epidemic and vaccination reports: smoothed and weekly series, regional
totals, rates per population, uptake milestones and source summaries.

Daily-file reports first reduce the file to one row per key (its repeats are
copies), then aggregate; regional sums pre-aggregate per area before any
regional grouping, so a large country or continent is combined on the map
side rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.functions.text import url_host
from epipanel.operators.panel import distinct_rows, latest_values, q
from epipanel.plans import panels
from epipanel.sources import tables as S

AGGREGATE_PREFIX = "AGG_"


def location_continents(daily: DataFrame) -> DataFrame:
    """Each location's continent from the daily file (constant per location);
    locations whose continent is always null are absent."""
    return (daily.where(q("continent").isNotNull()).select("location", "continent").distinct()
            .groupBy("location").agg(F.max("continent").alias("continent")))


def rolling_7day_frame(daily: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day average of new cases over the days that reported."""
    days = distinct_rows(daily.select("location", "date", "new_cases"), ["location", "date"],
                         ["new_cases"])
    w = (Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-6, 0))
    reported = F.count("new_cases").over(w)
    return days.select("location", "date",
                       F.when(reported > 0, F.sum("new_cases").over(w) / reported)
                       .alias("new_cases_7day_avg"),
                       reported.cast("int").alias("days_reported"))


def peak_case_day_frame(rolling: DataFrame) -> DataFrame:
    """Per location, the earliest date of the largest seven-day average."""
    known = rolling.where(q("new_cases_7day_avg").isNotNull())
    rank = F.struct(q("new_cases_7day_avg"), (-F.unix_date("date")).alias("d"))
    return known.groupBy("location").agg(F.max_by("date", rank).alias("peak_date"),
                                         F.max("new_cases_7day_avg").alias("peak_avg"))


def weekly_cases_frame(daily: DataFrame) -> DataFrame:
    """Weekly new cases per location with a rate on the last known population."""
    days = distinct_rows(daily.select("location", "date", "new_cases"), ["location", "date"],
                         ["new_cases"])
    weekly = days.groupBy("location", M.week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("weekly_new_cases"),
        F.count("new_cases").cast("int").alias("days_reported"))
    population = panels.latest_population_frame(daily).select("location", "population")
    return weekly.join(population, "location", "left").select(
        "location", "week_start", "weekly_new_cases", "days_reported", "population",
        M.per_100k("weekly_new_cases", "population").alias("cases_per_100k"))


def week_over_week_frame(weekly: DataFrame) -> DataFrame:
    """Percent change of weekly new cases against the previous calendar week."""
    w = Window.partitionBy("location").orderBy("week_start")
    prev = F.lag(F.struct("week_start", "weekly_new_cases")).over(w)
    with_prev = weekly.withColumn("__prev", prev)
    previous = F.when(F.datediff("week_start", F.col("__prev.week_start")) == 7,
                      F.col("__prev.weekly_new_cases"))
    out = with_prev.select("location", "week_start", "weekly_new_cases",
                           previous.alias("previous_week_cases"))
    return out.withColumn("pct_change",
                          M.safe_ratio(q("weekly_new_cases") - q("previous_week_cases"),
                                       "previous_week_cases") * 100.0)


def _area_days(daily: DataFrame, region: str, cols: list[str]) -> DataFrame:
    """One row per (iso_code, date) of areas with a non-null ``region``."""
    rows = daily.where(q(region).isNotNull()).select("iso_code", "date", region, *cols)
    return distinct_rows(rows, ["iso_code", "date"], [region, *cols])


def continent_daily_totals_frame(daily: DataFrame) -> DataFrame:
    days = _area_days(daily, "continent", ["new_cases", "new_deaths"])
    return days.groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("area_count"))


def country_daily_totals_frame(daily: DataFrame) -> DataFrame:
    days = _area_days(daily, "country", ["new_cases", "new_deaths", "total_cases"])
    return days.groupBy("country", "date").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum("total_cases").alias("total_cases"), F.count(F.lit(1)).alias("area_count"))


def continent_weekly_report_frame(daily: DataFrame) -> DataFrame:
    """Weekly cases, deaths and tests per continent with a rate on summed populations.

    Summed per area and week first; the area's latest population joins that
    much smaller table, and the continent totals sum the area-weeks.
    """
    days = _area_days(daily, "continent", ["new_cases", "new_deaths", "new_tests"])
    area_weeks = days.groupBy("continent", M.week_start("date").alias("week_start"),
                              "iso_code").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum("new_tests").alias("new_tests"))
    population = panels.latest_population_frame(daily, ("iso_code",)).select("iso_code", "population")
    weekly = area_weeks.join(population, "iso_code", "left").groupBy(
        "continent", "week_start").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
        F.sum("new_tests").alias("new_tests"), F.count(F.lit(1)).alias("areas"),
        F.sum("population").alias("population"))
    return weekly.withColumn("cases_per_100k", M.per_100k("new_cases", "population"))


def weekly_positivity_frame(daily: DataFrame) -> DataFrame:
    days = distinct_rows(daily.select("location", "date", "new_cases", "new_tests"),
                         ["location", "date"], ["new_cases", "new_tests"])
    both = days.where(q("new_cases").isNotNull() & q("new_tests").isNotNull())
    weekly = both.groupBy("location", M.week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_tests").alias("tests"),
        F.count(F.lit(1)).cast("int").alias("days"))
    return weekly.withColumn("positivity", M.safe_ratio("cases", "tests"))


def hospital_load_frame(daily: DataFrame) -> DataFrame:
    days = distinct_rows(daily.select("location", "date", "hosp_patients", "icu_patients"),
                         ["location", "date"], ["hosp_patients", "icu_patients"])
    load = days.where(q("hosp_patients").isNotNull() | q("icu_patients").isNotNull())
    population = panels.latest_population_frame(daily).select("location", "population")
    return load.join(population, "location", "left").select(
        "location", "date",
        M.rate_per("hosp_patients", "population", 1_000_000.0).alias("hosp_per_million"),
        M.rate_per("icu_patients", "population", 1_000_000.0).alias("icu_per_million"))


def testing_units_frame(daily: DataFrame) -> DataFrame:
    days = distinct_rows(daily.where(q("tests_units").isNotNull())
                         .select("iso_code", "date", "tests_units", "new_tests"),
                         ["iso_code", "date"], ["tests_units", "new_tests"])
    return days.groupBy("tests_units").agg(
        F.count_distinct("iso_code").alias("locations"), F.count(F.lit(1)).alias("days"),
        F.sum("new_tests").alias("tests"))


def case_fatality_frame(daily: DataFrame) -> DataFrame:
    latest = latest_values(daily.select("location", "date", "total_cases", "total_deaths"),
                           ["location"], ["total_cases", "total_deaths"])
    return latest.select(
        "location", F.col("total_cases").alias("latest_total_cases"),
        F.col("total_deaths").alias("latest_total_deaths"),
        (M.safe_ratio("total_deaths", "total_cases") * 100.0).alias("cfr_percent"))


def _current(feed: DataFrame, cols: list[str]) -> DataFrame:
    return panels.current_reports(feed.select("location", "date", "published_at",
                                              "report_id", *cols))


def weekly_doses_by_continent_frame(feed: DataFrame, daily: DataFrame) -> DataFrame:
    current = _current(feed, ["daily_vaccinations"])
    located = current.join(location_continents(daily), "location", "inner")
    return located.groupBy("continent", M.week_start("date").alias("week_start")).agg(
        F.sum("daily_vaccinations").alias("doses"),
        F.count_distinct("location").alias("reporting_locations"))


def continent_coverage_daily_frame(feed: DataFrame, daily: DataFrame) -> DataFrame:
    """Population-weighted first-dose coverage per continent and day.

    Each area's carried-forward count is a step function of the date, so the
    continent's daily sum is the running sum of the steps: an area adds its
    first count (and its population) on its first report with a count, and
    the change on each later one.  That avoids expanding every area to every
    day; the running sum is a window per continent over at most one row per
    calendar day, and each of its rows is repeated until the next one's date.
    """
    areas = latest_values(daily, ["location"], ["continent", "population"]).where(
        q("continent").isNotNull() & (q("population") > 0))
    current = _current(feed, ["people_vaccinated"]).join(areas, "location", "inner")
    before = (Window.partitionBy("location").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last("people_vaccinated", ignorenulls=True).over(before)
    counted = q("people_vaccinated").isNotNull()
    steps = current.select(
        "continent", "date",
        F.when(counted, q("people_vaccinated") - F.coalesce(prev, F.lit(0.0))).otherwise(0.0)
        .alias("d_people"),
        F.when(counted & prev.isNull(), q("population")).otherwise(0.0).alias("d_population"))
    daily_steps = steps.groupBy("continent", "date").agg(
        F.sum("d_people").alias("d_people"), F.sum("d_population").alias("d_population"))
    by_date = Window.partitionBy("continent").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_day = F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), "date")
    running = daily_steps.select(
        "continent", "date", last_day.alias("__until"),
        F.sum("d_people").over(so_far).alias("__people"),
        F.sum("d_population").over(so_far).alias("__population"))
    has_count = q("__population") > 0
    return running.select(
        "continent", F.explode(F.sequence("date", "__until")).alias("date"),
        F.when(has_count, q("__people")).alias("people_vaccinated"),
        F.when(has_count, q("__population")).alias("population"),
        F.when(has_count, q("__people") / q("__population") * 100.0).alias("coverage"))


def top_coverage_frame(feed: DataFrame, daily: DataFrame, top: int = 10) -> DataFrame:
    """Per continent, the ``top`` areas by latest first-dose coverage.

    ``row_number() <= top`` lets Spark keep only the top rows of each
    continent in every partition before the shuffle.
    """
    current = _current(feed, ["people_vaccinated_per_hundred"])
    latest = latest_values(current, ["location"], ["people_vaccinated_per_hundred"],
                           with_dates=True)
    located = latest.where(q("people_vaccinated_per_hundred").isNotNull()).join(
        location_continents(daily), "location", "inner")
    w = Window.partitionBy("continent").orderBy(
        F.desc("people_vaccinated_per_hundred"), F.asc("location"))
    ranked = located.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(q("rank") <= top).select(
        "continent", "rank", "location",
        F.col("people_vaccinated_per_hundred").alias("coverage"),
        F.col("people_vaccinated_per_hundred__at").alias("coverage_date"))


def booster_uptake_frame(feed: DataFrame) -> DataFrame:
    current = _current(feed, ["total_boosters", "total_boosters_per_hundred"])
    rate = q("total_boosters_per_hundred")
    per_location = current.groupBy("location").agg(
        F.min(F.when(q("total_boosters") > 0, q("date"))).alias("first_booster_date"),
        F.max_by(rate, F.when(rate.isNotNull(), q("date"))).alias(
            "latest_boosters_per_hundred"),
        F.max(F.when(rate.isNotNull(), q("date"))).alias("latest_date"))
    return per_location.where(q("first_booster_date").isNotNull())


def second_dose_backlog_frame(feed: DataFrame) -> DataFrame:
    current = _current(feed, ["people_vaccinated", "people_fully_vaccinated"])
    both = current.where(q("people_vaccinated").isNotNull()
                         & q("people_fully_vaccinated").isNotNull())
    latest = both.groupBy("location").agg(F.max_by(
        F.struct("date", "people_vaccinated", "people_fully_vaccinated"), "date").alias("r"))
    return latest.select("location", F.col("r.date").alias("as_of_date"),
                         F.col("r.people_vaccinated").alias("people_vaccinated"),
                         F.col("r.people_fully_vaccinated").alias("people_fully_vaccinated"),
                         (F.col("r.people_vaccinated") - F.col("r.people_fully_vaccinated"))
                         .alias("backlog"))


def coverage_milestones_frame(feed: DataFrame, medium: float = M.MEDIUM_THRESHOLD,
                              high: float = M.HIGH_THRESHOLD) -> DataFrame:
    current = _current(feed, ["people_vaccinated_per_hundred"])
    rate = q("people_vaccinated_per_hundred")
    per_location = current.groupBy("location").agg(
        F.min("date").alias("first_report_date"),
        F.min(F.when(rate >= medium, q("date"))).alias("date_40"),
        F.min(F.when(rate >= high, q("date"))).alias("date_70"))
    return per_location.select(
        "location", "first_report_date", "date_40", "date_70",
        F.datediff("date_40", "first_report_date").alias("days_to_40"),
        F.datediff("date_70", "first_report_date").alias("days_to_70"))


def vaccine_usage_frame(sources: DataFrame) -> DataFrame:
    lists = sources.select(F.array_distinct("vaccines").alias("v"))
    used = lists.select(F.explode("v").alias("vaccine"), (F.size("v") == 1).alias("only"))
    return used.groupBy("vaccine").agg(F.count(F.lit(1)).alias("locations"),
                                       F.count_if("only").alias("only_vaccine"))


def vaccine_mix_frame(sources: DataFrame, feed: DataFrame) -> DataFrame:
    current = _current(feed, ["people_vaccinated"])
    latest = latest_values(current, ["location"], ["people_vaccinated"])
    # A vaccine that only aggregates list keeps its row, with no location.
    area = ~F.coalesce(q("iso_code").startswith(AGGREGATE_PREFIX), F.lit(False))
    uses = sources.select("location", area.alias("__area"),
                          F.explode(F.array_distinct("vaccines")).alias("vaccine"))
    return uses.join(latest, "location", "left").groupBy("vaccine").agg(
        F.count_if("__area").alias("locations"),
        F.sum(F.when(q("__area"), q("people_vaccinated"))).alias("people_vaccinated"))


def source_host_frame(sources: DataFrame) -> DataFrame:
    hosts = sources.select(url_host("source_url").alias("host"), "source_url", "source_name")
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("locations"),
        F.when(q("host").isNotNull(), F.max(F.length("source_url"))).alias("longest_url"),
        F.count_distinct("source_name").alias("sources"))


# Entry points over a data folder.

def rolling_7day_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_frame(S.read_daily(spark, data_dir))


def peak_case_day(spark, data_dir):
    return peak_case_day_frame(rolling_7day_cases(spark, data_dir))


def weekly_cases_per_100k(spark, data_dir):
    return weekly_cases_frame(S.read_daily(spark, data_dir))


def week_over_week_change(spark, data_dir):
    return week_over_week_frame(weekly_cases_per_100k(spark, data_dir))


def continent_daily_totals(spark, data_dir):
    return continent_daily_totals_frame(S.read_daily(spark, data_dir))


def country_daily_totals(spark, data_dir):
    return country_daily_totals_frame(S.read_daily(spark, data_dir))


def continent_weekly_report(spark, data_dir):
    return continent_weekly_report_frame(S.read_daily(spark, data_dir))


def weekly_positivity(spark, data_dir):
    return weekly_positivity_frame(S.read_daily(spark, data_dir))


def hospital_load_per_million(spark, data_dir):
    return hospital_load_frame(S.read_daily(spark, data_dir))


def testing_units_summary(spark, data_dir):
    return testing_units_frame(S.read_daily(spark, data_dir))


def case_fatality_ratio(spark, data_dir):
    return case_fatality_frame(S.read_daily(spark, data_dir))


def weekly_doses_by_continent(spark, data_dir):
    return weekly_doses_by_continent_frame(S.read_feed(spark, data_dir),
                                           S.read_daily(spark, data_dir))


def continent_coverage_daily(spark, data_dir):
    return continent_coverage_daily_frame(S.read_feed(spark, data_dir),
                                          S.read_daily(spark, data_dir))


def top_coverage_locations(spark, data_dir):
    return top_coverage_frame(S.read_feed(spark, data_dir), S.read_daily(spark, data_dir))


def booster_uptake(spark, data_dir):
    return booster_uptake_frame(S.read_feed(spark, data_dir))


def second_dose_backlog(spark, data_dir):
    return second_dose_backlog_frame(S.read_feed(spark, data_dir))


def coverage_milestones(spark, data_dir):
    return coverage_milestones_frame(S.read_feed(spark, data_dir))


def vaccine_usage_counts(spark, data_dir):
    return vaccine_usage_frame(S.read_sources(spark, data_dir))


def vaccine_mix_coverage(spark, data_dir):
    return vaccine_mix_frame(S.read_sources(spark, data_dir), S.read_feed(spark, data_dir))


def source_host_summary(spark, data_dir):
    return source_host_frame(S.read_sources(spark, data_dir))


# Expected-result SQL (DuckDB dialect) for the reports.

_CUR = panels.CURRENT_REPORTS_SQL
_POP = panels.LATEST_POPULATION_SQL
_WEEK = "CAST(date_trunc('week', date) AS DATE)"
_CONT = ("SELECT location, max(continent) AS continent FROM covid_daily "
         "WHERE continent IS NOT NULL GROUP BY location")

ROLLING_7DAY_CASES_SQL = """
WITH d AS (SELECT DISTINCT location, date, new_cases FROM covid_daily)
SELECT a.location, a.date,
  sum(b.new_cases) / nullif(count(b.new_cases), 0) AS new_cases_7day_avg,
  CAST(count(b.new_cases) AS INTEGER) AS days_reported
FROM d a LEFT JOIN d b ON a.location = b.location AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.location, a.date
"""

PEAK_CASE_DAY_SQL = f"""
WITH r AS ({ROLLING_7DAY_CASES_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY new_cases_7day_avg DESC, date)
        AS rn FROM r WHERE new_cases_7day_avg IS NOT NULL)
SELECT location, date AS peak_date, new_cases_7day_avg AS peak_avg FROM k WHERE rn = 1
"""

WEEKLY_CASES_PER_100K_SQL = f"""
WITH d AS (SELECT DISTINCT location, date, new_cases FROM covid_daily),
w AS (SELECT location, {_WEEK} AS week_start, sum(new_cases) AS weekly_new_cases,
        CAST(count(new_cases) AS INTEGER) AS days_reported FROM d GROUP BY ALL)
SELECT w.*, p.population, w.weekly_new_cases / nullif(p.population, 0) * 100000 AS cases_per_100k
FROM w LEFT JOIN ({_POP}) p USING (location)
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH w AS ({WEEKLY_CASES_PER_100K_SQL})
SELECT a.location, a.week_start, a.weekly_new_cases, b.weekly_new_cases AS previous_week_cases,
  (a.weekly_new_cases - b.weekly_new_cases) / nullif(b.weekly_new_cases, 0) * 100 AS pct_change
FROM w a LEFT JOIN w b ON a.location = b.location AND b.week_start = a.week_start - 7
"""

CONTINENT_DAILY_TOTALS_SQL = """
SELECT continent, date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
  count(DISTINCT iso_code) AS area_count
FROM (SELECT DISTINCT iso_code, date, continent, new_cases, new_deaths FROM covid_daily
      WHERE continent IS NOT NULL) GROUP BY continent, date
"""

COUNTRY_DAILY_TOTALS_SQL = """
SELECT country, date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
  sum(total_cases) AS total_cases, count(DISTINCT iso_code) AS area_count
FROM (SELECT DISTINCT iso_code, date, country, new_cases, new_deaths, total_cases FROM covid_daily
      WHERE country IS NOT NULL) GROUP BY country, date
"""

CONTINENT_WEEKLY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT iso_code, date, continent, new_cases, new_deaths, new_tests
           FROM covid_daily WHERE continent IS NOT NULL),
s AS (SELECT continent, {_WEEK} AS week_start, sum(new_cases) AS new_cases,
        sum(new_deaths) AS new_deaths, sum(new_tests) AS new_tests,
        count(DISTINCT iso_code) AS areas FROM d GROUP BY ALL),
a AS (SELECT DISTINCT continent, {_WEEK} AS week_start, iso_code FROM d),
p AS (SELECT a.continent, a.week_start, sum(pop.population) AS population
      FROM a LEFT JOIN ({_POP}) pop USING (iso_code) GROUP BY ALL)
SELECT s.*, p.population, s.new_cases / nullif(p.population, 0) * 100000 AS cases_per_100k
FROM s JOIN p USING (continent, week_start)
"""

WEEKLY_POSITIVITY_SQL = f"""
SELECT location, {_WEEK} AS week_start, sum(new_cases) AS cases, sum(new_tests) AS tests,
  CAST(count(*) AS INTEGER) AS days, sum(new_cases) / nullif(sum(new_tests), 0) AS positivity
FROM (SELECT DISTINCT location, date, new_cases, new_tests FROM covid_daily
      WHERE new_cases IS NOT NULL AND new_tests IS NOT NULL) GROUP BY ALL
"""

HOSPITAL_LOAD_PER_MILLION_SQL = f"""
SELECT d.location, d.date, d.hosp_patients / nullif(p.population, 0) * 1000000 AS hosp_per_million,
  d.icu_patients / nullif(p.population, 0) * 1000000 AS icu_per_million
FROM (SELECT DISTINCT location, date, hosp_patients, icu_patients FROM covid_daily
      WHERE hosp_patients IS NOT NULL OR icu_patients IS NOT NULL) d
LEFT JOIN ({_POP}) p USING (location)
"""

TESTING_UNITS_SUMMARY_SQL = """
SELECT tests_units, count(DISTINCT iso_code) AS locations, count(*) AS days, sum(new_tests) AS tests
FROM (SELECT DISTINCT iso_code, date, tests_units, new_tests FROM covid_daily
      WHERE tests_units IS NOT NULL) GROUP BY tests_units
"""

CASE_FATALITY_RATIO_SQL = """
SELECT location,
  arg_max(total_cases, date) FILTER (WHERE total_cases IS NOT NULL) AS latest_total_cases,
  arg_max(total_deaths, date) FILTER (WHERE total_deaths IS NOT NULL) AS latest_total_deaths,
  latest_total_deaths / nullif(latest_total_cases, 0) * 100 AS cfr_percent
FROM covid_daily GROUP BY location
"""

WEEKLY_DOSES_BY_CONTINENT_SQL = f"""
SELECT c.continent, CAST(date_trunc('week', v.date) AS DATE) AS week_start,
  sum(v.daily_vaccinations) AS doses, count(DISTINCT v.location) AS reporting_locations
FROM ({_CUR}) v JOIN ({_CONT}) c USING (location) GROUP BY ALL
"""

CONTINENT_COVERAGE_DAILY_SQL = f"""
WITH areas AS (SELECT c.location, c.continent, p.population FROM ({_CONT}) c
               JOIN ({_POP}) p USING (location) WHERE p.population > 0),
cur AS (SELECT v.location, v.date, v.people_vaccinated, a.continent, a.population
        FROM ({_CUR}) v JOIN areas a USING (location)),
span AS (SELECT continent, min(date) AS lo, max(date) AS hi FROM cur GROUP BY continent),
cal AS (SELECT continent, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
        FROM span),
counts AS (
  SELECT cal.continent, cal.date, a.location, a.population,
    (SELECT arg_max(c.people_vaccinated, c.date) FROM cur c
      WHERE c.location = a.location AND c.date <= cal.date AND c.people_vaccinated IS NOT NULL)
      AS pv
  FROM cal JOIN areas a USING (continent))
SELECT continent, date, sum(pv) AS people_vaccinated,
  sum(population) FILTER (WHERE pv IS NOT NULL) AS population,
  sum(pv) / sum(population) FILTER (WHERE pv IS NOT NULL) * 100 AS coverage
FROM counts GROUP BY continent, date
"""

TOP_COVERAGE_LOCATIONS_SQL = f"""
WITH l AS (
  SELECT location, arg_max(people_vaccinated_per_hundred, date) AS coverage,
    max(date) AS coverage_date
  FROM ({_CUR}) WHERE people_vaccinated_per_hundred IS NOT NULL GROUP BY location),
r AS (SELECT c.continent, l.*, row_number() OVER (PARTITION BY c.continent
        ORDER BY l.coverage DESC, l.location) AS rank
      FROM l JOIN ({_CONT}) c USING (location))
SELECT continent, CAST(rank AS INTEGER) AS rank, location, coverage, coverage_date
FROM r WHERE rank <= 10
"""

BOOSTER_UPTAKE_SQL = f"""
SELECT location, min(date) FILTER (WHERE total_boosters > 0) AS first_booster_date,
  arg_max(total_boosters_per_hundred, date) FILTER (WHERE total_boosters_per_hundred IS NOT NULL)
    AS latest_boosters_per_hundred,
  max(date) FILTER (WHERE total_boosters_per_hundred IS NOT NULL) AS latest_date
FROM ({_CUR}) GROUP BY location HAVING count(*) FILTER (WHERE total_boosters > 0) > 0
"""

SECOND_DOSE_BACKLOG_SQL = f"""
SELECT location, max(date) AS as_of_date, arg_max(people_vaccinated, date) AS people_vaccinated,
  arg_max(people_fully_vaccinated, date) AS people_fully_vaccinated,
  arg_max(people_vaccinated - people_fully_vaccinated, date) AS backlog
FROM ({_CUR}) WHERE people_vaccinated IS NOT NULL AND people_fully_vaccinated IS NOT NULL
GROUP BY location
"""

COVERAGE_MILESTONES_SQL = f"""
SELECT location, min(date) AS first_report_date,
  min(date) FILTER (WHERE people_vaccinated_per_hundred >= 40) AS date_40,
  min(date) FILTER (WHERE people_vaccinated_per_hundred >= 70) AS date_70,
  CAST(date_40 - first_report_date AS INTEGER) AS days_to_40,
  CAST(date_70 - first_report_date AS INTEGER) AS days_to_70
FROM ({_CUR}) GROUP BY location
"""

VACCINE_USAGE_COUNTS_SQL = """
WITH s AS (SELECT list_distinct(vaccines) AS v FROM vaccination_sources)
SELECT vaccine, count(*) AS locations, count(*) FILTER (WHERE len(v) = 1) AS only_vaccine
FROM (SELECT unnest(v) AS vaccine, v FROM s) GROUP BY vaccine
"""

VACCINE_MIX_COVERAGE_SQL = f"""
WITH l AS (SELECT location, arg_max(people_vaccinated, date) AS pv FROM ({_CUR})
           WHERE people_vaccinated IS NOT NULL GROUP BY location),
u AS (SELECT location, NOT coalesce(starts_with(iso_code, 'AGG_'), false) AS area,
             unnest(list_distinct(vaccines)) AS vaccine FROM vaccination_sources)
SELECT vaccine, count(*) FILTER (area) AS locations, sum(l.pv) FILTER (area) AS people_vaccinated
FROM u LEFT JOIN l USING (location) GROUP BY vaccine
"""

SOURCE_HOST_SUMMARY_SQL = """
WITH h AS (SELECT CASE WHEN strpos(source_url, '://') > 0 THEN
             lower(regexp_extract(source_url, '^.*?://([^/?#:]*)', 1)) END AS host,
             source_url, source_name FROM vaccination_sources)
SELECT host, count(*) AS locations,
  CASE WHEN host IS NOT NULL THEN CAST(max(length(source_url)) AS INTEGER) END AS longest_url,
  count(DISTINCT source_name) AS sources
FROM h GROUP BY host
"""
