"""The declared, typed tables and their key checks.

The flat panel table, the location dimension and the daily case, testing,
vaccination and derived vaccination tables are built as typed projections.
Counts become bigint rounded half away from zero; declared string lengths are
checked row by row and a longer value fails the job instead of being cut.
Generated columns are computed before the write.  Primary and foreign keys
are checked by dedicated jobs rather than enforced by a storage engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import current_per_key, distinct_rows, latest_values, q
from epipanel.plans import panels
from epipanel.session import fresh_dir, stored
from epipanel.sources import tables as S
from epipanel.sources.csv import refuse_input_overlap

DAY_KEYS = ["iso_code", "date"]

FLAT_COUNTS = ["people_vaccinated", "people_fully_vaccinated", "total_vaccinations",
               "daily_vaccinations", "population", "new_cases", "total_cases",
               "future_new_cases"]
FLAT_COLUMNS = panels.ONE_SHOT_COLUMNS

CASE_COUNTS = ["total_cases", "new_cases", "total_deaths", "new_deaths"]
HOSPITAL_COUNTS = ["icu_patients", "hosp_patients", "weekly_icu_admissions",
                   "weekly_hosp_admissions"]
CASE_STATS_COLUMNS = (DAY_KEYS + CASE_COUNTS + ["reproduction_rate"] + HOSPITAL_COUNTS
                      + ["stringency_index"])
TESTING_COLUMNS = DAY_KEYS + ["total_tests", "new_tests", "positive_rate", "tests_per_case",
                              "tests_units"]
VACCINATION_COUNTS = ["total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
                      "total_boosters", "new_vaccinations", "daily_vaccinations"]
VACCINATION_RATES = ["total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
                     "people_fully_vaccinated_per_hundred", "total_boosters_per_hundred"]
LOCATION_COLUMNS = ["iso_code", "location", "continent", "population"] + S.AREA_MEASURES

# Declared maximum lengths of string columns.
MAX_ISO_CODE = 10
MAX_LOCATION = 100
MAX_CONTINENT = 50
MAX_LEVEL = 100
MAX_TESTS_UNITS = 50


def publish_flat_table_frame(panel: DataFrame) -> DataFrame:
    """The one-shot panel as the declared 18-column typed table.

    The generated columns are recomputed from the stored bigint values:
    unvaccinated = population - people_vaccinated and the share
    unvaccinated / population * 100 (null for a zero population).
    """
    typed = panel.withColumns({c: M.to_bigint(c) for c in FLAT_COUNTS})
    typed = typed.withColumns({
        "location": M.check_max_length("location", MAX_LOCATION, "location"),
        "vaccination_level": M.check_max_length("vaccination_level", MAX_LEVEL,
                                                "vaccination_level"),
        "unvaccinated": q("population") - q("people_vaccinated"),
    })
    typed = typed.withColumn("unvaccinated_per_hundred",
                             M.unvaccinated_share("unvaccinated", "population"))
    return typed.select(*FLAT_COLUMNS)


def location_table_frame(daily: DataFrame) -> DataFrame:
    """One row per iso_code with each attribute's latest non-null value."""
    attrs = ["location", "continent", "population"] + S.AREA_MEASURES
    latest = latest_values(daily.select("iso_code", "date", *attrs), ["iso_code"], attrs)
    return latest.select(
        M.check_max_length("iso_code", MAX_ISO_CODE, "iso_code").alias("iso_code"),
        M.check_max_length("location", MAX_LOCATION, "location").alias("location"),
        M.check_max_length("continent", MAX_CONTINENT, "continent").alias("continent"),
        M.to_bigint("population").alias("population"),
        *S.AREA_MEASURES)


def case_stats_frame(daily: DataFrame) -> DataFrame:
    """Daily case, death, hospital and stringency figures per (iso_code, date)."""
    values = [c for c in CASE_STATS_COLUMNS if c not in DAY_KEYS]
    rows = distinct_rows(daily.select(*DAY_KEYS, *values), DAY_KEYS, values)
    return rows.select(*DAY_KEYS,
                       *[M.to_bigint(c).alias(c) if c in CASE_COUNTS + HOSPITAL_COUNTS
                         else q(c) for c in values])


def testing_stats_frame(daily: DataFrame) -> DataFrame:
    """Daily testing figures per (iso_code, date), days without tests included."""
    values = [c for c in TESTING_COLUMNS if c not in DAY_KEYS]
    rows = distinct_rows(daily.select(*DAY_KEYS, *values), DAY_KEYS, values)
    return rows.select(
        *DAY_KEYS, M.to_bigint("total_tests").alias("total_tests"),
        M.to_bigint("new_tests").alias("new_tests"), "positive_rate", "tests_per_case",
        M.check_max_length("tests_units", MAX_TESTS_UNITS, "tests_units").alias("tests_units"))


def vaccination_stats_frame(feed: DataFrame) -> DataFrame:
    """Daily vaccination figures per (iso_code, date) from the current report."""
    cols = DAY_KEYS + ["published_at", "report_id"] + VACCINATION_COUNTS + VACCINATION_RATES
    current = current_per_key(feed.select(*cols), DAY_KEYS)
    return current.select(*DAY_KEYS, *[M.to_bigint(c).alias(c) for c in VACCINATION_COUNTS],
                          *VACCINATION_RATES)


def vaccination_derived_frame(feed: DataFrame, daily: DataFrame) -> DataFrame:
    """Unvaccinated count and declared share per (iso_code, date)."""
    stats = vaccination_stats_frame(feed).select(*DAY_KEYS, "people_vaccinated")
    population = location_table_frame(daily).select("iso_code", "population")
    joined = stats.join(population, "iso_code", "left")
    unvaccinated = (q("population") - q("people_vaccinated"))
    return joined.select(*DAY_KEYS, unvaccinated.alias("unvaccinated"),
                         M.unvaccinated_share(unvaccinated.cast("double"),
                                              q("population").cast("double"))
                         .alias("unvaccinated_per_hundred"))


def primary_key_violations(df: DataFrame, table_name: str,
                           keys: tuple[str, ...] = ("iso_code", "date")) -> DataFrame:
    """Key values carried by more than one raw row, or with a null part."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | q(k).isNull()
    return counted.where((q("row_count") > 1) | any_null).select(
        F.lit(table_name).alias("table_name"), *keys, "row_count")


def check_primary_keys_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    return (primary_key_violations(daily.select(*DAY_KEYS), "covid_daily")
            .unionByName(primary_key_violations(feed.select(*DAY_KEYS), "vaccinations")))


def foreign_key_orphans(fact: DataFrame, dimension_keys: DataFrame,
                        table_name: str, key: str = "iso_code") -> DataFrame:
    """Non-null fact keys absent from the dimension, with their fact row counts.

    Rows are counted per key before the join, which then sees one row per key.
    """
    counted = fact.where(q(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.join(dimension_keys, key, "left_anti").select(
        F.lit(table_name).alias("table_name"), key, "row_count")


def check_foreign_keys_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Orphans of the fact tables, each of which has one row per area and day.

    Case and testing facts have the same days, so these are counted once.
    """
    locations = daily.select("iso_code").distinct()
    days = lambda rows: rows.select(*DAY_KEYS).distinct()
    cases = foreign_key_orphans(days(daily), locations, "case_stats").withColumn(
        "table_name", F.explode(F.array(F.lit("case_stats"), F.lit("testing_stats"))))
    return cases.unionByName(foreign_key_orphans(days(feed), locations, "vaccination_stats"))


SNAPSHOT_MEASURES = ["total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
                     "total_boosters", "people_vaccinated_per_hundred"]


def latest_vaccination_snapshot_frame(feed: DataFrame) -> DataFrame:
    """Per location, the latest report date and each cumulative measure's latest value."""
    current = panels.current_reports(
        feed.select("location", "iso_code", "date", "published_at", "report_id",
                    *SNAPSHOT_MEASURES))
    aggs = [F.max_by("iso_code", "date").alias("iso_code"),
            F.max("date").alias("last_report_date")]
    for c in SNAPSHOT_MEASURES:
        aggs.append(F.max_by(q(c), F.when(q(c).isNotNull(), q("date"))).alias(c))
    return current.groupBy("location").agg(*aggs).select(
        "location", "iso_code", "last_report_date", *SNAPSHOT_MEASURES)


def write_table(df: DataFrame, target: str, mode: str = "overwrite",
                as_table: bool = False) -> None:
    """Write to a catalog table (``as_table``) or a Parquet path."""
    if not as_table:
        refuse_input_overlap(df, target)
    if as_table:
        df.write.mode(mode).format("parquet").saveAsTable(target)
    else:
        df.write.mode(mode).parquet(target)


# Entry points over a data folder.  ``output`` writes the result when given.

def _emit(df: DataFrame, output: str | None) -> DataFrame:
    """``df``, or what was written of it, so that nothing is computed twice."""
    if not output:
        return df
    write_table(df, output)
    return df.sparkSession.read.parquet(output)


def publish_flat_table(spark: SparkSession, data_dir: str, table_name: str | None = None,
                       output: str | None = None) -> DataFrame:
    df = publish_flat_table_frame(panels.one_shot_panel(spark, data_dir))
    if table_name:
        write_table(df, table_name, as_table=True)
    return _emit(df, output)


def build_location_table(spark, data_dir, output=None):
    return _emit(location_table_frame(S.read_daily(spark, data_dir)), output)


def build_case_stats_table(spark, data_dir, output=None):
    return _emit(case_stats_frame(S.read_daily(spark, data_dir)), output)


def build_testing_stats_table(spark, data_dir, output=None):
    return _emit(testing_stats_frame(S.read_daily(spark, data_dir)), output)


def build_vaccination_stats_table(spark, data_dir, output=None):
    return _emit(vaccination_stats_frame(S.read_feed(spark, data_dir)), output)


def build_vaccination_derived_table(spark, data_dir, output=None):
    return _emit(vaccination_derived_frame(S.read_feed(spark, data_dir),
                                           S.read_daily(spark, data_dir)), output)


def load_keyed_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load the five keyed tables under ``output``; count loaded and rejected rows of each.

    A table lies in ``<name>``.  Rows with a null key, or whose area is not in
    the location table, are kept apart in ``rejected/<name>``.  A second run
    replaces both.  Without ``output`` they go to a new folder in the shared one.
    """
    root = output or fresh_dir(spark, "keyed-tables")
    daily, feed = S.read_daily(spark, data_dir), S.read_feed(spark, data_dir)
    accepted = F.col("iso_code").isNotNull()
    locations, report = _load_keyed(location_table_frame(daily).withColumn("accepted", accepted),
                                    root, "location")
    areas = locations.select("iso_code", F.lit(True).alias("__known"))
    for name, rows in (("case_stats", case_stats_frame(daily)),
                       ("testing_stats", testing_stats_frame(daily)),
                       ("vaccination_stats", vaccination_stats_frame(feed)),
                       ("vaccination_derived_stats", vaccination_derived_frame(feed, daily))):
        checked = rows.join(areas, "iso_code", "left").withColumn(
            "accepted", q("__known").isNotNull() & q("date").isNotNull()).drop("__known")
        report = report.unionByName(_load_keyed(checked, root, name)[1])
    return report


def _load_keyed(rows: DataFrame, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The loaded table, and its line of the report."""
    checked = stored(rows, f"checked-{name}")
    kept = {}
    for accepted, path in ((True, f"{root}/{name}"), (False, f"{root}/rejected/{name}")):
        refuse_input_overlap(rows, path)
        own = checked.where(q("accepted") == accepted).drop("accepted")
        own.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        kept[accepted] = rows.sparkSession.read.schema(own.schema).parquet(path)
    count = lambda accepted: kept[accepted].select(F.lit(accepted).alias("accepted"))
    return kept[True], count(True).unionByName(count(False)).agg(
        F.count_if("accepted").alias("loaded_rows"), F.count_if(~q("accepted")).alias("rejected_rows")).select(
        F.lit(name).alias("table_name"), "loaded_rows", "rejected_rows")


def check_primary_keys(spark, data_dir):
    return check_primary_keys_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


def check_foreign_keys(spark, data_dir):
    return check_foreign_keys_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


def latest_vaccination_snapshot(spark, data_dir, output=None):
    return _emit(latest_vaccination_snapshot_frame(S.read_feed(spark, data_dir)), output)


# Expected-result SQL (DuckDB dialect) for the tables and checks.

_ROUND = "CAST(round({0}) AS BIGINT)"

PUBLISH_FLAT_TABLE_SQL = f"""
WITH p AS ({panels.ONE_SHOT_PANEL_SQL}),
t AS (
  SELECT location, date,
    {_ROUND.format('people_vaccinated')} AS people_vaccinated,
    {_ROUND.format('people_fully_vaccinated')} AS people_fully_vaccinated,
    {_ROUND.format('total_vaccinations')} AS total_vaccinations,
    {_ROUND.format('daily_vaccinations')} AS daily_vaccinations,
    people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred,
    total_vaccinations_per_hundred,
    {_ROUND.format('population')} AS population, {_ROUND.format('new_cases')} AS new_cases,
    {_ROUND.format('total_cases')} AS total_cases, vaccination_level,
    {_ROUND.format('future_new_cases')} AS future_new_cases,
    new_cases_per_100k, future_cases_per_100k FROM p)
SELECT location, date, people_vaccinated, people_fully_vaccinated, total_vaccinations,
  daily_vaccinations, people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred,
  total_vaccinations_per_hundred, population, new_cases, total_cases,
  population - people_vaccinated AS unvaccinated,
  CAST(population - people_vaccinated AS DOUBLE) / nullif(population, 0) * 100
    AS unvaccinated_per_hundred,
  vaccination_level, future_new_cases, new_cases_per_100k, future_cases_per_100k
FROM t
"""

_LATEST = "arg_max({0}, date) FILTER (WHERE {0} IS NOT NULL) AS {0}"

BUILD_LOCATION_TABLE_SQL = f"""
SELECT iso_code, {_LATEST.format('location')}, {_LATEST.format('continent')},
  CAST(round(arg_max(population, date) FILTER (WHERE population IS NOT NULL)) AS BIGINT)
    AS population,
  {', '.join(_LATEST.format(c) for c in S.AREA_MEASURES)}
FROM covid_daily GROUP BY iso_code
"""

BUILD_CASE_STATS_TABLE_SQL = f"""
SELECT DISTINCT iso_code, date,
  {', '.join(_ROUND.format(c) + ' AS ' + c for c in CASE_COUNTS)}, reproduction_rate,
  {', '.join(_ROUND.format(c) + ' AS ' + c for c in HOSPITAL_COUNTS)}, stringency_index
FROM covid_daily
"""

BUILD_TESTING_STATS_TABLE_SQL = f"""
SELECT DISTINCT iso_code, date, {_ROUND.format('total_tests')} AS total_tests,
  {_ROUND.format('new_tests')} AS new_tests, positive_rate, tests_per_case, tests_units
FROM covid_daily
"""

_CURRENT_BY_ISO_SQL = """
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY iso_code, date
                               ORDER BY published_at DESC, report_id DESC) AS __rn
  FROM vaccinations) WHERE __rn = 1
"""

BUILD_VACCINATION_STATS_TABLE_SQL = f"""
SELECT iso_code, date, {', '.join(_ROUND.format(c) + ' AS ' + c for c in VACCINATION_COUNTS)},
  {', '.join(VACCINATION_RATES)}
FROM ({_CURRENT_BY_ISO_SQL})
"""

BUILD_VACCINATION_DERIVED_TABLE_SQL = f"""
WITH s AS ({BUILD_VACCINATION_STATS_TABLE_SQL}), l AS ({BUILD_LOCATION_TABLE_SQL})
SELECT s.iso_code, s.date, l.population - s.people_vaccinated AS unvaccinated,
  CAST(l.population - s.people_vaccinated AS DOUBLE) / nullif(l.population, 0) * 100
    AS unvaccinated_per_hundred
FROM s LEFT JOIN l USING (iso_code)
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'covid_daily' AS table_name, iso_code, date, count(*) AS row_count
FROM covid_daily GROUP BY iso_code, date
HAVING count(*) > 1 OR iso_code IS NULL OR date IS NULL
UNION ALL
SELECT 'vaccinations', iso_code, date, count(*)
FROM vaccinations GROUP BY iso_code, date
HAVING count(*) > 1 OR iso_code IS NULL OR date IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = f"""
WITH loc AS (SELECT DISTINCT iso_code FROM covid_daily),
facts AS (
  SELECT 'case_stats' AS table_name, iso_code FROM (SELECT DISTINCT iso_code, date FROM covid_daily)
  UNION ALL
  SELECT 'testing_stats', iso_code FROM (SELECT DISTINCT iso_code, date FROM covid_daily)
  UNION ALL
  SELECT 'vaccination_stats', iso_code FROM ({_CURRENT_BY_ISO_SQL}))
SELECT table_name, iso_code, count(*) AS row_count FROM facts
WHERE iso_code IS NOT NULL AND iso_code NOT IN (SELECT iso_code FROM loc WHERE iso_code IS NOT NULL)
GROUP BY table_name, iso_code
"""

LATEST_VACCINATION_SNAPSHOT_SQL = f"""
SELECT location, arg_max(iso_code, date) AS iso_code, max(date) AS last_report_date,
  {', '.join(_LATEST.format(c) for c in SNAPSHOT_MEASURES)}
FROM ({panels.CURRENT_REPORTS_SQL}) GROUP BY location
"""

LOAD_KEYED_TABLES_SQL = f"WITH areas AS (SELECT iso_code FROM ({BUILD_LOCATION_TABLE_SQL}))" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) FILTER (iso_code IN (FROM areas)) AS loaded_rows,
  count(*) FILTER (iso_code NOT IN (FROM areas)) AS rejected_rows FROM ({sql})
""" for name, sql in (("location", BUILD_LOCATION_TABLE_SQL),
                      ("case_stats", BUILD_CASE_STATS_TABLE_SQL),
                      ("testing_stats", BUILD_TESTING_STATS_TABLE_SQL),
                      ("vaccination_stats", BUILD_VACCINATION_STATS_TABLE_SQL),
                      ("vaccination_derived_stats", BUILD_VACCINATION_DERIVED_TABLE_SQL)))
