"""The vaccination and case panels.

``clean_vaccinations`` reduces the report feed to one current report per
location and day and fills it; ``add_population`` attaches the last known
population; ``combine_case_matrices`` reshapes the wide case matrices into a
long table; ``staged_panel`` and ``one_shot_panel`` derive the coverage band,
the 14-row look-ahead of new cases and per-100k rates.  The staged panel
inner-joins the wide-matrix cases and keeps nulls; the one-shot panel
left-joins the daily file's cases and zero-fills every null at the end.

Each ``*_frame`` function maps DataFrames to a DataFrame; the function of the
same name without the suffix reads the tables under a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions import metrics as M
from epipanel.functions.text import header_form
from epipanel.operators.panel import (attach_by_key, current_per_key, fill_zero, forward_fill,
                                      lead_rows, q, select_existing, unpivot_wide)
from epipanel.sources import tables as S
from epipanel.sources.csv import csv_scan, refuse_input_overlap

KEYS = ["location", "date"]

# Cumulative counts carried forward over reporting gaps.
FILLED_COUNTS = ["people_vaccinated", "people_fully_vaccinated", "total_vaccinations"]
# Daily and per-hundred measures: a gap becomes 0, never carried.
ZEROED_MEASURES = ["daily_vaccinations", "people_vaccinated_per_hundred",
                   "people_fully_vaccinated_per_hundred", "total_vaccinations_per_hundred"]
# Measures that a plain vaccination file may lack.
OPTIONAL_MEASURES = ("daily_vaccinations", "people_fully_vaccinated_per_hundred",
                     "total_vaccinations_per_hundred")
CLEAN_COLUMNS = KEYS + FILLED_COUNTS + ZEROED_MEASURES
# What the panels read of a report.
REPORT_COLUMNS = CLEAN_COLUMNS + ["published_at", "report_id"]
POPULATION_COLUMNS = CLEAN_COLUMNS + ["population", "unvaccinated", "unvaccinated_per_hundred"]
FEATURE_COLUMNS = ["vaccination_level", "future_new_cases", "new_cases_per_100k",
                   "future_cases_per_100k"]
STAGED_COLUMNS = POPULATION_COLUMNS + ["new_cases", "total_cases"] + FEATURE_COLUMNS
ONE_SHOT_COLUMNS = (CLEAN_COLUMNS + ["population", "new_cases", "total_cases",
                                     "unvaccinated", "unvaccinated_per_hundred"]
                    + FEATURE_COLUMNS)


def current_reports(feed: DataFrame, keys=("location", "date")) -> DataFrame:
    """The current report per key: latest ``published_at``, then largest ``report_id``."""
    return current_per_key(feed, list(keys), ("published_at", "report_id"))


def clean_vaccinations_frame(feed: DataFrame) -> DataFrame:
    """One filled report per location and day.

    The cumulative counts carry the latest earlier non-null value of the same
    location forward (0 before the first one); the daily and per-hundred
    measures take the day's own value or 0.  The feed is hash-partitioned by
    location once: the current-report aggregation on (location, date) and the
    fill window on location both reuse that partitioning.

    A feed without ``published_at`` and ``report_id`` is taken to have one row
    per location and day; optional measures that it lacks are left out.
    """
    wanted = select_existing(feed, REPORT_COLUMNS)
    return _cleaned(wanted.repartition(q("location")))


def _cleaned(by_location: DataFrame) -> DataFrame:
    """Current reports, filled, of a feed partitioned by location; other columns are kept as they are."""
    current = current_reports(by_location) if "published_at" in by_location.columns else by_location
    filled = forward_fill(current, [c for c in FILLED_COUNTS if c in current.columns],
                          partition=["location"], order=["date"])
    return fill_zero(filled.drop("published_at", "report_id"), CLEAN_COLUMNS)


def latest_population_frame(daily: DataFrame, keys: tuple[str, ...] = ("location",)) -> DataFrame:
    """Each location's population on the latest date it is non-null, with that date.

    Locations whose population is never reported are absent, and so are rows
    that name no location; 0 counts as known.  ``keys`` names the location, by
    its name, its code or both.
    """
    known = (daily.select(*keys, "date", "population")
             .dropna(subset=["population", *[k for k in keys if k == "location"]]))
    return known.groupBy(*keys).agg(F.max_by("population", "date").alias("population"),
                                    F.max("date").alias("as_of_date"))


def add_population_frame(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach the last known population and derive the unvaccinated metrics."""
    population = latest_population_frame(daily).select("location", "population")
    joined = clean.join(population, "location", "left")
    return joined.select(
        *CLEAN_COLUMNS, "population",
        M.unvaccinated_count("population", "people_vaccinated").alias("unvaccinated"),
        M.unvaccinated_complement("people_vaccinated_per_hundred").alias(
            "unvaccinated_per_hundred"))


def combine_case_matrices_frame(new_wide: DataFrame, total_wide: DataFrame) -> DataFrame:
    """Long (date, location, new_cases, total_cases) over the union of both grids."""
    new_long = unpivot_wide(new_wide, "date", "location", "new_cases")
    total_long = unpivot_wide(total_wide, "date", "location", "total_cases")
    combined = new_long.join(total_long, KEYS, "full")
    return combined.select("date", "location", "new_cases", "total_cases")


def _features(df: DataFrame, lead: int) -> DataFrame:
    """Band, look-ahead of new cases by ``lead`` rows and the per-100k rates."""
    banded = df.withColumn("vaccination_level",
                           M.coverage_band("people_vaccinated_per_hundred"))
    ahead = lead_rows(banded, "new_cases", lead, partition=["location"], order=["date"],
                      name="future_new_cases")
    return ahead.withColumns({
        "new_cases_per_100k": M.per_100k("new_cases", "population"),
        "future_cases_per_100k": M.per_100k("future_new_cases", "population"),
    })


def one_shot_panel_frame(feed: DataFrame, daily: DataFrame,
                         lead: int = M.LEAD_ROWS) -> DataFrame:
    """The zero-filled feature panel: one row per cleaned vaccination row.

    Each report gets its day's cases first, so that reports and cases are dealt
    out by location together, once, and all later steps reuse that partitioning.
    """
    reports = attach_by_key(select_existing(feed, REPORT_COLUMNS), daily, KEYS,
                            ["new_cases", "total_cases"], partition=["location"])
    population = latest_population_frame(daily).select("location", "population")
    joined = _cleaned(reports).join(population, "location", "left")
    derived = joined.withColumns({
        "unvaccinated": M.unvaccinated_count("population", "people_vaccinated"),
        "unvaccinated_per_hundred": M.unvaccinated_complement("people_vaccinated_per_hundred"),
    })
    featured = _features(derived, lead)
    return fill_zero(select_existing(featured, ONE_SHOT_COLUMNS))


def staged_panel_frame(feed: DataFrame, daily: DataFrame, new_wide: DataFrame,
                       total_wide: DataFrame, lead: int = M.LEAD_ROWS) -> DataFrame:
    """The feature panel over location-days present in both the enriched
    vaccination panel and the combined case table; nulls are kept.

    Locations match the case table by their header form.  The form is
    computed once per distinct location, not per row.
    """
    enriched = add_population_frame(clean_vaccinations_frame(feed), daily)
    forms = (feed.select("location").distinct()
             .withColumn("__form", header_form("location")))
    cases = combine_case_matrices_frame(new_wide, total_wide).select(
        F.col("location").alias("__form"), "date", "new_cases", "total_cases")
    # Re-key the small case table by location first, so the large panel side
    # keeps its partitioning by location through the join and the look-ahead.
    cases_by_location = cases.join(forms, "__form", "inner").drop("__form")
    joined = enriched.join(cases_by_location, KEYS, "inner")
    return _features(joined, lead).select(*STAGED_COLUMNS)


# Entry points over a data folder.

def clean_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_vaccinations_frame(S.read_feed(spark, data_dir))


def add_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_population_frame(clean_vaccinations(spark, data_dir),
                                S.read_daily(spark, data_dir))


def combine_case_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_case_matrices_frame(S.read_wide(spark, data_dir, S.NEW_CASES_WIDE),
                                       S.read_wide(spark, data_dir, S.TOTAL_CASES_WIDE))


def one_shot_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_shot_panel_frame(S.read_feed(spark, data_dir), S.read_daily(spark, data_dir))


def one_shot_panel_from_csv(spark: SparkSession, vaccinations: str, daily: str,
                            output: str | None = None) -> DataFrame:
    """The one-shot panel from two headed CSV files as published.

    ``vaccinations`` has one line per location and day, ``daily`` the daily
    case file.  Columns are found by name.  The panel lacks those of
    ``OPTIONAL_MEASURES`` that the file lacks; any other missing column, and an
    unreadable date or number, is an error.  With ``output`` the panel is
    written there as Parquet and read back.
    """
    def declared(names: list[str]) -> T.StructType:
        kinds = {"location": T.StringType(), "date": T.DateType()}
        return T.StructType([T.StructField(c, kinds.get(c, T.DoubleType()), nullable=c != "date")
                             for c in names])

    feed = csv_scan(spark, vaccinations, declared(CLEAN_COLUMNS), optional=OPTIONAL_MEASURES)
    cases = csv_scan(spark, daily, declared(KEYS + ["population", "new_cases", "total_cases"]))
    panel = one_shot_panel_frame(S.nan_to_null(feed), S.nan_to_null(cases))
    if output is None:
        return panel
    refuse_input_overlap(panel, output)
    panel.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def staged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_panel_frame(S.read_feed(spark, data_dir), S.read_daily(spark, data_dir),
                              S.read_wide(spark, data_dir, S.NEW_CASES_WIDE),
                              S.read_wide(spark, data_dir, S.TOTAL_CASES_WIDE))


def latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_population_frame(S.read_daily(spark, data_dir), ("location", "iso_code"))


# Expected-result SQL (DuckDB dialect) stating what the panels return, over views
# named after the tables.  The tests compare the Spark plans with it.

CURRENT_REPORTS_SQL = """
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date
                               ORDER BY published_at DESC, report_id DESC) AS __rn
  FROM vaccinations) WHERE __rn = 1
"""

CLEAN_VACCINATIONS_SQL = f"""
WITH cur AS ({CURRENT_REPORTS_SQL})
SELECT location, date,
  coalesce(last_value(people_vaccinated IGNORE NULLS) OVER w, 0) AS people_vaccinated,
  coalesce(last_value(people_fully_vaccinated IGNORE NULLS) OVER w, 0) AS people_fully_vaccinated,
  coalesce(last_value(total_vaccinations IGNORE NULLS) OVER w, 0) AS total_vaccinations,
  coalesce(daily_vaccinations, 0) AS daily_vaccinations,
  coalesce(people_vaccinated_per_hundred, 0) AS people_vaccinated_per_hundred,
  coalesce(people_fully_vaccinated_per_hundred, 0) AS people_fully_vaccinated_per_hundred,
  coalesce(total_vaccinations_per_hundred, 0) AS total_vaccinations_per_hundred
FROM cur
WINDOW w AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATEST_POPULATION_SQL = """
SELECT location, arg_max(iso_code, date) AS iso_code, arg_max(population, date) AS population,
       max(date) AS as_of_date
FROM covid_daily WHERE population IS NOT NULL GROUP BY location
"""

ADD_POPULATION_SQL = f"""
WITH clean AS ({CLEAN_VACCINATIONS_SQL}), pop AS ({LATEST_POPULATION_SQL})
SELECT clean.*, pop.population,
       pop.population - clean.people_vaccinated AS unvaccinated,
       100.0 - clean.people_vaccinated_per_hundred AS unvaccinated_per_hundred
FROM clean LEFT JOIN pop USING (location)
"""

COMBINE_CASE_MATRICES_SQL = """
WITH n AS (FROM new_cases_wide UNPIVOT INCLUDE NULLS
             (new_cases FOR location IN (COLUMNS(* EXCLUDE (date))))),
     t AS (FROM total_cases_wide UNPIVOT INCLUDE NULLS
             (total_cases FOR location IN (COLUMNS(* EXCLUDE (date)))))
SELECT date, location, CAST(new_cases AS DOUBLE) AS new_cases,
       CAST(total_cases AS DOUBLE) AS total_cases
FROM n FULL OUTER JOIN t USING (location, date)
"""

_BAND_SQL = """CASE WHEN people_vaccinated_per_hundred >= 70 THEN 'High (>=70%)'
       WHEN people_vaccinated_per_hundred >= 40 THEN 'Medium (40–69%)'
       ELSE 'Low (<40%)' END"""

ONE_SHOT_PANEL_SQL = f"""
WITH clean AS ({CLEAN_VACCINATIONS_SQL}), pop AS ({LATEST_POPULATION_SQL}),
cases AS (SELECT DISTINCT location, date, new_cases, total_cases FROM covid_daily),
j AS (
  SELECT clean.*, pop.population, cases.new_cases, cases.total_cases
  FROM clean LEFT JOIN pop USING (location) LEFT JOIN cases USING (location, date)),
f AS (SELECT *, lead(new_cases, 14) OVER (PARTITION BY location ORDER BY date) AS future_new_cases
      FROM j)
SELECT location, date, people_vaccinated, people_fully_vaccinated, total_vaccinations,
  daily_vaccinations, people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred,
  total_vaccinations_per_hundred,
  coalesce(population, 0) AS population, coalesce(new_cases, 0) AS new_cases,
  coalesce(total_cases, 0) AS total_cases,
  coalesce(population - people_vaccinated, 0) AS unvaccinated,
  100.0 - people_vaccinated_per_hundred AS unvaccinated_per_hundred,
  {_BAND_SQL} AS vaccination_level,
  coalesce(future_new_cases, 0) AS future_new_cases,
  coalesce(new_cases / nullif(population, 0) * 100000, 0) AS new_cases_per_100k,
  coalesce(future_new_cases / nullif(population, 0) * 100000, 0) AS future_cases_per_100k
FROM f
"""

HEADER_FORM_SQL = "trim(regexp_replace(lower(strip_accents({0})), '[^a-z0-9]+', '_', 'g'), '_')"

STAGED_PANEL_SQL = f"""
WITH enriched AS ({ADD_POPULATION_SQL}), cases AS ({COMBINE_CASE_MATRICES_SQL}),
j AS (
  SELECT e.*, c.new_cases, c.total_cases FROM enriched e JOIN cases c
    ON c.location = {HEADER_FORM_SQL.format('e.location')} AND c.date = e.date),
f AS (SELECT *, lead(new_cases, 14) OVER (PARTITION BY location ORDER BY date) AS future_new_cases
      FROM j)
SELECT location, date, people_vaccinated, people_fully_vaccinated, total_vaccinations,
  daily_vaccinations, people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred,
  total_vaccinations_per_hundred, population, unvaccinated, unvaccinated_per_hundred,
  new_cases, total_cases, {_BAND_SQL} AS vaccination_level, future_new_cases,
  new_cases / nullif(population, 0) * 100000 AS new_cases_per_100k,
  future_new_cases / nullif(population, 0) * 100000 AS future_cases_per_100k
FROM f
"""
