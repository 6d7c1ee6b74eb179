"""Readers for the project's Parquet tables.

Every reader returns a lazy DataFrame; Catalyst prunes the columns a plan
does not use and pushes filters into the Parquet scan.  Double columns have
NaN turned into null on entry: Spark orders NaN above every number, so a NaN
coverage would otherwise land in the top band, and ``last(..., ignorenulls)``
would carry it forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAILY = "covid_daily"
FEED = "vaccinations"
NEW_CASES_WIDE = "new_cases_wide"
TOTAL_CASES_WIDE = "total_cases_wide"
SOURCES = "vaccination_sources"

# Columns of the vaccination report feed, in declared order.
FEED_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("published_at", T.TimestampType()),
    *[T.StructField(name, T.DoubleType()) for name in (
        "total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
        "total_boosters", "new_vaccinations", "daily_vaccinations",
        "total_vaccinations_per_hundred", "people_vaccinated_per_hundred",
        "people_fully_vaccinated_per_hundred", "total_boosters_per_hundred",
        "daily_vaccinations_per_million", "daily_people_vaccinated",
        "daily_people_vaccinated_per_hundred")],
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# The four cumulative counts of a vaccination report.
FEED_CUMULATIVE = ["total_vaccinations", "people_vaccinated",
                   "people_fully_vaccinated", "total_boosters"]

# Columns of the daily case file, in declared order.
DAILY_COLUMNS = [
    "iso_code", "continent", "country", "location", "date", "total_cases", "new_cases",
    "total_deaths", "new_deaths", "reproduction_rate", "icu_patients", "hosp_patients",
    "weekly_icu_admissions", "weekly_hosp_admissions", "total_tests", "new_tests",
    "positive_rate", "tests_per_case", "tests_units", "stringency_index", "population",
    "population_density", "median_age", "aged_65_older", "aged_70_older", "gdp_per_capita",
    "extreme_poverty", "cardiovasc_death_rate", "diabetes_prevalence", "female_smokers",
    "male_smokers", "handwashing_facilities", "hospital_beds_per_thousand", "life_expectancy",
    "human_development_index",
]

# Static per-area measures repeated on every daily row, in declared order.
AREA_MEASURES = [
    "population_density", "median_age", "aged_65_older", "aged_70_older",
    "gdp_per_capita", "extreme_poverty", "cardiovasc_death_rate",
    "diabetes_prevalence", "female_smokers", "male_smokers",
    "handwashing_facilities", "hospital_beds_per_thousand", "life_expectancy",
    "human_development_index",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, keeping column order."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f"`{field.name}`")
            cols.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return nan_to_null(spark.read.parquet(table_path(data_dir, name)))


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAILY)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccination feed, cast to its declared schema by column name."""
    raw = spark.read.parquet(table_path(data_dir, FEED))
    return nan_to_null(conform(raw, FEED_SCHEMA))


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, SOURCES))


def read_wide(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast them; a missing one is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                       for f in schema.fields])
