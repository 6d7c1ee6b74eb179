"""Data-quality jobs: feed validation, audits of repeats and revisions,
consistency checks and completeness profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.functions.text import header_form
from epipanel.operators.panel import current_per_key, distinct_rows, q
from epipanel.plans import panels
from epipanel.sources import tables as S
from epipanel.sources.csv import refuse_input_overlap

# Validation rules of a vaccination report, in the order they are checked.
RULE_DATE_AFTER_PUBLICATION = "date_after_publication"
RULE_NEGATIVE_COUNT = "negative_count"
RULE_FULLY_EXCEEDS_VACCINATED = "fully_exceeds_vaccinated"
RULE_VACCINATED_EXCEEDS_TOTAL = "vaccinated_exceeds_total"


def invalid_reason() -> Column:
    """The first validation rule a feed row breaks, or null for a valid report."""
    negative = F.lit(False)
    for c in S.FEED_CUMULATIVE:
        negative = negative | F.coalesce(q(c) < 0, F.lit(False))
    return (F.when(q("date") > M.utc_date("published_at"), F.lit(RULE_DATE_AFTER_PUBLICATION))
            .when(negative, F.lit(RULE_NEGATIVE_COUNT))
            .when(q("people_fully_vaccinated") > q("people_vaccinated"),
                  F.lit(RULE_FULLY_EXCEEDS_VACCINATED))
            .when(q("people_vaccinated") > q("total_vaccinations"),
                  F.lit(RULE_VACCINATED_EXCEEDS_TOTAL)))


def quarantine_frame(feed: DataFrame) -> DataFrame:
    """Every invalid report once, with the first rule it breaks."""
    checked = feed.select("report_id", "location", "date", "published_at",
                          *S.FEED_CUMULATIVE).withColumn("reason", invalid_reason())
    return (checked.where(q("reason").isNotNull())
            .select("report_id", "location", "date", "published_at", "reason").distinct())


def valid_current_reports_frame(feed: DataFrame) -> DataFrame:
    """Per (location, date), the current report among the valid ones; all feed columns."""
    valid = feed.where(invalid_reason().isNull())
    return current_per_key(valid, ["location", "date"]).select(*S.FEED_COLUMNS)


def duplicate_report_audit_frame(feed: DataFrame) -> DataFrame:
    """Per location: raw rows, distinct reports, exact repeats, days and revised days.

    Counted per (location, date) first, then per location, so no distinct count
    spans a whole location.  A report id belongs to one location and day.
    """
    per_day = feed.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("raw"), F.count_distinct("report_id").alias("reports"))
    return per_day.groupBy("location").agg(
        F.sum("raw").alias("raw_rows"), F.sum("reports").alias("distinct_reports"),
        F.count(F.lit(1)).alias("report_days"),
        F.count_if(q("reports") > 1).alias("revised_days"),
    ).select("location", "raw_rows", "distinct_reports",
             (q("raw_rows") - q("distinct_reports")).alias("exact_repeats"),
             "report_days", "revised_days")


def revision_diff_frame(feed: DataFrame) -> DataFrame:
    """First published versus current report of every revised (location, date)."""
    order = F.struct("published_at", "report_id")
    body = F.struct("report_id", "published_at", "total_vaccinations", "people_vaccinated")
    per_day = feed.groupBy("location", "date").agg(
        F.count_distinct("report_id").alias("reports"),
        F.min_by(body, order).alias("first"), F.max_by(body, order).alias("current"))
    return per_day.where(q("reports") > 1).select(
        "location", "date", "reports",
        F.col("first.report_id").alias("first_report_id"),
        F.col("current.report_id").alias("current_report_id"),
        F.col("first.total_vaccinations").alias("first_total_vaccinations"),
        F.col("current.total_vaccinations").alias("current_total_vaccinations"),
        F.col("first.people_vaccinated").alias("first_people_vaccinated"),
        F.col("current.people_vaccinated").alias("current_people_vaccinated"),
        ((F.unix_micros(F.col("current.published_at")) - F.unix_micros(F.col("first.published_at")))
         / F.lit(3.6e9)).alias("delay_hours"))


def cumulative_consistency_frame(daily: DataFrame) -> DataFrame:
    """Days whose total differs from the previous reported total plus the day's new cases."""
    days = distinct_rows(daily.select("location", "date", "new_cases", "total_cases"),
                         ["location", "date"], ["new_cases", "total_cases"])
    before = (Window.partitionBy("location").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last(F.when(q("total_cases").isNotNull(), F.struct("date", "total_cases")),
                  ignorenulls=True).over(before)
    with_prev = days.withColumn("__prev", prev)
    expected = F.col("__prev.total_cases") + q("new_cases")
    return with_prev.where(q("total_cases").isNotNull() & q("new_cases").isNotNull()
                           & F.col("__prev").isNotNull() & (q("total_cases") != expected)
                           ).select("location", "date",
                                    F.col("__prev.date").alias("previous_date"),
                                    F.col("__prev.total_cases").alias("previous_total"),
                                    "new_cases", "total_cases",
                                    (q("total_cases") - expected).alias("gap"))


def negative_counts_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Negative daily counts of the daily file and falls in cumulative vaccination counts."""
    days = distinct_rows(daily.select("location", "date", "new_cases", "new_deaths"),
                         ["location", "date"], ["new_cases", "new_deaths"])
    daily_long = days.select("location", "date", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), q(m).alias("value")) for m in
          ("new_cases", "new_deaths")])).alias("m"))
    daily_rows = daily_long.where(F.col("m.value") < 0).select(
        F.lit("covid_daily").alias("source"), "location", "date",
        F.col("m.measure").alias("measure"), F.col("m.value").alias("value"),
        F.lit(None).cast("double").alias("previous_value"))

    current = panels.current_reports(feed.select("location", "date", "published_at",
                                                 "report_id", *S.FEED_CUMULATIVE))
    before = (Window.partitionBy("location").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, -1))
    prevs = current.withColumns({f"__prev_{m}": F.last(q(m), ignorenulls=True).over(before)
                                 for m in S.FEED_CUMULATIVE})
    with_prev = prevs.select("location", "date", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), q(m).alias("value"),
                   q(f"__prev_{m}").alias("previous_value"))
          for m in S.FEED_CUMULATIVE])).alias("m"))
    feed_rows = with_prev.where(F.col("m.value") < F.col("m.previous_value")).select(
        F.lit("vaccinations").alias("source"), "location", "date",
        F.col("m.measure").alias("measure"), F.col("m.value").alias("value"),
        F.col("m.previous_value").alias("previous_value"))
    return daily_rows.unionByName(feed_rows)


def completeness_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: raw row count, nulls and null share, in one scan."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    long = counts.select("__rows", F.explode(F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
          for i, c in enumerate(cols)])).alias("c"))
    return long.select(F.lit(table_name).alias("table_name"),
                       F.col("c.column_name").alias("column_name"),
                       F.col("__rows").alias("rows"), F.col("c.nulls").alias("nulls"),
                       (F.col("c.nulls") / F.col("__rows")).alias("null_share"))


def outlier_case_spikes_frame(daily: DataFrame, window_days: int = 28, min_values: int = 14,
                              min_cases: float = 100.0, factor: float = 10.0) -> DataFrame:
    """Days whose new cases exceed ``factor`` times the median of the location's
    previous ``window_days`` days (at least ``min_values`` known values), such
    as backlog dumps.  The median is taken from the sorted known values of a
    bounded range frame of one window per location, so a frame never holds
    more than ``window_days`` values."""
    days = distinct_rows(daily.select("location", "date", "new_cases"), ["location", "date"],
                         ["new_cases"])
    frame = (Window.partitionBy("location").orderBy(F.unix_date("date"))
             .rangeBetween(-window_days, -1))
    window_values = days.select("location", "date", "new_cases",
                                F.array_sort(F.collect_list("new_cases").over(frame)).alias("__v"))
    n = F.size("__v")
    middle = F.when(n % 2 == 1, F.element_at("__v", ((n + 1) / 2).cast("int"))).otherwise(
        (F.element_at("__v", (n / 2).cast("int"))
         + F.element_at("__v", (n / 2 + 1).cast("int"))) / 2)
    with_base = window_values.select("location", "date", "new_cases",
                                     F.when(n >= min_values, middle).alias("baseline_median"))
    spikes = with_base.where(q("baseline_median").isNotNull() & (q("new_cases") >= min_cases)
                             & (q("new_cases") > q("baseline_median") * factor))
    return spikes.select("location", "date", "new_cases", "baseline_median",
                         M.safe_ratio("new_cases", "baseline_median").alias("ratio"))


def population_change_audit_frame(daily: DataFrame) -> DataFrame:
    """Locations whose population changes between consecutive reported dates."""
    days = distinct_rows(daily.where(q("population").isNotNull())
                         .select("location", "date", "population"),
                         ["location", "date"], ["population"])
    w = Window.partitionBy("location").orderBy("date")
    changed = days.withColumn("__changed",
                              F.coalesce(F.lag("population").over(w) != q("population"),
                                         F.lit(False)))
    per_location = changed.groupBy("location").agg(
        F.min_by("population", "date").alias("first_population"),
        F.max_by("population", "date").alias("last_population"),
        F.count_if("__changed").alias("changes"),
        F.min(F.when(q("__changed"), q("date"))).alias("first_change_date"))
    return per_location.where(q("changes") > 0)


def reporting_gaps_frame(feed: DataFrame) -> DataFrame:
    """Every run of days without any report strictly between two report days."""
    days = feed.select("location", "date").distinct()
    w = Window.partitionBy("location").orderBy("date")
    nxt = days.withColumn("__next", F.lead("date").over(w))
    gaps = nxt.where(F.datediff("__next", "date") > 1)
    return gaps.select("location", F.date_add("date", 1).alias("gap_start"),
                       F.date_sub("__next", 1).alias("gap_end"),
                       (F.datediff("__next", "date") - 1).alias("gap_days"))


def nearest_rank(values: Column, rank: Column, count: Column, percent: int) -> Column:
    """Aggregate: the value at ascending rank ceil(percent/100 * count), in integers."""
    target = (count * F.lit(percent) + F.lit(99)) / F.lit(100)
    return F.min(F.when(rank >= F.floor(target), values))


def reporting_latency_frame(feed: DataFrame) -> DataFrame:
    """Per location: report count, nearest-rank median and 95th percentile delay, late share."""
    reports = feed.select("report_id", "location", "date", "published_at").distinct()
    delays = reports.select("location", M.hours_after_day_start("published_at", "date")
                            .alias("delay"))
    w = Window.partitionBy("location").orderBy("delay")
    ranked = delays.withColumn("__rank", F.row_number().over(w)).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy("location")))
    return ranked.groupBy("location").agg(
        F.count(F.lit(1)).alias("reports"),
        nearest_rank(q("delay"), q("__rank"), q("__n"), 50).alias("median_delay_hours"),
        nearest_rank(q("delay"), q("__rank"), q("__n"), 95).alias("p95_delay_hours"),
        F.avg(F.when(q("delay") > 48, 1.0).otherwise(0.0)).alias("late_share"))


def header_matching_frame(spark: SparkSession, wide: dict[str, DataFrame],
                          daily: DataFrame) -> DataFrame:
    """Match each location column of the wide tables to a daily-file location."""
    names = [(t, c) for t, df in wide.items() for c in df.columns if c != "date"]
    columns = spark.createDataFrame(names, "table_name string, column_name string")
    locations = daily.select("location").distinct()
    exact = locations.select(F.col("location").alias("__exact"))
    unique_forms = (locations.withColumn("__form", header_form("location"))
                    .groupBy("__form").agg(F.count(F.lit(1)).alias("__k"),
                                           F.max("location").alias("__normalized"))
                    .where(q("__k") == 1).select("__form", "__normalized"))
    with_form = columns.withColumn("__form", header_form("column_name"))
    joined = (with_form.join(exact, with_form["column_name"] == exact["__exact"], "left")
              .join(unique_forms, "__form", "left"))
    return joined.select(
        "table_name", "column_name",
        F.coalesce("__exact", "__normalized").alias("matched_location"),
        F.when(q("__exact").isNotNull(), F.lit("exact"))
        .when(q("__normalized").isNotNull(), F.lit("normalized"))
        .otherwise(F.lit("none")).alias("match_kind"))


def source_metadata_consistency_frame(sources: DataFrame, feed: DataFrame) -> DataFrame:
    """Disagreements between source metadata and the feed on locations and codes."""
    feed_codes = feed.select("location", "iso_code").distinct()
    meta = sources.select("location", F.col("iso_code").alias("__meta_code"))
    feed_locations = feed_codes.groupBy("location").agg(F.min("iso_code").alias("__min_code"))
    missing = feed_locations.join(meta, "location", "left_anti").select(
        F.lit("missing_metadata").alias("problem"), "location",
        F.col("__min_code").alias("feed_iso_code"))
    no_reports = meta.join(feed_locations, "location", "left_anti").select(
        F.lit("no_reports").alias("problem"), "location",
        F.lit(None).cast("string").alias("feed_iso_code"))
    mismatch = feed_codes.join(meta, "location", "inner").where(
        ~q("iso_code").eqNullSafe(q("__meta_code"))).select(
        F.lit("code_mismatch").alias("problem"), "location",
        F.col("iso_code").alias("feed_iso_code"))
    return missing.unionByName(no_reports).unionByName(mismatch)


def world_total_reconciliation_frame(daily: DataFrame) -> DataFrame:
    """World aggregate's daily new cases against the sum over reporting areas."""
    world = distinct_rows(daily.where(q("location") == "World").select("date", "new_cases"),
                          ["date"], ["new_cases"]).withColumnRenamed("new_cases",
                                                                     "world_new_cases")
    areas = distinct_rows(daily.where(q("continent").isNotNull())
                          .select("iso_code", "date", "new_cases"),
                          ["iso_code", "date"], ["new_cases"])
    area_sum = areas.groupBy("date").agg(F.sum("new_cases").alias("area_new_cases"))
    return world.join(area_sum, "date", "left").select(
        "date", "world_new_cases", "area_new_cases",
        (q("world_new_cases") - q("area_new_cases")).alias("difference"))


def panel_span_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Span and density of each location's case series and vaccination reports."""
    cases = daily.groupBy("location").agg(
        F.min("date").alias("case_first"), F.max("date").alias("case_last"),
        F.count_distinct("date").alias("case_days"))
    vax = feed.groupBy("location").agg(
        F.min("date").alias("vax_first"), F.max("date").alias("vax_last"),
        F.count_distinct("date").alias("vax_days"))
    joined = cases.join(vax, "location", "full")
    return joined.select(
        "location", "case_first", "case_last",
        F.coalesce("case_days", F.lit(0)).cast("bigint").alias("case_days"),
        (F.datediff("case_last", "case_first") + 1 - q("case_days")).cast("bigint")
        .alias("case_missing_days"),
        "vax_first", "vax_last",
        F.coalesce("vax_days", F.lit(0)).cast("bigint").alias("vax_days"))


# Entry points over a data folder.

def ingest_vaccination_feed(spark: SparkSession, data_dir: str, output: str | None = None,
                            quarantine_output: str | None = None) -> DataFrame:
    """Validate the feed and return the current valid reports.

    With ``output`` they are written there, and the invalid reports with their
    reasons to ``quarantine_output``, by default ``output`` with ``_quarantine``.
    """
    feed = S.read_feed(spark, data_dir)
    current = valid_current_reports_frame(feed)
    if output and not quarantine_output:
        quarantine_output = f"{output.rstrip('/')}_quarantine"
    for target in filter(None, (output, quarantine_output)):
        refuse_input_overlap(feed, target)
    if quarantine_output:
        quarantine_frame(feed).write.mode("overwrite").parquet(quarantine_output)
    if output:
        current.write.mode("overwrite").parquet(output)
        return spark.read.schema(current.schema).parquet(output)
    return current


def quarantine_invalid_reports(spark, data_dir, output=None):
    df = quarantine_frame(S.read_feed(spark, data_dir))
    if output:
        df.write.mode("overwrite").parquet(output)
    return df


def duplicate_report_audit(spark, data_dir):
    return duplicate_report_audit_frame(S.read_feed(spark, data_dir))


def revision_diff(spark, data_dir):
    return revision_diff_frame(S.read_feed(spark, data_dir))


def cumulative_consistency_check(spark, data_dir):
    return cumulative_consistency_frame(S.read_daily(spark, data_dir))


def negative_counts_report(spark, data_dir):
    return negative_counts_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


def column_completeness_profile(spark, data_dir):
    daily = spark.read.parquet(S.table_path(data_dir, S.DAILY))
    feed = spark.read.parquet(S.table_path(data_dir, S.FEED))
    return completeness_profile(daily, S.DAILY).unionByName(completeness_profile(feed, S.FEED))


def outlier_case_spikes(spark, data_dir):
    return outlier_case_spikes_frame(S.read_daily(spark, data_dir))


def population_change_audit(spark, data_dir):
    return population_change_audit_frame(S.read_daily(spark, data_dir))


def vaccination_reporting_gaps(spark, data_dir):
    return reporting_gaps_frame(S.read_feed(spark, data_dir))


def reporting_latency_stats(spark, data_dir):
    return reporting_latency_frame(S.read_feed(spark, data_dir))


def case_matrix_header_matching(spark, data_dir):
    wide = {S.NEW_CASES_WIDE: S.read_wide(spark, data_dir, S.NEW_CASES_WIDE),
            S.TOTAL_CASES_WIDE: S.read_wide(spark, data_dir, S.TOTAL_CASES_WIDE)}
    return header_matching_frame(spark, wide, S.read_daily(spark, data_dir))


def source_metadata_consistency(spark, data_dir):
    return source_metadata_consistency_frame(S.read_sources(spark, data_dir),
                                             S.read_feed(spark, data_dir))


def world_total_reconciliation(spark, data_dir):
    return world_total_reconciliation_frame(S.read_daily(spark, data_dir))


def panel_span_summary(spark, data_dir):
    return panel_span_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


# Expected-result SQL (DuckDB dialect) for the quality jobs.

_REASON_SQL = """CASE
  WHEN date > CAST(published_at AT TIME ZONE 'UTC' AS DATE) THEN 'date_after_publication'
  WHEN total_vaccinations < 0 OR people_vaccinated < 0 OR people_fully_vaccinated < 0
       OR total_boosters < 0 THEN 'negative_count'
  WHEN people_fully_vaccinated > people_vaccinated THEN 'fully_exceeds_vaccinated'
  WHEN people_vaccinated > total_vaccinations THEN 'vaccinated_exceeds_total' END"""

QUARANTINE_INVALID_REPORTS_SQL = f"""
SELECT DISTINCT report_id, location, date, published_at, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM vaccinations) WHERE reason IS NOT NULL
"""

INGEST_VACCINATION_FEED_SQL = f"""
SELECT * EXCLUDE (__rn, reason) FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date
                               ORDER BY published_at DESC, report_id DESC) AS __rn
  FROM (SELECT *, {_REASON_SQL} AS reason FROM vaccinations) WHERE reason IS NULL)
WHERE __rn = 1
"""

DUPLICATE_REPORT_AUDIT_SQL = """
SELECT location, count(*) AS raw_rows, count(DISTINCT report_id) AS distinct_reports,
  count(*) - count(DISTINCT report_id) AS exact_repeats, count(DISTINCT date) AS report_days,
  (SELECT count(*) FROM (SELECT date FROM vaccinations v2 WHERE v2.location = v.location
                         GROUP BY date HAVING count(DISTINCT report_id) > 1)) AS revised_days
FROM vaccinations v GROUP BY location
"""

REVISION_DIFF_SQL = """
WITH r AS (SELECT DISTINCT * FROM vaccinations),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY published_at, report_id) AS f,
    row_number() OVER (PARTITION BY location, date ORDER BY published_at DESC, report_id DESC) AS c,
    count(*) OVER (PARTITION BY location, date) AS n
  FROM r)
SELECT a.location, a.date, a.n AS reports, a.report_id AS first_report_id,
  b.report_id AS current_report_id, a.total_vaccinations AS first_total_vaccinations,
  b.total_vaccinations AS current_total_vaccinations,
  a.people_vaccinated AS first_people_vaccinated, b.people_vaccinated AS current_people_vaccinated,
  (epoch_us(b.published_at) - epoch_us(a.published_at)) / 3.6e9 AS delay_hours
FROM ranked a JOIN ranked b USING (location, date)
WHERE a.f = 1 AND b.c = 1 AND a.n > 1
"""

CUMULATIVE_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT location, date, new_cases, total_cases FROM covid_daily),
p AS (
  SELECT *,
    last_value(CASE WHEN total_cases IS NOT NULL THEN date END IGNORE NULLS) OVER w AS previous_date,
    last_value(total_cases IGNORE NULLS) OVER w AS previous_total
  FROM d
  WINDOW w AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT location, date, previous_date, previous_total, new_cases, total_cases,
  total_cases - (previous_total + new_cases) AS gap
FROM p
WHERE total_cases IS NOT NULL AND new_cases IS NOT NULL AND previous_date IS NOT NULL
  AND total_cases <> previous_total + new_cases
"""

NEGATIVE_COUNTS_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT location, date, new_cases, new_deaths FROM covid_daily),
cur AS ({panels.CURRENT_REPORTS_SQL}),
prev AS (
  SELECT location, date, total_vaccinations, people_vaccinated, people_fully_vaccinated,
    total_boosters,
    last_value(total_vaccinations IGNORE NULLS) OVER w AS p_tv,
    last_value(people_vaccinated IGNORE NULLS) OVER w AS p_pv,
    last_value(people_fully_vaccinated IGNORE NULLS) OVER w AS p_pfv,
    last_value(total_boosters IGNORE NULLS) OVER w AS p_tb
  FROM cur
  WINDOW w AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT 'covid_daily' AS source, location, date, 'new_cases' AS measure, new_cases AS value,
  CAST(NULL AS DOUBLE) AS previous_value FROM d WHERE new_cases < 0
UNION ALL SELECT 'covid_daily', location, date, 'new_deaths', new_deaths, NULL FROM d
  WHERE new_deaths < 0
UNION ALL SELECT 'vaccinations', location, date, 'total_vaccinations', total_vaccinations, p_tv
  FROM prev WHERE total_vaccinations < p_tv
UNION ALL SELECT 'vaccinations', location, date, 'people_vaccinated', people_vaccinated, p_pv
  FROM prev WHERE people_vaccinated < p_pv
UNION ALL SELECT 'vaccinations', location, date, 'people_fully_vaccinated',
  people_fully_vaccinated, p_pfv FROM prev WHERE people_fully_vaccinated < p_pfv
UNION ALL SELECT 'vaccinations', location, date, 'total_boosters', total_boosters, p_tb
  FROM prev WHERE total_boosters < p_tb
"""


def _completeness_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, (count(*) - count({c})) / count(*) AS null_share "
        f"FROM {table}" for c in columns)


COLUMN_COMPLETENESS_PROFILE_SQL = (_completeness_sql("covid_daily", S.DAILY_COLUMNS)
                                   + "\nUNION ALL\n"
                                   + _completeness_sql("vaccinations", S.FEED_COLUMNS))

OUTLIER_CASE_SPIKES_SQL = """
WITH d AS (SELECT DISTINCT location, date, new_cases FROM covid_daily),
b AS (SELECT *,
        count(new_cases) OVER w AS k, median(new_cases) OVER w AS m
      FROM d
      WINDOW w AS (PARTITION BY location ORDER BY date
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT location, date, new_cases, m AS baseline_median, new_cases / nullif(m, 0) AS ratio
FROM b WHERE k >= 14 AND new_cases >= 100 AND new_cases > 10 * m
"""

POPULATION_CHANGE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT location, date, population FROM covid_daily
           WHERE population IS NOT NULL),
l AS (SELECT *, lag(population) OVER (PARTITION BY location ORDER BY date) AS prev FROM d)
SELECT location, arg_min(population, date) AS first_population,
  arg_max(population, date) AS last_population,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> population) AS changes,
  min(date) FILTER (WHERE prev IS NOT NULL AND prev <> population) AS first_change_date
FROM l GROUP BY location
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> population) > 0
"""

VACCINATION_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT location, date FROM vaccinations),
n AS (SELECT *, lead(date) OVER (PARTITION BY location ORDER BY date) AS nxt FROM d)
SELECT location, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
  CAST(nxt - date - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt - date > 1
"""

REPORTING_LATENCY_STATS_SQL = """
WITH r AS (SELECT DISTINCT report_id, location, date, published_at FROM vaccinations),
d AS (SELECT location, (epoch_us(published_at) - epoch_us(CAST(date AS TIMESTAMP))) / 3.6e9 AS delay
      FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY delay) AS rn,
        count(*) OVER (PARTITION BY location) AS n FROM d)
SELECT location, count(*) AS reports,
  min(delay) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS median_delay_hours,
  min(delay) FILTER (WHERE rn >= (n * 95 + 99) // 100) AS p95_delay_hours,
  avg(CASE WHEN delay > 48 THEN 1.0 ELSE 0.0 END) AS late_share
FROM k GROUP BY location
"""

_FORM = panels.HEADER_FORM_SQL

CASE_MATRIX_HEADER_MATCHING_SQL = f"""
WITH cols AS (
  SELECT 'new_cases_wide' AS table_name, column_name FROM (DESCRIBE new_cases_wide)
    WHERE column_name <> 'date'
  UNION ALL
  SELECT 'total_cases_wide', column_name FROM (DESCRIBE total_cases_wide)
    WHERE column_name <> 'date'),
locs AS (SELECT DISTINCT location FROM covid_daily),
forms AS (SELECT {_FORM.format('location')} AS form, count(*) AS k, max(location) AS loc
          FROM locs GROUP BY 1)
SELECT c.table_name, c.column_name,
  coalesce(e.location, CASE WHEN f.k = 1 THEN f.loc END) AS matched_location,
  CASE WHEN e.location IS NOT NULL THEN 'exact' WHEN f.k = 1 THEN 'normalized' ELSE 'none' END
    AS match_kind
FROM cols c LEFT JOIN locs e ON e.location = c.column_name
LEFT JOIN forms f ON f.form = {_FORM.format('c.column_name')}
"""

SOURCE_METADATA_CONSISTENCY_SQL = """
WITH f AS (SELECT DISTINCT location, iso_code FROM vaccinations)
SELECT 'missing_metadata' AS problem, location, min(iso_code) AS feed_iso_code FROM f
  WHERE location NOT IN (SELECT location FROM vaccination_sources) GROUP BY location
UNION ALL
SELECT 'no_reports', location, NULL FROM vaccination_sources
  WHERE location NOT IN (SELECT location FROM f)
UNION ALL
SELECT 'code_mismatch', f.location, f.iso_code FROM f JOIN vaccination_sources s USING (location)
  WHERE f.iso_code IS DISTINCT FROM s.iso_code
"""

WORLD_TOTAL_RECONCILIATION_SQL = """
WITH w AS (SELECT DISTINCT date, new_cases FROM covid_daily WHERE location = 'World'),
a AS (SELECT date, sum(new_cases) AS s FROM (
        SELECT DISTINCT iso_code, date, new_cases FROM covid_daily WHERE continent IS NOT NULL)
      GROUP BY date)
SELECT w.date, w.new_cases AS world_new_cases, a.s AS area_new_cases,
  w.new_cases - a.s AS difference
FROM w LEFT JOIN a USING (date)
"""

PANEL_SPAN_SUMMARY_SQL = """
WITH c AS (SELECT location, min(date) AS case_first, max(date) AS case_last,
             count(DISTINCT date) AS case_days FROM covid_daily GROUP BY location),
v AS (SELECT location, min(date) AS vax_first, max(date) AS vax_last,
        count(DISTINCT date) AS vax_days FROM vaccinations GROUP BY location)
SELECT location, case_first, case_last, coalesce(case_days, 0) AS case_days,
  CAST(case_last - case_first + 1 - case_days AS BIGINT) AS case_missing_days,
  vax_first, vax_last, coalesce(vax_days, 0) AS vax_days
FROM c FULL OUTER JOIN v USING (location)
"""
