"""What was known when: the report feed as of any past day.

Reports arrive late and are revised, so what the feed says today about a day is not
what it said then.  A report stands for its location and day from the day it is
published until the day the next one for that day is.  ``panel_as_known_on`` reads
coverage off these spans; ``reporting_delay_nowcast`` learns from them how much of a
day's doses is still to come.  Days are UTC days, seen from their end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import q
from epipanel.plans import study, tables
from epipanel.plans.effects import area_continents
from epipanel.plans.outcomes import known_band
from epipanel.sources import tables as S

# Days after which a day's reports count as complete.
SETTLED_DAYS = 60


def standing_reports(feed: DataFrame, value: str) -> DataFrame:
    """(location, date, value, since, until): the days on which each report stood.

    ``until`` is the first day on which it no longer did, null for the current
    one.  Reports replaced on the day they came are left out.
    """
    for_day = Window.partitionBy("location", "date").orderBy("published_at", "report_id")
    return (feed.select("location", "date", "published_at", "report_id", q(value).alias("value"),
                        M.utc_date("published_at").alias("since"))
            .withColumn("until", F.lead("since").over(for_day))
            .where(q("until").isNull() | (q("until") > q("since")))
            .select("location", "date", "value", "since", "until"))


def known_on_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Per location and day, the latest coverage published by then and the one known today.

    Reports that still stand give a running maximum over the days.  One that was
    replaced matters only until a later day's report, still standing, was known:
    those few days are listed one by one.
    """
    reports = standing_reports(feed, "people_vaccinated_per_hundred").where(q("value").isNotNull())
    reports = reports.select("location", "date", "until", F.greatest("since", "date").alias("since"),
                             F.struct("date", "value").alias("report"))
    later = (Window.partitionBy("location").orderBy(F.unix_date("date"))
             .rangeBetween(1, Window.unboundedFollowing))
    overtaken = F.min(F.when(q("until").isNull(), q("since"))).over(later)
    reports = reports.withColumn("until_then", F.least("until", overtaken))
    none = F.lit(None).cast("struct<date:date,value:double>")

    def at(rows: DataFrame, day: str, column: str | None) -> DataFrame:
        return rows.select("location", q(day).alias("day"), F.lit(column is None).alias("asked"), *[
            (q("report") if c == column else none).alias(c) for c in ("today", "then", "only_then")])

    current = reports.where(q("until").isNull())
    replaced = (reports.where(q("until").isNotNull() & (q("until_then") > q("since")))
                .withColumn("on", F.explode(F.sequence("since", F.date_sub("until_then", 1)))))
    days = daily.select("location", q("date").alias("day")).distinct()
    steps = (at(days, "day", None).unionByName(at(current, "date", "today"))
             .unionByName(at(current, "since", "then")).unionByName(at(replaced, "on", "only_then")))
    by_day = Window.partitionBy("location").orderBy(F.unix_date("day"))
    upto, same_day = by_day.rangeBetween(Window.unboundedPreceding, 0), by_day.rangeBetween(0, 0)
    found = steps.withColumns({
        "now": F.max("today").over(upto),
        "known": F.greatest(F.max("then").over(upto), F.max("only_then").over(same_day))})
    return found.where("asked").select(
        "location", q("day").alias("date"), F.col("known.value").alias("known_coverage"),
        F.col("known.date").alias("known_coverage_date"), F.col("now.value").alias("coverage"),
        F.col("now.date").alias("coverage_date")).select(
        "location", "date", "known_coverage", "known_coverage_date",
        known_band("known_coverage").alias("known_level"), "coverage", "coverage_date",
        known_band("coverage").alias("vaccination_level"))


def nowcast_frame(feed: DataFrame, areas: DataFrame, as_of: dt.date,
                  settled: int = SETTLED_DAYS) -> DataFrame:
    """Doses of the latest days as reported by ``as_of``, and as expected once all reports are in.

    How much a day's total grew from its k-th to its next day after it, over all
    days that show it by ``as_of``, is the growth still to come for days of that
    age.  What was published after ``as_of`` has no part in it.
    """
    spark = feed.sparkSession
    known = feed.where((M.utc_date("published_at") <= F.lit(as_of)) & (q("date") < F.lit(as_of)))
    reports = standing_reports(known.join(areas.select("location"), "location", "left_semi"),
                               "daily_vaccinations")
    age = lambda day: F.greatest(F.datediff(day, "date"), F.lit(0))
    value = F.coalesce("value", F.lit(0.0))
    # A report adds its doses at the age at which it came and takes them back when replaced.
    changes = reports.select("date", F.explode(F.array(
        F.struct(age("since").alias("age"), value.alias("doses")),
        F.struct(age("until").alias("age"), F.when(q("until").isNotNull(), -value).alias("doses")),
    )).alias("c")).groupBy("date", "c.age").agg(F.sum("c.doses").alias("doses"))
    totals = changes.groupBy("date").agg(
        F.array(*[F.coalesce(F.sum(F.when(q("age") <= k, q("doses"))), F.lit(0.0))
                  for k in range(settled + 1)]).alias("seen"),
        F.sum("doses").alias("reported_doses"))
    shown = F.datediff(F.lit(as_of), "date")
    steps = totals.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.least(shown, F.lit(settled)) - 1),
        lambda k: F.struct(k.alias("age"), F.get("seen", k).alias("before"), F.get("seen", k + 1).alias("after"))
    )).alias("s")).groupBy("s.age").agg(F.sum("s.before").alias("before"), F.sum("s.after").alias("after"))
    growth = [1.0] * settled
    for r in steps.where("before != 0").collect():
        growth[r["age"]] = r["after"] / r["before"]
    to_come = [1.0]
    for factor in reversed(growth):
        to_come.append(to_come[-1] * factor)
    factors = F.array(*[F.lit(x) for x in reversed(to_come)])
    return totals.where(shown < settled).select(
        "date", "reported_doses", (q("reported_doses") * F.get(factors, shown)).alias("expected_doses"))


# Entry points over a data folder.

def panel_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_on_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


def reporting_delay_nowcast(spark: SparkSession, data_dir: str,
                            as_of: dt.date | None = None) -> DataFrame:
    """``as_of`` is the latest day in the feed unless given."""
    feed = S.read_feed(spark, data_dir)
    day = as_of or feed.agg(F.max("date")).first()[0]
    if day is None:
        return spark.createDataFrame([], "date date, reported_doses double, expected_doses double")
    return nowcast_frame(feed, area_continents(S.read_daily(spark, data_dir)), day)


# Expected-result SQL (DuckDB dialect), over views named after the tables.

_LEVEL_SQL = ("CASE WHEN {0} >= 70 THEN 'High (>=70%)' WHEN {0} >= 40 THEN 'Medium (40–69%)' "
              "WHEN {0} < 40 THEN 'Low (<40%)' END")

PANEL_AS_KNOWN_ON_SQL = f"""
WITH days AS (SELECT DISTINCT location, date FROM covid_daily),
stood AS (
  SELECT d.location, d.date, r.date AS day, r.people_vaccinated_per_hundred AS value
  FROM days d JOIN vaccinations r ON r.location = d.location AND r.date <= d.date
    AND r.published_at < d.date + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY d.location, d.date, r.date
                             ORDER BY r.published_at DESC, r.report_id DESC) = 1),
known AS (SELECT location, date, arg_max(value, day) AS known_coverage, max(day) AS known_coverage_date
          FROM stood WHERE value IS NOT NULL GROUP BY ALL)
SELECT c.location, c.date, known_coverage, known_coverage_date,
  {_LEVEL_SQL.format('known_coverage')} AS known_level, coverage, coverage_date,
  {_LEVEL_SQL.format('coverage')} AS vaccination_level
FROM ({study.ASOF_COVERAGE_FOR_CASES_SQL}) c
  LEFT JOIN known k ON k.location = c.location AND k.date = c.date
"""

REPORTING_DELAY_NOWCAST_SQL = f"""
WITH a AS (SELECT max(date) AS as_of FROM vaccinations),
r AS (SELECT DISTINCT v.location, v.date, v.published_at, v.report_id, v.daily_vaccinations
      FROM vaccinations v, a WHERE v.published_at < as_of + INTERVAL 1 DAY AND v.location IN (
        SELECT location FROM ({tables.BUILD_LOCATION_TABLE_SQL}) WHERE continent IS NOT NULL)),
stood AS (
  SELECT r.date, k, r.daily_vaccinations FROM r, a, range(0, 61) ages(k)
  WHERE r.published_at < r.date + CAST(k + 1 AS INTEGER) AND r.date + CAST(k AS INTEGER) <= as_of
  QUALIFY row_number() OVER (PARTITION BY r.location, r.date, k
                             ORDER BY r.published_at DESC, r.report_id DESC) = 1),
seen AS (SELECT date, k, coalesce(sum(daily_vaccinations), 0) AS doses FROM stood GROUP BY ALL),
steps AS (SELECT n.k - 1 AS k, sum(n.doses) AS later, sum(b.doses) AS earlier
          FROM seen n LEFT JOIN seen b ON b.date = n.date AND b.k = n.k - 1 WHERE n.k > 0 GROUP BY ALL),
growth AS (SELECT k, CASE WHEN coalesce(earlier, 0) = 0 THEN 1 ELSE later / earlier END AS factor FROM steps)
SELECT s.date, s.doses AS reported_doses, s.doses * (
  SELECT coalesce(product(factor), 1) FROM growth g WHERE g.k >= s.k) AS expected_doses
FROM seen s, a WHERE s.k = as_of - s.date AND s.k BETWEEN 1 AND 59
"""
