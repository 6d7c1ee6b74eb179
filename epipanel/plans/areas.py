"""Areas compared with each other: how fast they were vaccinated, and what goes with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import q
from epipanel.plans import reports, tables
from epipanel.plans.effects import area_continents
from epipanel.plans.study import pearson
from epipanel.sources import tables as S

THRESHOLDS = (40, 70)
OUTCOMES = ("people_vaccinated_per_hundred", "cases_per_100k", "deaths_per_100k")


def survival_frame(feed: DataFrame, areas: DataFrame) -> DataFrame:
    """Share of areas that have not reached a coverage yet, by days since their first report.

    The product-limit estimate per continent and threshold: an area that never
    got there counts as at risk until its last report.  ``areas`` has location
    and continent.  Areas are counted per duration first, so a window holds one
    row per day at most.
    """
    last = feed.groupBy("location").agg(F.max("date").alias("last_date"))
    milestones = reports.coverage_milestones_frame(feed).join(last, "location").join(areas, "location")
    observed = F.datediff("last_date", "first_report_date")
    durations = milestones.select("continent", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.coalesce(f"days_to_{t}", observed).alias("day"),
                 q(f"days_to_{t}").isNotNull().alias("got_there")) for t in THRESHOLDS])).alias("d"))
    group = Window.partitionBy("continent", "threshold").orderBy("day")
    by_day = durations.groupBy("continent", "d.threshold", "d.day").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("d.got_there").alias("reached"))
    at_risk = F.sum("ended").over(group.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    upto = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (by_day.withColumn("at_risk", at_risk)
            .withColumn("share_not_reached", F.product(1 - q("reached") / q("at_risk")).over(upto))
            .where("reached > 0")
            .select("continent", "threshold", "day", "at_risk", "reached", "share_not_reached"))


def profile_correlations_frame(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Rank correlation of each trait of an area with its coverage, cases and deaths.

    One row per pair, also where no area has both.  Equal values share the mean
    of their ranks.  Each pair ranks one row per area.
    """
    fatality = reports.case_fatality_frame(daily)
    coverage = tables.latest_vaccination_snapshot_frame(feed).select(
        "location", "people_vaccinated_per_hundred")
    areas = (tables.location_table_frame(daily).where(q("continent").isNotNull())
             .join(coverage, "location", "left").join(fatality, "location", "left")
             .withColumns({"cases_per_100k": M.per_100k("latest_total_cases", "population"),
                           "deaths_per_100k": M.per_100k("latest_total_deaths", "population")}))
    pair = ["measure", "outcome"]
    pairs = areas.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(o).alias("outcome"), q(m).alias("x"), q(o).alias("y"))
        for m in S.AREA_MEASURES for o in OUTCOMES])).alias("p")).select("p.*").dropna()

    def mean_rank(c: str):
        ties = F.count(F.lit(1)).over(Window.partitionBy(*pair, c))
        return F.rank().over(Window.partitionBy(*pair).orderBy(c)) + (ties - 1) / 2

    ranked = pairs.withColumns({"rank_x": mean_rank("x"), "rank_y": mean_rank("y")})
    found = ranked.groupBy(*pair).agg(F.count(F.lit(1)).alias("area_count"),
                                      pearson("rank_x", "rank_y").alias("rank_correlation"))
    every = daily.sparkSession.createDataFrame(
        [(m, o) for m in S.AREA_MEASURES for o in OUTCOMES], "measure string, outcome string")
    return every.join(found, pair, "left").select(
        *pair, F.coalesce("area_count", F.lit(0).cast("bigint")).alias("area_count"), "rank_correlation")


# Entry points over a data folder.

def time_to_coverage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_frame(S.read_feed(spark, data_dir), area_continents(S.read_daily(spark, data_dir)))


def area_profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_correlations_frame(S.read_daily(spark, data_dir), S.read_feed(spark, data_dir))


# Expected-result SQL (DuckDB dialect), over views named after the tables.

TIME_TO_COVERAGE_SURVIVAL_SQL = f"""
WITH last AS (SELECT location, max(date) AS last_date FROM vaccinations GROUP BY location),
m AS (SELECT a.continent, m.*, last_date - first_report_date AS observed
      FROM ({reports.COVERAGE_MILESTONES_SQL}) m JOIN last USING (location)
        JOIN ({tables.BUILD_LOCATION_TABLE_SQL}) a USING (location) WHERE a.continent IS NOT NULL),
d AS (SELECT continent, 40 AS threshold, coalesce(days_to_40, observed) AS day,
        days_to_40 IS NOT NULL AS got_there FROM m
      UNION ALL SELECT continent, 70, coalesce(days_to_70, observed), days_to_70 IS NOT NULL FROM m),
e AS (SELECT DISTINCT continent, threshold, day FROM d WHERE got_there),
r AS (SELECT e.*, count(*) AS at_risk, count(*) FILTER (WHERE d.day = e.day AND got_there) AS reached
      FROM e JOIN d ON d.continent = e.continent AND d.threshold = e.threshold AND d.day >= e.day
      GROUP BY ALL)
SELECT continent, CAST(threshold AS INTEGER) AS threshold, CAST(day AS INTEGER) AS day, at_risk, reached,
  product(1 - reached / at_risk) OVER (PARTITION BY continent, threshold ORDER BY day) AS share_not_reached
FROM r
"""

AREA_PROFILE_CORRELATIONS_SQL = f"""
WITH a AS (
  SELECT l.*, v.people_vaccinated_per_hundred,
    latest_total_cases / nullif(l.population, 0) * 100000 AS cases_per_100k,
    latest_total_deaths / nullif(l.population, 0) * 100000 AS deaths_per_100k
  FROM ({tables.BUILD_LOCATION_TABLE_SQL}) l
    LEFT JOIN ({tables.LATEST_VACCINATION_SNAPSHOT_SQL}) v ON v.location = l.location
    LEFT JOIN ({reports.CASE_FATALITY_RATIO_SQL}) f ON f.location = l.location
  WHERE l.continent IS NOT NULL),
p AS ({" UNION ALL ".join(
    f"SELECT '{m}' AS measure, '{o}' AS outcome, {m} AS x, {o} AS y FROM a WHERE {m} IS NOT NULL AND {o} IS NOT NULL"
    for m in S.AREA_MEASURES for o in OUTCOMES)}),
r AS (SELECT measure, outcome,
        rank() OVER (PARTITION BY measure, outcome ORDER BY x)
          + (count(*) OVER (PARTITION BY measure, outcome, x) - 1) / 2 AS rx,
        rank() OVER (PARTITION BY measure, outcome ORDER BY y)
          + (count(*) OVER (PARTITION BY measure, outcome, y) - 1) / 2 AS ry FROM p),
names AS (SELECT unnest([{", ".join(f"'{m}'" for m in S.AREA_MEASURES)}]) AS measure),
kinds AS (SELECT unnest([{", ".join(f"'{o}'" for o in OUTCOMES)}]) AS outcome)
SELECT n.measure, k.outcome, count(rx) AS area_count,
  CASE WHEN count(DISTINCT rx) > 1 AND count(DISTINCT ry) > 1 THEN corr(rx, ry) END AS rank_correlation
FROM names n CROSS JOIN kinds k LEFT JOIN r ON r.measure = n.measure AND r.outcome = k.outcome
GROUP BY ALL
"""
