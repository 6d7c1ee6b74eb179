"""Incremental refresh of the published one-shot panel.

Reports arrive in batches in published_at order.  A batch changes only the
locations it carries reports for, and of these the rows from its earliest
report's date on and the look-ahead of the 14 rows before.  Only those are
recomputed; the stored rows stand for the reports before them.  They are written
to a folder of their own, and become visible when the batch's commit record
names that folder: readers take a location's rows from where its next batch
begins out of that one.  A stop at any moment before that leaves the
table as it was, and a restart resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions import metrics as M
from epipanel.operators.panel import q
from epipanel.plans import panels
from epipanel.plans.publish import PANEL_SCHEMA
from epipanel.session import fresh_dir
from epipanel.sources import tables as S
from epipanel.streaming.store import read_or_empty


COMMIT_SCHEMA = T.StructType([T.StructField("batch", T.LongType()),
                              T.StructField("mark", T.TimestampType()),
                              T.StructField("folder", T.StringType())])


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root.rstrip('/')}/commits", COMMIT_SCHEMA)


def _day(date: str) -> Column:
    """The day's number; a missing date comes before all others, as in the panel's order."""
    return F.coalesce(F.unix_date(date), F.lit(-2 ** 31))


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The stored panel as of the last committed batch."""
    batches = _commits(spark, root).orderBy("batch").collect()
    if not batches:
        return spark.createDataFrame([], PANEL_SCHEMA)
    written = reduce(DataFrame.unionByName, [
        spark.read.schema(PANEL_SCHEMA).parquet(f"{root.rstrip('/')}/{b.folder}")
        .withColumn("__batch", F.lit(b.batch)) for b in batches])
    # A batch holds all rows of its locations from its first one on.
    starts = written.groupBy("location", "__batch").agg(F.min(_day("date")).alias("__start"))
    later = Window.partitionBy("location").orderBy("__batch").rowsBetween(1, Window.unboundedFollowing)
    ends = starts.select("location", "__batch", F.min("__start").over(later).alias("__end"))
    return written.join(ends, ["location", "__batch"]).where(
        q("__end").isNull() | (_day("date") < q("__end"))).select(*PANEL_SCHEMA.names)


def _changed_rows(reports: DataFrame, arriving: DataFrame, daily: DataFrame, panel: DataFrame) -> DataFrame:
    """The panel's rows that ``arriving`` changes, given all ``reports`` so far and the ``panel`` before."""
    since = arriving.groupBy("location").agg(F.min(_day("date")).alias("__since"))
    earliest = F.lit(since.agg(F.min("__since")).first()[0]).cast("int")
    changed = reports.where(_day("date") >= earliest).join(since, "location").where(_day("date") >= q("__since"))
    latest_first = Window.partitionBy("location").orderBy(_day("date").desc())
    before = (panel.join(since, "location").where(_day("date") < q("__since"))
              .withColumn("__n", F.row_number().over(latest_first)).where(q("__n") <= M.LEAD_ROWS))
    feed = changed.select(*panels.CLEAN_COLUMNS, "published_at", "report_id").unionByName(
        before.select(*panels.CLEAN_COLUMNS), allowMissingColumns=True)
    # Cases of the days before come from the stored rows, the population from its last known day.
    cases = daily.where(_day("date") >= earliest).select(*panels.KEYS, "population", "new_cases", "total_cases")
    population = panels.latest_population_frame(daily).withColumnRenamed("as_of_date", "date")
    known = cases.unionByName(population, allowMissingColumns=True).unionByName(
        before.select(*panels.KEYS, "new_cases", "total_cases"), allowMissingColumns=True)
    return panels.one_shot_panel_frame(feed, known)


def refresh_panel(spark: SparkSession, feed: DataFrame, daily: DataFrame, root: str,
                  boundaries: list[dt.datetime], max_batches: int | None = None) -> DataFrame:
    """Apply the batches ending at ``boundaries`` that are not committed yet.

    ``max_batches`` stops after that many new batches, as a stop would.
    Returns the stored panel.
    """
    root = root.rstrip("/")
    last_end, last_batch = _commits(spark, root).agg(F.max("mark"), F.max("batch")).first()
    number = -1 if last_batch is None else last_batch
    done = 0
    for end in sorted(boundaries):
        if last_end is not None and end <= last_end:
            continue
        if max_batches is not None and done >= max_batches:
            break
        published = q("published_at") <= F.lit(end)
        if last_end is not None:
            arriving = feed.where(published & (q("published_at") > F.lit(last_end)))
        else:
            arriving = feed.where(published)
        rows = _changed_rows(feed.where(published), arriving, daily, read_panel(spark, root))
        number += 1
        folder = f"panel/batch-{number}-{uuid.uuid4().hex[:12]}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in PANEL_SCHEMA.fields]).write.parquet(f"{root}/{folder}")
        spark.range(1, numPartitions=1).select(
            F.lit(number).cast("bigint").alias("batch"), F.lit(end).cast("timestamp").alias("mark"),
            F.lit(folder).alias("folder")).write.mode("append").parquet(f"{root}/commits")
        last_end = end
        done += 1
    return read_panel(spark, root)


def yearly_boundaries(feed: DataFrame) -> list[dt.datetime]:
    """Batch ends one year apart over the feed's publication span, the last at its end."""
    lo, hi = feed.agg(F.min("published_at"), F.max("published_at")).collect()[0]
    if lo is None:
        return []
    ends = []
    year = lo.year + 1
    while dt.datetime(year, 1, 1) <= hi:
        ends.append(dt.datetime(year, 1, 1))
        year += 1
    ends.append(hi)
    return ends


def incremental_panel_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                              boundaries: list[dt.datetime] | None = None) -> DataFrame:
    """Refresh the stored panel batch by batch; return the stored table."""
    feed = S.read_feed(spark, data_dir)
    target = root or fresh_dir(spark, "panel-refresh")
    return refresh_panel(spark, feed, S.read_daily(spark, data_dir), target,
                         boundaries if boundaries is not None else yearly_boundaries(feed))
