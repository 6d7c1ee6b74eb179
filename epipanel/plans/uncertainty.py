"""How sure the study's answer is: intervals from redrawing whole locations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions import metrics as M
from epipanel.operators.panel import q
from epipanel.plans import outcomes
from epipanel.session import stored
from epipanel.sources import tables as S

BANDS = (M.BAND_LOW, M.BAND_MEDIUM, M.BAND_HIGH)
DRAWS, DRAWS_AT_ONCE, LOCATIONS_PER_TASK = 4_000, 250, 4_096
MIDDLE = (0.025, 0.975)
SEED = 20210401
SUMS = [f"{kind}_{band}" for band in range(len(BANDS)) for kind in ("sum", "count")]


def band_intervals_frame(panel: DataFrame, draws: int = DRAWS) -> DataFrame:
    """95% intervals of each band's mean future case rate, and of its difference from the low band's.

    A draw takes as many locations as there are, with replacement, each with all its
    rows.  Locations are summed up per band once and dealt into blocks.  How often
    a draw picks from each block, and then each location in it, is drawn there from
    fixed seeds, so every draw is whole and reruns agree.
    """
    known = panel.where(q("vaccination_level").isNotNull() & q("future_cases_per_100k").isNotNull())
    rate = lambda band: F.when(q("vaccination_level") == band, q("future_cases_per_100k"))
    locations = stored(known.groupBy("location").agg(*[
        f(rate(band)).cast("double").alias(f"{kind}_{n}") for n, band in enumerate(BANDS)
        for kind, f in (("sum", F.sum), ("count", F.count))]).fillna(0.0), "location-bands")
    total = locations.count()
    blocks = max(1, -(-total // LOCATIONS_PER_TASK))
    dealt = locations.withColumn("block", F.pmod(F.xxhash64("location"), F.lit(blocks)).cast("int"))
    sizes = np.zeros(blocks, int)
    for r in dealt.groupBy("block").count().collect():
        sizes[r["block"]] = r["count"]

    def redraw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("location")
        block, sums = int(rows["block"].iloc[0]), rows[SUMS].to_numpy()
        picks = np.random.default_rng(SEED).multinomial(total, sizes / total, draws)[:, block]
        own = np.random.default_rng([SEED, block])
        found = np.vstack([own.multinomial(picks[at:at + DRAWS_AT_ONCE], np.full(len(rows), 1 / len(rows)))
                           @ sums for at in range(0, draws, DRAWS_AT_ONCE)])
        return pd.DataFrame(found, columns=SUMS).assign(draw=range(draws))

    drawn = dealt.groupBy("block").applyInPandas(
        redraw, ", ".join(f"{c} double" for c in SUMS) + ", draw int").groupBy("draw").agg(
        *[F.sum(c).alias(c) for c in SUMS])
    mean = lambda n: M.safe_ratio(f"sum_{n}", f"count_{n}")
    per_band = lambda rows: rows.select(F.explode(F.array(*[F.struct(
        F.lit(band).alias("vaccination_level"), mean(n).alias("mean"), (mean(n) - mean(0)).alias("difference"))
        for n, band in enumerate(BANDS)])).alias("b")).select("b.*")
    bounds = per_band(drawn).groupBy("vaccination_level").agg(
        F.percentile("mean", F.array(*map(F.lit, MIDDLE))).alias("m"),
        F.percentile("difference", F.array(*map(F.lit, MIDDLE))).alias("d"))
    answer = per_band(locations.agg(*[F.sum(c).alias(c) for c in SUMS])).where(q("mean").isNotNull())
    without_low = q("difference").isNull()
    bound = lambda n: F.when(~without_low, F.get("d", F.lit(n)))
    return answer.join(bounds, "vaccination_level", "left").select(
        "vaccination_level", q("mean").alias("mean_future_cases_per_100k"),
        F.get("m", F.lit(0)).alias("lower"), F.get("m", F.lit(1)).alias("upper"), "difference",
        bound(0).alias("difference_lower"), bound(1).alias("difference_upper"))


def band_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_intervals_frame(outcomes.corrected_panel_frame(
        S.read_feed(spark, data_dir), S.read_daily(spark, data_dir)))
