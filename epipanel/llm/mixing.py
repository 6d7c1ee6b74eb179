"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all document rates between
0 and ``max_copies`` that meet the target, entropy balancing takes those
closest to one copy a document: with base rate 1 the optimum is

    rate(n) = m / (1 + (m - 1) * exp(-tilt * n / mean)),   m = max_copies

for a document of n words, so each source has one dual variable, its tilt.
Spark reduces the documents to counts per source and size.  Every Newton step is
one aggregation over those counts, for all sources at once.  Rates become whole
copies by carrying the rounding error, in words, from the largest documents to
the smallest.

Documents without words take no part (0 copies).  Null is a source of its own.
Repeated rows are documents of their own.  Results depend on the rows alone,
not on their order or partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from epipanel.llm.tables import stored, table

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
CYCLE = (5, 2, 1)
CELL_ROWS = 20_000
MOST_STEPS, CLOSE_ENOUGH, WIDEST_TILT = 100, 1e-9, 1e6
#: Tasks for what has one row per source; more would only add small files to each step.
SOURCE_TASKS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = CYCLE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    Sources in code point order, null last, weigh ``cycle``, repeating, and
    share the words of all sources.  No target passes ``max_copies`` times its
    source; what is above is shared by weight among the others.  One row per
    source reaches the single task that ranks them.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]),
                          ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
                            - 1) % len(cycle) + 1).cast("int"))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(max_copies)
    # Sources reach their limit in order of room; from the first that stays
    # below it on, all are filled to the same level.
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight)
            .withColumn("room", limit / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(limit, F.col("weight") * F.coalesce("level", F.lit(0.0)))
                    .alias("target")))


def tilted_rate(tilt: Column, scaled: Column, max_copies: int = MAX_COPIES) -> Column:
    """Copies of a document whose size is ``scaled`` times its source's mean."""
    return max_copies / (1 + (max_copies - 1) * F.exp(-tilt * scaled))


def with_balanced_rates(cells: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``rate``, the entropy-balanced copies of a document of each cell.

    ``cells`` has source, size, n (documents) and target (words of the source).  The
    dual problem is solved by Newton steps that never leave the range known to
    hold the solution.  Sums are taken as decimals, so their order changes nothing.
    """
    exact = lambda value: F.sum(value.cast("decimal(38,10)")).cast("double")
    words = F.col("size") * F.col("n")
    sources = cells.groupBy("source").agg(
        F.sum(words).cast("double").alias("total"), (F.sum(words) / F.sum("n")).alias("mean"),
        F.first("target").alias("target"))
    between = (F.col("target") > 0) & (F.col("target") < max_copies * F.col("total"))
    state = stored(sources.select("*", F.lit(0.0).alias("tilt"), F.lit(-WIDEST_TILT).alias("low"),
                                  F.lit(WIDEST_TILT).alias("high"), between.alias("open"))
                   .coalesce(SOURCE_TASKS), "source-tilts")

    def joined(state: DataFrame) -> DataFrame:
        own = state.withColumnRenamed("source", "of").drop("target")
        return cells.join(own, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    scaled = F.col("size") / F.col("mean")
    for _ in range(MOST_STEPS):
        rate = tilted_rate(F.col("tilt"), scaled, max_copies)
        sums = joined(state.where("open")).groupBy("source").agg(
            exact(words * rate).alias("taken"),
            exact(words * scaled * rate * (1 - rate / max_copies)).alias("slope"))
        excess = F.coalesce(F.col("taken") - F.col("target"), F.lit(0.0))
        reach = F.greatest(F.lit(1.0), F.abs("tilt"))
        step = F.when(F.col("slope") > 0, excess / F.col("slope")).otherwise(F.signum(excess) * reach)
        newton = F.col("tilt") - F.greatest(-reach, F.least(step, reach))
        moved = (state.join(sums.withColumnRenamed("source", "of"),
                            F.col("source").eqNullSafe(F.col("of")), "left")
                 .withColumn("open", F.col("open") & (F.abs(excess) > CLOSE_ENOUGH * F.col("total")))
                 .withColumn("low", F.when(excess < 0, F.col("tilt")).otherwise(F.col("low")))
                 .withColumn("high", F.when(excess > 0, F.col("tilt")).otherwise(F.col("high"))))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        state = stored(moved.withColumn("tilt", F.when(~F.col("open"), F.col("tilt")).when(inside, newton)
                                        .otherwise((F.col("low") + F.col("high")) / 2))
                       .select(state.columns).coalesce(SOURCE_TASKS), "source-tilts")
        if not state.where("open").limit(1).count():
            break
    rate = (F.when(F.col("target") <= 0, 0.0).when(F.col("target") >= max_copies * F.col("total"),
                                                   float(max_copies))
            .otherwise(tilted_rate(F.col("tilt"), scaled, max_copies)))
    return joined(state).select(*cells.columns, rate.alias("rate"))


def whole_copies(size: np.ndarray, count: np.ndarray, rate: np.ndarray,
                 max_copies: int = MAX_COPIES) -> np.ndarray:
    """Copies to take from each cell of equal documents; errors are carried on in words."""
    copies = np.zeros(len(size), np.int64)
    owed = 0.0
    for i in np.argsort(-size, kind="stable"):
        owed += size[i] * count[i] * rate[i]
        copies[i] = min(max(round(owed / size[i]), 0), max_copies * count[i])
        owed -= copies[i] * size[i]
    return copies


def _cell_copies(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["size", "part"], ignore_index=True)
    size, count = cells["size"].to_numpy(float), cells["n"].to_numpy(float)
    cells["copies"] = whole_copies(size, count, cells["rate"].to_numpy())
    return cells[["source", "size", "part", "n", "copies"]]


def mix_sources(docs: DataFrame) -> DataFrame:
    """Copies of each document in the mix.

    Returns doc_id, source, size, source_size, target, copies: one row for
    each row of ``docs`` (doc_id, text, source).
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                   "document-sizes")
    targets = source_targets(sizes)
    # Equal sizes of one source form a cell; large cells are cut into parts, so
    # that ranking inside a part stays small whatever the data look like.
    amounts = sizes.groupBy("source", "size").agg(
        F.ceil(F.count("*") / CELL_ROWS).alias("parts")).alias("a")
    dealt = (sizes.alias("d").join(amounts, (F.col("d.source").eqNullSafe(F.col("a.source")))
                                   & (F.col("d.size") == F.col("a.size")))
             .select("d.*", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")))
    counted = (dealt.where("size > 0").groupBy("source", "size", "part").agg(F.count("*").alias("n"))
               .alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
               .select("c.*", "t.target"))
    cells = with_balanced_rates(stored(counted, "document-cells"))
    copies = cells.groupBy("source").applyInPandas(
        _cell_copies, "source string, size long, part long, n long, copies long").alias("k")
    rank = F.row_number().over(Window.partitionBy("d.source", "d.size", "d.part")
                               .orderBy(F.xxhash64("d.doc_id", F.lit(1)), "d.doc_id"))
    return (dealt.alias("d")
            .join(copies, F.col("d.source").eqNullSafe(F.col("k.source"))
                  & (F.col("d.size") == F.col("k.size")) & (F.col("d.part") == F.col("k.part")),
                  "left")
            .select("d.doc_id", "d.source", "d.size", rank.alias("rank"), "k.n", "k.copies")
            .withColumn("copies", F.coalesce(F.expr(
                "copies div n + if(rank <= copies % n, 1, 0)"), F.lit(0)).cast("long"))
            .alias("m").join(targets.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source")))
            .select("m.doc_id", "m.source", "m.size", "t.source_size", "t.target", "m.copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of the corpus, in words."""
    return mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
