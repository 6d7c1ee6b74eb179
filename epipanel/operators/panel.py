"""Panel primitives: daily series kept per entity, keyed by (entity, date).

Each function is a lazy DataFrame -> DataFrame transformation that takes its
entity, time and value columns as parameters.  Order-sensitive operators take
explicit order columns; nothing relies on file or partition order.

Window functions partition by the entity only.  Once a series is reduced to
one row per (entity, date), a partition holds at most one row per calendar
day of the covered range, so the largest window group is bounded by the
calendar, not by the size of the data set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep those of ``wanted`` that exist, in the order of ``wanted``."""
    present = set(df.columns)
    return df.select(*[q(c) for c in wanted if c in present])


def current_per_key(df: DataFrame, keys: Sequence[str],
                    order: Sequence[str] = ("published_at", "report_id"),
                    latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    Written as a grouped ``max_by``/``min_by`` over a struct of the ordering
    columns, which Spark evaluates as a partial aggregation before the shuffle
    and a final one after it; exact repeats collapse on the map side.  Columns
    keep their input order.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    pick = F.max_by if latest else F.min_by
    rank = F.struct(*[q(c) for c in order])
    picked = df.groupBy(*[q(k) for k in keys]).agg(
        pick(F.struct(*[q(c) for c in rest]), rank).alias("__row"))
    return picked.select(*[q(k) for k in keys],
                         *[F.col("__row").getField(c).alias(c) for c in rest]).select(
        *[q(c) for c in cols])


def distinct_rows(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows equal in ``keys`` are copies.

    The copies agree in every column, so ``max`` returns the shared value
    (null only when it is null); it is deterministic and aggregates on the map
    side.  Text columns go into the grouping key instead, which changes no
    group: Spark sorts all rows first when an aggregate holds text.
    """
    texts = _text_columns(df, cols)
    aggs = [F.max(q(c)).alias(c) for c in cols if c not in texts]
    grouped = df.groupBy(*[q(k) for k in [*keys, *texts]])
    rows = grouped.agg(*aggs) if aggs else df.select(*[q(k) for k in [*keys, *texts]]).distinct()
    return rows.select(*[q(c) for c in [*keys, *cols]])


def _text_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]


def latest_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                  order: str = "date", with_dates: bool = False) -> DataFrame:
    """Per key, each column's value at the latest ``order`` where it is non-null.

    Null if the column is null on every row of the key.  With ``with_dates``,
    ``<col>__at`` gives the order value the result came from.

    With text columns, rows are first reduced per key and text, so that the
    text, which Spark can only aggregate after a sort, is left on few rows.
    """
    texts = _text_columns(df, cols)
    at = {c: F.when(q(c).isNotNull(), q(order)) for c in cols}
    if texts:
        numbers = [c for c in cols if c not in texts]
        df = df.groupBy(*[q(k) for k in [*keys, *texts]]).agg(
            F.max(q(order)).alias("__order"),
            *[F.max_by(q(c), at[c]).alias(c) for c in numbers],
            *[F.max(at[c]).alias(f"{c}__at") for c in numbers])
        at = {c: F.when(q(c).isNotNull(), q("__order" if c in texts else f"{c}__at"))
              for c in cols}
    aggs = []
    for c in cols:
        aggs.append(F.max_by(q(c), at[c]).alias(c))
        if with_dates:
            aggs.append(F.max(at[c]).alias(f"{c}__at"))
    return df.groupBy(*[q(k) for k in keys]).agg(*aggs)


def forward_fill(df: DataFrame, cols: Sequence[str], partition: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Carry the last non-null value forward within each partition, per column.

    Leading nulls stay null; nothing crosses partitions.
    """
    w = (Window.partitionBy(*[q(p) for p in partition]).orderBy(*[q(o) for o in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(q(c), ignorenulls=True).over(w) for c in cols})


def lead_rows(df: DataFrame, col: str, offset: int, partition: Sequence[str],
              order: Sequence[str], name: str) -> DataFrame:
    """``name`` = ``col`` of the row ``offset`` rows later in the partition, or null."""
    w = Window.partitionBy(*[q(p) for p in partition]).orderBy(*[q(o) for o in order])
    return df.withColumn(name, F.lead(q(col), offset).over(w))


def attach_by_key(df: DataFrame, other: DataFrame, keys: Sequence[str], cols: Sequence[str],
                  partition: Sequence[str]) -> DataFrame:
    """``df`` with ``cols`` of ``other``'s row of the same ``keys``, or null where it has none.

    Returns what a left join on ``keys`` does, hash-partitioned by ``partition``,
    a part of the keys.  Such a join would deal out both sides by all keys, and
    windows per entity would then deal out its result again.  Here the rows of
    both are stacked and dealt out once, and each key looks among its own rows.
    Rows of ``other`` that are equal in ``keys`` must be copies; null keys match nothing.
    """
    same_key = Window.partitionBy(*[q(k) for k in keys])
    known = reduce(and_, [q(k).isNotNull() for k in keys])
    stacked = df.withColumn("__kept", F.lit(True)).unionByName(
        other.select(*[q(c) for c in [*keys, *cols]]), allowMissingColumns=True)
    attached = stacked.repartition(*[q(p) for p in partition]).withColumns(
        {c: F.when(known, F.max(q(c)).over(same_key)) for c in cols})
    return attached.where(q("__kept")).drop("__kept")


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls by 0 in numeric columns (all of them by default)."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and (cols is None or f.name in cols)]
    return df.withColumns({c: F.coalesce(q(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in numeric})


def unpivot_wide(df: DataFrame, id_col: str, var_name: str, value_name: str) -> DataFrame:
    """Every column except ``id_col`` becomes rows (id, column name, value).

    Empty cells are kept, so the result has rows x value-columns rows.  Values
    are cast to double first, so an all-empty column cannot break the unpivot.
    """
    value_cols = [c for c in df.columns if c != id_col]
    typed = df.select(q(id_col), *[q(c).cast("double").alias(c) for c in value_cols])
    return typed.unpivot([q(id_col)], [q(c) for c in value_cols], var_name, value_name)


def sort_panel(df: DataFrame, keys: Sequence[str] = ("location", "date")) -> DataFrame:
    """Total order by the keys, ascending, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(q(k)) for k in keys])
