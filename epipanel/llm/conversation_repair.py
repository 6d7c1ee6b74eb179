"""Repair the structure of conversations with the cheapest edits.

A conversation should be ``(system)? (user assistant)+``.  Turns that are blank
or repeat an earlier role and text have to go; turns that stop without an end
mark are kept at a price.  Roles can be changed and empty turns inserted.  The
cheapest edits come from ``repair_grammar``, which works on one character per turn.

Turns go by number, nulls first; rows with the same number by role and text.
Null roles and texts count as empty.  Rows without conv_id form a conversation of
their own.  Of repeated rows the first stays.  A conversation is put in order, and
repaired, as a stream through one task; what is held at once is a byte per turn.
Tables without rows give results without rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from epipanel.llm.repair_grammar import repair_all
from epipanel.llm.tables import stored

BLANKS = " \t\n\v\f\r"
END_MARKS = ".!?"
LEGAL_NEIGHBOURS = ["su", "ua", "au"]
ROLES = {"u": "user", "a": "assistant"}
BATCH_TURNS = 2_000
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns in order, numbered by ``place``, each with its first ``fault`` (or null), its symbol
    for the grammar, and whether its role may not follow the one before."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    fault = (F.when(said == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(*END_MARKS), "truncated"))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("before", F.lag(initial).over(in_order))
        .withColumn("nth", F.row_number().over(alike))
        .withColumn("fault", fault)
        .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "-")
                    .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
        .withColumn("illegal", F.col("before").isNotNull() & ~F.concat("before", initial).isin(
            LEGAL_NEIGHBOURS))
        .drop("before", "nth"))


def _with_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add cost, audit and roles; each different sequence of a batch is repaired once."""
    for batch in batches:
        coded = batch.column("sequence").dictionary_encode()
        repairs = repair_all(coded.dictionary.to_pylist())
        found = [pa.array([r[n] for r in repairs], kind).take(coded.indices)
                 for n, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
        rest = [name for name in batch.schema.names if name != "sequence"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), *found],
                                         [*rest, "cost", "audit", "roles"])


def repair_plans(faulty: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, audit and new roles of its repair.

    ``faulty`` comes from ``with_faults``.  ``gaps`` counts the turn numbers
    missing between the first and the last one.
    """
    numbered = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    count = lambda condition: F.count_if(condition).alias
    symbols = F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))),
                          lambda x: x["symbol"])
    summary = faulty.groupBy("conv_id").agg(
        F.coalesce(numbered, F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == name)(name) for name in ("blank", "duplicate", "truncated")],
        count(F.col("illegal"))("illegal"), F.array_join(symbols, "").alias("sequence"))
    schema = T.StructType([f for f in summary.schema if f.name != "sequence"]
                          + [T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                             T.StructField("roles", T.StringType())])
    return summary.mapInArrow(_with_repairs, schema)


def repaired_turns(faulty: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, step (from 1), role, text.

    A conversation's rows lie in one partition, next to each other and in order.
    Its plan travels ahead of its turns, as their row number 0.
    """
    none = F.lit(None).cast("string")
    rows = (faulty.select("conv_id", "place", "role", "text", none.alias("audit"))
            .unionByName(plans.select("conv_id", F.lit(0).alias("place"), F.col("roles").alias("role"),
                                      none.alias("text"), "audit")))
    key = faulty.schema["conv_id"]
    schema = T.StructType([key, T.StructField("step", T.LongType()), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, edits, step = None, iter(()), 0
        for batch in batches:
            for conv_id, place, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    for _, new in edits:
                        step += 1
                        yield conversation, step, ROLES[new], ""
                    conversation, edits, step = conv_id, zip(audit, role), 0
                    continue
                for edit, new in edits:
                    if edit != "D":
                        step += 1
                        yield conv_id, step, ROLES.get(new, role), "" if edit == "I" else text
                    if edit != "I":
                        break
        for _, new in edits:
            step += 1
            yield conversation, step, ROLES[new], ""

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(repaired(batches), schema)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(in_batches, schema))


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_TURNS:
            yield _batch(held, arrow)
            held = []
    if held:
        yield _batch(held, arrow)


def _batch(rows: list[tuple], arrow: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow)


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the SHA-256 of ``role:text`` of all turns, joined by line feeds.

    ``turns`` must come straight from ``repaired_turns``, whose order it relies on.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, digest = None, None
        for batch in batches:
            for conv_id, step, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 1:
                    if digest:
                        yield conversation, digest.hexdigest()
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield conversation, digest.hexdigest()

    return turns.mapInArrow(lambda batches: _batches(digests(batches), schema), schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repairs of each of ``conversations`` (conv_id), also of those without turns.

    Columns: conv_id; gaps, blank, duplicate, truncated, illegal and cost; audit,
    a letter per edit; repaired_sha256, the digest of the repaired text.
    """
    faulty = stored(with_faults(turns), "faulty-turns")
    plans = stored(repair_plans(faulty), "repair-plans")
    digests = text_digests(repaired_turns(faulty, plans))
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()

    def same(other: DataFrame) -> Column:
        return F.col("wanted").eqNullSafe(other["conv_id"])

    nothing = hashlib.sha256().hexdigest()
    return (wanted.join(plans, same(plans), "left").drop("conv_id").join(digests, same(digests), "left")
            .select(F.col("wanted").alias("conv_id"),
                    *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in COUNTS],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))
