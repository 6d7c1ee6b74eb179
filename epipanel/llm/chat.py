"""Format conversations for training, with a grammar that reads back exactly.

A turn is written as ``### role: text </turn>`` and a line feed.  Each turn is
rendered plainly first and parsed again; where the parser does not recover the
turn, its text is escaped: a backslash is doubled, and one backslash breaks up
``###`` and ``</turn>``.  The whole conversation is parsed once more at the end
and compared with its source.

Null roles and texts count as empty.  Turns go by number, nulls first; rows
with the same number by role and text; repeated rows are kept.  A conversation
is one formatted text, so its rows meet in one task.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "### ", " </turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    starts = F.regexp_replace(doubled, "#(?=##)", r"#\\")
    return F.replace(starts, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    ends = F.replace(text, F.lit("<\\/turn>"), F.lit("</turn>"))
    starts = F.regexp_replace(ends, r"#\\(?=#)", "#")
    return F.replace(starts, F.lit("\\\\"), F.lit("\\"))


def opening(role: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit(": "))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as array<struct<role, text>>; null where the grammar is broken."""
    def turn(part: Column) -> Column:
        name = F.substring_index(F.substr(part, F.lit(len(START) + 1)), ": ", 1)
        body = F.substr(part, F.length(name) + len(START) + 3)
        sound = part.startswith(START) & ~body.contains("###") & ~body.contains("</turn>")
        return F.when(sound, F.struct(F.url_decode(name).alias("role"),
                                      unescape(body).alias("text")))

    parts = F.split(formatted, END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_spans, faithful.

    ``turns`` has conv_id, turn, role and text.  ``loss_spans`` lists where the
    model learns, as (start, length) in code points of ``formatted``: the
    escaped text of each assistant turn.  ``faithful`` tells that parsing
    ``formatted`` gives the source turns.
    """
    source = F.struct("role", "text")
    plain = F.concat(opening(F.col("role")), "text", F.lit(END))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("body", F.when(parse(plain) == F.array(source), F.col("text"))
                    .otherwise(escape(F.col("text"))))
        .withColumn("piece", F.concat(opening(F.col("role")), "body", F.lit(END)))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("upto", F.sum(F.length("piece").cast("long")).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("start", F.col("upto") - len(END) - F.length("body"))
        .groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"),
             F.sort_array(F.collect_list(F.struct(
                 "place", "piece", "role", "text", "start", F.length("body").alias("length")))
             ).alias("t"))
        .withColumn("formatted", F.array_join("t.piece", ""))
        .select("conv_id", "n_turns", "formatted",
                F.transform(F.filter("t", lambda x: x["role"] == LEARNED_ROLE),
                            lambda x: F.struct(x["start"].alias("start"),
                                               x["length"].alias("length"))).alias("loss_spans"),
                (parse(F.col("formatted")) == F.transform("t", lambda x: F.struct(
                    x["role"].alias("role"), x["text"].alias("text")))).alias("faithful")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader recovers from formatted conversations.

    turns_sha256 covers role, line feed, text, line feed of every turn;
    loss_chars and loss_sha256 the texts under the loss spans.
    """
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))), "")
    recovered = F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"),
                                                         t["text"], F.lit("\n")))
    return (formatted.withColumn("parsed", parse(F.col("formatted")))
            .withColumn("learned", learned)
            .select("conv_id", F.size("parsed").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(recovered, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"),
                    "faithful"))
