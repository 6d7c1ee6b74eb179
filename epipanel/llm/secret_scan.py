"""Find secrets in every version of every file, reading each content and rule only once.

A content (blob) goes by the SHA-256 of its text.  A ledger records which version of
which rule has searched which blob, and what it found.  A scan searches only the
pairs of blob and rule version that the ledger lacks, adds them, and joins the
findings back to every path that holds the blob.  So copies, unchanged files and
earlier versions cost nothing, and a changed rule searches old contents again.

The ledger is a Parquet table that only grows.  Each row stands for itself: after
a scan that stopped half-way, the next one does the rest, and a pair recorded
twice counts once.  It holds positions, never the secrets.

Positions are code points, ends exclusive.  Null texts count as empty.  Every row
gives one row, repeated ones and those with a null path included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from epipanel.llm.tables import stored, table
from epipanel.llm.tokens import text_slices
from epipanel.session import fresh_dir


class Rule(NamedTuple):
    """A kind of secret: matches of ``form`` whose ``group`` has ``least`` characters or more.

    A match that is too short is dropped, and the search goes on after it.  ``form``
    has no look-around or back-references.  Raise ``version`` with every change, so
    that known contents are searched again.
    """

    kind: str
    version: int
    form: str
    group: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+))", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob string, rule string, spans {SPANS}"
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def search(texts: pa.Array, rule: Rule) -> list[list[dict[str, int]]]:
    """The rule's spans in each text; a fast search first passes over texts without a match."""
    form = re.compile(rule.form, re.ASCII)
    found: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    hits = pc.match_substring_regex(texts, rule.form).fill_null(False).to_numpy(zero_copy_only=False)
    for i in hits.nonzero()[0].tolist():
        found[i] = [{"start": m.start(), "end": m.end()} for m in form.finditer(texts[i].as_py())
                    if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return found


def _searched(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for texts (blob, text, wanted), wanted naming the rules to search for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                wanted = part.column("wanted")
                for rule in rules:
                    own = pa.array([rule.name in names for names in wanted.to_pylist()])
                    rows = part.filter(own)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("blob"), pa.array([rule.name] * len(rows), pa.string()),
                         pa.array(search(rows.column("text"), rule), ARROW_SPANS)],
                        ["blob", "rule", "spans"])

    return texts.select("blob", "text", "wanted").mapInArrow(run, LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """path, blob and secrets, an array of (start, rule, end) in order, for each of ``versions``
    (path, text).  ``rule`` is an index of ``rules``; ``ledger`` names the table, made if missing."""
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    addressed = versions.select("path", "text", address(F.col("text")).alias("blob"))
    paths = stored(addressed.select("path", "blob"), "blob-paths")
    current = F.array(*[F.lit(rule.name) for rule in rules])
    seen = (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
            .agg(F.collect_set("rule").alias("seen")))
    missing = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = (paths.groupBy("blob").agg(F.min("path").alias("at")).join(seen, "blob", "left")
              .select(F.col("blob").alias("new"), "at", missing.alias("wanted"))
              .where(F.size("wanted") > 0))
    # The texts cross the network once and are not sorted: the side that is hashed has none.
    texts = addressed.join(unseen.hint("shuffle_hash"),
                           (F.col("blob") == F.col("new")) & F.col("path").eqNullSafe(F.col("at")))
    _searched(texts, rules).write.mode("append").parquet(ledger)

    number = F.array_position(current, F.col("rule")).cast("int") - 1
    found = (spark.read.schema(LEDGER).parquet(ledger)
             .where(F.col("rule").isin([rule.name for rule in rules]) & (F.size("spans") > 0))
             .select("blob", number.alias("rule"), F.explode("spans").alias("s"))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("s.start", "rule", "s.end")))
                                  .alias("secrets")))
    none = F.array().cast("array<struct<start:bigint,rule:int,end:bigint>>")
    return paths.join(found, "blob", "left").select("path", "blob", F.coalesce("secrets", none).alias("secrets"))


def listed(secrets: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document of the corpus, as counts, a digest and spans."""
    versions = table(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    count = lambda n: F.size(F.filter("secrets", lambda s: s["rule"] == n)).cast("long")
    return scan_versions(versions, ledger or fresh_dir(spark, "secret-ledger")).select(
        F.col("path").alias("doc_id"), *[count(n).alias(f"n_{rule.kind}") for n, rule in enumerate(RULES)],
        F.sha2(listed(F.col("secrets")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
