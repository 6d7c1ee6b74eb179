"""Turn raw documents into a training corpus, stage by stage.

    quality       drop documents that the quality classifier rejects
    near copies   keep one document of each group of near copies
    benchmarks    drop documents that hold benchmark passages
    personal data replace personal data by its kind in brackets
    mixing        repeat or drop documents until sources meet their targets

Each stage takes (spark, docs, data_dir), with docs as the stage before left
them, and returns documents (doc_id, text, lang, source, n_chars); further
columns pass through.  The last one has a row for each copy, numbered in
``copy`` (or ``copy_2`` and so on, if documents have such a column).  Null texts
count as empty.  doc_id identifies a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from epipanel.llm import decontamination, mixing, personal_data, quality, similarity
from epipanel.llm.tables import stored, table, unused_name


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    network = quality.learn_quality(table(spark, data_dir, "documents"),
                                    table(spark, data_dir, "labels"))
    score = unused_name(docs, "quality_score")
    scored = quality.with_scores(docs, network.score, column=score)
    return scored.where(F.col(score) >= quality.KEPT_FROM).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    groups = similarity.similar_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id",
                     "left_semi")


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Items under ``decontamination.LEAST_WORDS`` words are left out: clean texts hold them by chance."""
    items = table(spark, data_dir, "benchmark")
    long_enough = F.size(decontamination.normal_words(F.col("text"))) >= decontamination.LEAST_WORDS
    leaks = decontamination.find_leaks(docs, items.where(long_enough))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found_spans = unused_name(docs, "spans")
    found = (personal_data.find_personal_data(docs).where(F.size("spans") > 0)
             .select("doc_id", F.col("spans").alias(found_spans)))
    spans = F.col(found_spans)
    text = F.when(spans.isNull(), F.col("text")).otherwise(personal_data.redacted(F.col("text"), spans))
    return (docs.join(found, "doc_id", "left").withColumn("text", text)
            .withColumn("n_chars", F.when(spans.isNull(), F.col("n_chars"))
                        .otherwise(F.length("text").cast("long")))
            .select(docs.columns))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    taken = (mixing.mix_sources(docs).where("copies > 0")
             .select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
                     .alias(unused_name(docs, "copy"))))
    return docs.join(taken, "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", private_documents),
    ("mixing sources to target weights", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
