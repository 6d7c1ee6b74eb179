"""Small helpers shared by the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from epipanel.session import fresh_dir

BUCKET_BYTES = 64 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it again.

    Later steps then start from files that outlive any executor, and never
    compute ``df`` twice.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int = 5) -> Column:
    """A fixed fold for each key, from the CRC-32 of its decimal text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def text_buckets(docs: DataFrame) -> int:
    """How many buckets to deal what is drawn from ``docs`` (text) into.

    A task holds one bucket at a time, so buckets grow in number with the texts, and not in size.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    at_once = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(at_once, -(-size // BUCKET_BYTES))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of name_2, name_3, ... that ``df`` has no column of."""
    taken = {column.lower() for column in df.columns}
    names = (f"{name}_{n}" if n > 1 else name for n in itertools.count(1))
    return next(candidate for candidate in names if candidate.lower() not in taken)
