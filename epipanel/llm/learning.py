"""What the text classifiers share: labelled training rows, Adam steps and scoring in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from epipanel.llm.tables import fold
from epipanel.llm.tokens import text_slices

HELD_OUT_FOLD = 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int,
                  longest: int) -> DataFrame:
    """At most ``most`` labelled texts outside the held-out fold: (doc_id, text, y).

    They are drawn by a hash of doc_id from texts of up to ``longest``
    characters, which bounds what reaches the driver.  Keys are drawn first,
    so that no text but those drawn leaves the task that reads it.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy("doc_id")
             .agg(F.max(label).alias("y")).where(fold(F.col("doc_id")) != HELD_OUT_FOLD))
    short = docs.select("doc_id", "text").where(F.length("text") <= longest)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = short.select("doc_id").distinct().join(known, "doc_id").orderBy(*order).limit(most)
    return short.join(F.broadcast(drawn), "doc_id").orderBy(*order).limit(most)


class Adam:
    """Gradient steps of bounded size for a dict of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, g in gradients.items():
            self.mean[name] += 0.1 * (g - self.mean[name])
            self.square[name] += 0.01 * (g * g - self.square[name])
            mean = self.mean[name] / (1 - 0.9 ** self.steps)
            square = self.square[name] / (1 - 0.99 ** self.steps)
            self.weights[name] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def with_scores(docs: DataFrame, score: Callable[[pa.Array], np.ndarray],
                column: str = "score") -> DataFrame:
    """``docs`` with a score for each whole text; other columns pass through.

    A column of ``docs`` already called ``column`` is replaced.
    """
    docs = docs.drop(column)
    names = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values = pa.array(score(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, values], [*names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields,
                                               StructField(column, DoubleType())]))
