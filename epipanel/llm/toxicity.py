"""Toxicity from a factorization machine over hashed terms, in numpy.

A text is the set of its terms, hashed into ``BUCKETS`` buckets.  Besides a
weight for each term, every term has a short vector, and each pair of terms in
a text adds the product of their vectors.  So an insult next to the mention of
a group can weigh more than the two apart, which additive weights cannot say.

Terms are runs of letters and digits, with A-Z as a-z, and their first
``BEGINNINGS`` bytes, so that the forms of an inflected word share weight; an
empty or null text has none.  Terms seen in fewer than ``LEAST_TEXTS`` training
texts get no weight.  That number does not grow with the sample, as the telling
terms of a less common language are few among all texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from epipanel.llm.learning import Adam, HELD_OUT_FOLD, probability, training_rows, with_scores
from epipanel.llm.tables import fold, table
from epipanel.llm.tokens import PUNCTUATION, beginnings, text_slices

BUCKETS, FACTORS = 1 << 20, 4
BEGINNINGS = (4, 6, 8)
TRAINING_TEXTS, TRAINING_CHARS = 8_000, 10_000
LEAST_TEXTS = 5
STEPS, BATCH_TEXTS, RATE = 500, 128, 0.05
#: Pressure towards zero.  Pairs tell more than single terms only if it leaves their vectors room.
SHRINK = {"single": 0.3, "factors": 0.045}
TOXIC_FROM = 0.5


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and the text that each belongs to."""
    found, before = [np.zeros(0, np.int64)], 0
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        hashes, first = beginnings(part.column("text"), PUNCTUATION, BEGINNINGS)
        text = before + np.repeat(np.arange(part.num_rows), np.diff(first))
        found.append(np.unique(text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)))
        before += part.num_rows
    keys = np.concatenate(found)
    return keys % BUCKETS, keys // BUCKETS


class FactorizationMachine:
    """Terms without a slot share slot 0, whose weights stay zero."""

    def __init__(self, known: np.ndarray, seed: int = 7) -> None:
        self.slot = np.zeros(BUCKETS, np.int32)
        self.slot[known] = np.arange(1, len(known) + 1)
        self.weights = {
            "base": np.zeros(1), "single": np.zeros(len(known) + 1),
            "factors": np.random.default_rng(seed).normal(0, 0.02, (len(known) + 1, FACTORS))}
        self.weights["factors"][0] = 0

    def forward(self, slot: np.ndarray, text: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.weights["factors"][slot]
        total = lambda values: np.bincount(text, values, count)
        sums = np.stack([total(v) for v in vectors.T], axis=1) if len(slot) else np.zeros((count, FACTORS))
        pairs = ((sums ** 2).sum(axis=1) - total((vectors ** 2).sum(axis=1))) / 2
        return self.weights["base"] + total(self.weights["single"][slot]) + pairs, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        bucket, text = terms(texts)
        slot = self.slot[bucket]
        return probability(self.forward(slot[slot > 0], text[slot > 0], len(texts))[0])

    def gradients(self, slot: np.ndarray, text: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        logit, sums = self.forward(slot, text, len(y))
        error = (probability(logit) - y) / len(y)
        size = len(self.weights["single"])
        vectors = self.weights["factors"][slot]
        to_factor = error[text][:, None] * (sums[text] - vectors)
        return {"base": error.sum(keepdims=True),
                "single": np.bincount(slot, error[text], size),
                "factors": np.stack([np.bincount(slot, g, size) for g in to_factor.T], axis=1)}

    def shrink(self, by: float) -> None:
        """Move all weights towards zero, so that terms of no account stay at zero."""
        for name, pressure in SHRINK.items():
            self.weights[name] -= np.clip(self.weights[name], -by * pressure, by * pressure)


def train(texts: pa.Array, y: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit the machine; without texts it gives every text the same score."""
    bucket, text = terms(texts)
    known = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS) >= LEAST_TEXTS)
    machine = FactorizationMachine(known, seed)
    slot = machine.slot[bucket]
    slot, text = slot[slot > 0], text[slot > 0]
    first = np.searchsorted(text, np.arange(len(y) + 1))
    draw, adam = np.random.default_rng(seed), Adam(machine.weights, RATE)
    rows = np.zeros(0, np.int64)
    for step in range(STEPS if len(y) else 0):
        adam.rate = RATE * (1 - step / STEPS)
        while len(rows) < BATCH_TEXTS:
            rows = np.concatenate([rows, draw.permutation(len(y))])
        now, rows = rows[:BATCH_TEXTS], rows[BATCH_TEXTS:]
        at = np.concatenate([np.arange(first[r], first[r + 1]) for r in now])
        own = np.repeat(np.arange(len(now)), np.diff(first)[now])
        adam.step(machine.gradients(slot[at], own, y[now]))
        machine.shrink(adam.rate)
    return machine


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Train on up to ``TRAINING_TEXTS`` labelled texts of up to ``TRAINING_CHARS`` characters."""
    rows = training_rows(docs, labels, "toxic", TRAINING_TEXTS, TRAINING_CHARS).toArrow()
    return train(rows.column("text").cast(pa.large_string()).combine_chunks(),
                 rows.column("y").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` with the probability, as column score, that its text is toxic."""
    return with_scores(docs, machine.score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; those scoring ``TOXIC_FROM`` or more count as toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    machine = learn_toxicity(docs, table(spark, data_dir, "labels"))
    return score_toxicity(docs, machine).select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
