"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over the UTF-8 bytes of overlapping chunks that cover the
whole text.  Each chunk keeps the highest response of every filter; the mean
and the maximum of these over all chunks are combined into one probability.
The mean makes monotonous text visible: few filters ever respond in it.

An empty or null text is one chunk of zero bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from epipanel.llm.learning import Adam, HELD_OUT_FOLD, probability, training_rows, with_scores
from epipanel.llm.tables import fold, table
from epipanel.llm.tokens import utf8_bytes

WIDTH, FILTERS = 6, 16
CHUNK, STRIDE = 256, 192
TRAINING_TEXTS, TRAINING_CHARS = 4_000, 10_000
EPOCHS, BATCH_TEXTS, RATE = 6, 32, 0.01
KEPT_FROM = 0.3


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts, filled up with zero bytes, and the index of each text's first chunk."""
    lengths = np.diff(offsets)
    counts = 1 + np.maximum(0, -(-(lengths - CHUNK) // STRIDE))
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(first[-1]) - first[text]) * STRIDE
    place = start[:, None] + np.arange(CHUNK)
    inside = place < lengths[text][:, None]
    return np.where(inside, np.append(data, 0)[np.where(inside, offsets[text][:, None] + place, -1)],
                    0).astype(np.uint8), first


class ByteNetwork:
    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.weights = {
            "filters": draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "combine": draw.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            "shift": np.zeros(1, np.float32)}

    def pair_tables(self) -> np.ndarray:
        """What each two neighbouring bytes add to the filters, for half as many lookups."""
        f = self.weights["filters"]
        return (f[::2, :, None] + f[1::2, None, :]).reshape(WIDTH // 2, 65536, FILTERS)

    def responses(self, rows: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Filter responses at every place of every chunk."""
        span = CHUNK - WIDTH + 1
        pairs = rows[:, :-1].astype(np.intp) * 256 + rows[:, 1:]
        total = np.take(tables[0], pairs[:, :span], axis=0, mode="clip")
        more = np.empty_like(total)
        for k in range(1, WIDTH // 2):
            total += np.take(tables[k], pairs[:, 2 * k:2 * k + span], axis=0, out=more, mode="clip")
        return total

    def combined(self, highest: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(highest + self.weights["bias"], 0)
        means = np.add.reduceat(active, first[:-1]) / np.diff(first)[:, None]
        features = np.concatenate([means, np.maximum.reduceat(active, first[:-1])], axis=1)
        return features, probability(features @ self.weights["combine"] + self.weights["shift"])

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        rows, first = chunks(*utf8_bytes(texts))
        tables = self.pair_tables()
        highest = np.concatenate([self.responses(rows[i:i + 64], tables).max(axis=1)
                                  for i in range(0, len(rows), 64)])
        return self.combined(highest, first)[1].astype(float)

    def gradients(self, texts: pa.Array, y: np.ndarray) -> dict[str, np.ndarray]:
        rows, first = chunks(*utf8_bytes(texts))
        found = self.responses(rows, self.pair_tables())
        place = found.argmax(axis=1)
        highest = np.take_along_axis(found, place[:, None], axis=1)[:, 0]
        features, p = self.combined(highest, first)
        error = ((p - y) / len(y)).astype(np.float32)
        back = error[:, None] * self.weights["combine"]
        text = np.repeat(np.arange(len(y)), np.diff(first))
        on = highest + self.weights["bias"]
        top = (on == features[text, FILTERS:]) & (on > 0)
        to_chunk = (back[text, :FILTERS] / np.diff(first)[text][:, None]
                    + back[text, FILTERS:] * top) * (on > 0)
        filters = np.zeros_like(self.weights["filters"])
        which = np.broadcast_to(np.arange(FILTERS), place.shape)
        for k in range(WIDTH):
            np.add.at(filters[k], (np.take_along_axis(rows, place + k, axis=1), which), to_chunk)
        return {"filters": filters, "bias": to_chunk.sum(axis=0), "combine": features.T @ error,
                "shift": error.sum(keepdims=True)}


def train(texts: pa.Array, y: np.ndarray, seed: int = 7) -> ByteNetwork:
    """Fit the network; without texts it gives every text the same score."""
    network = ByteNetwork(seed)
    draw, adam = np.random.default_rng(seed), Adam(network.weights, RATE)
    for epoch in range(EPOCHS):
        adam.rate = RATE * (1 - epoch / EPOCHS)
        order = draw.permutation(len(y))
        for i in range(0, len(y), BATCH_TEXTS):
            rows = np.sort(order[i:i + BATCH_TEXTS])
            adam.step(network.gradients(texts.take(pa.array(rows)), y[rows]))
    return network


def learn_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train on up to ``TRAINING_TEXTS`` labelled texts of up to ``TRAINING_CHARS`` characters."""
    rows = training_rows(docs, labels, "quality", TRAINING_TEXTS, TRAINING_CHARS).toArrow()
    return train(rows.column("text").cast(pa.large_string()).combine_chunks(),
                 rows.column("y").to_numpy().astype(float))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with the probability, as column score, that its text is of good quality."""
    return with_scores(docs, network.score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; those scoring ``KEPT_FROM`` or more count as good."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    network = learn_quality(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, network).select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= KEPT_FROM).cast("int").alias("predicted"))
