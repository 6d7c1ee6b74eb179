"""Score texts with a hidden Markov language model trained on the whole corpus.

Frequent words are classes of their own, at most 1 / ``FREQUENT`` of them; the
other words share classes by their last two bytes.  The model gives a text

    P(classes of its words) * product of P(word | class),

the first factor by the hidden Markov model, the second from word counts.
Words, their counts and the expected counts of every Baum-Welch pass cover
all training texts and are summed by Spark; only starting values come from
a bounded sample (``SAMPLE_TEXTS`` texts of at most ``SAMPLE_WORDS`` words).

Counts of rare words are never gathered in one place: occurrences are dealt by
word, counted there, and returned to their documents as sums of logarithms.

Every text ends with one end token, so an empty or null text has one token.
Unknown words of a class share the weight of half an occurrence.  doc_id
identifies a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from epipanel.llm.markov import Chain, Counts, Model, first_model, refit
from epipanel.llm.tables import fold, stored, table, text_buckets
from epipanel.llm.tokens import text_slices, words

HELD_OUT_FOLD = 1
FREQUENT, MISSED = 2.0**-13, 0.25
ENDINGS = 1024
STATES = 6
SAMPLE_TEXTS, SAMPLE_WORDS, SAMPLE_PASSES = 600, 2_000, 20
PASSES = 2
SLICE_BYTES = 2 << 20
LONGS = pa.list_(pa.int64())


def _word_counts(docs: DataFrame, kept) -> DataFrame:
    """word, n, total: what ``kept(hashes)`` gives for each run of texts, summed; word 0 has all tokens as total."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                hashes = words(part.column("text")).hashes
                word, n = kept(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(word.view(np.int64), 0)), pa.array(np.append(n, 0)),
                     pa.array(np.append(np.zeros(len(word), np.int64), len(hashes)))], ["word", "n", "total"])

    return docs.select("text").mapInArrow(local, "word long, n long, total long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of all words with a share of FREQUENT or more, however the rows are dealt.

    A run of texts reports words with a share of FREQUENT * MISSED or more, so at most that share of all
    tokens goes unreported for any word.  Words that may be frequent, under 1 / (FREQUENT * (1 - MISSED)),
    are then counted exactly.
    """
    def reported(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word, n = np.unique(hashes, return_counts=True)
        often = n >= FREQUENT * MISSED * len(hashes)
        return word[often], n[often]

    def hashes_of(rows: DataFrame) -> np.ndarray:
        return np.sort(rows.select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))

    first = stored(_word_counts(docs, reported), "frequent-words")
    least = FREQUENT * (first.agg(F.sum("total")).first()[0] or 0)
    candidates = hashes_of(first.where((F.col("n") > 0) & (F.col("n") >= (1 - MISSED) * least)))
    if not len(candidates):
        return candidates

    def counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(candidates, hashes), len(candidates) - 1)
        n = np.bincount(at[candidates[at] == hashes], minlength=len(candidates))
        return candidates[n > 0], n[n > 0]

    return hashes_of(_word_counts(docs, counted).where((F.col("n") > 0) & (F.col("n") >= least)))


class Vocabulary:
    """Classes: the frequent words in order, then the end token, then word endings."""

    def __init__(self, frequent: np.ndarray) -> None:
        self.frequent = frequent
        self.end = len(frequent)
        self.size = len(frequent) + 1 + ENDINGS

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and which words are frequent."""
        rare = self.end + 1 + endings.astype(np.int64) * 40_503 % 65_536 % ENDINGS
        if not len(self.frequent):
            return rare, np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        known = self.frequent[at] == hashes
        return np.where(known, at, rare), known


def class_sequences(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, training and the 16-bit classes of all tokens, the end included."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                hashes, first, endings = words(part.column("text"))
                classes = np.insert(vocabulary.classes(hashes, endings)[0], first[1:], vocabulary.end)
                bounds = (first + np.arange(len(first))) * 2
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), part.num_rows,
                    [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(classes.astype(np.uint16))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), data.cast(pa.binary())],
                    ["doc_id", "training", "classes"])

    return docs.mapInArrow(read, "doc_id long, training boolean, classes binary")


def sequences(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows of about 100,000 tokens, with their classes and where each row's begin."""
    column = batch.column("classes").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // 2
    data = np.frombuffer(column.buffers()[2], np.uint16)
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + 100_000, "right")) - 1)
        yield (batch.slice(start, stop - start), data[ends[start]:ends[stop]].astype(np.int64),
               ends[start:stop + 1] - ends[start])
        start = stop


def expected_counts(tokens: DataFrame, model: Model) -> Counts:
    """One Baum-Welch E step over all rows, summed by Spark; the result has a row per class."""
    k, size = len(model.start), len(model.emit)
    names = [f"s{i}" for i in range(k)]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + k + 1, k))
        for batch in batches:
            for _, classes, first in sequences(batch):
                total += _stack(Chain(model, classes, first).counts())
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)],
                                         ["row", *names])

    rows = (tokens.select("classes").mapInArrow(step, "row long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    total = np.zeros((size + k + 1, k))
    total[rows["row"].to_numpy(int)] = rows[names].to_numpy(float)
    return Counts(total[-1], total[size:size + k], total[:size])


def _stack(counts: Counts) -> np.ndarray:
    return np.concatenate([counts.emit, counts.move, counts.start[None, :]])


def train(tokens: DataFrame, share: np.ndarray) -> Model:
    """Baum-Welch over all training rows, from starting values fitted to a small sample."""
    training = tokens.where("training")
    model = first_model(share, STATES)
    sample = (training.where(F.octet_length("classes") <= 2 * SAMPLE_WORDS)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS).select("classes").toArrow())
    for batch in sample.combine_chunks().to_batches():
        for _ in range(SAMPLE_PASSES):
            total = sum(_stack(Chain(model, classes, first).counts())
                        for _, classes, first in sequences(batch))
            size, k = model.emit.shape
            model = refit(Counts(total[-1], total[size:size + k], total[:size]), share)
    for _ in range(PASSES):
        model = refit(expected_counts(training, model), share)
    return model


def _deal_rare(vocabulary: Vocabulary, buckets: int):
    """Occurrences of rare words, dealt by word; ``about`` packs count, class and training."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                hashes, first, endings = words(part.column("text"))
                classes, known = vocabulary.classes(hashes, endings)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))[~known]
                word, own = hashes[~known], classes[~known] - vocabulary.end - 1
                order = np.lexsort((word, text, word % np.uint64(buckets)))
                word, text, own = word[order], text[order], own[order]
                new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))
                                     ) if len(word) else np.zeros(0, np.int64)
                times = np.diff(new, append=len(word))
                word, text, own = word[new], text[new], own[new]
                training = part.column("training").to_numpy(zero_copy_only=False)[text]
                to, starts = np.unique((word % np.uint64(buckets)).astype(np.int64), return_index=True)
                lists = [pa.ListArray.from_arrays(pa.array(np.append(starts, len(word)), pa.int32()),
                                                  pa.array(v)) for v in (
                    part.column("doc_id").to_numpy()[text], word.view(np.int64),
                    (times * ENDINGS + own) * 2 + training)]
                yield pa.RecordBatch.from_arrays([pa.array(to), *lists], ["bucket", "docs", "words", "about"])

    return deal


SUMMED_SQL = "part long, keys array<long>, x array<double>, n array<double>"


def _count_rare(rows: pa.Table) -> pa.Table:
    """Per document the summed log10 of its words' counts; per class its tokens and words.

    Documents are dealt on in parts by doc_id; part -1 has the classes.
    """
    flat = lambda name: rows.column(name).combine_chunks().flatten().to_numpy()
    doc, word, about = flat("docs"), flat("words"), flat("about")
    training, own, times = about % 2, about // 2 % ENDINGS, about // 2 // ENDINGS
    kinds, place = np.unique(word, return_inverse=True)
    count = np.bincount(place, times * training, len(kinds))
    owner, at = np.unique(doc, return_inverse=True)
    log = np.bincount(at, times * np.log10(count + 0.5)[place], len(owner))
    known = np.bincount(at, times * (count > 0)[place], len(owner))
    of_kind = np.zeros(len(kinds), np.int64)
    of_kind[place] = own
    tokens = np.bincount(of_kind, count, ENDINGS)
    distinct = np.bincount(of_kind, count > 0, ENDINGS)
    parts = rows.column("parts")[0].as_py()
    order = np.argsort(owner % parts, kind="stable")
    owner, log, known = owner[order], log[order], known[order]
    part, starts = np.unique(owner % parts, return_index=True)
    starts = pa.array(np.concatenate([starts, [len(owner), len(owner) + ENDINGS]]), pa.int32())
    lists = [pa.ListArray.from_arrays(starts, pa.array(np.concatenate(both))) for both in (
        (owner, np.arange(ENDINGS)), (log, tokens.astype(float)), (known, distinct.astype(float)))]
    return pa.table([pa.array(np.append(part, -1)), *lists], ["part", "keys", "x", "n"])


def _sum_rare(rows: pa.Table) -> pa.Table:
    """The sums of each document, or of each class, over all buckets of words."""
    key, x, n = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "x", "n"))
    keys, at = np.unique(key, return_inverse=True)
    none = pa.nulls(len(keys), pa.int64())
    of_class = rows.column("part")[0].as_py() == -1
    return pa.table([none if of_class else pa.array(keys), pa.array(keys) if of_class else none,
                     pa.array(np.bincount(at, x)), pa.array(np.bincount(at, n))],
                    ["doc_id", "class", "x", "n"])


def score_language(docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, training), learned from its training rows.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score (log10
    probability from word counts alone) and score (of the model).
    """
    docs = docs.select("doc_id", "text", "training")
    vocabulary = Vocabulary(frequent_words(docs.where("training")))
    tokens = stored(class_sequences(docs, vocabulary), "word-classes")
    buckets = text_buckets(docs)
    rare = stored(docs.mapInArrow(_deal_rare(vocabulary, buckets),
                                  "bucket long, docs array<long>, words array<long>, about array<long>")
                  .withColumn("parts", F.lit(buckets))
                  .groupBy("bucket").applyInArrow(_count_rare, SUMMED_SQL)
                  .groupBy("part").applyInArrow(_sum_rare, "doc_id long, class long, x double, n double"),
                  "rare-words")
    one_state = Model(np.ones(1), np.ones((1, 1)), np.ones((vocabulary.size, 1)))
    counts = expected_counts(tokens.where("training"), one_state).emit[:, 0].round()
    by_class = rare.where("class is not null").select("class", "n").toPandas()
    distinct = np.zeros(ENDINGS)
    distinct[by_class["class"].to_numpy(int)] = by_class["n"].to_numpy()
    total = counts.sum()
    varieties = distinct.sum() + (counts[:vocabulary.end + 1] > 0).sum()
    share = (counts + 0.5) / (counts + 0.5).sum()
    model = train(tokens, share)
    # Per class: log10 of a frequent word's count, and of what a rare word's is divided by.
    own_log, within = np.zeros(vocabulary.size), np.zeros(vocabulary.size)
    own_log[:vocabulary.end + 1] = np.log10(counts[:vocabulary.end + 1] + 0.5)
    within[vocabulary.end + 1:] = np.log10(counts[vocabulary.end + 1:] + 0.5 * (distinct + 1))
    seen = np.append(counts[:vocabulary.end + 1] > 0, np.zeros(ENDINGS, bool))
    base = np.log10(total + 0.5 * (varieties + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, classes, first in sequences(batch):
                sums = lambda values: np.add.reduceat(values[classes].astype(float), first[:-1])
                path = Chain(model, classes, first).forward()[0] / np.log(10)
                size = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), pa.array(size),
                     pa.array(sums(seen)), pa.array(sums(own_log) - size * base),
                     pa.array(path - sums(within))], ["doc_id", "training", "n_tokens", "known", "plain", "path"])

    scored = tokens.mapInArrow(score, "doc_id long, training boolean, n_tokens long, known double, "
                                      "plain double, path double")
    sums = rare.where("doc_id is not null").select("doc_id", "x", "n")
    with_rare = lambda column, other: F.col(column) + F.coalesce(F.col(other), F.lit(0.0))
    return scored.join(sums, "doc_id", "left").select(
        "doc_id", "training", "n_tokens", with_rare("known", "n").cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), with_rare("plain", "x").alias("base_score"),
        with_rare("path", "x").alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document of the corpus is, learned from four fifths of them."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", (fold(F.col("doc_id")) != HELD_OUT_FOLD).alias("training"))
    return score_language(docs).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
