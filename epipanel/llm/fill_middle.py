"""Rearrange documents so that a model learns to fill in the middle.

A text is a sequence of units: runs of ASCII letters, and single other
characters.  Two cuts between units split it into prefix, middle and suffix.  The
result marks each part and puts the middle last:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle
    plain the text itself

Cuts and form are drawn from a digest of doc_id, so reruns agree.  Empty texts, and
texts that hold a mark, stay plain.  Null texts count as empty, a null doc_id as
an empty one; repeated rows are treated alike.  Each row gives one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from epipanel.llm.boundaries import CHUNK, BoundarySet
from epipanel.llm.tables import table
from epipanel.llm.tokens import text_slices, utf8_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
SEED = 1

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Bytes that go on with a character begun before.
INNER = (np.arange(256) & 0xC0) == 0x80


def _unit_starts(data: np.ndarray, firsts: np.ndarray) -> tuple[BoundarySet, np.ndarray]:
    """Where units begin, and how many begin before each of ``firsts`` (sorted text starts)."""
    ranks = np.empty(len(firsts), np.int64)
    known = 0

    def chunks() -> Iterator[np.ndarray]:
        nonlocal known
        for at in range(0, len(data), CHUNK):
            own = data[at:at + CHUNK]
            letters = LETTER[own]
            begins = ~INNER[own]
            begins[1:] &= ~(letters[1:] & letters[:-1])
            if at and letters[0] and LETTER[data[at - 1]]:
                begins[0] = False
            low, high = np.searchsorted(firsts, (at, at + len(own)))
            texts = firsts[low:high] - at
            begins[texts] = True
            ranks[low:high] = known + begins.cumsum()[texts] - 1
            known += int(np.count_nonzero(begins))
            yield begins

    starts = BoundarySet(chunks())
    ranks[np.searchsorted(firsts, len(data)):] = known
    return starts, ranks


def _draws(doc_id: object) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def _characters(data: np.ndarray, start: int, end: int) -> int:
    return sum(int(np.count_nonzero(~INNER[data[at:min(at + CHUNK, end)]]))
               for at in range(start, end, CHUNK))


def _marked(texts: pa.Array) -> np.ndarray:
    found = [pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in MARKS]
    return np.logical_or.reduce(found)


def _rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text").cast(pa.large_string()).fill_null("")
    data, offsets = utf8_bytes(texts)
    starts, ranks = _unit_starts(data, offsets)
    units = np.diff(ranks)
    draws = np.array([_draws(i) for i in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    # A cut after the last unit is the end of the text, where no unit begins.
    inside = cuts < units[:, None]
    places = np.broadcast_to(offsets[1:, None], cuts.shape).copy()
    places[inside] = starts.select((ranks[:-1, None] + cuts)[inside])
    plain = (units == 0) | _marked(texts) | (draws[:, 2] % 100 >= REARRANGED_PERCENT)
    suffix_first = draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT
    forms, outputs, prefixes, middles = [], [], [], []
    for i, (first, second) in enumerate(places.tolist()):
        start, end = int(offsets[i]), int(offsets[i + 1])
        if plain[i]:
            forms.append("plain")
            outputs.append(data[start:end].tobytes())
            prefixes.append(None)
            middles.append(None)
            continue
        prefix, middle, suffix = (data[a:b].tobytes() for a, b in (
            (start, first), (first, second), (second, end)))
        before = ((SUFFIX, suffix, PREFIX, prefix) if suffix_first[i]
                  else (PREFIX, prefix, SUFFIX, suffix))
        forms.append("spm" if suffix_first[i] else "psm")
        outputs.append(b"".join(x if isinstance(x, bytes) else x.encode() for x in (*before, MIDDLE, middle)))
        prefixes.append(_characters(data, start, first))
        middles.append(_characters(data, first, second))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
         pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
         pa.array(outputs, pa.binary()).cast(pa.string())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars (null if plain) and output."""
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType())])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield _rearrange(part)

    return docs.select("doc_id", "text").mapInArrow(rearrange, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output.  Each mark occurs once in it, so the parts split cleanly."""
    part = lambda text, mark, n: F.split_part(text, F.lit(mark), F.lit(n))
    head = part(output, MIDDLE, 1)
    middle = part(output, MIDDLE, 2)
    psm = F.concat(part(part(head, PREFIX, 2), SUFFIX, 1), middle, part(head, SUFFIX, 2))
    spm = F.concat(part(head, PREFIX, 2), middle, part(part(head, SUFFIX, 2), PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus rearranged, as digests of the output and of the text restored from it."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
