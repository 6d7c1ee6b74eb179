"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without Python strings.

A word is a run of bytes other than space and the controls 0x09 to 0x0D; A-Z
count as a-z.  Two different words get the same hash with a chance of about
2**-64 a pair.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LETTER = np.random.default_rng(20240607).integers(0, 2**64, 256, np.uint64)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]
_LOWER = np.arange(256, dtype=np.uint16)
_LOWER[ord("A"):ord("Z") + 1] += 32
_STEP = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a run of texts; text i has ``hashes[first[i]:first[i + 1]]``.

    ``endings`` tells the last two bytes of each word.
    """

    hashes: np.ndarray
    first: np.ndarray
    endings: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text, to bound memory."""
    ends = np.cumsum(_lengths(batch.column(column)))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and the offsets at which each text begins and the last ends."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def _lengths(column: pa.Array) -> np.ndarray:
    return np.diff(utf8_bytes(column)[1])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, _STEP, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _letters(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bytes of all words and their shares of the hashes; where each word begins, its length; ``first``."""
    data, offsets = utf8_bytes(column)
    solid = ~separators[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = solid[inner]
    kept = data[solid]
    at = np.flatnonzero(begins[solid])
    counts = np.zeros(len(data) + 1, np.int64)
    np.cumsum(begins, out=counts[1:])
    lengths = np.diff(at, append=len(kept))
    place = np.arange(len(kept)) - np.repeat(at, lengths)
    return kept, _LETTER[kept] * _powers(int(lengths.max(initial=0)))[place], at, lengths, counts[offsets]


def words(column: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """Hash every word of every text; ``separators`` marks the bytes that no word holds."""
    kept, terms, at, lengths, first = _letters(column, separators)
    if not len(at):
        return Words(np.zeros(0, np.uint64), first, np.zeros(0, np.uint16))
    last = at + lengths - 1
    endings = _LOWER[kept[last]] + np.where(lengths > 1, _LOWER[kept[last - 1]], 0) * np.uint16(256)
    return Words(mixed(np.add.reduceat(terms, at)), first, endings.astype(np.uint16))


def beginnings(column: pa.Array, separators: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and, a row for each of ``sizes``, of its first bytes; ``first`` as in ``Words``.

    A beginning has the hash of the word that consists of it alone.
    """
    _, terms, at, lengths, first = _letters(column, separators)
    upto = np.cumsum(terms)
    before = upto[at] - terms[at]
    ends = [at + lengths - 1, *(at + np.minimum(lengths, size) - 1 for size in sizes)]
    return mixed(upto[np.stack(ends)] - before), first
