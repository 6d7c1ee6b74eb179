"""A compressed set of byte positions that finds its n-th member quickly.

Positions are grouped by their upper bits into chunks of 65,536.  Each chunk keeps
its members in whichever form is smallest: a sorted array, a bitmap, or runs of
neighbours.  The running totals of the chunks tell which one holds the n-th
member; that one selects it by its own form, without listing the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple, Protocol

import numpy as np

CHUNK = 1 << 16
BITMAP_BYTES = CHUNK // 8


class Container(Protocol):
    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks, counted from 0."""


class ArrayContainer(NamedTuple):
    members: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


class RunContainer(NamedTuple):
    starts: np.ndarray
    before: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run].astype(np.int64) + ranks - self.before[run]


class BitmapContainer(NamedTuple):
    bits: np.ndarray
    before: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """``before`` counts the members ahead of each 64-bit word."""
        word = np.searchsorted(self.before, ranks, "right") - 1
        own = np.unpackbits(self.bits.reshape(-1, 8)[word], axis=1)
        nth = own.cumsum(axis=1, dtype=np.int64) == (ranks - self.before[word] + 1)[:, None]
        return word * 64 + nth.argmax(axis=1)


def container(present: np.ndarray) -> Container:
    """The smallest container for up to ``CHUNK`` flags."""
    members = np.flatnonzero(present)
    begins = np.flatnonzero(np.diff(members, prepend=-2) > 1)
    if 4 * len(begins) < min(2 * len(members), BITMAP_BYTES):
        return RunContainer(members[begins].astype(np.uint16), begins)
    if 2 * len(members) <= BITMAP_BYTES:
        return ArrayContainer(members.astype(np.uint16))
    bits = np.zeros(BITMAP_BYTES, np.uint8)
    packed = np.packbits(present)
    bits[:len(packed)] = packed
    counts = np.bitwise_count(bits.view(np.uint64)).astype(np.int64)
    return BitmapContainer(bits, counts.cumsum() - counts)


class BoundarySet:
    """Positions given as flags, a chunk at a time."""

    def __init__(self, chunks: Iterable[np.ndarray]) -> None:
        self.containers: list[Container] = []
        totals = [0]
        for present in chunks:
            self.containers.append(container(present))
            totals.append(totals[-1] + int(np.count_nonzero(present)))
        self.totals = np.array(totals)

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with these ranks, counted from 0; each must be below the set's size."""
        chunk = np.searchsorted(self.totals, ranks, "right") - 1
        found = np.empty(len(ranks), np.int64)
        for number in np.unique(chunk):
            own = chunk == number
            found[own] = number * CHUNK + self.containers[number].select(ranks[own] - self.totals[number])
        return found
