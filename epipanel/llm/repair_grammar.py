"""Cheapest repairs of many role sequences at once, on a grammar that compresses them.

A sequence has one symbol per turn: the role's initial (``s``, ``u``, ``a``, or ``o``
for any other), in upper case if the turn is cut short, or ``-`` if it has to go.
Its repaired roles must read ``(s?(ua)+)?``.  Four states tell how far a prefix
of that form has come, so what a stretch of turns costs is a 4 x 4 matrix:
from each state to each state, the cheapest edits.

Re-Pair replaces frequent pairs of neighbouring symbols by new symbols, over all
sequences together, until each sequence is one symbol.  A new symbol's matrix is
the min-plus product of its two parts' matrices, so a stretch that many
conversations share is solved once.  Each entry keeps the state between the two
parts; these links form a rope, from which the edits are read at the end.

Among equally cheap edits the least in ASCII order holds.  Every turn takes one
letter other than ``I`` and inserts come before it, so two different edits of a
stretch differ before either ends: comparing the left parts, then the right ones,
ranks them without spelling them out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SYMBOLS = "suaoSUAO-"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may be inserted in each state, or given to the next turn.
WANTED = "uuau"
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
NEVER = 1 << 40


class Repair(NamedTuple):
    """What to do with a sequence.

    ``audit`` has a letter per edit: Keep, Rerole, Delete, Insert.  ``roles`` has
    the initial that each edit gives, ``=`` for a kept one and ``-`` for none.
    """

    cost: int
    audit: str
    roles: str


def _inserts(state: int, count: int) -> tuple[int, str]:
    roles = ""
    for _ in range(count):
        roles += WANTED[state]
        state = AFTER[state, WANTED[state]]
    return state, roles


def _one_turn(symbol: str, state: int) -> dict[int, Repair]:
    """The best edits that take one turn from ``state`` to each state they can reach."""
    best: dict[int, Repair] = {}
    short = CUT_SHORT * symbol.isupper()
    for count in range(4):
        there, roles = _inserts(state, count)
        edits = [(there, Repair(DELETE, "D", "-"))]
        if symbol != "-":
            edits.append((AFTER[there, WANTED[there]], Repair(REROLE + short, "R", WANTED[there])))
            if (there, symbol.lower()) in AFTER:
                edits.append((AFTER[there, symbol.lower()], Repair(short, "K", "=")))
        for end, (cost, letter, role) in edits:
            found = Repair(cost + INSERT * count, "I" * count + letter, roles + role)
            best[end] = min(best.get(end, found), found)
    return best


def _turns() -> tuple[np.ndarray, np.ndarray, list[Repair | None]]:
    cost = np.full((len(SYMBOLS), 4, 4), NEVER)
    rank = np.zeros((len(SYMBOLS), 4, 4), np.int64)
    repairs: list[Repair | None] = [None] * cost.size
    for number, symbol in enumerate(SYMBOLS):
        for state in range(4):
            reached = _one_turn(symbol, state)
            for place, end in enumerate(sorted(reached, key=lambda end: reached[end].audit)):
                cost[number, state, end], rank[number, state, end] = reached[end].cost, place
                repairs[(number * 4 + state) * 4 + end] = reached[end]
    return cost, rank, repairs


TURN_COST, TURN_RANK, TURN_REPAIRS = _turns()
#: What completes a sequence that ends in each state.
ENDINGS = [Repair(INSERT * count, "I" * count, _inserts(state, count)[1])
           for state, count in ((START, 0), (SYSTEM, 2), (USER, 1), (ASSISTANT, 0))]


class Grammar:
    """Rules over turns, each with its matrix; rule numbers follow the turn symbols."""

    def __init__(self) -> None:
        self.cost, self.rank = TURN_COST, TURN_RANK
        self.via = np.zeros_like(TURN_COST)
        self.parts = np.zeros((len(SYMBOLS), 2), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """New rules for pairs of symbols: the min-plus products of their matrices."""
        total = self.cost[left][:, :, :, None] + self.cost[right][:, None, :, :]
        rank = self.rank[left][:, :, :, None]
        via = (np.minimum(total, NEVER) * 4 + rank).argmin(axis=2)
        cost = np.minimum(np.take_along_axis(total, via[:, :, None, :], 2)[:, :, 0, :], NEVER)
        first = np.take_along_axis(self.rank[left], via, 2)
        second = self.rank[right][np.arange(len(left))[:, None, None], via, np.arange(4)]
        self.cost = np.concatenate([self.cost, cost])
        self.rank = np.concatenate([self.rank, (first * 4 + second).argsort(2).argsort(2)])
        self.via = np.concatenate([self.via, via])
        self.parts = np.concatenate([self.parts, np.stack([left, right], 1)])

    def compress(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Replace pairs until every owner has one symbol left; return those.

        Where two pairs overlap, the more frequent one is replaced.
        """
        while True:
            within = np.flatnonzero(owner[:-1] == owner[1:])
            if not len(within):
                return symbols
            known = len(self.parts)
            pairs, which, counts = np.unique(symbols[within] * known + symbols[within + 1],
                                             return_inverse=True, return_counts=True)
            weight = np.zeros(len(symbols) + 1, np.int64)
            weight[within + 1] = 1 + counts.argsort(kind="stable").argsort()[which]
            before, own, after = weight[:-2], weight[1:-1], weight[2:]
            # In a run of one symbol all pairs are alike; every other one is replaced.
            run = np.maximum.accumulate(np.where(own != before, np.arange(len(own)), 0))
            at = np.flatnonzero((own > 0) & (own >= before) & (own >= after)
                                & ((np.arange(len(own)) - run) % 2 == 0))
            chosen, rule = np.unique(symbols[at] * known + symbols[at + 1], return_inverse=True)
            self.add(chosen // known, chosen % known)
            symbols = symbols.copy()
            symbols[at] = known + rule
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, owner = symbols[left], owner[left]

    def turns(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Follow the ropes from (symbol, start, end) down to single turns, with their owners."""
        owner = np.arange(len(symbols))
        while (inner := symbols >= len(SYMBOLS)).any():
            twice = np.repeat(np.arange(len(symbols)), 1 + inner)
            second = np.r_[False, twice[1:] == twice[:-1]]
            inner, via = inner[twice], self.via[symbols, start, end][twice]
            symbols, start, end, owner = symbols[twice], start[twice], end[twice], owner[twice]
            symbols = np.where(inner, self.parts[symbols, second.astype(int)], symbols)
            start = np.where(second, via, start)
            end = np.where(inner & ~second, via, end)
        return (symbols * 4 + start) * 4 + end, owner


def repair_all(sequences: list[str]) -> list[Repair]:
    """The cheapest repair of every sequence; an empty one needs none."""
    filled = [i for i, sequence in enumerate(sequences) if sequence]
    repairs = [Repair(0, "", "")] * len(sequences)
    if not filled:
        return repairs
    number = np.zeros(128, np.int64)
    number[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
    symbols = number[np.frombuffer("".join(sequences).encode("ascii"), np.uint8)]
    owner = np.repeat(np.arange(len(filled)), [len(sequences[i]) for i in filled])
    grammar = Grammar()
    roots = grammar.compress(symbols, owner)
    total = grammar.cost[roots, START] + [ending.cost for ending in ENDINGS]
    end = (total * 4 + grammar.rank[roots, START]).argmin(axis=1)
    turns, owner = grammar.turns(roots, np.full(len(roots), START), end)
    first = np.searchsorted(owner, np.arange(len(roots) + 1))
    for n, i in enumerate(filled):
        steps = [TURN_REPAIRS[turn] for turn in turns[first[n]:first[n + 1]]] + [ENDINGS[end[n]]]
        repairs[i] = Repair(int(total[n, end[n]]), "".join(s.audit for s in steps),
                            "".join(s.roles for s in steps))
    return repairs
