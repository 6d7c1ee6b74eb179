"""A hidden Markov model over word classes, with exact scaled recursions in numpy.

Token sequences are cut into segments.  The recursions run over all segments
at once; each segment first yields the matrix that carries the state
distribution across it, and these matrices chain the segments of a sequence.
Results equal those of the plain recursion along each whole sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEGMENT = 48


class Model(NamedTuple):
    """start: states before the first token; move: state to state; emit: class by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Counts(NamedTuple):
    """Expected counts of the states before the first token, of moves and of emissions."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Chain:
    """Segments of a batch of sequences, longest first, and their transfer matrices."""

    def __init__(self, model: Model, classes: np.ndarray, first: np.ndarray) -> None:
        self.model, self.sequences = model, len(first) - 1
        lengths = np.diff(first)
        pieces = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(self.sequences), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(SEGMENT, lengths[owner] - number * SEGMENT)
        order = np.argsort(-size, kind="stable")
        self.owner, self.number, self.size = owner[order], number[order], size[order]
        self.begin = first[owner[order]] + number[order] * SEGMENT
        self.classes = classes
        self.active = [int(np.searchsorted(-self.size, -t, "left")) for t in range(SEGMENT)]
        k = len(model.start)
        self.carry = np.broadcast_to(np.eye(k), (len(owner), k, k)).copy()
        self.scale = np.zeros(len(owner))
        for t, n in enumerate(self.active):
            if not n:
                break
            now = (self.carry[:n].reshape(-1, k) @ model.move).reshape(n, k, k)
            now *= self.emitted(t, n)[:, None, :]
            most = now.max(axis=(1, 2))
            self.carry[:n] = now / most[:, None, None]
            self.scale[:n] += np.log(most)
        self.rounds = [np.flatnonzero(self.number == j) for j in range(int(pieces.max(initial=0)))]

    def emitted(self, t: int, n: int) -> np.ndarray:
        return self.model.emit[self.classes[self.begin[:n] + t]]

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """The natural log likelihood of each sequence, and the states before each segment."""
        state = np.tile(self.model.start, (self.sequences, 1))
        total = np.zeros(self.sequences)
        before = np.zeros((len(self.owner), len(self.model.start)))
        for rows in self.rounds:
            own = self.owner[rows]
            before[rows] = state[own]
            now = np.einsum("sk,skj->sj", state[own], self.carry[rows])
            mass = now.sum(axis=1)
            state[own] = now / mass[:, None]
            total[own] += np.log(mass) + self.scale[rows]
        return total, before

    def counts(self) -> Counts:
        """Expected counts over all sequences (the E step of Baum-Welch)."""
        k = len(self.model.start)
        _, before = self.forward()
        onward = np.ones((self.sequences, k))
        after = np.ones((len(self.owner), k))
        for rows in reversed(self.rounds):
            own = self.owner[rows]
            after[rows] = onward[own]
            now = np.einsum("skj,sj->sk", self.carry[rows], onward[own])
            onward[own] = now / now.sum(axis=1, keepdims=True)
        start = self.model.start * onward[np.bincount(self.owner, minlength=self.sequences) > 0]
        ahead, state = [before], before
        for t, n in enumerate(self.active):
            state = (state[:n] @ self.model.move) * self.emitted(t, n)
            state /= state.sum(axis=1, keepdims=True)
            ahead.append(state)
        moves = np.zeros((k, k))
        classes, weights = [], []
        back = after
        for t in reversed(range(SEGMENT)):
            n = self.active[t]
            if not n:
                continue
            seen = self.emitted(t, n) * back[:n]
            mass = np.einsum("sk,kj,sj->s", ahead[t][:n], self.model.move, seen)
            moves += ahead[t][:n].T @ (seen / mass[:, None])
            here = ahead[t + 1] * back[:n]
            weights.append(here / here.sum(axis=1, keepdims=True))
            classes.append(self.classes[self.begin[:n] + t])
            earlier = seen @ self.model.move.T
            back = back.copy()
            back[:n] = earlier / earlier.sum(axis=1, keepdims=True)
        size = len(self.model.emit)
        every = np.concatenate(classes) if classes else np.zeros(0, int)
        weight = np.concatenate(weights) if weights else np.zeros((0, k))
        return Counts((start / start.sum(axis=1, keepdims=True)).sum(axis=0), moves * self.model.move,
                      np.stack([np.bincount(every, w, size) for w in weight.T], axis=1))


def refit(counts: Counts, share: np.ndarray, weight: float = 1.0) -> Model:
    """The M step, smoothed towards even moves and towards the classes' overall ``share``."""
    k = len(counts.start)
    emit = counts.emit + weight * share[:, None]
    move = counts.move + weight / k
    start = counts.start + weight / k
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def first_model(share: np.ndarray, states: int, seed: int = 7) -> Model:
    """States that differ a little at random, and tend to stay."""
    draw = np.random.default_rng(seed)
    emit = share[:, None] * draw.uniform(0.5, 1.5, (len(share), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move / move.sum(axis=1, keepdims=True),
                 emit / emit.sum(axis=0))
