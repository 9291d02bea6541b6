"""Weighted acyclic automata that count sequences of word codes.

State 0 is the start. Each other state is reached by one transition, labelled
with a word code, and weighs as much as the sequence that leads there occurred.
States are kept by depth as plain arrays, sorted by parent state and label, so
building, adding up and looking up are array operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """States of one depth: their parents in the level above, labels and weights."""

    parents: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def _merge(parents: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[Level, np.ndarray]:
    """One state per (parent, label) with the summed weight, and where each given state went."""
    order = np.lexsort((labels, parents))
    parents, labels = parents[order], labels[order]
    first = np.ones(len(order), bool)
    first[1:] = (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1])
    starts = np.flatnonzero(first)
    state = np.empty(len(order), np.int64)
    state[order] = np.cumsum(first) - 1
    summed = np.add.reduceat(weights[order], starts) if len(starts) else weights
    return Level(parents[starts], labels[starts], summed), state


class CountAutomaton:
    def __init__(self, levels: list[Level]):
        self.levels = levels

    @classmethod
    def build(cls, sequences: list[np.ndarray], weights: np.ndarray, lengths: np.ndarray) -> CountAutomaton:
        """From sequences given column by column; row i has ``lengths[i]`` labels and its own weight."""
        levels, rows, state = [], np.arange(len(weights)), np.zeros(len(weights), np.int64)
        for depth, column in enumerate(sequences, start=1):
            longer = lengths[rows] >= depth
            rows, state = rows[longer], state[longer]
            level, state = _merge(state, column[rows], np.where(lengths[rows] == depth, weights[rows], 0))
            levels.append(level)
        return cls(levels)

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """All sequences of the given automata; equal ones add up their weights."""
        depth = max((len(a.levels) for a in automata), default=0)
        levels, states = [], [np.zeros(1, np.int64) for _ in automata]
        for d in range(depth):
            having = [i for i, a in enumerate(automata) if len(a.levels) > d]
            parts = [automata[i].levels[d] for i in having]
            level, moved = _merge(
                np.concatenate([states[i][p.parents] for i, p in zip(having, parts)]),
                np.concatenate([p.labels for p in parts]),
                np.concatenate([p.weights for p in parts]),
            )
            levels.append(level)
            for i, state in zip(having, np.split(moved, np.cumsum([len(p.labels) for p in parts])[:-1])):
                states[i] = state
        return cls(levels)

    def weigh(self, sequences: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Weights of the given sequences, as composing with them leaves; 0 for unknown ones."""
        found = np.zeros(len(lengths), np.int64)
        rows, state = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        for depth, level in enumerate(self.levels, start=1):
            longer = lengths[rows] >= depth
            rows, state = rows[longer], state[longer]
            merged, place = _merge(
                np.concatenate([level.parents, state]),
                np.concatenate([level.labels, sequences[depth - 1][rows]]),
                np.zeros(len(level.labels) + len(rows), np.int64),
            )
            target = np.full(len(merged.labels), -1)
            target[place[: len(level.labels)]] = np.arange(len(level.labels))
            state = target[place[len(level.labels) :]]
            rows, state = rows[state >= 0], state[state >= 0]
            ends = lengths[rows] == depth
            found[rows[ends]] = level.weights[state[ends]]
        return found

    def rows(self, depth: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Sequences of ``depth`` labels, column by column, and their weights."""
        if depth > len(self.levels):
            return [np.array([], np.int64)] * depth, np.array([], np.int64)
        state = np.arange(len(self.levels[depth - 1].labels))
        columns = []
        for level in reversed(self.levels[:depth]):
            columns.append(level.labels[state])
            state = level.parents[state]
        return columns[::-1], self.levels[depth - 1].weights

    def to_bytes(self) -> bytes:
        """Sizes of the levels, then parents (4 bytes), labels (8) and weights (4, enough for the counts of one task)."""
        sizes = np.array([len(self.levels), *(len(v.labels) for v in self.levels)], "<i8")
        parts = [a.tobytes() for v in self.levels for a in (v.parents.astype("<i4"), v.labels.astype("<i8"), v.weights.astype("<u4"))]
        return b"".join([sizes.tobytes(), *parts])

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        depth = int(np.frombuffer(data, "<i8", 1)[0])
        sizes = np.frombuffer(data, "<i8", depth, 8)
        levels, at = [], 8 * (depth + 1)
        for n in map(int, sizes):
            parents = np.frombuffer(data, "<i4", n, at).astype(np.int64)
            labels, weights = np.frombuffer(data, "<i8", n, at + 4 * n), np.frombuffer(data, "<u4", n, at + 12 * n)
            levels.append(Level(parents, labels, weights.astype(np.int64)))
            at += 16 * n
        return cls(levels)
