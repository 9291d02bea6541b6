"""Several byte patterns as one deterministic automaton.

Patterns are built from the small set of parts below, joined into one
nondeterministic automaton, turned into a deterministic one by subset
construction, and minimised. Scanning follows one table entry a byte."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

Part = tuple


def chars(members: Iterable[int] | str) -> Part:
    """One byte out of a set."""
    return ("set", frozenset(members.encode() if isinstance(members, str) else members))


def word(text: str, any_case: bool = False) -> Part:
    """A fixed ASCII string."""
    return seq(*(chars(c.lower() + c.upper() if any_case else c) for c in text))


def seq(*parts: Part) -> Part:
    return ("seq", parts)


def either(*parts: Part) -> Part:
    return ("or", parts)


def maybe(part: Part) -> Part:
    return ("or", (part, seq()))


def many(part: Part, least: int = 0) -> Part:
    """``part`` at least ``least`` times."""
    return seq(*[part] * least, ("many", part))


def reverse(part: Part) -> Part:
    """The part that matches the same strings read backwards."""
    kind, inner = part
    if kind == "set":
        return part
    if kind == "many":
        return (kind, reverse(inner))
    inner = tuple(map(reverse, inner))
    return (kind, inner[::-1] if kind == "seq" else inner)


class _Graph:
    """Nondeterministic automaton: byte sets and free moves between numbered states."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, part: Part, start: int) -> int:
        """Lay ``part`` out from ``start``; returns the state where it ends."""
        kind, inner = part
        if kind == "set":
            end = self.state()
            self.moves[start].append((inner, end))
            return end
        if kind == "seq":
            for p in inner:
                start = self.add(p, start)
            return start
        if kind == "or":
            end = self.state()
            for p in inner:
                self.free[self.add(p, start)].append(end)
            return end
        loop = self.state()
        self.free[start].append(loop)
        self.free[self.add(inner, loop)].append(loop)
        return loop

    def closed(self, states: Iterable[int]) -> frozenset:
        seen = set(states)
        todo = list(seen)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass
class Automaton:
    """``step[state * 256 + byte]`` is the next state times 256. States from
    ``accepting`` on end a match of the rules in ``rules[state]``; state 0 is the
    start, and ``dead`` (or -1) the state that nothing leads out of."""

    step: list[int]
    accepting: int
    rules: dict[int, frozenset]
    dead: int

    def longest(self, data: bytes, start: int, stop: int, by: int = 1) -> int | None:
        """The position behind the longest match from ``start`` towards ``stop``, if there is one."""
        state, found = 0, None
        for at in range(start, stop, by):
            state = self.step[state + data[at]]
            if state == self.dead:
                break
            if state >= self.accepting:
                found = at + by
        return found


def compile_rules(parts: dict[str, Part], anywhere: bool) -> Automaton:
    """One automaton for all rules; with ``anywhere`` a match may begin at any byte."""
    graph = _Graph()
    start = graph.state()
    ends: dict[int, set[str]] = {}
    for name, part in parts.items():
        begin = graph.state()
        graph.free[start].append(begin)
        ends.setdefault(graph.add(part, begin), set()).add(name)

    # Bytes that stand in the same sets lead to the same states: one of each kind is followed.
    sets = list({members for moves in graph.moves for members, _ in moves})
    kinds = {b: tuple(b in members for members in sets) for b in range(256)}
    samples = {kind: b for b, kind in kinds.items()}
    first = graph.closed([start])
    numbers, rows, accepts, todo = {first: 0}, [], [], [first]
    for subset in todo:  # grows while new subsets turn up
        moves = [move for s in subset for move in graph.moves[s]]
        to = {}
        for kind, sample in samples.items():
            goal = graph.closed({s for members, s in moves if sample in members} | ({start} if anywhere else set()))
            if goal not in numbers:
                numbers[goal] = len(todo)
                todo.append(goal)
            to[kind] = numbers[goal]
        rows.append([to[kinds[b]] for b in range(256)])
        accepts.append(frozenset(n for s in subset if s in ends for n in ends[s]))
    return _minimised(np.array(rows), accepts)


def _minimised(rows: np.ndarray, accepts: list[frozenset]) -> Automaton:
    """Merge states that accept alike and whose moves lead to merged states alike."""
    kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    group = np.array([kinds[a] for a in accepts])
    while True:
        _, finer = np.unique(np.column_stack([group, group[rows]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first = np.unique(group, return_index=True)
    order = sorted(range(len(first)), key=lambda g: (bool(accepts[first[g]]), g != group[0]))
    number = np.argsort(order)
    table = number[group[rows[first[order]]]]
    accepting = sum(not accepts[first[g]] for g in order)
    rules = {i * 256: accepts[first[g]] for i, g in enumerate(order) if accepts[first[g]]}
    dead = [i for i in range(accepting) if (table[i] == i).all()]
    return Automaton((table * 256).ravel().tolist(), accepting * 256, rules, dead[0] * 256 if dead else -1)
