"""Find secrets in texts with one automaton for all rules.

One pass over a text's UTF-8 bytes tells where some rule's match ends. The
rule's own automata then give the whole match: backwards to its first possible
byte, forwards to its last."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.automaton import Automaton, Part, chars, compile_rules, either, many, maybe, reverse, seq, word
from sessionlens.llm.words import slices

ALNUM = string.ascii_letters + string.digits
VALUE = ALNUM + "+/_.=-"


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Rule:
    """``lead`` then ``value``; a match counts if the value has ``least`` bytes or more.

    A match that is too short still uses up its bytes."""

    lead: Part
    value: Part
    least: int = 0


def _assigned() -> Part:
    names = [word(n, any_case=True) for n in ("password", "passwd", "secret", "token")]
    names.append(seq(word("api", any_case=True), maybe(chars("_")), word("key", any_case=True)))
    quote, spaces = maybe(chars("\"'")), many(chars(" "))
    return seq(either(*names), quote, spaces, chars(":="), spaces, quote)


#: Kinds in the order in which equal starts are listed.
RULES: dict[str, Rule] = {
    "assign": Rule(_assigned(), many(chars(VALUE), 1), 6),
    "access": Rule(word("AKIA"), many(chars(string.ascii_uppercase + string.digits), 1), 16),
    # Runs of under 8 digits stand in most texts and need no look at their length.
    "hex": Rule(seq(), many(chars("0123456789abcdef"), 8), 24),
    "github": Rule(seq(word("gh"), chars("pousr"), word("_")), many(chars(ALNUM), 1), 36),
    "slack": Rule(seq(word("xox"), chars("abprs"), word("-")), many(chars(ALNUM + "-"), 1), 20),
    "private_key": Rule(seq(word("-----BEGIN "), many(chars(string.ascii_uppercase + " ")), word("PRIVATE KEY-----")), seq()),
}


class SecretScanner:
    """All rules' automata, built once and sent to the tasks."""

    def __init__(self, rules: dict[str, Rule] = RULES):
        self.rules = rules
        self.order = {kind: place for place, kind in enumerate(rules)}
        whole = {k: seq(r.lead, r.value) for k, r in rules.items()}
        self.combined = compile_rules(whole, anywhere=True)
        self.forward: dict[str, Automaton] = {k: compile_rules({k: p}, anywhere=False) for k, p in whole.items()}
        self.backward: dict[str, Automaton] = {k: compile_rules({k: reverse(p)}, anywhere=False) for k, p in whole.items()}
        self.lead: dict[str, Automaton] = {k: compile_rules({k: r.lead}, anywhere=False) for k, r in rules.items()}

    def spans(self, data: bytes) -> list[tuple[int, int, str]]:
        """(start, end, kind) of every secret, in bytes: leftmost, longest, not overlapping within a kind."""
        step, accepting, state = self.combined.step, self.combined.accepting, 0
        used = dict.fromkeys(self.rules, 0)
        found = []
        for at, byte in enumerate(data):
            state = step[state + byte]
            if state >= accepting:
                for kind in self.combined.rules[state]:
                    before = self.backward[kind].longest(data, at, used[kind] - 1, -1) if at >= used[kind] else None
                    if before is not None:
                        start = before + 1
                        used[kind] = end = self.forward[kind].longest(data, start, len(data))
                        least = self.rules[kind].least
                        if end - (self.lead[kind].longest(data, start, end) or start) >= least:
                            found.append((start, end, kind))
        return sorted(found, key=lambda s: (s[0], self.order[s[2]]))


def characters(data: bytes, places: set[int]) -> dict[int, int]:
    """Each byte offset with the number of characters before it, from one walk over ``data``."""
    found, last, count = {}, 0, 0
    for at in sorted(places):
        count += len(data[last:at].decode())
        found[at], last = count, at
    return found


def find_secrets(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` lists kind, start and end (behind the last character) in
    characters, by start and then in the order of ``rules``; it is empty for null
    and clean texts."""
    scanner = SecretScanner(rules)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = []
                for data in part.column("text").cast(pa.binary()).to_pylist():
                    spans = scanner.spans(data) if data else []
                    if spans and not data.isascii():  # bytes to characters
                        place = characters(data, {at for a, b, _ in spans for at in (a, b)})
                        spans = [(place[a], place[b], kind) for a, b, kind in spans]
                    found.append([{"kind": kind, "start": a, "end": b} for a, b, kind in spans])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, SPANS)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, schema)
