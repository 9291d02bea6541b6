"""Spelling variants: words that differ by one letter, grouped under the commoner word.

Words are points in a space of letter counts, searched with k-d trees. One
replaced letter moves a point by one up and one down, one inserted or deleted
letter by one; so a word's neighbours lie in the few boxes of the trees of its
own length and of the two next lengths that such a step can reach. Letter
order is then verified on the words themselves.

The upper levels of the trees spread the words over tasks; each task builds
the lower levels for its own box. The upper levels are fitted on a sample of
words, which only decides how even the boxes are, never what is found."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.common import Stage, ascii_lower

#: Letters are counted by code point modulo this number.
DIMENSIONS = 32
#: Words that one task's box holds, about; and words in a leaf of its tree.
BOX_WORDS, LEAF_WORDS = 20_000, 16
#: Words that the upper levels of all trees are fitted on, at most about.
SAMPLE_WORDS = 100_000
#: Candidate pairs verified at once, to bound memory.
PAIRS_AT_ONCE = 500_000

FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in ``text``, A-Z lower-cased, as rows of doc_id and word."""
    runs = F.explode(F.split(ascii_lower(F.col("text")), "[^A-Za-zÀ-ÿ]+"))
    return docs.select("doc_id", runs.alias("word")).where("word != ''")


def letters(words: np.ndarray) -> np.ndarray:
    """Code points of equally long words, one row a word."""
    return words.view(np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each letter class occurs in each row of ``points``."""
    counts = np.zeros((len(points), DIMENSIONS), np.uint8 if points.shape[1] < 255 else np.int32)
    rows = np.arange(len(points))
    for column in points.T:
        counts[rows, column % DIMENSIONS] += 1
    return counts


def build_tree(counts: np.ndarray, rows: np.ndarray, leaf: float) -> tuple:
    """A k-d tree over ``rows``: (dimension, bound, at most bound, above bound), or (rows,) for a leaf.

    Splits go where they halve the rows best; rows with equal counts stay together."""
    if len(rows) > leaf:
        held = counts[rows].astype(np.int32)
        middle = np.median(held, axis=0).astype(np.int32)
        below = np.stack([(held <= middle - 1).mean(0), (held <= middle).mean(0)])
        lower, dimension = np.unravel_index(np.abs(below - 0.5).argmin(), below.shape)
        bound = int(middle[dimension]) - (1 - int(lower))
        left = held[:, dimension] <= bound
        if 0 < left.sum() < len(rows):
            return int(dimension), bound, build_tree(counts, rows[left], leaf), build_tree(counts, rows[~left], leaf)
    return (rows,)


def reach(tree: tuple, counts: np.ndarray, rows: np.ndarray, up: np.ndarray, down: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every leaf of ``tree`` with the ``rows`` whose neighbours may lie in it.

    A neighbour has one letter count raised if ``up`` and one lowered if ``down``.
    A row that steps over a bound has made that change and goes on from there."""
    if not len(rows):
        return
    if len(tree) == 1:
        yield tree[0], rows
        return
    dimension, bound, low, high = tree
    held = counts[:, dimension]
    stays = held <= bound
    for side, subtree, edge, budget, step in ((stays, low, bound + 1, down, -1), (~stays, high, bound, up, 1)):
        crosses = ~side & (held == edge) & budget
        chosen = side | crosses
        moved = counts[chosen]
        moved[crosses[chosen], dimension] += np.array(step).astype(counts.dtype)
        spent = budget & ~crosses
        yield from reach(subtree, moved, rows[chosen], (spent if step > 0 else up)[chosen], (spent if step < 0 else down)[chosen])


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` differ by exactly one replaced, inserted or deleted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= a.shape[1]


def parities(counts: np.ndarray) -> np.ndarray:
    """Whether each letter count is odd, as bits: one edit changes at most two of them."""
    return ((counts & 1).astype(np.uint32) << np.arange(DIMENSIONS, dtype=np.uint32)).sum(1, dtype=np.uint32)


def neighbours(points: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``queries`` and ``points`` that are one edit apart; both hold equally long words."""
    held, asked = letter_counts(points), letter_counts(queries)
    grows = queries.shape[1] <= points.shape[1]
    shrinks = queries.shape[1] >= points.shape[1]
    n = len(queries)
    bits, asked_bits = parities(held), parities(asked)
    found, size = [], 0
    tree = build_tree(held, np.arange(len(points)), LEAF_WORDS)
    for leaf, rows in reach(tree, asked, np.arange(n), np.full(n, grows), np.full(n, shrinks)):
        for at in range(0, len(rows), PAIRS_AT_ONCE // LEAF_WORDS):
            part = rows[at : at + PAIRS_AT_ONCE // LEAF_WORDS]
            q, p = np.nonzero(np.bitwise_count(asked_bits[part, None] ^ bits[leaf]) <= 2)
            found.append((part[q], leaf[p]))
            size += len(q)
            if size >= PAIRS_AT_ONCE:
                yield from _verified(points, queries, found)
                found, size = [], 0
    yield from _verified(points, queries, found)


def _verified(points: np.ndarray, queries: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if found:
        q, p = (np.concatenate(side) for side in zip(*found))
        right = one_edit_apart(queries[q], points[p])
        yield q[right], p[right]


def _by_length(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Lengths that occur, with the places of their words."""
    lengths = np.char.str_len(words)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def fit_boxes(words: DataFrame) -> dict[int, tuple]:
    """Per word length, the upper levels of its tree; leaves hold box numbers."""
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = [r.word for r in words.select("word").sample(share, seed=1).collect()]
    trees, boxes = {}, 0

    def number(tree: tuple) -> tuple:
        nonlocal boxes
        if len(tree) > 1:
            return *tree[:2], number(tree[2]), number(tree[3])
        boxes += 1
        return (boxes,)

    sample = np.array(sample, dtype=np.str_)
    for length, at in _by_length(sample) if len(sample) else ():
        counts = letter_counts(letters(sample[at].astype(f"U{length}")))
        trees[length] = number(build_tree(counts, np.arange(len(at)), BOX_WORDS * share))
    return trees


def _send_to_boxes(batches: Iterator[pa.RecordBatch], trees: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
    """Each word once to the box that holds it, and as a query to each box that its neighbours may be in.

    Lengths that the sample missed share box -length."""
    for batch in batches:
        words, n = np.array(batch.column("word").to_pylist(), dtype=np.str_), batch.column("n")
        for length, at in _by_length(words) if len(words) else ():
            counts = letter_counts(letters(words[at].astype(f"U{length}")))
            sent = []
            for other, is_query in ((length, False), (length - 1, True), (length, True), (length + 1, True)):
                budget = [np.full(len(at), is_query and ok) for ok in (other >= length, other <= length)]
                for box, rows in reach(trees.get(other, (-other,)), counts, np.arange(len(at)), *budget):
                    sent.append((at[rows], np.full(len(rows), box), np.full(len(rows), is_query)))
            rows, box, is_query = (np.concatenate(part) for part in zip(*sent))
            yield pa.RecordBatch.from_arrays(
                [pa.array(box, pa.int64()), pa.array(is_query), batch.column("word").take(pa.array(rows)), n.take(pa.array(rows))],
                ["box", "is_query", "word", "n"],
            )


def _search_box(group: pa.Table) -> pa.Table:
    """Near words in this box of each query: their number, and the commonest, smallest one."""
    words = group.column("word").to_numpy()
    sizes = group.column("n").to_numpy()
    asks = group.column("is_query").to_numpy()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    held = np.flatnonzero(~asks)
    out = []
    for length in np.unique(lengths[held]):
        at = held[lengths[held] == length]
        names = words[at].astype(f"U{length}")
        order = np.lexsort((names, -sizes[at]))  # commonest first, then smallest
        at, points = at[order], letters(names[order])
        for other in (length - 1, length, length + 1):
            queries = np.flatnonzero(asks & (lengths == other))
            if not len(queries):
                continue
            n_near = np.zeros(len(queries), np.int64)
            best = np.full(len(queries), len(at))
            for q, p in neighbours(points, letters(words[queries].astype(f"U{other}"))):
                n_near += np.bincount(q, minlength=len(queries))
                np.minimum.at(best, q, p)
            hit = np.flatnonzero(n_near)
            form = pa.array(at[best[hit]])
            out.append(
                pa.table(
                    {
                        "word": group.column("word").take(pa.array(queries[hit])),
                        "n_near": n_near[hit],
                        "form": group.column("word").take(form),
                        "form_n": group.column("n").take(form),
                    },
                    schema=FOUND,
                )
            )
    return pa.concat_tables(out) if out else FOUND.empty_table()


def spelling_variants(words: DataFrame, min_count: int = 3, min_length: int = 5, ratio: int = 2) -> DataFrame:
    """Group words that differ by one letter under their commoner form.

    ``words`` has one row an occurrence, in column ``word``; null and empty words
    are left out, other columns are ignored. Returns one row per distinct word of
    at least ``min_length`` letters and ``min_count`` occurrences:

    - n: its occurrences; n_near: how many such words are one inserted, deleted or
      replaced letter away.
    - form, form_n: the commonest of these (ties: smallest by code point) if it
      occurs at least ``ratio`` times as often, else null.
    - root: where following forms from the word ends; the word itself without a form.

    An empty table gives an empty table."""
    stage = Stage(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= max(min_length, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stage.keep(counted.where(F.col("n") >= min_count), "words")
    trees = fit_boxes(counted)
    sent = counted.mapInArrow(lambda batches: _send_to_boxes(batches, trees), "box long, is_query boolean, word string, n long")
    found = sent.groupBy("box").applyInArrow(_search_box, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form", "form_n"))
    near = found.groupBy(F.col("word").alias("near_word")).agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = F.col("best.form_n") >= ratio * F.col("n")
    formed = counted.join(near, F.col("word") == F.col("near_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("best.form_n")).alias("form_n"),
    )
    formed = stage.keep(formed, "forms")
    roots = find_roots(formed, stage, ratio).withColumnRenamed("word", "rooted")
    return formed.join(roots, F.col("word") == F.col("rooted"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_roots(formed: DataFrame, stage: Stage, ratio: int) -> DataFrame:
    """Word and root of every word with a form.

    Each step joins the links with themselves, which doubles how far they lead.
    Counts grow by ``ratio`` along a link, so their logarithm bounds the chains."""
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    most = formed.agg(F.max("n")).first()[0] or 1
    longest = math.log(most, ratio) if ratio > 1 else most
    for _ in range(max(1, math.ceil(math.log2(max(longest, 2))))):
        further = links.select(F.col("word").alias("via"), F.col("root").alias("end"))
        links = stage.keep(
            links.join(further, F.col("root") == F.col("via"), "left").select("word", F.coalesce("end", "root").alias("root")), "roots"
        )
    return links
