"""Pack documents into training sequences of a fixed number of tokens.

Pieces are placed by best fit, longest first. A local search then empties
underfull sequences: it moves documents, or exchanges one for one and two for
one, whenever that raises the sum of squared fills."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.common import Stage
from sessionlens.llm.token_store import with_end_ids
from sessionlens.llm.words import WordEncoder, slices

CAPACITY = 4096
#: Pieces packed together by one call; enough for sequences to fill up, and a bound on its memory.
GROUP_PIECES = 4000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``sizes``: longest first, each into the fullest bin that holds it."""
    bins: list[list[int]] = []
    gaps: list[tuple[int, int]] = []  # (free space, bin), ascending
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(gaps, (sizes[i], -1))
        if at < len(gaps):
            gap, b = gaps.pop(at)
            bins[b].append(i)
        else:
            gap, b = capacity, len(bins)
            bins.append([i])
        if gap > sizes[i]:
            insort(gaps, (gap - sizes[i], b))
    return bins


def _exchange(out: list[int], sizes: list[int], into: list[int], gap: int) -> tuple[int, list[int], list[int]]:
    """Best way to raise the fill of ``into`` by 1 to ``gap`` tokens with documents of ``out``:
    (gain, documents that go in, documents that come back)."""
    best: tuple[int, list[int], list[int]] = (0, [], [])
    groups = [[i] for i in out] + [[a, b] for n, a in enumerate(out) for b in out[n + 1 :]]
    for given in groups:
        size = sum(sizes[i] for i in given)
        if len(given) == 1 and best[0] < size <= gap:
            best = (size, given, [])
        for back in into:
            if best[0] < size - sizes[back] <= gap:
                best = (size - sizes[back], given, [back])
    return best


def empty_bins(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Local search on the sum of squared fills.

    The least full bin gives documents away until it is empty or no exchange
    helps. Each step moves tokens from it to a fuller bin, so the sum of squares
    rises and the search ends. It stops once the free space elsewhere can't take
    another bin."""
    fill = {b: sum(sizes[i] for i in bins[b]) for b in range(len(bins))}
    stuck: set[int] = set()
    while len(fill) - len(stuck) > 0:
        source = min((b for b in fill if b not in stuck), key=fill.__getitem__)
        if sum(capacity - f for f in fill.values()) - (capacity - fill[source]) < fill[source]:
            break
        best = (0, 0, [], [])
        for b, f in fill.items():
            if b != source and best[0] < capacity - f and f >= fill[source]:
                gain, given, back = _exchange(bins[source], sizes, bins[b], capacity - f)
                if gain > best[0]:
                    best = (gain, b, given, back)
        gain, target, given, back = best
        if not gain:
            stuck.add(source)
            continue
        bins[source] = [i for i in bins[source] if i not in given] + back
        bins[target] = [i for i in bins[target] if i not in back] + given
        fill[source] -= gain
        fill[target] += gain
        if not bins[source]:
            del fill[source]
    return [b for b in bins if b]


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token counts and checksums of every document's pieces of at most ``capacity`` ids, end id included."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                ids, ends = with_end_ids(*encoder.encode(part.column("text")))
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                counts = -(-(ends - begins) // capacity)
                doc = np.repeat(np.arange(len(ends)), counts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(capacity, (ends - begins)[doc] - start)
                raw = memoryview(ids.astype("<u4")).cast("B")
                first = (begins[doc] + start) * 4
                crc = [zlib.crc32(raw[a : a + n]) for a, n in zip(first.tolist(), (length * 4).tolist())]
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), start, length, pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document with its sequence and its place there.

    Only documents of more than ``capacity`` tokens are cut. Pieces are dealt
    evenly into groups by a hash of their content and packed group by group; the
    pieces of sequences that stay underfull are then packed again, together.
    Null texts count as empty: their end id alone is packed. Rows with a null
    or repeated doc_id are packed like all others."""
    stage = Stage(docs.sparkSession, "packing")
    pieces = stage.keep(document_pieces(docs, tokenizer_file, capacity), "pieces")
    full = pieces.where(F.col("length") == capacity)
    first = stage.keep(_packed(pieces.where(F.col("length") < capacity), capacity, 1), "first")
    # A sequence is closed when under 1% of it is free; what others hold is packed again.
    closed = F.col("free") * 100 < capacity
    again = _packed(first.where(~closed).select(*pieces.columns), capacity, 2)
    alone = full.withColumn("sequence_id", F.monotonically_increasing_id() * 4).withColumn("offset", F.lit(0).cast("long"))
    columns = [c.split()[0] for c in PACKED.split(", ")]
    return alone.select(columns).unionByName(first.where(closed).select(columns)).unionByName(again.select(columns))


def _packed(pieces: DataFrame, capacity: int, tag: int) -> DataFrame:
    """Pack pieces in groups of about ``GROUP_PIECES``; sequence ids of one tag are unique."""
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sizes = rows["length"].tolist()
        bins = empty_bins(best_fit(sizes, capacity), sizes, capacity)
        order = np.array([i for b in bins for i in b])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        placed = rows.iloc[order].reset_index(drop=True)
        length = placed["length"].to_numpy()
        offset = np.cumsum(length) - length
        first = np.searchsorted(number, number)
        fill = np.bincount(number, length).astype(np.int64)
        return placed.assign(
            sequence_id=(placed["group"].to_numpy() << 32 | number) * 4 + tag, offset=offset - offset[first], free=capacity - fill[number]
        ).drop(columns="group")

    # The row's number is part of the hash, so equal rows spread too.
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "start", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, PACKED + ", free long")
