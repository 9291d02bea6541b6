"""Find benchmark items in documents, also with many small edits.

1. Seeds: a few letters of an item, at every place of it, are looked up at every
   character of a text. Items of up to 64 characters are cut into one piece more
   than edits are allowed, so one piece is always unchanged. Longer items are
   searched by several patterns of letters, some with gaps that may hold edits.
2. Around a seed of a long item, the letters next to it must mostly agree as well.
3. 64 characters of the item are compared with the text there, many at once.
4. What is left is compared by edit distance over the whole item.

Items of a word or two are found unchanged and as whole words only."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.words import slices

#: Edits, as a share of the item's length, up to which a passage counts as the item.
EDITS = 0.2
#: Shorter items must stand in a text as they are, as whole words: with edits, or inside
#: other words ("water" in "later", "yes" in "yesterday"), most texts hold them by chance.
EDITED_FROM = 16
#: A letter or digit of a script that parts words: Thai, Lao, Burmese, Khmer, kana and Han don't.
PARTED = r"[^\W_\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]"
#: Letters that a seed of a long item compares. With a fifth of the letters edited, an item of
#: 90 characters keeps a seed of one of these patterns in more than 98 of 100 cases.
PATTERNS = ("11111111", "111010010111", "11011000101011")
#: Characters compared at once, a bit each.
BLOCK = 64
#: Edits in one block of a long item: they may lie closer together there than in the whole item.
BLOCK_EDITS = 22
#: Characters by which edits may shift a block against its seed.
SHIFT = 10
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
TABLE_BITS = 20
#: Characters and seeds looked at together, to bound memory; and characters whose seeds fit the processor's cache.
CHARACTERS, SEEDS, WINDOW = 1 << 20, 1 << 18, 1 << 14
PAD = "\n" * 2 * BLOCK


def plain(text: str) -> str:
    """Lower-cased, with single spaces."""
    return " ".join(text.lower().split())


def whole_words(item: str) -> re.Pattern:
    """Finds ``item`` where no word goes on before or after it."""
    before = f"(?<!{PARTED})" if re.match(PARTED, item) else ""
    after = f"(?!{PARTED})" if re.match(PARTED, item[-1:]) else ""
    return re.compile(before + re.escape(item) + after)


def letters(text: str) -> np.ndarray:
    """One byte for each character; ASCII stays as it is."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (codes ^ (codes >> 8)).astype(np.uint8)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight letters from each place on, as one number."""
    found = np.empty(len(data) - 15, np.uint64)
    for k in range(8):
        part = found[k::8]
        part[:] = data[k : k + 8 * len(part)].view(np.uint64)
    return found


def agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of eight letters are equal."""
    low = np.uint64(0x7F7F7F7F7F7F7F7F)
    x = a ^ b
    return 8 - np.bitwise_count((((x & low) + low) | x) & ~low).astype(np.int8)


class Seeds:
    """Places of items by the letters that a pattern picks there."""

    def __init__(self, pattern: str, words: np.ndarray, places: np.ndarray):
        picked = np.frombuffer(pattern.ljust(16, "0").encode(), np.uint8) == ord("1")
        self.masks = (picked * np.uint8(255)).view(np.uint64)
        slots = self.slots(words)[places]
        order = np.argsort(slots, kind="stable")
        self.places = places[order]
        self.counts = np.bincount(slots, minlength=1 << TABLE_BITS).astype(np.int32)
        self.ends = np.cumsum(self.counts, dtype=np.int32)
        self.used = self.counts > 0

    def slots(self, words: np.ndarray) -> np.ndarray:
        key = words[:-8] & self.masks[0]
        key *= np.uint64(0x9E3779B97F4A7C15)
        if self.masks[1]:
            key ^= (words[8:] & self.masks[1]) * np.uint64(0xC2B2AE3D27D4EB4F)
        key >>= np.uint64(64 - TABLE_BITS)
        return key.view(np.int64)

    def find(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places in the text, places in the items) with equal letters, and a few others."""
        for begin in range(0, len(words) - 8, WINDOW):
            slots = self.slots(words[begin : begin + WINDOW + 8])
            at = np.flatnonzero(self.used[slots])
            slots = slots[at]
            counts = self.counts[slots]
            group = np.cumsum(counts, dtype=np.int64) // SEEDS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(at)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    many = counts[a:b]
                    last = np.cumsum(many)
                    entry = np.repeat(self.ends[slots[a:b]] - last, many) + np.arange(last[-1])
                    yield np.repeat(at[a:b] + begin, many), self.places[entry]


def edit_distance(item: str, region: str) -> int:
    """Fewest edits between ``item`` and any part of ``region``, by bit-parallel dynamic programming."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for c in region:
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(more & top) - bool(less & top)
        best = min(best, score)
        more, less = more << 1, less << 1
        up, down = full & (less | ~(diagonal | more)), full & more & diagonal
    return best


def gathered(seeds: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same seeds in fewer, larger arrays."""
    part, size = [], 0
    for found in seeds:
        part.append(found)
        size += len(found[0])
        if size >= SEEDS:
            yield np.concatenate([a for a, _ in part]), np.concatenate([b for _, b in part])
            part, size = [], 0
    if size:
        yield np.concatenate([a for a, _ in part]), np.concatenate([b for _, b in part])


class ItemIndex:
    """Seeds of all items, and the bits that compare their blocks."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.texts = [plain(t) for _, t in items]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.allowed = np.where(self.sizes < EDITED_FROM, 0, (self.sizes * EDITS).astype(np.int64))
        self.whole_words = {i: whole_words(t) for i, t in enumerate(self.texts) if 0 < len(t) < EDITED_FROM}
        data = letters(PAD + "".join(t + PAD for t in self.texts))
        self.words = eights(data)
        self.starts = len(PAD) + np.cumsum(self.sizes + len(PAD)) - self.sizes - len(PAD)
        self.owner = np.repeat(np.arange(len(items)), self.sizes + len(PAD))

        # Blocks begin at every half block; the last one ends with its item.
        blocks = np.maximum(1, -(-(self.sizes - BLOCK) // (BLOCK // 2)) + 1)
        self.first_block = np.cumsum(blocks) - blocks
        item = np.repeat(np.arange(len(items)), blocks)
        number = np.arange(len(item)) - self.first_block[item]
        self.block_start = np.minimum(number * (BLOCK // 2), np.maximum(0, self.sizes[item] - BLOCK))
        self.block_size = np.minimum(BLOCK, self.sizes[item])
        self.bits = np.zeros((len(item), 64), np.uint64)
        for i in range(BLOCK):
            inside = np.flatnonzero(i < self.block_size)
            self.bits[inside, data[self.starts[item[inside]] + self.block_start[inside] + i] & 63] |= np.uint64(1 << i)

        pieces: dict[int, list[int]] = defaultdict(list)
        for start, size, edits in zip(self.starts.tolist(), self.sizes.tolist(), self.allowed.tolist()):
            if 0 < size <= BLOCK:
                count = edits + 1
                pieces[size // count] += range(start, start + size // count * count, size // count)
        self.short = [Seeds("1" * size, self.words, np.array(places)) for size, places in sorted(pieces.items())]
        long = np.flatnonzero(self.sizes > BLOCK)
        self.long = []
        for pattern in PATTERNS if len(long) else ():
            places = np.concatenate([np.arange(self.starts[i], self.starts[i] + self.sizes[i] - len(pattern) + 1) for i in long])
            self.long.append(Seeds(pattern, self.words, places))

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for each item that a text holds."""
        part: list[str] = []
        size = first = 0
        for i, text in enumerate(texts):
            part.append(plain(text))
            size += len(part[-1])
            if size >= CHARACTERS or i + 1 == len(texts):
                yield from ((first + t, item, edits) for t, item, edits in self._search(part))
                part, size, first = [], 0, i + 1

    def _search(self, texts: list[str]) -> list[tuple[int, int, int]]:
        joined = PAD + "\n".join(texts) + PAD
        sizes = np.array([len(t) + 1 for t in texts])
        ends = len(PAD) + np.cumsum(sizes) - 1
        data = letters(joined)
        words = eights(data)
        inside = words[: len(joined) - len(PAD) + 8]
        seeds = chain((x for index in self.short for x in index.find(inside)), (self._likely(words, *x) for index in self.long for x in index.find(inside)))
        found = [self._compared(data, *x) for x in gathered(seeds)]
        best: dict[tuple[int, int], int] = {}
        parts_of_words: set[tuple[int, int]] = set()
        for item, band in np.unique(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=0).tolist():
            wanted, slack = self.texts[item], int(self.allowed[item])
            begin, end = band * BLOCK - slack, (band + 1) * BLOCK + len(wanted) + slack
            # The passage may begin or end in a neighbouring text: each one is compared on its own.
            for text in range(np.searchsorted(ends, begin), min(np.searchsorted(ends, end) + 1, len(texts))):
                if item in self.whole_words:
                    if (text, item) not in best and (text, item) not in parts_of_words:
                        if self.whole_words[item].search(texts[text]):
                            best[text, item] = 0
                        else:
                            parts_of_words.add((text, item))
                elif best.get((text, item), 1) > 0:
                    start = int(ends[text]) - len(texts[text])
                    edits = edit_distance(wanted, joined[max(begin, start) : min(end, int(ends[text]))])
                    if edits <= slack:
                        best[text, item] = min(edits, best.get((text, item), edits))
        return [(text, item, edits) for (text, item), edits in sorted(best.items())]

    def _likely(self, words: np.ndarray, at: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The seeds whose neighbouring letters mostly agree, if need be shifted by one."""
        sides = []
        for away in (-8, 8):
            wanted = self.words[place + away]
            sides.append(np.maximum.reduce([agreeing(words[at + away + shift], wanted) for shift in (-1, 0, 1)]))
        near = np.flatnonzero((sides[0] + sides[1] >= 8) | (np.maximum(*sides) >= 6))
        return at[near], place[near]

    def _compared(self, data: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
        """(item, band of its start in the text) where a block around the seed has few enough edits."""
        item = self.owner[place - len(PAD)]
        inner = place - self.starts[item]
        last = np.append(self.first_block[1:], len(self.bits))[item] - 1
        block = np.minimum(self.first_block[item] + np.maximum(0, inner - BLOCK // 4) // (BLOCK // 2), last)
        size = self.block_size[block]
        whole = self.sizes[item] <= BLOCK
        allowed = np.where(whole, self.allowed[item], BLOCK_EDITS)
        shift = np.where(whole, allowed, SHIFT)
        begin = np.maximum(0, at - inner + self.block_start[block] - shift)
        # Seeds of one passage mostly ask for the same comparison.
        _, one = np.unique(block << 32 | begin, return_index=True)
        near = [part[self._edits(data, begin[part], block[part], int((size + 2 * shift)[part].max())) <= allowed[part]] for part in np.split(one, range(1 << 14, len(one), 1 << 14)) if len(part)]
        kept = np.concatenate([np.zeros(0, np.int64), *near])
        return np.stack([item[kept], (at - inner)[kept] // BLOCK], axis=1)

    def _edits(self, data: np.ndarray, begin: np.ndarray, block: np.ndarray, steps: int) -> np.ndarray:
        """``edit_distance`` of many blocks at once."""
        one, top = np.uint64(1), (self.block_size[block] - 1).astype(np.uint64)
        bits, row = self.bits.ravel(), block * 64
        up, down = np.full(len(block), ~np.uint64(0)), np.zeros(len(block), np.uint64)
        score = self.block_size[block]
        best = score.copy()
        for step in range(steps):
            equal = bits[row + (data[np.minimum(begin + step, len(data) - 1)] & 63)]
            diagonal = (((equal & up) + up) ^ up) | equal | down
            more, less = down | ~(diagonal | up), up & diagonal
            score += ((more >> top) & one).view(np.int64) - ((less >> top) & one).view(np.int64)
            np.minimum(best, score, out=best)
            more, less = more << one, less << one
            up, down = less | ~(diagonal | more), more & diagonal
        return best


def _passes(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The items with words, in lists of a bounded length: each is searched for in all documents."""
    usable = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(F.col("text").rlike(r"\S"))
    count = -(-usable.count() // ITEMS_PER_PASS)
    for number in range(count):
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number) if count > 1 else usable
        yield sorted((tuple(r) for r in part.collect()), key=lambda r: (r[0] is not None, r))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits): every benchmark item (item_id, text) that a document (doc_id, text) holds.

    Case and white space don't count as edits; up to a fifth of the item's characters
    may differ. Items of fewer than EDITED_FROM characters count only unchanged and as
    whole words. Null and empty texts hold nothing, and blank items are in no text.
    Repeated rows are reported as often as they occur."""
    schema = "doc_id long, item_id long, edits long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items_now in _passes(items):
        found = found.unionByName(texts.mapInArrow(_finder(items_now), schema))
    return found


def _finder(items: list[tuple[int | None, str]]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            for part in slices(batch):
                hits = list(index.search(pc.fill_null(part.column("text"), "").to_pylist()))
                ids = part.column("doc_id").take(pa.array([t for t, _, _ in hits], pa.int64()))
                columns = [ids, pa.array([items[i][0] for _, i, _ in hits], pa.int64()), pa.array([e for _, _, e in hits], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

    return rows


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item, with all their columns."""
    for items_now in _passes(items):
        docs = docs.mapInArrow(_filter(items_now), docs.schema)
    return docs


def _filter(items: list[tuple[int | None, str]]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            for part in slices(batch):
                clean = np.ones(part.num_rows, bool)
                clean[[t for t, _, _ in index.search(pc.fill_null(part.column("text"), "").to_pylist())]] = False
                yield part.filter(pa.array(clean))

    return rows
