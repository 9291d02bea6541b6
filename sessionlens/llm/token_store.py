"""Token store: raw token-id shards with a minimal perfect hash index over document ids.

A shard is one binary file:

    header      12 int64: magic, block, number, documents, tokens, bytes per id,
                index levels, index bits, indexed keys, tokens before it in its block,
                smallest and largest key
    keys        int64 per document, ascending
    ends        int64 per document: where its ids end in the payload, in ids
    levels      int64 per index level: its number of bits
    bits        the index's bit arrays, packed
    prints      uint32 per indexed key: its fingerprint
    ordinals    uint32 per indexed key: its first document in ``keys``
    payload     little-endian ids, 2 bytes each when the vocabulary allows, else 4

Blocks follow each other in key order, and so do the shards of a block. The manifest
lists every shard with its smallest and largest key, so a look-up opens only the
shards that may hold a key."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.common import key_block, partitions
from sessionlens.llm.words import WordEncoder, slices

MAGIC = 0x314B4F54
HEADER = 12
END_ID = 1
MANIFEST = "path string, block long, number long, documents long, tokens long, first_key long, last_key long"
#: Stands for a null document id, which sorts first.
NULL_KEY = -(2**63)


ARROW_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("place", pa.struct([("block", pa.int64()), ("number", pa.int64())]))]
)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hash of each key; every seed gives an independent one."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash: n distinct keys get the slots 0 to n - 1.

    A key takes the first level whose bit it alone hashes to; its slot is the
    number of set bits before that one. An expected constant number of levels
    is tried for any key. Keys that were never indexed are told apart by a
    32-bit fingerprint kept for each slot."""

    def __init__(self, levels: np.ndarray, bits: np.ndarray, prints: np.ndarray):
        self.levels, self.bits, self.prints = levels, bits, prints
        self.rank = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        left, levels, arrays = keys, [], []
        while len(left):
            size = max(64, 2 * len(left))
            place = mixed(left, len(levels)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            levels.append(size)
            arrays.append(alone)
            left = left[~alone[place.astype(np.int64)]]
        bits = np.concatenate(arrays).astype(np.int64) if arrays else np.zeros(0, np.int64)
        index = cls(np.array(levels, np.int64), bits, np.zeros(len(keys), np.uint32))
        index.prints[index._slots(keys)] = cls.fingerprints(keys)
        return index

    @staticmethod
    def fingerprints(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys, -1) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        found, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.levels.tolist()):
            open_ = np.flatnonzero(found < 0)
            place = base + (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[place] == 1
            found[open_[hit]] = self.rank[place[hit]]
            base += size
        return found

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 for a key that isn't in the index."""
        found = self._slots(keys)
        known = found >= 0
        known[known] = self.prints[found[known]] == self.fingerprints(keys[known])
        return np.where(known, found, -1)


class Shard:
    """Keyed access to one shard's bytes (a file's content or a memory map)."""

    def __init__(self, content):
        head = np.frombuffer(content, "<i8", HEADER)
        if head[0] != MAGIC:
            raise ValueError("not a token shard")
        _, self.block, self.number, docs, tokens, width, levels, bits, indexed, self.before, _, _ = head.tolist()
        at = HEADER * 8

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(content, kind, count, at)
            at += part.nbytes
            return part

        self.keys, self.ends = take("<i8", docs), take("<i8", docs)
        sizes = take("<i8", levels)
        packed = take("u1", (bits + 7) // 8)
        self.index = KeyIndex(sizes, np.unpackbits(packed, count=bits).astype(np.int64), take("<u4", indexed))
        self.ordinals = take("<u4", indexed)
        self.payload = take(f"<u{width}", tokens)

    @staticmethod
    def pack(block: int, number: int, before: int, keys: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
        distinct, first = np.unique(keys, return_index=True)
        index = KeyIndex.build(distinct)
        ordinals = np.zeros(len(distinct), "<u4")
        ordinals[index._slots(distinct)] = first
        counts = [len(keys), len(ids), ids.dtype.itemsize, len(index.levels), len(index.bits), len(distinct)]
        head = np.array([MAGIC, block, number, *counts, before, keys[0], keys[-1]], "<i8")
        parts = [head, keys.astype("<i8"), ends.astype("<i8"), index.levels, np.packbits(index.bits.astype(bool)), index.prints, ordinals, ids]
        return b"".join(p.tobytes() for p in parts)

    def ids(self, ordinal: int) -> np.ndarray:
        return self.payload[self.ends[ordinal - 1] if ordinal else 0 : self.ends[ordinal]]

    def get(self, key: int) -> np.ndarray | None:
        """Ids of the document with this key (the first of several), or None."""
        slot = self.index.slots(np.array([key], np.int64))[0]
        place = int(self.ordinals[slot]) if slot >= 0 else -1
        # A foreign key can have the fingerprint of one in the index.
        return self.ids(place) if place >= 0 and self.keys[place] == key else None


def with_end_ids(ids: np.ndarray, starts: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to each document; the ids and where each document ends."""
    return np.insert(ids, starts[1:], end_id), starts[1:] + np.arange(1, len(starts))


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every document of ``docs`` (doc_id, text) and write the store to ``path``.

    Documents are cut into blocks by doc_id and sorted inside them; each task
    turns its block into shards of about 8 MB of text. Null texts are empty
    documents, a null doc_id sorts first, and repeated ids are all stored (keyed
    access finds the first). Spark commits the files, so repeated or lost tasks
    leave none behind."""
    spark = docs.sparkSession

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, before = WordEncoder(tokenizer_file), 0, 0
        block = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch):
                ids, ends = with_end_ids(*encoder.encode(part.column("text")))
                keys = part.column("doc_id").fill_null(NULL_KEY).to_numpy(zero_copy_only=False)
                shard = Shard.pack(block, number, before, keys, ends, ids)
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.binary())], ["shard"])
                number, before = number + 1, before + len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = partitions(spark)
    ordered = rows.repartitionById(blocks, key_block(rows, "doc_id", blocks)).sortWithinPartitions("doc_id")
    # The text writer copies a value's bytes as they are and ends each file with a line feed,
    # which lies behind the payload.
    ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(os.path.join(path, "shards"))
    heads = _files(spark, path).select("path", F.substring("content", 1, HEADER * 8).alias("head"))
    heads.mapInArrow(_manifest, MANIFEST).write.parquet(
        os.path.join(path, "manifest")
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(os.path.join(path, "shards")).where("length > 1")


def _manifest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = [np.frombuffer(h, "<i8") for h in batch.column("head").to_pylist()]
        columns = [pa.array([int(h[i]) for h in heads], pa.int64()) for i in (1, 2, 3, 4, 10, 11)]
        yield pa.RecordBatch.from_arrays([batch.column("path"), *columns], ["path", "block", "number", "documents", "tokens", "first_key", "last_key"])


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, ids) of the documents with these ids, for a list that fits the driver.

    The manifest names the shards whose key range holds an id, and each of them finds
    it through its index. Unknown ids have no row; of a repeated id the first document
    counts. To read most of a store, use ``read_token_store``."""
    schema = "doc_id long, ids array<int>, place struct<block: long, number: long>"
    wanted = sorted(set(doc_ids))
    keys = F.array(*map(F.lit, wanted)).cast("array<long>")
    in_range = F.exists(keys, lambda k: k.between(F.col("first_key"), F.col("last_key")))
    paths = [r.path for r in spark.read.parquet(os.path.join(path, "manifest")).where(in_range).select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schema).drop("place")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_buffer())
                ids = {key: shard.get(key) for key in wanted}
                rows = [
                    {"doc_id": key, "ids": x.astype(np.int32), "place": {"block": shard.block, "number": shard.number}}
                    for key, x in ids.items()
                    if x is not None
                ]
                yield pa.RecordBatch.from_pylist(rows, ARROW_FOUND)

    files = spark.read.format("binaryFile").load(paths).select("content")
    return files.mapInArrow(found, schema).groupBy("doc_id").agg(F.min_by("ids", "place").alias("ids"))


def read_token_store(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document, each fetched through its shard's index.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` covers its
    ids as little-endian 32-bit integers. Only one total for each block goes
    through the driver. ``with_ids`` adds the ids themselves."""
    totals = spark.read.parquet(os.path.join(path, "manifest")).groupBy("block").agg(F.sum("tokens")).collect()
    begins, total = {}, 0
    for block, tokens in sorted(totals):
        begins[block], total = total, total + tokens

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_buffer())
                first = shard.ordinals[shard.index.slots(shard.keys)].astype(np.int64)
                again = np.arange(len(first)) - np.searchsorted(shard.keys, shard.keys)  # repeated keys lie side by side
                places = first + again
                texts = [shard.ids(i).astype("<u4") for i in places.tolist()]
                lengths = np.array([len(x) for x in texts], np.int64)
                columns = [
                    pa.array(shard.keys, pa.int64(), mask=shard.keys == NULL_KEY),
                    pa.array(begins[shard.block] + shard.before + shard.ends[places] - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(x) for x in texts], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in texts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return _files(spark, path).select("content").mapInArrow(documents, schema)
