"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its count. Every sample draws gamma
variates that depend only on the word, and picks the word with the smallest
value; two texts pick alike as often as their generalised Jaccard similarity
(the sum of smaller weights over the sum of larger ones)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.common import key_block, partitions
from sessionlens.llm.token_store import NULL_KEY
from sessionlens.llm.words import slices, split_words

SAMPLES = 64
COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _mixed(hashes: np.ndarray, draw: int) -> np.ndarray:
    """A 64-bit number for each word hash and sample, another one for each ``draw``."""
    steps = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(draw)
    x = hashes[:, None] ^ steps
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(bits: np.ndarray, low: int, size: int) -> np.ndarray:
    """``size`` bits from ``low`` on as a number between 0 and 1, neither included."""
    part = ((bits >> np.uint64(low)) & np.uint64((1 << size) - 1)).astype(np.float32)
    return (part + np.float32(0.5)) * np.float32(2.0**-size)


def variates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word hash and sample: r and log c (both gamma of shape 2), and beta (uniform).

    A gamma variate of shape 2 is the negative logarithm of two uniform ones' product."""
    first, second = _mixed(hashes, 1), _mixed(hashes, 2)
    c = -np.log1p(-_uniform(first, 0, 32)) - np.log1p(-_uniform(first, 32, 32))
    r = -np.log(_uniform(second, 0, 21) * _uniform(second, 21, 21))
    return r, np.log(c), _uniform(second, 42, 21)


def single_values(hashes: np.ndarray) -> np.ndarray:
    """The value of each word at weight 1, in parts that bound the memory of what lies between."""
    out = np.empty((len(hashes), SAMPLES), np.float32)
    for at in range(0, len(hashes), 4096):
        r, log_c, beta = variates(hashes[at : at + 4096])
        out[at : at + 4096] = log_c - r * (1 - beta)
    return out


def sample(words: np.ndarray, hashes: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Signature of a bag of words, given as places in ``hashes``: 16 bits a sample; all ones for an empty bag."""
    if not len(words):
        return np.full(SAMPLES, 0xFFFF, np.uint16)
    words, counts = np.unique(words, return_counts=True)
    values = single[words]
    level = np.zeros(values.shape, np.int32)
    more = np.flatnonzero(counts > 1)
    if len(more):
        r, log_c, beta = variates(hashes[words[more]])
        t = np.floor(np.log(counts[more], dtype=np.float32)[:, None] / r + beta)
        values[more] = log_c - r * (t - beta + 1)
        level[more] = t
    picked = values.argmin(0)
    named = hashes[words[picked]].astype(np.int64) + level[picked, np.arange(SAMPLES)].astype(np.int64) * 7919
    return (named & 0xFFFF).astype(np.uint16)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    words = split_words(pa.array(texts, pa.large_string()))
    vocabulary = words.vocabulary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in vocabulary), np.uint64, len(vocabulary))
    single = single_values(hashes)
    return [sample(words.codes[a:b], hashes, single) for a, b in zip(words.starts.tolist(), words.starts[1:].tolist())]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text), its edited text and the next document.

    The next document has the next larger doc_id; after the last comes the first.
    Documents are dealt into blocks of neighbouring ids, and each block also gets
    the first document of the block behind it, so texts are moved only once. Null
    texts are empty. A null doc_id sorts first, repeated ids by their text."""
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_KEY))
    rows = docs.select(key.alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    count = partitions(spark)
    rows = rows.withColumn("block", key_block(rows, "key", count))
    everyone = Window.orderBy("block")  # one row a block
    last = F.max("block").over(Window.partitionBy())
    firsts = rows.groupBy("block").agg(F.min("key").alias("key")).select("key", F.coalesce(F.lag("block").over(everyone), last).alias("before"))
    also = F.array_compact(F.array(F.struct("block", F.lit(True).alias("own")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("block"), F.lit(False).alias("own")))))
    dealt = rows.join(F.broadcast(firsts), "key", "left").select("key", "text", F.inline(also))  # at most one row a partition is broadcast
    ordered = dealt.repartitionById(count, F.col("block")).sortWithinPartitions("own", "key", "text")
    return ordered.select("own", "key", "text").mapInArrow(_compared, COLUMNS)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    behind, held = "", None
    seen = False
    for batch in batches:
        for part in slices(batch):
            own = part.column("own").to_numpy(zero_copy_only=False)
            first = int(np.argmax(own)) if own.any() else len(own)
            if first and not seen:
                behind, seen = part.column("text")[0].as_py(), True
            part = part.slice(first)
            if part.num_rows:
                texts = part.column("text").to_pylist()
                if held:
                    yield _rows(*held, texts[0])
                held = part.column("key"), texts
    if held:
        yield _rows(*held, behind)


def _rows(keys: pa.Array, texts: list[str], following: str) -> pa.RecordBatch:
    changed = [edited(a, b) for a, b in zip(texts, [*texts[1:], following])]
    both = fingerprints([*texts, following, *changed])  # their words are mostly the same
    own, other = both[: len(texts) + 1], both[len(texts) + 1 :]
    ids = keys.to_numpy()
    columns = [
        pa.array(ids, pa.int64(), mask=ids == NULL_KEY),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
        pa.array([s.astype(">u2").tobytes().hex() for s in own[:-1]]),
        pa.array([s.astype(">u2").tobytes().hex() for s in other]),
        pa.array([likeness(a, b) for a, b in zip(own, other)]),
        pa.array([likeness(a, b) for a, b in zip(own, own[1:])]),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COLUMNS.split(", ")])
