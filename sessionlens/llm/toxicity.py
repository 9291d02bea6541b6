"""Toxicity scores from subword embeddings and a linear softmax, trained together in numpy.

A word is the bag of its character n-grams and itself, so a misspelling never
seen in training still shares most of its vectors with the word it hides. A
text's vector is the average of its words' vectors. Only texts are inputs."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.words import slices, split_words

BUCKETS = 1 << 17
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its character 3- to 5-grams; none for bare punctuation."""
    bare = word.lower().strip(PUNCTUATION)
    if not bare:
        return []
    data = f"<{bare}>"
    if data.isascii():  # bytes are characters: encoded once
        raw = data.encode()
        return [zlib.crc32(raw) % BUCKETS, *[zlib.crc32(raw[i : i + n]) % BUCKETS for n in (3, 4, 5) for i in range(len(raw) - n + 1)]]
    grams = [data, *(data[i : i + n] for n in (3, 4, 5) for i in range(len(data) - n + 1))]
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams]


@dataclass
class ToxicityModel:
    """What scoring needs of a trained model: one weight a bucket, and the bias.

    With a linear output, the average of vectors can be taken after projecting
    each bucket's vector on the difference of the two classes."""

    weights: list[float]
    bias: float

    def word_weight(self, word: str) -> float:
        buckets = subwords(word)
        return sum(map(self.weights.__getitem__, buckets)) / len(buckets) if buckets else 0.0

    def scores(self, texts: pa.Array, known: dict[str, float]) -> np.ndarray:
        """Chance that each text is toxic; ``known`` keeps word weights between calls."""
        words = split_words(pc.fill_null(texts, ""))
        vocabulary = words.vocabulary.to_pylist()
        if len(known) > 1_000_000:
            known.clear()
        for word in vocabulary:
            if word not in known:
                known[word] = self.word_weight(word)
        values = np.fromiter((known[w] for w in vocabulary), np.float64, len(vocabulary))[words.codes]
        sums = np.diff(np.concatenate([[0.0], np.cumsum(values)])[words.starts])
        logits = self.bias + sums / np.maximum(np.diff(words.starts), 1)
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _bag(codes: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words and their weights; a bucket can come up more than once.

    Those of word ``i`` are ``buckets[starts[i]:starts[i + 1]]``."""
    own, times = np.unique(codes, return_counts=True)
    length = starts[own + 1] - starts[own]
    before = np.cumsum(length) - length
    ids = buckets[np.repeat(starts[own] - before, length) + np.arange(length.sum())]
    return ids, np.repeat(times / (np.maximum(length, 1) * max(len(codes), 1)), length)


def train(texts: list[str], toxic: list[int], size: int = 8, epochs: int = 5, rate: float = 0.1, surprise: float = 5.0, scale: float = 100.0, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax weights by Adagrad on batches of whole texts.

    Only buckets whose texts are toxic more or less often than chance explains, by
    ``surprise`` standard deviations, take part; the others would only help to
    remember single texts. Averages are multiplied by ``scale``, as a few words
    decide over a long text."""
    rng = np.random.default_rng(seed)
    words = split_words(pa.array(texts, pa.string()))
    buckets, starts = array("i"), array("q", [0])
    for word in words.vocabulary.to_pylist():
        buckets.extend(subwords(word))
        starts.append(len(buckets))
    of_words = np.array(buckets, np.int32), np.array(starts, np.int64)
    spans = list(zip(words.starts.tolist(), words.starts[1:].tolist()))
    labels = np.array(toxic, np.int64)
    # Bags are made twice rather than kept: most of their buckets take no part.
    texts_with, toxic_with = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for (begin, end), label in zip(spans, toxic):
        found = np.bincount(_bag(words.codes[begin:end], *of_words)[0], minlength=BUCKETS) > 0
        texts_with += found
        if label:
            toxic_with += found
    share = labels.mean() if len(labels) else 0.0
    expected = np.sqrt(np.maximum(texts_with * share * (1 - share), 1e-9))
    seen = (texts_with > 0) & (np.abs(toxic_with - texts_with * share) > surprise * expected)
    bags = []
    for begin, end in spans:
        ids, weight = _bag(words.codes[begin:end], *of_words)
        known = seen[ids]
        own, place = np.unique(ids[known], return_inverse=True)
        bags.append((own, np.bincount(place, weight[known], len(own)).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    squares, output_squares, bias_squares = np.full(BUCKETS, 1e-8, np.float32), np.full((size, 2), 1e-8, np.float32), np.full(2, 1e-8, np.float32)
    for _ in range(epochs if len(set(toxic)) == 2 else 0):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 32):
            batch = order[at : at + 32]
            ids = np.concatenate([bags[i][0] for i in batch])
            weight = np.concatenate([bags[i][1] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            touched, place = np.unique(ids, return_inverse=True)
            # Rows are texts, columns the buckets they touch.
            mix = np.zeros((len(batch), len(touched)), np.float32)
            mix[row, place] = weight
            means = mix @ vectors[touched] * scale
            logits = means @ output + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(batch)), labels[batch]] -= 1
            error = chance / len(batch)
            for value, square, gradient in ((output, output_squares, means.T @ error), (bias, bias_squares, error.sum(0))):
                square += gradient**2
                value -= rate * gradient / np.sqrt(square)
            gradient = scale * mix.T @ (error @ output.T)
            squares[touched] += (gradient**2).mean(1)
            vectors[touched] -= rate * gradient / np.sqrt(squares[touched])[:, None]
    if len(set(toxic)) < 2:  # nothing tells toxic texts from others, so none is called toxic
        return ToxicityModel([0.0] * BUCKETS, -1.0)
    weights = np.where(seen, scale * vectors @ (output[:, 1] - output[:, 0]), 0)
    return ToxicityModel(weights.tolist(), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents, drawn by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null: no
    label). Without labels of both kinds every text scores alike, below one half."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")  # at most ``rows`` rows
    found = sorted(tuple(r) for r in sample.select("doc_id", "toxic", F.coalesce("text", F.lit(""))).collect())
    return train([text for _, _, text in found], [toxic for _, toxic, _ in found])


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that its ``text`` is toxic in a new column.

    All other columns and all rows stay; a null or empty text scores as a text
    without words. A column already called ``column`` is replaced."""

    kept = [c for c in docs.columns if c != column]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(model.scores(part.column("text"), known))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), scores], [*kept, column])

    return docs.mapInArrow(rows, docs.select(kept).schema.add(column, "double"))
