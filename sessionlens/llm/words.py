"""Words of many texts at once, as codes into the batch's vocabulary.

Splitting and coding run in Arrow, so Python only touches each distinct word
of a batch instead of every occurrence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

#: A letter, a run of ASCII punctuation without apostrophes, white space.
TRAILING = r"(\p{L})([!-&(-/:-@\[-`{-~]+)(\s)"


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text, to bound memory."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:
        kept = codes != empty
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        codes = codes[kept]
    return Words(codes, offsets, coded.dictionary)


class WordEncoder:
    """Token ids of a tokenizer file whose pre-tokenizer drops white space.

    No token of such a tokenizer spans white space, so ids can be kept per
    word; equal to encoding each whole text. The cache is emptied when it
    holds ``cache_words`` words."""

    def __init__(self, path: str, cache_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each text's ids start (one more than texts)."""
        # Punctuation between a letter and white space is a token sequence of its own:
        # setting it apart and lower-casing A-Z makes words repeat more often.
        spaced = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), TRAILING, r"\1 \2\3")
        words = split_words(spaced)
        vocabulary = words.vocabulary.to_pylist()
        if len(self.cache) > self.cache_words:
            self.cache.clear()
        cache = self.cache
        unknown = []
        for word in vocabulary:
            if word not in cache:
                if word.isascii() and word.isalpha():  # one piece: needs no normalising or splitting
                    cache[word] = np.array([t.id for t in self.model.tokenize(word)], self.dtype).tobytes()
                else:
                    unknown.append(word)
        for word, encoding in zip(unknown, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)):
            cache[word] = np.array(encoding.ids, self.dtype).tobytes()
        known = [cache[w] for w in vocabulary]
        ids = np.frombuffer(b"".join(known), self.dtype)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[words.codes]
        ends = np.cumsum(lengths)
        picked = np.repeat(begins[words.codes] - (ends - lengths), lengths) + np.arange(lengths.sum())
        return ids[picked], np.concatenate([[0], ends])[words.starts]
