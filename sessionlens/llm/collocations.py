"""Collocations: phrases whose words occur together more often than their parts suggest.

Counting goes by length. A phrase can only be frequent if the phrases it is made
of are, so each pass over the texts skips words and pairs that the pass before
found rare; a bitmap of fixed size tells them apart, and lets a few rare ones
through that the final count removes. Each task counts the phrases of its texts in
weighted automata, one for each range of phrase beginnings; the automata of a
range are united, which adds up the counts. Looking up parts is a walk through
the automaton that holds their beginning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.common import Stage, partitions
from sessionlens.llm.count_automaton import CountAutomaton
from sessionlens.llm.words import slices, split_words

#: A phrase ends at these characters; a point stands for them among the words.
BREAKS = r"[.,;:!?\n\x0b\x0c\r]+"
BREAK = "."
#: Language of texts without one.
NO_LANG = "und"
#: Bits of the bitmap of frequent words or pairs (8 MB).
BITMAP_BITS = 1 << 26
#: Words of a phrase, at most.
LONGEST = 4
#: Phrases that a task counts before it passes the automata on, and those of a range, about.
SHARD_PHRASES, RANGE_PHRASES = 1_000_000, 2_000_000
#: Ranges that hold the count of a single word.
WORD_COPIES = 8
CODES = [f"c{i}" for i in range(LONGEST + 1)]

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code(text: str | None) -> int:
    """A word's or language's 64-bit code."""
    return xxhash.xxh64_intdigest(text or "") - (1 << 63)


def mix(columns: list[np.ndarray]) -> np.ndarray:
    """One 64-bit number for a row of codes."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ column.view(np.uint64)) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return mixed


def bit_of(columns: list[np.ndarray]) -> np.ndarray:
    """Place of a row of codes in the bitmap."""
    return (mix(columns) >> np.uint64(7)).astype(np.int64) & (BITMAP_BITS - 1)


def split_text(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of all texts in a row: each word's place in the vocabulary (-1 for a break) and its text's number, and the vocabulary."""
    text = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), BREAKS, f" {BREAK} ")
    words = split_words(text)
    place = pc.index(words.vocabulary, BREAK).as_py()
    codes = np.where(words.codes == place, -1, words.codes) if place >= 0 else words.codes
    return codes.astype(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(words.starts)), words.vocabulary


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lang, word, their codes and count, per slice of a batch."""
    for batch in (s for b in batches for s in slices(b)):
        words, texts, vocabulary = split_text(batch)
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()[texts]
        pairs, n = np.unique((lang * len(vocabulary) + words)[words >= 0], return_counts=True)
        lang, word = (pa.array(a) for a in np.divmod(pairs, max(len(vocabulary), 1)))
        codes = [pa.array(np.fromiter(map(code, d.to_pylist()), np.int64, len(d))).take(i) for d, i in ((langs.dictionary, lang), (vocabulary, word))]
        yield pa.RecordBatch.from_arrays([*codes, langs.dictionary.take(lang), vocabulary.take(word), pa.array(n)], ["c0", "c1", "lang", "word", "n"])


def frequent_words(docs: DataFrame, min_count: int, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """Frequent words with codes (c0 for the language, c1), and the number of words of each language."""
    counted = docs.mapInArrow(_count_words, "c0 long, c1 long, lang string, word string, n long")
    counted = stage.keep(counted.groupBy("c0", "c1", "lang", "word").agg(F.sum("n").alias("n")), "words")
    if counted.groupBy("c0", "c1").count().where("count > 1").limit(1).count():
        raise RuntimeError("two words share a 64-bit code; count with another hash seed")
    return stage.keep(counted.where(F.col("n") >= min_count), "frequent-words"), counted.groupBy("c0", "lang").agg(F.sum("n").alias("n"))


def bitmap(df: DataFrame, columns: list[str]) -> np.ndarray:
    """A mark for each row's codes, in ``BITMAP_BITS`` bits whatever the number of rows."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # Spark counts bits from 1
            yield pa.RecordBatch.from_arrays([pa.array(bit_of([batch.column(c).to_numpy() for c in columns]) + 1)], ["bit"])

    part, place = F.bitmap_bucket_number("bit"), F.bitmap_bit_position("bit")
    parts = df.select(*columns).mapInArrow(bits, "bit long").groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    packed = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        packed[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return packed


def marked(packed: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    bit = bit_of(columns)
    return (packed[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


Phrases = tuple[list[np.ndarray], np.ndarray, np.ndarray]  # codes column by column, lengths, counts


def _distinct(first: np.ndarray, last: np.ndarray, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct pairs of ``first`` and ``last``: each row's number, a place in the text for each number, counts."""
    _, one, number, n = np.unique(first * size + last, return_index=True, return_inverse=True, return_counts=True)
    return number, at[one], n


def count_phrases(batch: pa.RecordBatch, packed: np.ndarray, pairs: bool) -> Iterator[Phrases]:
    """Count a slice's pairs of marked words if ``pairs``, else its longer phrases made of marked pairs."""
    words, texts, vocabulary = split_text(batch)
    if len(words) < 2:
        return
    coded = np.fromiter(map(code, vocabulary.to_pylist()), np.int64, len(vocabulary))[words]
    langs = batch.column("lang").dictionary_encode()
    lang_codes = np.fromiter(map(code, langs.dictionary.to_pylist()), np.int64, len(langs.dictionary))
    lang = langs.indices.to_numpy()[texts]
    coded_lang = lang_codes[lang]
    joined = (words[:-1] >= 0) & (words[1:] >= 0) & (texts[:-1] == texts[1:])
    if pairs:
        frequent = marked(packed, [coded_lang, coded])
        joined &= frequent[:-1] & frequent[1:]
    at = np.flatnonzero(joined)
    if not pairs:
        at = at[marked(packed, [coded_lang[at], coded[at], coded[at + 1]])]
    size = len(vocabulary)

    def counted(one: np.ndarray, n: np.ndarray, length: int) -> Phrases:
        return [coded_lang[one], *(coded[one + i] for i in range(length))], np.full(len(one), length), n

    number, one, n = _distinct(lang[at] * size + words[at], words[at + 1], size, at)
    if pairs:
        yield counted(one, n, 2)
        return
    starts = np.zeros(len(words) + LONGEST, bool)
    starts[at] = True
    for length in range(3, LONGEST + 1):  # a phrase grows where its last word starts a marked pair
        grows = starts[at + length - 2]
        at = at[grows]
        number, one, n = _distinct(number[grows], words[at + length - 1], size, at)
        yield counted(one, n, length)


def _to_automata(phrases: list[Phrases], ranges: int) -> Iterator[tuple[int, bytes]]:
    """An automaton for each range of phrase beginnings (language and two words)."""
    width = max(len(columns) for columns, _, _ in phrases)
    padded = [c + [np.zeros(len(n), np.int64)] * (width - len(c)) for c, _, n in phrases]
    columns = [np.concatenate(c) for c in zip(*padded)]
    lengths, counts = (np.concatenate(c) for c in zip(*(p[1:] for p in phrases)))
    phrases.clear()  # both copies at once would double the memory
    del padded
    part = (mix(columns[:3]) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(ranges + 1))
    for i in np.flatnonzero(np.diff(edges)):
        rows = order[edges[i] : edges[i + 1]]
        yield int(i), CountAutomaton.build([c[rows] for c in columns], counts[rows], lengths[rows] + 1).to_bytes()


def _count_shard(batches: Iterator[pa.RecordBatch], packed: np.ndarray, pairs: bool, ranges: int) -> Iterator[pa.RecordBatch]:
    """Automata of a task's texts, passed on whenever they hold ``SHARD_PHRASES`` phrases."""

    def passed_on(phrases: list[Phrases]) -> Iterator[pa.RecordBatch]:
        for part, automaton in _to_automata(phrases, ranges) if phrases else ():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([automaton], pa.binary())], ["part", "automaton"])

    waiting: list[Phrases] = []
    for batch in (s for b in batches for s in slices(b)):
        waiting.extend(count_phrases(batch, packed, pairs))
        if sum(len(n) for _, _, n in waiting) >= SHARD_PHRASES:
            yield from passed_on(waiting)
    yield from passed_on(waiting)


def frequent_phrases(docs: DataFrame, packed: np.ndarray, pairs: bool, ranges: int, min_count: int) -> DataFrame:
    """Phrases with at least ``min_count`` occurrences, as codes c0 to c4, length and n."""
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def unite(group: pa.Table) -> pa.Table:
        united = CountAutomaton.union([CountAutomaton.from_bytes(a.as_py()) for a in group.column("automaton")])
        out = []
        for length in (2,) if pairs else range(3, LONGEST + 1):
            columns, n = united.rows(length + 1)
            kept = n >= min_count
            columns = [c[kept] for c in columns] + [np.zeros(kept.sum(), np.int64)] * (LONGEST - length)
            out.append(pa.table([*columns, np.full(kept.sum(), length), n[kept]], names=[*CODES, "length", "n"]))
        return pa.concat_tables(out)

    automata = docs.mapInArrow(lambda b: _count_shard(b, shared.value, pairs, ranges), "part long, automaton binary")
    return automata.groupBy("part").applyInArrow(unite, ", ".join(f"{c} long" for c in [*CODES, "length", "n"]))


def weigh_parts(phrases: DataFrame, asked: DataFrame, ranges: int) -> DataFrame:
    """Counts of the parts in ``asked`` (p0 to p4, size), found in automata over ``phrases``.

    Single words are asked for most, so each is held by ``WORD_COPIES`` ranges."""
    parts = [f"p{i}" for i in range(LONGEST + 1)]
    kept = [c for c in asked.columns if c not in {*parts, "size"}]

    def part(beginning: list[str], copy: Column) -> Column:
        return F.pmod(F.xxhash64(*beginning, copy), F.lit(ranges))

    copies = F.array(*(part(CODES[:3], F.lit(i)) for i in range(WORD_COPIES)))
    homes = F.explode(F.when(F.col("length") == 1, F.array_distinct(copies)).otherwise(F.slice(copies, 1, 1)))
    held = phrases.select(homes.alias("part"), *(F.col(c).alias(p) for c, p in zip(CODES, parts)), F.col("length").alias("size"), "n")
    spread = F.when(F.col("size") == 1, F.pmod(F.xxhash64(*kept), F.lit(WORD_COPIES)).cast("int")).otherwise(F.lit(0))
    both = asked.select(part(parts[:3], spread).alias("part"), "*").unionByName(held, allowMissingColumns=True)

    def look_up(group: pa.Table) -> pa.Table:
        known = group.column("n").is_valid()
        have, ask = group.filter(known), group.filter(pc.invert(known))
        automaton = CountAutomaton.build([have.column(p).to_numpy() for p in parts], have.column("n").to_numpy(), have.column("size").to_numpy() + 1)
        n = automaton.weigh([ask.column(p).to_numpy() for p in parts], ask.column("size").to_numpy() + 1)
        return ask.select(kept).append_column("n", pa.array(n))

    types = dict(asked.dtypes)
    return both.groupBy("part").applyInArrow(look_up, ", ".join([*(f"{c} {types[c]}" for c in kept), "n long"]))


def _wide(count: str | Column) -> Column:
    """A count whose products don't overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def score_phrases(phrases: DataFrame, ranges: int) -> DataFrame:
    """Candidates with a, the counts l and r of their weakest cut, and its score."""
    words = F.slice(F.array(*CODES[1:]), F.lit(1), F.col("length").cast("int"))
    candidates = phrases.where("length > 1").select(*CODES, F.col("length").cast("int").alias("length"), F.col("n").alias("a"), words.alias("words"))

    def cuts(k: Column) -> Column:
        sides = ((True, F.slice("words", F.lit(1), k)), (False, F.slice("words", k + 1, F.col("length") - k)))
        return F.array(*(F.struct(k.alias("k"), F.lit(first).alias("first"), part.alias("part")) for first, part in sides))

    asked = candidates.select(*CODES, "a", F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.col("length") - 1), cuts))).alias("cut"))
    codes = [F.coalesce(F.get("cut.part", F.lit(i)), F.lit(0)).alias(f"p{i + 1}") for i in range(LONGEST)]
    asked = asked.select(*CODES, "a", "cut.k", "cut.first", F.col("c0").alias("p0"), *codes, F.size("cut.part").cast("long").alias("size"))
    weighed = weigh_parts(phrases, asked, ranges)
    sides = weighed.groupBy(*CODES, "a").agg(
        *(F.max(F.when((F.col("k") == k) & (F.col("first") == first), F.col("n"))).alias(f"{side}{k}") for k in range(1, LONGEST) for side, first in (("l", True), ("r", False)))
    )
    scored = []
    for k in range(1, LONGEST):
        share = F.expr(f"(CAST(a AS DECIMAL(20,0)) * 2000000BD) DIV (CAST(l{k} AS DECIMAL(20,0)) + CAST(r{k} AS DECIMAL(20,0)))")
        scored.append(F.when(F.col(f"l{k}").isNotNull(), F.struct(share.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))))
    return sides.select(*CODES, "a", F.array_min(F.array(*scored)).alias("cut")).select(*CODES, "a", "cut.l", "cut.r", "cut.score")


def drop_covered(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """Without phrases of which a longer frequent phrase holds ``percent`` or more of the occurrences."""
    covers = None
    for length in range(3, LONGEST + 1):
        longer = phrases.where(F.col("length") == length)
        for size in range(2, length):
            for at in range(1, length - size + 2):
                inner = [F.col(f"c{at + i}") if i < size else F.lit(0).cast("long") for i in range(LONGEST)]
                part = longer.select("c0", *(c.alias(f"c{i + 1}") for i, c in enumerate(inner)), F.col("n").alias("cover"))
                covers = part if covers is None else covers.unionByName(part)
    most = covers.groupBy(*CODES).agg(F.max("cover").alias("cover"))
    covered = _wide("cover") * 100 >= _wide("a") * percent
    return scored.join(most, CODES, "left").where(~F.coalesce(covered, F.lit(False))).drop("cover")


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that stick together most.

    ``docs`` has text and lang (null: ``und``); other columns are ignored. A-Z are
    lower-cased; a null or empty text has no words, and repeated rows all count. A
    phrase's score is twice its count over the counts of its two parts, in millionths,
    at the cut where that is lowest. Phrases below ``min_count`` occurrences don't
    take part, nor those that mostly occur inside a longer one (``percent``).

    Returns lang, rank, phrase, its count a, the counts l and r of its parts, the
    language's number of words n, and score. Ties go by count, then by phrase. No
    rows for an empty table."""
    spark = docs.sparkSession
    stage = Stage(spark, "collocations")
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANG)).alias("lang"))
    words, totals = frequent_words(docs, min_count, stage)
    total = words.agg(F.sum("n")).first()[0] or 0
    ranges = max(partitions(spark), total // RANGE_PHRASES + 1)
    pairs = stage.keep(frequent_phrases(docs, bitmap(words, CODES[:2]), True, ranges, min_count), "pairs")
    longer = stage.keep(frequent_phrases(docs, bitmap(pairs, CODES[:3]), False, ranges, min_count), "longer")
    single = words.select("c0", "c1", *(F.lit(0).cast("long").alias(c) for c in CODES[2:]), F.lit(1).cast("long").alias("length"), "n")
    phrases = single.unionByName(pairs).unionByName(longer)
    best = Window.partitionBy("c0").orderBy(F.desc("score"), F.desc("a"))
    listed = drop_covered(score_phrases(phrases, ranges), pairs.unionByName(longer), percent)
    listed = stage.keep(listed.withColumn("place", F.rank().over(best)).where(F.col("place") <= top), "listed")

    spelt = listed.select("*", F.posexplode(F.array(*CODES[1:])).alias("at", "code")).join(
        words.select("c0", F.col("c1").alias("code"), "word"), ["c0", "code"]
    )
    phrase = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    spelt = spelt.groupBy(*CODES, "a", "l", "r", "score").agg(phrase.alias("phrase")).join(totals, "c0")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
