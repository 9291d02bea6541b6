"""Find licence notices by the relative positions of their rarest words.

Every notice has a key phrase that must be there. Word frequencies over all
documents tell which two words of a phrase are the rarest; an index keeps their
places in the phrase. A document looks up only such words: a phrase can start
where the places of both agree, and is then compared word for word. The rest of
the notice around the phrase gives the score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.common import ascii_lower

#: What stands between words: ASCII other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    #: Usual wording of the notice, holding the phrase.
    wording: str


#: Phrases whose places are counted.
BASE = (
    Notice("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("cc-by", "cc by", "licensed under cc by"),
    Notice("mit", "mit license", "released under the mit license"),
)
#: Further labels.
MORE = (
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Notice("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
)


def _words(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "").alias("words"))


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def rarest_words(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, list[str]]:
    """The two rarest words of each phrase, by the number of documents that hold them.

    Only words of the phrases are counted, so what reaches the driver is as small
    as the list of notices."""
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    held = words.select(F.explode(F.array_intersect("words", _literals(vocabulary))).alias("word"))
    documents = dict(tuple(r) for r in held.groupBy("word").count().collect())
    return {n.phrase: sorted(set(n.phrase.split()), key=lambda w: (documents.get(w, 0), w))[:2] for n in notices}


def _places(notice: Notice, rare: list[str]) -> Column:
    """Word numbers at which the notice's phrase starts."""
    phrase = notice.phrase.split()

    def starts(word: str) -> Column:
        places = [i for i, w in enumerate(phrase) if w == word]
        found = F.filter("hits", lambda hit: hit["word"] == word)
        return F.flatten(F.transform(found, lambda hit: F.array(*(hit["place"] - i for i in places))))

    agreed = starts(rare[0])
    for word in rare[1:]:
        agreed = F.array_intersect(agreed, starts(word))
    return F.filter(agreed, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == _literals(phrase)))


def _likeness(notice: Notice, places: Column) -> Column:
    """Largest share of the notice's usual wording found around one of its places."""
    wording = notice.wording.split()
    before = notice.wording[: notice.wording.index(notice.phrase)].count(" ")

    def share(start: Column) -> Column:
        around = [F.coalesce(F.get("words", start + (i - before)) == w, F.lit(False)).cast("int") for i, w in enumerate(wording)]
        return sum(around[1:], around[0]) / len(wording)

    return F.array_max(F.transform(places, share))


def scan_licenses(docs: DataFrame, base: tuple[Notice, ...] = BASE, more: tuple[Notice, ...] = MORE) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text).

    n_words; n_base, first_word and last_word: number, smallest and largest start
    of the places of ``base`` phrases (words count from 0; null without any);
    base_labels and labels (of both lists): distinct, sorted, comma-joined; score:
    the largest share of a notice's usual wording, 0 without any. A null text is
    empty."""
    words = _words(docs)
    notices = base + more
    rare = rarest_words(words, notices)
    index = _literals(sorted({w for found in rare.values() for w in found}))
    numbered = F.transform("words", lambda w, i: F.struct(i.alias("place"), w.alias("word")))
    hits = F.when(F.arrays_overlap("words", index), F.filter(numbered, lambda hit: F.array_contains(index, hit["word"])))
    found = words.withColumn("hits", hits)
    columns = {f"places_{i}": F.when(F.size("hits") > 1, _places(n, rare[n.phrase])) for i, n in enumerate(notices)}
    found = found.withColumns(columns)

    def of(i: int) -> Column:
        return F.coalesce(f"places_{i}", F.array().cast("array<int>"))

    def labels(count: int) -> Column:
        held = F.array(*(F.when(F.size(of(i)) > 0, notices[i].label) for i in range(count)))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(held))), ",")

    starts = F.concat(*(of(i) for i in range(len(base))))
    likeness = F.greatest(*(F.coalesce(_likeness(n, F.col(f"places_{i}")), F.lit(0.0)) for i, n in enumerate(notices)))
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(len(base)).alias("base_labels"),
        labels(len(notices)).alias("labels"),
        F.when(F.size("hits") > 1, likeness).otherwise(0.0).alias("score"),
    )
