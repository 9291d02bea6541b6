"""Delete later copies of runs of lines that repeat anywhere in the corpus.

Lines are numbered by a hash, and each document is the sequence of its line
numbers. Prefix doubling names every run of 1, 2, 4, ... lines by its two halves;
two such names, overlapping, name a run of any length. Runs with equal names are
the suffixes that share this prefix, an interval of the suffix array; the first
of them stays. A document's suffixes end with it, so the doubling needs no
exchange of data: only finished names are brought together. Overlapping deleted
runs add up to the maximal repeated run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of fewer words are left alone: headings, greetings and the like.
LEAST_WORDS = 50
#: Scripts written without spaces: two of their characters count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]{{1,2}}|[^\s\p{{Z}}{UNSPACED}]+"


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs of ``least_words`` words or more cut out of ``text``.

    All rows and columns stay; ``removed_lines`` is added (replacing a column of that
    name). The first copy is the one with the smallest doc_id and line. A run may lie
    in one document or in many, and may be one long line. Blank lines are passed over
    and stay. Null texts stay null. Rows with the same id and text count as one place,
    so neither is a later copy of the other."""
    version = F.xxhash64("doc.text")
    whole = docs.select(F.struct("*").alias("doc"))
    lines = F.filter(F.transform(F.split("doc.text", "\n"), lambda x, i: F.struct(i.alias("at"), x.alias("line"))), lambda x: F.trim(x["line"]) != "")
    line = F.col("found.line")
    rows = whole.where("doc.text is not null").select(F.col("doc.doc_id").alias("doc_id"), version.alias("version"), F.posexplode(lines).alias("pos", "found"))
    rows = rows.select("doc_id", "version", "pos", F.col("found.at").alias("at"), F.xxhash64(line).alias("line"), F.greatest(F.lit(1), F.regexp_count(line, F.lit(WORD))).alias("words"))
    again = rows.groupBy("line").agg(F.count("*").alias("copies")).where("copies > 1").select("line")
    once = rows.join(again, "line").dropDuplicates(["doc_id", "version", "pos"])  # repeated rows are one place
    runs = _named_runs(once, least_words)

    place = F.struct("doc_id", "version", F.col("lines")[0])
    first = runs.groupBy("name", "lines_in_run").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(first, ["name", "lines_in_run"]).where(place > F.col("first"))
    cut = later.select("doc_id", "version", F.explode("lines").alias("at")).distinct().groupBy("doc_id", "version").agg(F.collect_list("at").alias("cut"))

    found = whole.withColumn("version", version).alias("w").join(cut.alias("c"), F.expr("w.doc.doc_id <=> c.doc_id and w.version = c.version"), "left")
    split = F.split("doc.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "cut")
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(F.col("split"), i)), "\n"))
    found = found.withColumn("split", F.when(F.col("cut").isNotNull(), split))
    others = [(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed_lines"]
    return found.select(*others, F.coalesce(F.size("cut"), F.lit(0)).alias("removed_lines"))


def _named_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, version, lines, lines_in_run, name): from each line on, and up to each line, the shortest run of enough words."""
    document = ["doc_id", "version"]
    # Lines that occur once can't be part of a repeated run: they cut a document into islands.
    number = F.row_number().over(Window.partitionBy(*document).orderBy("pos"))
    lines = lines.withColumn("island", F.col("pos") - number)
    island = Window.partitionBy(*document, "island")
    after = F.sum("words").over(island.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("after", after).withColumn("before", F.col("after") - F.col("words")).withColumn("total", F.sum("words").over(island))
    lines = lines.where(F.col("total") >= least_words)
    # Counts of lines whose words reach the least number, forwards and backwards.
    ahead = F.count("*").over(island.orderBy("before").rangeBetween(0, least_words - 1))
    behind = F.count("*").over(island.orderBy("after").rangeBetween(1 - least_words, 0))
    lines = lines.withColumns({"ahead": ahead, "behind": behind})
    lines = lines.withColumn("ahead", F.when(F.col("total") - F.col("before") >= least_words, F.col("ahead")))
    lines = lines.withColumn("behind", F.when(F.col("after") >= least_words, F.col("behind")))
    row = F.struct("pos", "at", "line", "ahead", "behind")
    islands = lines.groupBy(*document, "island").agg(F.array_sort(F.collect_list(row)).alias("rows"))

    islands = islands.withColumn("names_0", F.col("rows.line"))
    levels = least_words.bit_length()
    for level in range(1, levels):
        half = f"names_{level - 1}"
        islands = islands.withColumn(f"names_{level}", F.transform(half, _doubled(half, 1 << (level - 1))))
    islands = islands.select(*document, "rows", F.array(*(f"names_{i}" for i in range(levels))).alias("names"))

    forwards = F.transform("rows", lambda r, i: F.struct(i.cast("long").alias("begin"), r["ahead"].alias("count")))
    backwards = F.transform("rows", lambda r, i: F.struct((i - r["behind"] + 1).alias("begin"), r["behind"].alias("count")))
    runs = F.array_distinct(F.filter(F.concat(forwards, backwards), lambda r: r["count"].isNotNull()))
    begin, count = F.col("run.begin").cast("int"), F.col("run.count").cast("int")
    level = F.length(F.bin(count)) - 1  # of the longest power of two within the run
    names = F.get("names", level)
    found = islands.select(*document, "rows", "names", F.explode(runs).alias("run"))
    name = F.xxhash64(F.get(names, begin), F.get(names, begin + count - F.pow(F.lit(2), level).cast("int")))
    return found.select(*document, F.slice(F.col("rows.at"), begin + 1, count).alias("lines"), count.alias("lines_in_run"), name.alias("name"))


def _doubled(half: str, width: int) -> Callable[[Column, Column], Column]:
    """Name of a run from the names of its first and second half."""
    return lambda name, i: F.xxhash64(name, F.get(F.col(half), i + width))
