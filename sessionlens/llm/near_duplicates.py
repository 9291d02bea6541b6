"""Near-duplicate documents from bottom-k sketches of word shingles.

1. Each document becomes the set of its hashed shingles; its sketch is the k
   smallest hashes. Documents with equal sets form one class.
2. Inverted lists of the retained hashes bring classes together. A class only
   enters the lists of its rarest hashes: two sets as similar as asked for share
   so many retained hashes that one of those must be common to both.
3. The sketch of the union estimates each pair's similarity; far pairs go.
4. The others are compared on their full sets.

A list is not expanded into all pairs. Classes with too many shingles of their own
leave it; the others are first compared with one leader. Those too far from it can
only be near classes that differ from the leader in the same shingles, so a second
set of inverted lists, of rare differences, brings the remaining pairs together."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.common import Stage
from sessionlens.llm.components import connected_components
from sessionlens.llm.token_store import NULL_KEY, mixed
from sessionlens.llm.words import slices, split_words

SKETCH = 32
#: Standard deviations below the expected overlap at which a pair is given up.
MARGIN = 6


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 63-bit shingle hashes of each text.

    A text of fewer words is one shingle; without words the set is empty."""
    split = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    vocabulary = split.vocabulary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in vocabulary), np.uint64, len(vocabulary))[split.codes]
    spread = [mixed(hashes, place) for place in range(words)]
    whole = max(0, len(hashes) - words + 1)
    joined = sum((s[i : i + whole] for i, s in enumerate(spread)), np.zeros(whole, np.uint64)) >> np.uint64(1)
    for begin, end in zip(split.starts.tolist(), split.starts[1:].tolist()):
        if end - begin >= words:
            yield np.unique(joined[begin : end - words + 1])
        elif end > begin:
            yield np.array([sum(int(spread[i][begin + i]) for i in range(end - begin)) % 2**64 >> 1], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.int64)))


def _hashed(docs: DataFrame, words: int, keep: int | None) -> DataFrame:
    """``docs`` with (set_id, n_shingles, hashes) instead of text: the ``keep`` smallest hashes, or all of them."""
    ids = [c for c in docs.columns if c != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part.column("text"), words))
                columns = [
                    *(part.column(c) for c in ids),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    _lists([s[:keep] for s in sets]),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*ids, "set_id", "n_shingles", "hashes"])

    return docs.mapInArrow(rows, ", ".join(f"{c} long" for c in ids) + ", set_id binary, n_shingles long, hashes array<long>")


def required_overlap(size: Column, similarity: float) -> Column:
    """Retained hashes that two similar sets share, but for a chance of about one in a billion."""
    spread = MARGIN * math.sqrt(similarity * (1 - similarity))
    return F.greatest(F.lit(1), F.floor(size * similarity - F.sqrt(size) * spread))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest
    doc_id it reaches over links, itself included) and kept (whether it is that
    document). Null and empty texts have no shingles and no links. A null doc_id
    takes part like any other and is never the smallest one if another exists.
    Rows with equal ids keep their own texts and links."""
    return _grouped(docs, words, percent).drop("text_id")


def _text_id(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with a text_id, which tells rows with equal ids apart."""
    spark = docs.sparkSession
    stage = Stage(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stage.keep(_hashed(texts.withColumn("text_id", _text_id(F.col("text"))), words, SKETCH), "signatures")

    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("hashes").alias("sketch")
    )
    classes = stage.keep(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    shared = stage.keep(_shared_hashes(classes, percent / 100), "lists")
    sets = stage.keep(_full_sets(texts, classes, shared, words), "sets")

    shared = stage.keep(_linkable(shared, sets, percent), "lists")

    # What a group was copied from has the fewest shingles of its own, and is near all its copies.
    leaders = shared.groupBy("hash").agg(F.min_by("node", F.struct("own", "node")).alias("b"))
    near = _estimated(shared.join(leaders, "hash").where("node <> b").select(F.col("node").alias("a"), "b").distinct(), classes, percent / 100)
    best = near.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    links = stage.keep(_linked(best, sets, percent), "links")
    groups = stage.keep(connected_components(links, stage), "groups")

    differences = stage.keep(_differences(shared, groups, sets, percent), "differences")
    led = differences.where("slack <= spare and node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    rest = stage.keep(_estimated(_unconnected(differences, percent), classes, percent / 100).select("a", "b"), "pairs")
    more = stage.keep(_linked(rest, sets, percent), "links")
    groups = stage.keep(connected_components(links.unionByName(led).unionByName(more), stage), "groups")

    labelled = classes.select("set_id", "node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = labelled.join(smallest, "component").select("set_id", "component_id")
    found = signed.select("doc_id", "text_id", "set_id", "n_shingles").join(of_class, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "text_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _shared_hashes(classes: DataFrame, similarity: float) -> DataFrame:
    """(hash, node) for the rarest retained hashes of each class that another class retains too."""
    retained = classes.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("hash"))
    common = retained.groupBy("hash").agg(F.count("*").alias("classes")).where("classes > 1")
    found = retained.join(common, "hash")
    own = Window.partitionBy("node")  # at most one row per retained hash
    ranked = found.withColumn("rank", F.row_number().over(own.orderBy("classes", "hash"))).withColumn("common", F.count("*").over(own))
    # Hashes that no other class retains are the rarest and come first.
    place = F.col("size") - F.col("common") + F.col("rank")
    return ranked.where(place <= F.col("size") - required_overlap(F.col("size"), similarity) + 1).select("hash", "node")


def _full_sets(texts: DataFrame, classes: DataFrame, shared: DataFrame, words: int) -> DataFrame:
    """(node, n, hashes): the full shingle sets of the classes that stand in any list."""
    wanted = classes.join(shared.select("node").distinct(), "node", "left_semi").select("set_id", "node", "n", F.coalesce("doc_id", F.lit(NULL_KEY)).alias("key"))
    chosen = texts.withColumn("key", F.coalesce("doc_id", F.lit(NULL_KEY))).join(wanted.select("key"), "key", "left_semi")
    # Other rows may share the id of the chosen document; the set itself decides.
    hashed = _hashed(chosen.select("doc_id", "text"), words, None).select("set_id", "hashes")
    return hashed.join(wanted, "set_id").dropDuplicates(["node"]).select("node", "n", "hashes")


def _linkable(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``shared`` with each class's number of shingles of its own, without those that have too many.

    Shingles that no other listed class has are missing from any common set and add
    to any union: with them, even the smallest class of a list can be out of reach."""
    owners = sets.select("node", F.explode("hashes").alias("shingle")).groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("classes"))
    own = owners.where("classes = 1").groupBy("node").agg(F.count("*").alias("own"))
    sized = sets.select("node", "n").join(own, "node", "left").fillna(0, ["own"])
    listed = shared.join(sized, "node")
    least = listed.groupBy("hash").agg(F.min("n").alias("least"))
    near = (F.col("n") - F.col("own")) * 100 >= (F.col("least") + F.col("own")) * percent
    return listed.join(least, "hash").where(near).select("hash", "node", "n", "own")


def _estimated(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b, estimate) that may be similar enough, judged by the sketch of their union."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n").alias(f"n_{side}")), side)
    pairs = pairs.where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * similarity)
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    pairs = pairs.withColumn("both", both).withColumn("of", F.size(union))
    return pairs.where(F.col("both") >= required_overlap(F.col("of"), similarity)).select("a", "b", (F.col("both") / F.col("of")).alias("estimate"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("hashes").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent).select("a", "b")


def _differences(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each class of a list that is not all connected, against the list's leader.

    Returns node, leader, component, differing (the shingles that only one of the
    two has), slack and spare. Two sets are similar enough if (100 + percent) times
    their differing shingles is at most (100 - percent) times the sum of their
    sizes; a class is linked with its leader if slack <= spare."""
    listed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lists = listed.groupBy("hash").agg(F.min_by("node", F.struct("own", "node")).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
    members = listed.join(lists.where("low < high"), "hash").select("node", "leader", "component").distinct()
    members = members.join(sets, "node").join(sets.selectExpr("node as leader", "n as n_leader", "hashes as of_leader"), "leader")
    differing = F.concat(F.array_except("hashes", "of_leader"), F.array_except("of_leader", "hashes"))
    return members.withColumn("differing", differing).select(
        "node", "leader", "component", "differing",
        (F.size("differing").cast("long") * (100 + percent) - F.col("n") * (100 - percent)).alias("slack"),
        (F.col("n_leader") * (100 - percent)).alias("spare"),
    )


def _unconnected(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list whose classes are not connected yet and may be similar.

    Of two similar classes that are not both linked with their leader, at least one is
    too far from it. They then differ from the leader in the same shingles, at least in
    (slack_a + slack_b) / (2 * (100 + percent)) of them. So only classes that share one of
    their rarest differences meet, and copies with edits of their own stay apart."""
    unit = 2 * (100 + percent)
    each = differences.withColumn("size", F.size("differing")).withColumn("difference", F.explode("differing")).drop("differing")
    # A difference within one component brings no two of them together.
    common = each.groupBy("leader", "difference").agg(F.count("*").alias("classes"), F.min("component").alias("low"), F.max("component").alias("high"))
    common = common.where("low < high").drop("low", "high")
    own = Window.partitionBy("leader", "node")  # at most one row per difference
    ranked = each.join(common, ["leader", "difference"]).withColumn("rank", F.row_number().over(own.orderBy("classes", "difference")))
    # Shared differences from this one on, and how many come before it, unshared ones included.
    ranked = ranked.withColumn("left", F.count("*").over(own) - F.col("rank") + 1).withColumn("before", F.col("size") - F.col("left"))
    # The least overlap with any partner bounds how many of the rarest differences must be looked at.
    far = ranked.where("slack > spare").where(F.col("before") <= F.col("size") - F.ceil((F.col("slack") - F.col("spare")) / unit))
    others = ranked.where(F.col("before") <= F.col("size") - F.ceil((F.col("slack") + F.col("spare") + 1) / unit))
    sides = [side.select("leader", "difference", *(F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "slack", "left"))) for side, name in ((far, "a"), (others, "b"))]
    enough = F.col("slack_a") + F.col("slack_b") <= F.least("left_a", "left_b") * unit
    pairs = sides[0].join(sides[1], ["leader", "difference"]).where(F.col("component_a") != F.col("component_b")).where(enough)
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document with the smallest doc_id stays.

    All columns stay. Documents without words stay, as they are linked with nothing.
    Of rows with equal or null ids, only those go whose own text is in another document's group."""
    dropped = _grouped(docs, words, percent).where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"), "text_id").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("x.dropped_id")) & (_text_id(F.col("d.text")) == F.col("x.text_id"))
    return docs.alias("d").join(dropped.alias("x"), same, "left_anti")
