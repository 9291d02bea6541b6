"""A keyed Parquet table that streaming jobs keep up to date.

A micro-batch writes only the rows of the keys it changed, to a folder named
after the batch, so it costs what it touches, and a replayed batch writes the
same folder again. Readers take each key's row of the latest batch, or, given a
``merge``, make one row of all that the batches wrote for the key: then a batch
stores only what its own lines add up to, and needs no state. Every
``COMPACT_EVERY`` batches these rows are written as one snapshot, which readers
use with the batches after it. The snapshot becomes current in one step (see
``table_set``); a stop at any point loses nothing. Folders of batches that a
snapshot covers are no longer read and can be deleted by age."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.sources import table_set

BATCH = "_batch"
COMPACT_EVERY = 50

#: Makes one row per key of several rows per key, with the same columns, in any order.
Merge = Callable[[DataFrame], DataFrame]


def write_changes(
    changed: DataFrame, path: str, key: str, batch_id: int, compact_every: int = COMPACT_EVERY, merge: Merge | None = None
) -> None:
    """Store the new rows of the keys that batch ``batch_id`` changed, one row per key."""
    changed.write.mode("overwrite").parquet(os.path.join(path, "changes", f"{BATCH}={batch_id}"))
    if batch_id % compact_every == compact_every - 1:
        compact(changed.sparkSession, path, key, merge)


def _latest(spark: SparkSession, path: str, key: str, merge: Merge | None) -> DataFrame:
    """Each key's latest row, with the number of its batch, or its merged row, without."""
    changes = spark.read.parquet(os.path.join(path, "changes"))
    rows = changes.withColumn(BATCH, F.col(BATCH).cast("long"))
    try:
        folder = table_set.current(spark, os.path.join(path, "snapshots"))
    except FileNotFoundError:
        pass
    else:
        snapshot = spark.read.parquet(os.path.join(folder, "rows"))
        upto = spark.read.parquet(os.path.join(folder, "upto")).first()[0]
        rows = rows.where(F.col(BATCH) > upto).unionByName(snapshot, allowMissingColumns=merge is not None)
    if merge:
        return merge(rows.drop(BATCH))
    columns = [c for c in rows.columns if c != key]
    newest = F.max_by(F.struct(*columns), BATCH).alias("row")
    return rows.groupBy(key).agg(newest).select(key, "row.*").select(*rows.columns)


def compact(spark: SparkSession, path: str, key: str, merge: Merge | None = None) -> None:
    """Write the latest rows as the snapshot that readers start from."""
    last = spark.read.parquet(os.path.join(path, "changes")).agg(F.max(F.col(BATCH).cast("long")).alias("upto")).first()[0]
    if last is None:
        return
    new = table_set.NewVersion(spark, os.path.join(path, "snapshots"))
    _latest(spark, path, key, merge).write.mode("overwrite").parquet(new.path("rows"))
    spark.range(1).select(F.lit(last).cast("long").alias("upto")).write.mode("overwrite").parquet(new.path("upto"))
    new.commit()


def read_state(spark: SparkSession, path: str, key: str, merge: Merge | None = None) -> DataFrame:
    """The current row of every key."""
    return _latest(spark, path, key, merge).drop(BATCH)
