"""Helpers the text operators share: staged tables, prepared documents, key blocks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.sources.storage import remove_own_folder, work_dir


class Stage:
    """Intermediate tables of one run, written below the shared checkpoint folder.

    A written table cuts the lineage: when an executor is lost, later steps
    read the table again instead of repeating all the work before it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, f"{name}-{uuid.uuid4().hex}")
        self.count = 0

    def path(self, name: str) -> str:
        self.count += 1
        return os.path.join(self.folder, f"{self.count:03d}-{name}")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Remove a table that ``keep`` of this run wrote and no later step reads."""
        for folder in {os.path.dirname(f) for f in df.inputFiles()}:
            if os.path.basename(os.path.dirname(folder)) == os.path.basename(self.folder):
                remove_own_folder(self.spark, folder)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_block(df: DataFrame, key: str, blocks: int) -> Column:
    """Number of the block, in key order, that a row's key falls into.

    The bounds are approximate quantiles of the key column alone, so finding
    them reads no other column. Equal keys share a block; null keys come first."""
    probabilities = [i / blocks for i in range(1, blocks)]
    bounds = df.approxQuantile(key, probabilities, 0.2 / blocks) if blocks > 1 else []
    bounds = sorted({int(b) for b in bounds})
    return F.when(F.col(key).isNull(), 0).otherwise(_search(F.col(key), bounds, 0))


def _search(key: Column, bounds: list[int], first: int) -> Column:
    """Binary search as nested conditions: log2(len(bounds)) comparisons a row."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(key < bounds[mid], _search(key, bounds[:mid], first)).otherwise(
        _search(key, bounds[mid + 1 :], first + mid + 1)
    )
