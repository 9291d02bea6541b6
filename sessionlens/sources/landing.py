"""Landing tables: raw log lines as they arrived, one row per line."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.schemas import LANDING_SCHEMA, LOG_TABLES, PUBLISHED_REPORT_TABLE


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table named ``table`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_landing(spark: SparkSession, data_dir: str, log: str, spread: bool = True) -> DataFrame:
    """The landing lines of one log ('sessions', 'orders', 'features' or 'events'),
    read under the declared landing schema. ``spread`` spreads a small scan
    over all cores for the costly parse; plain counts do not need it."""
    lines = spark.read.schema(LANDING_SCHEMA).parquet(table_path(data_dir, LOG_TABLES[log]))
    return spread_small_scan(lines) if spread else lines


def read_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder of plain UTF-8 text files, in the landing layout.

    A line ends at a line feed, a carriage return, or both together. Lines are
    numbered for this run only; ``received_at`` is the time the file was written."""
    lines = spark.read.text(folder)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing a line costs far more than reading it, so a landing table that
    arrives as one or two large Parquet row groups would otherwise be parsed
    by one or two tasks. A large table already has many more splits than
    cores and is left as it is, with no shuffle added."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table's earlier state."""
    return spark.read.parquet(table_path(data_dir, PUBLISHED_REPORT_TABLE))
