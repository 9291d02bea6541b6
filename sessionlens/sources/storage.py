"""Sinks: Parquet tables, TSV folders and keyed relational serving tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names a folder every executor can reach. When it
    is unset and the master is local, a temporary folder is used and set as
    the checkpoint folder; on a cluster an unset folder is an error."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="sessionlens-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never an input or output
    path handed in by a caller)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the Parquet table at ``path``; ``files`` repartitions first."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Text is written and read as it is, with the spaces around it.
VERBATIM = {"sep": "\t", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_tsv(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace a folder of tab-separated part files."""
    df.write.mode("overwrite").options(**VERBATIM).option("header", header).csv(path)


def write_single_tsv(df: DataFrame, path: str, order_by: list[str], header: bool = True) -> None:
    """Replace a folder holding exactly one tab-separated file in key order.

    Meant for small, bounded results such as per-(site, ad) statistics: the
    rows are range-sorted and gathered into one partition for the file."""
    df.orderBy(*order_by).coalesce(1).write.mode("overwrite").options(**VERBATIM).option(
        "header", header
    ).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    return spark.read.schema(schema).options(**VERBATIM).option("header", header).csv(path)


def execute(spark: SparkSession, url: str, statement: str) -> None:
    """Run one statement against a JDBC database from the driver, committed as a whole."""
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        st = conn.createStatement()
        try:
            st.execute(statement)
        finally:
            st.close()
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        rs = conn.getMetaData().getTables(None, None, table.upper(), None)
        found = rs.next()
        rs.close()
        return bool(found)
    finally:
        conn.close()


def ensure_table(spark: SparkSession, url: str, table: str, ddl: str) -> None:
    """Create a serving table from ``ddl`` unless it exists already."""
    if not table_exists(spark, url, table):
        execute(spark, url, ddl)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000) -> None:
    """Insert ``df`` into an existing table, each partition in bounded batches. Store errors raise."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).mode("append").save()


def refresh_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000) -> None:
    """Empty a keyed serving table and refill it with ``df``.

    The table is truncated, not dropped, so its definition and primary key
    stay. Each partition inserts in bounded batches. Store errors raise. A
    refresh is not atomic across partitions: when it fails, run it again."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .option("isolationLevel", "READ_COMMITTED")
        .mode("overwrite")
        .save()
    )


def read_jdbc(spark: SparkSession, url: str, table: str) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).load()
