"""Incremental refresh of the stored hourly report.

Layout below ``state_dir``, each run in folders of its own number:
  processed/<log>/run=N   line ids of the landing lines that run N took in
  clean/<log>/run=N       their clean rows, partitioned by start_hour
  done/run=N              marks run N as finished
  report                  the stored report, partitioned by start_hour

A run takes the landing lines that no finished run has, writes their clean
rows, finds the start hours they touch, rebuilds just those hours from the
stored clean rows (partition pruning reads only those hours) and replaces
them in the report with a dynamic partition overwrite. The touched hours, a short
list, go to every task, so that the rows of a busy hour stay in the many tasks
that read them. Every row of a session
carries its start hour in the session key, so no session spans two hours. A
run that finds no new lines writes nothing. If a run stops anywhere before
its mark, the next one has the same number: it overwrites what was left, takes
the same lines in again, and rebuilds the same hours.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import clean, reports
from sessionlens.operators.sessions import session_facts_detail
from sessionlens.schemas import CLEAN_COLUMNS, LOG_NAMES, REPORT_KEYS


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _finished_runs(spark: SparkSession, state_dir: str) -> int:
    """Number of finished runs; they count from 0 without gaps."""
    run = 0
    while _exists(spark, os.path.join(state_dir, "done", f"run={run}", "_SUCCESS")):
        run += 1
    return run


def _of_touched_hours(rows: dict[str, DataFrame], run: int) -> dict[str, DataFrame]:
    """The stored clean rows of all runs up to ``run``, in the start hours for which that run has rows."""
    hours = [df.filter(F.col("run") == run).select("start_hour") for df in rows.values()]
    touched = F.broadcast(reduce(DataFrame.unionByName, hours).distinct())
    return {log: df.filter(F.col("run") <= run).drop("run").join(touched, "start_hour", "left_semi") for log, df in rows.items()}


def refresh_report(spark: SparkSession, landing: dict[str, DataFrame], state_dir: str) -> int:
    """Take in the unprocessed landing lines; return how many there were."""
    run = _finished_runs(spark, state_dir)
    new_parsed = {}
    n_new = 0
    for log in LOG_NAMES:
        lines = landing[log].select("line_id", "line")
        if run:
            done = spark.read.parquet(os.path.join(state_dir, "processed", log)).filter(F.col("run") < run)
            lines = lines.join(done.select("line_id"), "line_id", "left_anti")
        new_parsed[log] = clean.parse_log(lines, log).select(*CLEAN_COLUMNS[log], "reason").persist(StorageLevel.DISK_ONLY)
        n_new += new_parsed[log].count()
    try:
        if n_new == 0:
            return 0
        stored = {}
        for log in LOG_NAMES:
            rows = clean.accepted(new_parsed[log], log)
            path = os.path.join(state_dir, "clean", log)
            # An hour goes to one file, or to several of bounded size when it is busy.
            rows.hint("rebalance", "start_hour").write.mode("overwrite").partitionBy("start_hour").parquet(
                os.path.join(path, f"run={run}")
            )
            stored[log] = spark.read.schema(rows.schema.add("run", "integer")).parquet(path)
        seen = _of_touched_hours(stored, run)
        facts = session_facts_detail(seen["sessions"], seen["features"], seen["orders"])
        part = reports.conversion_report(facts)
        (
            part.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("start_hour")
            .parquet(os.path.join(state_dir, "report"))
        )
        for log in LOG_NAMES:
            new_parsed[log].select("line_id").write.mode("overwrite").parquet(
                os.path.join(state_dir, "processed", log, f"run={run}")
            )
        spark.range(1).write.mode("overwrite").parquet(os.path.join(state_dir, "done", f"run={run}"))
        return n_new
    finally:
        for df in new_parsed.values():
            df.unpersist()


def stored_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored report in the report's column order."""
    schema = (
        "start_hour string, site_id int, gr int, ad int, browser string, "
        "sessions bigint, conversions bigint, transactions bigint, revenue double"
    )
    return (
        spark.read.schema(schema).parquet(os.path.join(state_dir, "report"))
        .select(*REPORT_KEYS, "sessions", "conversions", "transactions", "revenue")
        .orderBy(*REPORT_KEYS)
    )
