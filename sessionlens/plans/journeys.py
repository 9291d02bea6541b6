"""Queries over visits, page events, traffic channels and earlier states of the report."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import as_of, channels, events, visits
from sessionlens.operators.sessions import dedupe_sessions
from sessionlens.plans.inputs import CleanLogs
from sessionlens.schemas import LOG_TABLES
from sessionlens.sources import storage


def _clean_once(spark: SparkSession, data_dir: str, *unused: str) -> dict[str, DataFrame]:
    """The clean rows of the four logs without the ``unused`` columns, written once: reading
    them again costs far less than parsing their lines again."""
    logs, root = CleanLogs(spark, data_dir), storage.work_dir(spark, "sessionlens", "runs", f"clean-{uuid.uuid4().hex}")
    for log in LOG_TABLES:
        storage.write_table(logs.clean(log).drop("line_id", *unused), os.path.join(root, log))
    return {log: storage.read_table(spark, os.path.join(root, log)) for log in LOG_TABLES}


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that get from product to cart, checkout and purchase, and how fast."""
    logs = CleanLogs(spark, data_dir)
    return events.step_funnel(dedupe_sessions(logs.sessions), logs.clean("events"))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between pages, with entrances and exits, per site."""
    return events.page_flow(CleanLogs(spark, data_dir).clean("events"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others whose visitors overlap most with its own."""
    return events.related_products(CleanLogs(spark, data_dir).clean("events"))


def source_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by source, next to its channel's."""
    return channels.source_channel_report(CleanLogs(spark, data_dir).facts)


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit of each channel in the conversions it led to."""
    return channels.conversion_attribution(CleanLogs(spark, data_dir).facts)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors come back on each day after their first, and what they spend."""
    return visits.visitor_retention(CleanLogs(spark, data_dir).facts)


def session_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by their length in minutes, with conversion, per site."""
    logs = CleanLogs(spark, data_dir)
    return visits.session_duration_profile(logs.facts, logs.sessions, logs.features)


def restore_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose own line never arrived, from what the other logs know."""
    logs = _clean_once(spark, data_dir)
    return visits.restore_missing_sessions(dedupe_sessions(logs["sessions"]), logs["orders"], logs["features"], logs["events"])


def session_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything known about each session, as nested documents in time order."""
    return visits.session_histories(_clean_once(spark, data_dir, "st_hour", "start_hour"))


def report_by_published_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion report as each published run could have known it."""
    logs = CleanLogs(spark, data_dir)
    runs = logs.published_report().select(F.unix_micros("published_at").alias("run")).where("run is not null").distinct()
    cuts = sorted(r.run for r in runs.collect())  # one row per published run
    rows = [logs.clean(log, ("received_at",)) for log in ("sessions", "features", "orders")]
    return as_of.report_by_cut(*rows, cuts)
