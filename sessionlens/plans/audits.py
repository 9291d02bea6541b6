"""Data-quality and ingestion audit queries over the logs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import clean, ingest, quality, sessions
from sessionlens.plans.inputs import CleanLogs
from sessionlens.schemas import LOG_NAMES
from sessionlens.sources import storage

PREVIEW_ROWS = 1000


def _written(spark: SparkSession, rows: DataFrame, *place: str) -> DataFrame:
    """Replace a table below the session's work folder and read it back."""
    path = storage.work_dir(spark, "sessionlens", "tables", *place)
    storage.write_table(rows, path)
    return storage.read_table(spark, path)


def _cleaned(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    logs = CleanLogs(spark, data_dir)
    _written(spark, logs.rejects(log), "rejects", log)
    return _written(spark, logs.clean(log), log)


def cleaned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sessions table and the log's rejects; return the clean rows."""
    return _cleaned(spark, data_dir, "sessions")


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders table and the log's rejects; return the clean rows."""
    return _cleaned(spark, data_dir, "orders")


def cleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean features table and the log's rejects; return the clean rows."""
    return _cleaned(spark, data_dir, "features")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected line of the three logs with its reason; return them."""
    return _written(spark, CleanLogs(spark, data_dir).all_rejects(), "all_rejects")


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, accepted, rejected and per-reason counts of each log."""
    logs = CleanLogs(spark, data_dir)
    return clean.cleaning_summary({log: logs.parsed(log) for log in LOG_NAMES})


def missing_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose ad was missing and defaulted to -2."""
    return quality.missing_ad(CleanLogs(spark, data_dir).clean("features", ("ad_given",)))


def unknown_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows without a browser, marked Unknown."""
    return quality.unknown_browsers(CleanLogs(spark, data_dir).sessions)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose ssid has no session row."""
    logs = CleanLogs(spark, data_dir)
    return quality.orphan_orders(logs.orders, logs.sessions)


def orphan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose ssid has no session row."""
    logs = CleanLogs(spark, data_dir)
    return quality.orphan_features(logs.features, logs.sessions)


def sessions_without_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows with no feature row."""
    logs = CleanLogs(spark, data_dir)
    return quality.sessions_without_features(logs.sessions, logs.features)


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session keys whose rows disagree on the group."""
    return quality.conflicting_keys(CleanLogs(spark, data_dir).sessions)


def conflicting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session row of the keys that conflict on group."""
    return quality.conflicting_rows(CleanLogs(spark, data_dir).sessions)


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows and distinct session keys."""
    return quality.session_counts(CleanLogs(spark, data_dir).sessions)


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated session keys and their surplus rows."""
    return quality.duplicate_sessions(CleanLogs(spark, data_dir).sessions)


def _totals(logs: CleanLogs) -> DataFrame:
    return sessions.order_totals(logs.orders, logs.sessions)


def conversion_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with any, exactly one and several orders."""
    return quality.conversion_mix(_totals(CleanLogs(spark, data_dir)))


def single_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that placed exactly one order."""
    return quality.single_conversions(_totals(CleanLogs(spark, data_dir)))


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's transactions and conversions against the orders table."""
    logs = CleanLogs(spark, data_dir)
    return quality.reconcile(_totals(logs), logs.facts)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All audit counts with their base and percentage."""
    logs = CleanLogs(spark, data_dir)
    return quality.quality_report({log: logs.parsed(log) for log in LOG_NAMES})


def session_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n de-duplicated sessions by (st_s, ssid)."""
    kept = sessions.dedupe_sessions(CleanLogs(spark, data_dir).sessions)
    top = quality.preview(kept, ["st_s", "ssid"], n)
    return top.select(
        "rn", "ssid", "st_s", "start_hour", "site_id", "gr", "browser", "source"
    ).orderBy("rn")


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, accepted, rejected and arrival window per landing file."""
    logs = CleanLogs(spark, data_dir)
    return ingest.file_summary({log: logs.parsed(log) for log in LOG_NAMES})


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact re-delivered lines per log with their copies."""
    logs = CleanLogs(spark, data_dir)
    return ingest.duplicate_lines({log: logs.landing(log) for log in LOG_NAMES})


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON keys per log, with how often they are present and null."""
    logs = CleanLogs(spark, data_dir)
    return ingest.field_profile({log: logs.landing(log) for log in LOG_NAMES})


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late accepted records land after their own time."""
    logs = CleanLogs(spark, data_dir)
    return ingest.arrival_lag({log: logs.clean(log, ("received_at",)) for log in LOG_NAMES})
