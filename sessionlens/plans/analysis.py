"""Further analysis queries over the logs of a data folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import analytics, approx, models, sessions
from sessionlens.operators.clean import accepted
from sessionlens.plans.inputs import CleanLogs
from sessionlens.schemas import FEATURES
from sessionlens.sources.storage import read_table, work_dir, write_table

HEAVY_THRESHOLD = 100
# The traffic span of missing_hours: 168 hours from 2024-03-06 00:00 UTC, sites 1-4.
SPAN_START = datetime(2024, 3, 6, tzinfo=timezone.utc)
SPAN_HOURS = 168
SITES = [1, 2, 3, 4]


def _facts(spark, data_dir):
    return CleanLogs(spark, data_dir).facts


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: sessions, sites, converted sessions and revenue."""
    return analytics.visitor_summary(_facts(spark, data_dir)).drop("revenue_cents")


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by their number of sessions."""
    return analytics.repeat_visitors(analytics.visitor_summary(_facts(spark, data_dir)))


def heavy_sessions(spark: SparkSession, data_dir: str, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """Session keys with abnormally many feature rows."""
    logs = CleanLogs(spark, data_dir)
    return analytics.heavy_sessions(logs.features, logs.sessions, threshold)


def feature_stats_by_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means of converting and non-converting sessions per site."""
    logs = CleanLogs(spark, data_dir)
    return analytics.feature_stats_by_conversion(logs.facts, logs.features)


def feature_conversion_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of per-session feature means with converting."""
    logs = CleanLogs(spark, data_dir)
    return analytics.feature_conversion_correlation(logs.facts, logs.features)


def revenue_by_order_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the hour orders were placed."""
    logs = CleanLogs(spark, data_dir)
    return analytics.revenue_by_order_hour(logs.orders, sessions.dedupe_sessions(logs.sessions))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the traffic span in which a site had no session start."""
    kept = sessions.dedupe_sessions(CleanLogs(spark, data_dir).sessions)
    return analytics.missing_hours(spark, kept, int(SPAN_START.timestamp()), SPAN_HOURS, SITES)


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-hour session counts scored against the same hour on other days."""
    return analytics.hourly_anomalies(sessions.dedupe_sessions(CleanLogs(spark, data_dir).sessions))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: sessions, with features, with orders, converted."""
    return analytics.session_funnel(_facts(spark, data_dir))


def top_sessions_per_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue converting sessions per site and day."""
    return analytics.top_sessions_per_site_day(_facts(spark, data_dir))


def dimension_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and rates against each single dimension."""
    return analytics.dimension_breakdowns(_facts(spark, data_dir))


def group_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 1 against group 2 conversion per site."""
    return analytics.group_conversion_test(_facts(spark, data_dir))


def ad_conversion_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and revenue per session for each ad within each group."""
    return analytics.ad_conversion_by_group(_facts(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures per site by session start date."""
    return analytics.daily_summary(_facts(spark, data_dir))


def order_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by whole hours after the session start."""
    logs = CleanLogs(spark, data_dir)
    return analytics.order_delay_profile(logs.orders, sessions.dedupe_sessions(logs.sessions))


def refund_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with at least one refund."""
    logs = CleanLogs(spark, data_dir)
    return analytics.refund_sessions(logs.orders, sessions.dedupe_sessions(logs.sessions))


def top_revenue_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 sessions with the highest revenue."""
    return analytics.top_revenue_sessions(_facts(spark, data_dir), 100)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the three start hours with the most revenue."""
    return analytics.peak_hours(_facts(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per site with its running total."""
    return analytics.cumulative_revenue(_facts(spark, data_dir))


# The final day: sessions starting at or after this instant are scored.
SCORING_START = datetime(2024, 3, 12, tzinfo=timezone.utc)


def approx_hourly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions and visitors per start hour and site."""
    return approx.hourly_uniques(CleanLogs(spark, data_dir).sessions)


def revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue percentiles per site."""
    return approx.revenue_quantiles(CleanLogs(spark, data_dir).orders)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate feature medians per site and ad."""
    return approx.feature_medians(CleanLogs(spark, data_dir).features)


def _stored(inputs: DataFrame) -> DataFrame:
    """What a model learns from, written once: every fitting step reads it again."""
    spark = inputs.sparkSession
    path = work_dir(spark, "sessionlens", "runs", f"model-inputs-{uuid.uuid4().hex}")
    write_table(inputs, path)
    return read_table(spark, path)


def _model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions that models learn to tell the chance to convert from."""
    logs = CleanLogs(spark, data_dir)
    features = accepted(logs.parsed("features"), "features", only=("ssid", "st_s", "ad", *FEATURES))
    orders = accepted(logs.parsed("orders"), "orders", only=("ssid", "revenue"))
    return _stored(models.session_inputs(logs.sessions, features, orders))


def conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion probability of each final-day session from a model trained
    on the earlier days."""
    return models.conversion_scores(_model_inputs(spark, data_dir), int(SCORING_START.timestamp()))


def ad_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each ad raises the chance to convert of each final-day session."""
    return models.ad_uplift(_model_inputs(spark, data_dir), int(SCORING_START.timestamp()))


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour clusters of sessions by their averaged features."""
    logs = CleanLogs(spark, data_dir)
    features = accepted(logs.parsed("features"), "features", only=("ssid", "site_id", *FEATURES))
    sessions_seen = accepted(logs.parsed("sessions"), "sessions", only=("ssid",))
    # In key order, as the random first centres depend on the order of the rows.
    means = models.session_means(sessions_seen, features).sortWithinPartitions("ssid")
    return models.behaviour_clusters(_stored(means))
