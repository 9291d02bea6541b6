"""Approximate distinct counts and quantiles for cheap dashboards.

All three use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
style summary behind ``percentile_approx``) that Spark builds per partition
and merges after the shuffle, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.keys import visitor_of
from sessionlens.schemas import FEATURES

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1 / ACCURACY.
QUANTILE_ACCURACY = 10000


def hourly_uniques(sessions: DataFrame) -> DataFrame:
    """Approximate distinct sessions and visitors per start hour and site."""
    return (
        sessions.groupBy("start_hour", "site_id")
        .agg(
            F.approx_count_distinct("ssid", DISTINCT_RSD).cast("double").alias("sessions_approx"),
            F.approx_count_distinct(visitor_of(F.col("ssid")), DISTINCT_RSD)
            .cast("double")
            .alias("visitors_approx"),
        )
        .orderBy("start_hour", "site_id")
    )


def revenue_quantiles(orders: DataFrame) -> DataFrame:
    """Order count and approximate 50th, 90th and 99th revenue percentiles per site."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.groupBy("site_id")
        .agg(F.count("*").alias("orders"), q.alias("q"))
        .select(
            "site_id",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("site_id")
    )


def feature_medians(features: DataFrame) -> DataFrame:
    """Row count and approximate median of each feature per site and ad."""
    return (
        features.groupBy("site_id", "ad")
        .agg(
            F.count("*").alias("rows"),
            *[
                F.percentile_approx(f, 0.5, QUANTILE_ACCURACY).alias(f"median{i}")
                for i, f in enumerate(FEATURES, start=1)
            ],
        )
        .orderBy("site_id", "ad")
    )
