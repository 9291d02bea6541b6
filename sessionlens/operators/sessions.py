"""From clean rows to one fact row per session.

Every step that works per session key first reduces its input to one row per
``ssid`` with aggregates that Spark computes partially on the map side
(``min`` of a struct, ``count``, ``sum``). A key that holds a large share of
all rows, such as a monitoring session that sends a tenth of all feature
lines, is therefore collapsed before the shuffle and never lands whole in one
task. The joins that follow are one-to-one on ``ssid`` and need no broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.keys import visitor_of
from sessionlens.functions.money import as_money, sum_cents
from sessionlens.schemas import CENTS, NO_FEATURES_AD

SESSION_COLUMNS = [
    "ssid",
    "site_id",
    "st_s",
    "start_s",
    "st_hour",
    "start_hour",
    "browser",
    "gr",
    "source",
]


def dedupe_sessions(sessions: DataFrame) -> DataFrame:
    """One row per ssid: the row first by (st_s, gr, browser, source).

    Strings compare by code point (UTF-8 byte order). Rows that tie on the
    four sort columns agree on every output column, because site, start and
    hours derive from ssid and st_s."""
    first = F.min(
        F.struct("st_s", "gr", "browser", "source", "site_id", "start_s", "st_hour", "start_hour")
    )
    return sessions.groupBy("ssid").agg(first.alias("k")).select(
        "ssid",
        "k.site_id",
        "k.st_s",
        "k.start_s",
        "k.st_hour",
        "k.start_hour",
        "k.browser",
        "k.gr",
        "k.source",
    )


def ads_per_session(features: DataFrame, *more: Column) -> DataFrame:
    """Per ssid of the feature rows: the ad of the row first by (st_s, ad)
    and the number of feature rows, repeats included; then ``more`` aggregates."""
    return first_ads(features, *more).withColumn("first", F.col("first.ad")).withColumnRenamed("first", "ad")


def first_ads(features: DataFrame, *more: Column) -> DataFrame:
    """Per ssid: the least (st_s, ad), as ``first``, the number of feature rows, and ``more`` aggregates."""
    return features.groupBy("ssid").agg(
        F.min(F.struct("st_s", "ad")).alias("first"),
        F.count(F.lit(1)).alias("n_features"),
        *more,
    )


def merge_first_ads(parts: DataFrame) -> DataFrame:
    """``first_ads`` of all feature rows, from those of parts of them."""
    return parts.groupBy("ssid").agg(F.min("first").alias("first"), F.sum("n_features").alias("n_features"))


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Per ssid of the order rows: the number of orders and their exact cent
    sum as DECIMAL(38, 2)."""
    return orders.groupBy("ssid").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_cents(F.col("revenue")).alias("revenue_cents"),
    )


def merge_orders(parts: DataFrame) -> DataFrame:
    """``orders_per_session`` of all order rows, from those of parts of them."""
    return parts.groupBy("ssid").agg(
        F.sum("transactions").alias("transactions"), F.sum("revenue_cents").cast(CENTS).alias("revenue_cents")
    )


def attach_ads(sessions: DataFrame, features: DataFrame) -> DataFrame:
    """Each de-duplicated session with its chosen ad and feature-row count.

    ``sessions`` are the de-duplicated sessions. A session with no feature
    row gets ad -3 and count 0; feature rows of unknown sessions drop out."""
    return sessions.select("ssid").join(ads_per_session(features), "ssid", "left").select(
        "ssid",
        F.coalesce("ad", F.lit(NO_FEATURES_AD)).alias("ad"),
        F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features"),
    )


def attach_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each de-duplicated session with its order count and exact revenue;
    sessions without orders get 0 and 0.0."""
    return sessions.select("ssid").join(orders_per_session(orders), "ssid", "left").select(
        "ssid",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        as_money(F.coalesce("revenue_cents", F.lit(0))).alias("revenue"),
    )


def session_facts_detail(
    sessions: DataFrame, features: DataFrame, orders: DataFrame, more: Sequence[Column] = ()
) -> DataFrame:
    """One row per de-duplicated session with everything later reports need.

    Columns: the kept session row, ad and n_features, transactions,
    revenue_cents (exact), revenue (double) and converted (revenue > 0), then
    ``more`` aggregates over the session's feature rows, NULL without any.
    Orphan orders and orphan feature rows appear nowhere."""
    kept = dedupe_sessions(sessions)
    ads = ads_per_session(features, *more)
    totals = orders_per_session(orders)
    revenue_cents = F.coalesce("revenue_cents", F.lit(0).cast("decimal(38,2)"))
    return (
        kept.join(ads, "ssid", "left")
        .join(totals, "ssid", "left")
        .select(
            *SESSION_COLUMNS,
            F.coalesce("ad", F.lit(NO_FEATURES_AD)).alias("ad"),
            F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features"),
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            revenue_cents.alias("revenue_cents"),
            as_money(revenue_cents).alias("revenue"),
            (revenue_cents > 0).alias("converted"),
            *ads.columns[3:],
        )
    )


def session_facts(sessions: DataFrame, features: DataFrame, orders: DataFrame) -> DataFrame:
    """The published fact table: one row per de-duplicated session."""
    return session_facts_detail(sessions, features, orders).select(
        "ssid",
        "start_hour",
        "site_id",
        "gr",
        "browser",
        "ad",
        "n_features",
        "transactions",
        "revenue",
        "converted",
    )


def order_totals(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per ssid of the orders table alone, orphans included: order count,
    exact revenue, start hour from the key, and whether a session row exists.
    """
    start = F.min("start_hour")
    totals = orders.groupBy("ssid").agg(
        F.count(F.lit(1)).alias("transactions"),
        sum_cents(F.col("revenue")).alias("revenue_cents"),
        start.alias("start_hour"),
    )
    known = sessions.select("ssid").distinct().withColumn("has_session", F.lit(True))
    return totals.join(known, "ssid", "left").select(
        "ssid",
        "transactions",
        as_money(F.col("revenue_cents")).alias("revenue"),
        "start_hour",
        F.coalesce("has_session", F.lit(False)).alias("has_session"),
        "revenue_cents",
    )


def session_key_directory(sessions: DataFrame, orders: DataFrame, features: DataFrame) -> DataFrame:
    """Every distinct ssid of the three clean tables, split into visitor,
    site and start, with the tables it appears in.

    The keys of each table are reduced map-side, unioned with a per-table
    flag, and folded once more by key."""
    flagged = None
    for name, df in (("in_sessions", sessions), ("in_orders", orders), ("in_features", features)):
        keys = df.select("ssid", "site_id", "start_s", "start_hour").distinct().withColumn(
            "table", F.lit(name)
        )
        flagged = keys if flagged is None else flagged.unionByName(keys)
    folded = flagged.groupBy("ssid").agg(
        F.min("site_id").alias("site_id"),
        F.min("start_s").alias("start_s"),
        F.min("start_hour").alias("start_hour"),
        *[F.max(F.col("table") == t).alias(t) for t in ("in_sessions", "in_orders", "in_features")],
    )
    return folded.select(
        "ssid",
        visitor_of(F.col("ssid")).alias("visitor"),
        "site_id",
        "start_s",
        "start_hour",
        "in_sessions",
        "in_orders",
        "in_features",
    )
