"""Traffic channels: sources under one name, and the credit each has in conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.keys import visitor_of
from sessionlens.functions.money import as_money

MEASURES = ["sessions", "conversions", "transactions", "revenue_cents"]


def channel_of(source: Column) -> Column:
    """A source without surrounding spaces, in lower case; of one with a URL, the URL's host."""
    text = F.lower(F.trim(source))
    url = "https?://([^/?#:]*)"
    return F.when(text.rlike(url), F.regexp_extract(text, url, 1)).otherwise(text)


def source_channel_report(facts: DataFrame) -> DataFrame:
    """Conversion by verbatim source, next to the sums of its channel.

    Sessions are reduced to one row per source first; channels sum these few rows."""
    by_source = facts.groupBy("source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("conversions"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue_cents").cast("decimal(38,2)").alias("revenue_cents"),
    ).withColumn("channel", channel_of(F.col("source")))
    by_channel = by_source.groupBy("channel").agg(*[F.sum(m).alias(f"channel_{m}") for m in MEASURES])
    rate = F.col("channel_conversions") / F.col("channel_sessions")
    return by_source.join(by_channel, "channel").select(
        "source",
        "channel",
        *MEASURES[:3],
        as_money(F.col("revenue_cents")).alias("revenue"),
        *[f"channel_{m}" for m in MEASURES[:3]],
        as_money(F.col("channel_revenue_cents")).alias("channel_revenue"),
        rate.alias("channel_rate"),
    ).orderBy("source")


def conversion_attribution(facts: DataFrame) -> DataFrame:
    """Per channel, the conversions and revenue credited to it as first, last and shared touch.

    The touches of a converted session are its visitor's sessions on the site up to
    itself, by (start_s, ssid). A session's place among them says how many touches
    share its revenue, and a running sum from the last session back collects what a
    session gets of all later ones. So no pairs of sessions are made, however many
    a visitor has."""
    visits = facts.select(
        visitor_of(F.col("ssid")).alias("visitor"),
        "site_id",
        "start_s",
        "ssid",
        channel_of(F.col("source")).alias("channel"),
        F.col("converted").cast("long").alias("converted"),
        F.when(F.col("converted"), F.col("revenue_cents")).otherwise(F.lit(0)).cast("decimal(38,2)").alias("earned"),
    )
    visitor = Window.partitionBy("visitor", "site_id")
    ordered = visitor.orderBy("start_s", "ssid")
    placed = visits.withColumn("place", F.row_number().over(ordered))
    back = visitor.orderBy(F.desc("start_s"), F.desc("ssid")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = placed.withColumns(
        {
            "all_converted": F.sum("converted").over(visitor),
            "all_earned": F.sum("earned").over(visitor),
            "shared": F.sum(as_money(F.col("earned")) / F.col("place")).over(back),
        }
    )
    first = F.col("place") == 1
    return credited.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum(F.when(first, F.col("all_converted"))), F.lit(0)).cast("bigint").alias("first_conversions"),
        F.sum("converted").alias("last_conversions"),
        as_money(F.coalesce(F.sum(F.when(first, F.col("all_earned"))), F.lit(0))).alias("first_revenue"),
        as_money(F.sum("earned")).alias("last_revenue"),
        F.sum("shared").alias("shared_revenue"),
    ).orderBy("channel")
