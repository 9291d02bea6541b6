"""Visits over time: returning visitors, lengths of visits, full histories, and lost sessions.

``facts`` is the detailed fact table (session_facts_detail); ``sessions``,
``orders``, ``features`` and ``events`` are clean rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.keys import visitor_of
from sessionlens.functions.money import as_money
from sessionlens.functions.timefmt import date_label
from sessionlens.operators.sessions import ads_per_session, orders_per_session
from sessionlens.schemas import CENTS, NO_FEATURES_AD, UNKNOWN_BROWSER

DAY = 86_400

#: Fields of a history entry; a log that lacks one leaves it null.
ENTRY = {
    "st_s": "bigint",
    "log": "string",
    "seq": "bigint",
    "event": "string",
    "page": "string",
    "revenue": "double",
    "ad": "int",
    "feature1": "double",
    "feature2": "double",
    "feature3": "double",
    "feature4": "double",
    "gr": "int",
    "browser": "string",
    "source": "string",
}


def visitor_retention(facts: DataFrame) -> DataFrame:
    """Per first day of visitors and day since: how many of them came, and their sessions and revenue.

    Sessions are reduced to one row per visitor and day before visitors are looked at."""
    days = facts.groupBy(visitor_of(F.col("ssid")).alias("visitor"), F.floor(F.col("start_s") / DAY).alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("conversions"),
        F.sum("revenue_cents").cast(CENTS).alias("revenue_cents"),
    )
    days = days.withColumn("first", F.min("date").over(Window.partitionBy("visitor")))
    cells = days.groupBy("first", (F.col("date") - F.col("first")).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("sessions").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue_cents").cast(CENTS).alias("revenue_cents"),
    )
    # Every visitor of a cohort has a session on its day 0.
    cohort = F.max(F.when(F.col("day") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return cells.withColumn("cohort_visitors", cohort).select(
        date_label(F.col("first") * DAY).alias("cohort_date"),
        "day",
        "cohort_visitors",
        "visitors",
        (F.col("visitors") / F.col("cohort_visitors")).alias("retention"),
        "sessions",
        "conversions",
        as_money(F.col("revenue_cents")).alias("revenue"),
    ).orderBy("cohort_date", "day")


def session_duration_profile(facts: DataFrame, sessions: DataFrame, features: DataFrame) -> DataFrame:
    """Per site, sessions by the whole minutes from their start to their last session or feature line."""
    lines = sessions.select("ssid", "st_s").unionByName(features.select("ssid", "st_s"))
    last = lines.groupBy("ssid").agg(F.max("st_s").alias("last_s"))
    minutes = F.floor((F.col("last_s") - F.col("start_s")) / 60).cast("bigint").alias("minutes")
    return (
        facts.join(last, "ssid")
        .groupBy("site_id", minutes)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("converted").alias("conversions"),
            (F.count_if("converted") / F.count(F.lit(1))).alias("conversion_rate"),
            as_money(F.sum("revenue_cents").cast(CENTS)).alias("revenue"),
        )
        .orderBy("site_id", "minutes")
    )


def restore_missing_sessions(kept: DataFrame, orders: DataFrame, features: DataFrame, events: DataFrame) -> DataFrame:
    """The sessions that only other logs know, with what can be told of them.

    ``kept`` are the de-duplicated sessions. Site and hour come from the key, ad and
    revenue from the session's own lines, and the browser from the visitor's session
    that started nearest (the earlier one of two). One pass over a visitor's
    sessions in each direction finds it, without pairs of sessions."""
    key = ["ssid", "site_id", "start_s", "start_hour"]
    seen = orders.select(key).distinct().unionByName(features.select(key).distinct()).unionByName(events.select(key).distinct())
    lost = seen.distinct().join(kept.select("ssid"), "ssid", "left_anti").withColumn("visitor", visitor_of(F.col("ssid")))

    # Of sessions that start together, the first key counts.
    known = kept.where(F.col("browser") != UNKNOWN_BROWSER).groupBy(visitor_of(F.col("ssid")).alias("visitor"), "start_s")
    known = known.agg(F.min(F.struct("ssid", "browser")).alias("k"))
    known = known.select("visitor", "start_s", F.struct("start_s", "k.ssid", "k.browser").alias("known"))
    both = lost.unionByName(known, allowMissingColumns=True)
    visitor = Window.partitionBy("visitor")

    def latest(order: Column) -> Column:
        seen_so_far = visitor.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("known", ignorenulls=True).over(seen_so_far)

    both = both.withColumn("before", latest(F.col("start_s").asc())).withColumn("after", latest(F.col("start_s").desc()))
    later = F.col("after.start_s") - F.col("start_s") < F.col("start_s") - F.col("before.start_s")
    nearest = F.when(F.col("before").isNull() | later, F.col("after")).otherwise(F.col("before"))
    found = both.where("ssid is not null").withColumn("nearest", nearest)
    cents = F.coalesce("revenue_cents", F.lit(0).cast(CENTS))
    return (
        found.join(ads_per_session(features), "ssid", "left")
        .join(orders_per_session(orders), "ssid", "left")
        .select(
            "ssid",
            "site_id",
            "start_hour",
            F.coalesce("ad", F.lit(NO_FEATURES_AD)).alias("ad"),
            F.coalesce("nearest.browser", F.lit(UNKNOWN_BROWSER)).alias("browser"),
            F.col("nearest.ssid").alias("browser_ssid"),
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            as_money(cents).alias("revenue"),
            (cents > 0).alias("converted"),
        )
    )


def session_histories(logs: dict[str, DataFrame], size: int = 1000) -> DataFrame:
    """All clean rows of each session in time order, in documents of ``size`` entries.

    ``logs`` maps each log's name to its clean rows. An entry's place is the number of
    the session's entries in earlier minutes plus its place within the minute. So only
    a minute's entries are ever sorted together, not those of a monitoring session
    that sends lines all week."""
    entries = None
    for log, rows in logs.items():
        fields = {**{c: F.col(c) for c in rows.columns}, "log": F.lit(log)}
        entry = F.struct(*[fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in ENTRY.items()])
        part = rows.select("ssid", "site_id", "start_s", F.floor(F.col("st_s") / 60).alias("minute"), entry.alias("entry"))
        entries = part if entries is None else entries.unionByName(part)
    minutes = entries.groupBy("ssid", "minute").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("ssid").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("ssid", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("ssid", "minute").orderBy("entry"))
    placed = entries.withColumn("within", within).join(minutes, ["ssid", "minute"])
    doc = F.floor((F.col("before") + F.col("within") - 1) / size).cast("bigint").alias("doc")
    return placed.groupBy("ssid", doc).agg(
        F.first("site_id").alias("site_id"),
        F.first("start_s").alias("start_s"),
        F.array_sort(F.collect_list("entry")).alias("entries"),
    )
