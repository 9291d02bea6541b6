"""Further analysis over the session facts: visitors, funnels, breakdowns,
rankings, time profiles and tests.

Inputs are reduced per session first (one fact row per session), so group
sizes below are sessions, not raw rows. Rankings use ``row_number() <= k``,
which Spark plans with a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.keys import visitor_of
from sessionlens.functions.money import as_money, sum_cents
from sessionlens.functions.timefmt import date_of_hour, hour_label
from sessionlens.schemas import CENTS, FEATURES



def _measures() -> list[Column]:
    return [
        F.count("*").alias("sessions"),
        F.count_if("converted").alias("conversions"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue_cents").alias("revenue_cents"),
    ]


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "revenue": as_money(F.col("revenue_cents")),
            "conversion_rate": F.col("conversions") / F.col("sessions"),
        }
    ).withColumn("revenue_per_session", F.col("revenue") / F.col("sessions"))


def visitor_summary(facts: DataFrame) -> DataFrame:
    """Per visitor: sessions, distinct sites, converted sessions, revenue and
    the first and last session start."""
    return (
        facts.withColumn("visitor", visitor_of(F.col("ssid")))
        .groupBy("visitor")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("site_id").alias("sites"),
            F.count_if("converted").alias("converted"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.min("start_s").alias("first_start_s"),
            F.max("start_s").alias("last_start_s"),
        )
        .select(
            "visitor",
            "sessions",
            "sites",
            "converted",
            as_money(F.col("revenue_cents")).alias("revenue"),
            "first_start_s",
            "last_start_s",
            "revenue_cents",
        )
    )


def repeat_visitors(visitors: DataFrame) -> DataFrame:
    """Visitors by their number of sessions, with converting visitors and the
    revenue of those."""
    return (
        visitors.groupBy(F.col("sessions").alias("sessions_per_visitor"))
        .agg(
            F.count("*").alias("visitors"),
            F.count_if(F.col("converted") >= 1).alias("converting_visitors"),
            F.coalesce(
                F.sum(F.when(F.col("converted") >= 1, F.col("revenue_cents"))),
                F.lit(0).cast(CENTS),
            ).alias("revenue_cents"),
        )
        .select(
            "sessions_per_visitor",
            "visitors",
            "converting_visitors",
            as_money(F.col("revenue_cents")).alias("revenue"),
        )
        .orderBy("sessions_per_visitor")
    )


def heavy_sessions(features: DataFrame, sessions: DataFrame, threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` feature rows, such as monitors."""
    per_key = features.groupBy("ssid").agg(
        F.count("*").alias("feature_rows"),
        F.min("st_s").alias("first_st_s"),
        F.max("st_s").alias("last_st_s"),
        F.count_distinct("ad").alias("ads"),
    )
    heavy = per_key.filter(F.col("feature_rows") > threshold)
    known = sessions.select("ssid").distinct().withColumn("has_session", F.lit(True))
    return heavy.join(known, "ssid", "left").select(
        "ssid",
        "feature_rows",
        "first_st_s",
        "last_st_s",
        "ads",
        F.coalesce("has_session", F.lit(False)).alias("has_session"),
    )


def _feature_sums(features: DataFrame) -> DataFrame:
    """Per ssid: feature-row count and the sum of each feature (partial
    aggregates, so a key with very many rows collapses map-side)."""
    return features.groupBy("ssid").agg(
        F.count("*").alias("rows"), *[F.sum(f).alias(f"sum_{f}") for f in FEATURES]
    )


def feature_stats_by_conversion(facts: DataFrame, features: DataFrame) -> DataFrame:
    """Feature means over the feature rows of converting and non-converting
    sessions, per site."""
    joined = _feature_sums(features).join(
        facts.select("ssid", "site_id", "converted"), "ssid", "inner"
    )
    return (
        joined.groupBy("site_id", "converted")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("rows").cast("bigint").alias("feature_rows"),
            *[F.sum(f"sum_{f}").alias(f"total_{f}") for f in FEATURES],
        )
        .select(
            "site_id",
            "converted",
            "sessions",
            "feature_rows",
            *[
                (F.col(f"total_{f}") / F.col("feature_rows")).alias(f"mean{i}")
                for i, f in enumerate(FEATURES, start=1)
            ],
        )
        .orderBy("site_id", "converted")
    )


def session_feature_means(facts: DataFrame, features: DataFrame) -> DataFrame:
    """Per session with features: the mean of each feature over its rows,
    with the session's dimensions and label."""
    sums = _feature_sums(features)
    return facts.join(sums, "ssid", "inner").select(
        *facts.columns,
        *[(F.col(f"sum_{f}") / F.col("rows")).alias(f"x{i}") for i, f in enumerate(FEATURES, 1)],
    )


def feature_conversion_correlation(facts: DataFrame, features: DataFrame) -> DataFrame:
    """Pearson correlation of each per-session feature mean with converting."""
    per_session = session_feature_means(facts, features).withColumn(
        "y", F.col("converted").cast("double")
    )
    aggs = [F.count("*").alias("sessions"), F.var_samp("y").alias("var_y")]
    for i in range(1, len(FEATURES) + 1):
        aggs += [F.corr(f"x{i}", "y").alias(f"corr{i}"), F.var_samp(f"x{i}").alias(f"var{i}")]
    stats = per_session.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col("sessions").alias("sessions"),
            F.when(
                (F.col(f"var{i}") > 0) & (F.col("var_y") > 0), F.col(f"corr{i}")
            ).alias("correlation"),
        )
        for i, f in enumerate(FEATURES, start=1)
    ]
    return stats.select(F.inline(F.array(*rows)))


def revenue_by_order_hour(orders: DataFrame, kept_sessions: DataFrame) -> DataFrame:
    """Revenue by the hour orders were placed, of orders whose session
    exists, with the count placed outside the session's start hour.

    Orders are first reduced per (ssid, order hour), so one session with
    very many orders collapses before the join."""
    per_key_hour = orders.groupBy("ssid", "site_id", "st_hour", "start_hour").agg(
        F.count("*").alias("transactions"), sum_cents(F.col("revenue")).alias("revenue_cents")
    )
    known = per_key_hour.join(kept_sessions.select("ssid"), "ssid", "left_semi")
    return (
        known.groupBy(F.col("st_hour").alias("order_hour"), "site_id")
        .agg(
            F.sum("transactions").cast("bigint").alias("transactions"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.sum(F.when(F.col("st_hour") != F.col("start_hour"), F.col("transactions")).otherwise(0))
            .cast("bigint")
            .alias("late_transactions"),
        )
        .select(
            "order_hour",
            "site_id",
            "transactions",
            as_money(F.col("revenue_cents")).alias("revenue"),
            "late_transactions",
        )
        .orderBy("order_hour", "site_id")
    )


def missing_hours(
    spark, kept_sessions: DataFrame, first_hour_s: int, hours: int, sites: list[int]
) -> DataFrame:
    """(site, hour) cells of a span with no session start.

    The span's cells are generated with ``range``; the sessions are reduced
    to their distinct (site, start hour) cells before the anti join."""
    n_sites = len(sites)
    site_list = F.array(*[F.lit(s) for s in sites])
    grid = spark.range(hours * n_sites).select(
        F.try_element_at(site_list, (F.col("id") % n_sites + 1).cast("int")).alias("site_id"),
        hour_label(F.lit(first_hour_s) + (F.col("id") / n_sites).cast("bigint") * 3600).alias("hour"),
    )
    seen = kept_sessions.select("site_id", F.col("start_hour").alias("hour")).distinct()
    return grid.join(seen, ["site_id", "hour"], "left_anti").orderBy("site_id", "hour")


def hourly_anomalies(kept_sessions: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Each site-hour's session count scored against the same hour of day on
    the other days of that site.

    The peer mean and sample deviation exclude the row itself; they come
    from window sums of counts and squared counts, so no pairs are formed."""
    counts = kept_sessions.groupBy("site_id", "start_hour").agg(F.count("*").alias("sessions"))
    hod = F.substring("start_hour", 12, 2)
    w = Window.partitionBy("site_id", hod.alias("hod"))
    x = F.col("sessions").cast("double")
    n = F.count("*").over(w) - 1
    s = F.sum(x).over(w) - x
    q = F.sum(x * x).over(w) - x * x
    mean = F.when(n > 0, s / n)
    var = F.when(n > 1, F.greatest((q - s * s / n) / (n - 1), F.lit(0.0)))
    scored = counts.select(
        "site_id",
        "start_hour",
        "sessions",
        mean.alias("peer_mean"),
        F.sqrt(var).alias("peer_sd"),
    )
    z = F.when(F.col("peer_sd") > 0, (F.col("sessions") - F.col("peer_mean")) / F.col("peer_sd"))
    return scored.withColumn("z", z).withColumn(
        "flagged", F.coalesce(F.abs("z") > z_limit, F.lit(False))
    ).orderBy("site_id", "start_hour")


def session_funnel(facts: DataFrame) -> DataFrame:
    """Per site: sessions, with features, with orders, converted."""
    return (
        facts.groupBy("site_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("n_features") > 0).alias("with_features"),
            F.count_if(F.col("transactions") > 0).alias("with_orders"),
            F.count_if("converted").alias("converted"),
        )
        .orderBy("site_id")
    )


def top_sessions_per_site_day(facts: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue converting sessions per site and start date."""
    conv = facts.filter("converted").withColumn("start_date", date_of_hour(F.col("start_hour")))
    w = Window.partitionBy("site_id", "start_date").orderBy(F.desc("revenue_cents"), "ssid")
    return (
        conv.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "site_id",
            "start_date",
            F.col("rank").cast("int").alias("rank"),
            "ssid",
            "revenue",
            "transactions",
        )
        .orderBy("site_id", "start_date", "rank")
    )


def dimension_breakdowns(facts: DataFrame) -> DataFrame:
    """Sessions, conversions, transactions, revenue and rates per value of
    each single dimension. Each session expands to one row per dimension
    and all dimensions are grouped in one aggregation."""
    dims = [
        ("start_hour", F.col("start_hour")),
        ("source", F.col("source")),
        ("ad", F.col("ad").cast("string")),
        ("site_id", F.col("site_id").cast("string")),
        ("browser", F.col("browser")),
    ]
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims]
    )
    expanded = facts.select(
        F.inline(pairs), "converted", "transactions", "revenue_cents"
    )
    return _rates(expanded.groupBy("dimension", "value").agg(*_measures())).select(
        "dimension",
        "value",
        "sessions",
        "conversions",
        "transactions",
        "revenue",
        "conversion_rate",
        "revenue_per_session",
    ).orderBy("dimension", "value")


def group_conversion_test(facts: DataFrame) -> DataFrame:
    """Conversion rates of groups 1 and 2 per site with a two-proportion z."""
    g = F.col("gr")
    counts = facts.groupBy("site_id").agg(
        F.count_if(g == 1).alias("sessions_1"),
        F.count_if((g == 1) & F.col("converted")).alias("conversions_1"),
        F.count_if(g == 2).alias("sessions_2"),
        F.count_if((g == 2) & F.col("converted")).alias("conversions_2"),
    )
    rate1 = F.when(F.col("sessions_1") > 0, F.col("conversions_1") / F.col("sessions_1"))
    rate2 = F.when(F.col("sessions_2") > 0, F.col("conversions_2") / F.col("sessions_2"))
    n1, n2 = F.col("sessions_1"), F.col("sessions_2")
    pooled = (F.col("conversions_1") + F.col("conversions_2")) / (n1 + n2)
    denom = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    out = counts.select(
        "site_id",
        "sessions_1",
        "conversions_1",
        rate1.alias("rate_1"),
        "sessions_2",
        "conversions_2",
        rate2.alias("rate_2"),
        (rate2 - rate1).alias("diff"),
        F.when((n1 > 0) & (n2 > 0), denom).alias("_denom"),
    )
    z = F.when(F.col("_denom") > 0, F.col("diff") / F.col("_denom"))
    return out.withColumn("z", z).drop("_denom").orderBy("site_id")


def ad_conversion_by_group(facts: DataFrame) -> DataFrame:
    """Conversion and revenue per session for each (group, ad)."""
    return _rates(facts.groupBy("gr", "ad").agg(*_measures())).select(
        "gr",
        "ad",
        "sessions",
        "conversions",
        "transactions",
        "revenue",
        "conversion_rate",
        "revenue_per_session",
    ).orderBy("gr", "ad")


def daily_summary(facts: DataFrame) -> DataFrame:
    """Daily sessions, visitors, conversions, transactions and revenue per
    site by session start date."""
    return (
        facts.withColumns(
            {"start_date": date_of_hour(F.col("start_hour")), "visitor": visitor_of(F.col("ssid"))}
        )
        .groupBy("start_date", "site_id")
        .agg(*_measures(), F.count_distinct("visitor").alias("visitors"))
        .select(
            "start_date",
            "site_id",
            "sessions",
            "visitors",
            "conversions",
            "transactions",
            as_money(F.col("revenue_cents")).alias("revenue"),
        )
        .orderBy("start_date", "site_id")
    )


def order_delay_profile(orders: DataFrame, kept_sessions: DataFrame, cap_hours: int = 72) -> DataFrame:
    """Orders of known sessions by whole hours between session start and
    order; negative delays go to -1 and delays of ``cap_hours`` or more to
    ``cap_hours``."""
    delay = F.col("st_s") - F.col("start_s")
    hours = (
        F.when(delay < 0, -1)
        .when(delay >= cap_hours * 3600, cap_hours)
        .otherwise(F.floor(delay / 3600))
        .cast("int")
    )
    per_key = orders.groupBy("ssid", hours.alias("delay_hours")).agg(
        F.count("*").alias("orders"),
        sum_cents(F.col("revenue")).alias("revenue_cents"),
        F.count_if(F.col("st_hour") != F.col("start_hour")).alias("other_hour"),
    )
    known = per_key.join(kept_sessions.select("ssid"), "ssid", "left_semi")
    return (
        known.groupBy("delay_hours")
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.sum("other_hour").cast("bigint").alias("other_hour"),
        )
        .select("delay_hours", "orders", as_money(F.col("revenue_cents")).alias("revenue"), "other_hour")
        .orderBy("delay_hours")
    )


def refund_sessions(orders: DataFrame, kept_sessions: DataFrame) -> DataFrame:
    """Sessions with at least one negative order, with net revenue."""
    per_key = orders.groupBy("ssid").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("revenue") < 0).alias("refunds"),
        sum_cents(F.col("revenue")).alias("revenue_cents"),
    )
    return (
        per_key.filter(F.col("refunds") > 0)
        .join(kept_sessions.select("ssid", "site_id"), "ssid", "inner")
        .select(
            "ssid",
            "site_id",
            "transactions",
            "refunds",
            as_money(F.col("revenue_cents")).alias("revenue"),
            (F.col("revenue_cents") > 0).alias("converted"),
        )
    )


def top_revenue_sessions(facts: DataFrame, k: int = 100) -> DataFrame:
    """The k sessions with the highest revenue, ties by ssid."""
    order = [F.desc("revenue_cents"), F.asc("ssid")]
    top = facts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ssid",
        "site_id",
        "start_hour",
        "transactions",
        "revenue",
    ).orderBy("rank")


def peak_hours(facts: DataFrame, k: int = 3) -> DataFrame:
    """Per site, the k start hours with the most revenue."""
    hourly = facts.groupBy("site_id", "start_hour").agg(
        F.count("*").alias("sessions"), F.sum("revenue_cents").alias("revenue_cents")
    )
    w = Window.partitionBy("site_id").orderBy(F.desc("revenue_cents"), "start_hour")
    return (
        hourly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "site_id",
            F.col("rank").cast("int").alias("rank"),
            "start_hour",
            "sessions",
            as_money(F.col("revenue_cents")).alias("revenue"),
        )
        .orderBy("site_id", "rank")
    )


def cumulative_revenue(facts: DataFrame) -> DataFrame:
    """Hourly revenue per site with its running total over the hours."""
    hourly = facts.groupBy("site_id", "start_hour").agg(
        F.sum("revenue_cents").alias("revenue_cents")
    )
    w = Window.partitionBy("site_id").orderBy("start_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.select(
        "site_id",
        "start_hour",
        as_money(F.col("revenue_cents")).alias("revenue"),
        as_money(F.sum("revenue_cents").over(w)).alias("running_revenue"),
    ).orderBy("site_id", "start_hour")
