"""The hourly conversion report and the feature statistics.

Both are a single partial-then-final aggregation over already reduced
inputs: the conversion report groups one fact row per session, the feature
statistics group feature rows by (site, ad) with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.money import as_money, round_half_up
from sessionlens.functions.timefmt import date_label, hour_label
from sessionlens.schemas import CENTS, FEATURES, REPORT_KEYS

REPORT_COLUMNS = [*REPORT_KEYS, "sessions", "conversions", "transactions", "revenue"]


def _report(facts: DataFrame, keys: list[Column | str], multiplier: Column | None = None) -> DataFrame:
    """Sessions, conversions, transactions and exact revenue by ``keys``.

    ``facts`` carry transactions, revenue_cents and converted per session.
    With ``multiplier``, each session's transactions and revenue count that
    many times (conversions and sessions do not)."""
    m = F.lit(1) if multiplier is None else multiplier
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("conversions"),
        F.sum(F.col("transactions") * m).cast("bigint").alias("transactions"),
        F.sum((F.col("revenue_cents") * m).cast(CENTS)).alias("revenue_cents"),
    )


def _finish(report: DataFrame) -> DataFrame:
    """Revenue to double, keys first, rows ordered by the report key."""
    return report.select(
        *REPORT_KEYS,
        "sessions",
        "conversions",
        "transactions",
        as_money(F.col("revenue_cents")).alias("revenue"),
    ).orderBy(*REPORT_KEYS)


def conversion_report(facts: DataFrame) -> DataFrame:
    """Hourly sessions, conversions, transactions and revenue by session start
    hour, site, group, ad and browser, ordered by the key.

    ``facts`` is the detailed fact table (session_facts_detail). An order
    counts in its session's start hour, however late it was placed."""
    return _finish(_report(facts, REPORT_KEYS))


def browser_normalisation_report(facts: DataFrame) -> DataFrame:
    """The conversion report, next to the sums over browsers that differ only in
    case and surrounding spaces: the figures to serve under the folded name."""
    report = _report(facts, REPORT_KEYS).withColumn("browser_key", F.lower(F.trim("browser")))
    folded = Window.partitionBy("start_hour", "site_id", "gr", "ad", "browser_key")
    return report.select(
        *REPORT_KEYS,
        "sessions",
        "conversions",
        "transactions",
        as_money(F.col("revenue_cents")).alias("revenue"),
        "browser_key",
        *[F.sum(m).over(folded).alias(f"key_{m}") for m in ("sessions", "conversions", "transactions")],
        as_money(F.sum("revenue_cents").over(folded)).alias("key_revenue"),
    ).orderBy(*REPORT_KEYS)


def conversion_report_fanout(facts: DataFrame) -> DataFrame:
    """The conversion report as a plain three-way join of sessions, feature
    rows and orders would give it: a session with m >= 1 feature rows adds m
    times its transactions and revenue. Sessions and conversions are as in
    the conversion report."""
    m = F.greatest(F.col("n_features"), F.lit(1))
    return _finish(_report(facts, REPORT_KEYS, multiplier=m))


def conversion_report_tz(facts: DataFrame, tz: str) -> DataFrame:
    """The conversion report with start hours as wall-clock hours in ``tz``.

    The label does not depend on the session time zone, and hours that a
    daylight-saving change skips never occur."""
    local = facts.withColumn("start_hour", hour_label(F.col("start_s"), tz))
    return _finish(_report(local, REPORT_KEYS))


def feature_stats(features: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the four features by site and ad
    over all clean feature rows. A one-row group has NULL deviations."""
    aggs = []
    for i, f in enumerate(FEATURES, start=1):
        aggs += [F.avg(f).alias(f"mean{i}"), F.stddev_samp(f).alias(f"sd{i}")]
    return features.groupBy("site_id", "ad").agg(*aggs).orderBy("site_id", "ad")


def feature_drift(features: DataFrame, limit: float = 0.5) -> DataFrame:
    """Per site, UTC day and feature: mean and deviation, and how many of the first
    day's deviations the mean has moved since. Moves beyond ``limit`` are flagged.

    ``shift`` is null when the first day has a single row or equal values only."""
    day = date_label(F.col("st_s")).alias("day")
    stats = [
        F.struct(
            F.lit(f).alias("feature"),
            F.count(f).alias("n"),
            F.avg(f).alias("mean"),
            F.stddev_samp(f).alias("sd"),
            (F.min(f) < F.max(f)).alias("varies"),
        )
        for f in FEATURES
    ]
    daily = features.groupBy("site_id", day).agg(F.array(*stats).alias("stats")).select("site_id", "day", F.inline("stats"))
    first = F.first(F.struct("mean", "sd", "varies")).over(Window.partitionBy("site_id", "feature").orderBy("day"))
    shift = F.when(F.col("first.varies"), F.try_divide(F.col("mean") - F.col("first.mean"), F.col("first.sd")))
    return daily.withColumn("first", first).withColumn("shift", shift).select(
        "site_id",
        "day",
        "feature",
        "n",
        "mean",
        "sd",
        F.col("first.mean").alias("first_mean"),
        F.col("first.sd").alias("first_sd"),
        "shift",
        F.coalesce(F.abs("shift") > limit, F.lit(False)).alias("flagged"),
    ).orderBy("site_id", "day", "feature")


# Decimal places of each statistic in the served feature table.
STAT_SCALES = {
    "mean1": 14,
    "sd1": 14,
    "mean2": 1,
    "sd2": 1,
    "mean3": 14,
    "sd3": 14,
    "mean4": 14,
    "sd4": 14,
}

# Widths of the serving table's text columns.
SERVING_WIDTHS = {"start_hour": 30, "ad": 4, "browser": 10}


def rounded_feature_stats(stats: DataFrame) -> DataFrame:
    """Feature statistics rounded half-up as served, in key order."""
    return stats.select(
        "site_id",
        "ad",
        *[round_half_up(F.col(c), s).alias(c) for c, s in STAT_SCALES.items()],
    ).orderBy("site_id", "ad")


def _fail_if(condition: Column, message: str, value: Column) -> Column:
    """``value``, or a job failure with ``message`` where ``condition``."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)


def serving_report(facts: DataFrame) -> DataFrame:
    """The conversion report shaped for its keyed serving table."""
    return shape_for_store(_report(facts, REPORT_KEYS))


def shape_for_store(report: DataFrame) -> DataFrame:
    """Report rows with ``revenue_cents`` as a keyed store takes them, ordered by the key.

    The store ignores trailing spaces when it compares text, so browsers that
    differ only in these are merged, after which the report key is unique.
    Revenue is rounded half-up to cents and ad is written as text. A text value
    wider than its column fails the job when the rows are computed; nothing is
    truncated or dropped."""
    merged = report.withColumn("browser", F.rtrim("browser")).groupBy(*REPORT_KEYS).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in ("sessions", "conversions", "transactions")],
        F.sum("revenue_cents").cast(CENTS).alias("revenue_cents"),
    )

    def fitting(column: str, value: Column) -> Column:
        return _fail_if(
            F.length(value) > SERVING_WIDTHS[column], f"{column} wider than its serving column", value
        ).alias(column)

    return merged.select(
        fitting("start_hour", F.col("start_hour")),
        "site_id",
        "gr",
        fitting("ad", F.col("ad").cast("string")),
        fitting("browser", F.col("browser")),
        "sessions",
        "conversions",
        "transactions",
        round_half_up(as_money(F.col("revenue_cents")), 2).alias("revenue"),
    ).orderBy(*REPORT_KEYS)


def conversion_rollup(facts: DataFrame) -> DataFrame:
    """The conversion report with subtotals for every prefix of its key.

    The sessions are first reduced to the full report; the rollup then
    expands those few rows, not the sessions. ``level`` is the number of
    leading key columns kept, from 5 (the report) down to 0 (the total)."""
    full = _report(facts, REPORT_KEYS)
    rolled = full.rollup(*REPORT_KEYS).agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue_cents").alias("revenue_cents"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(len(REPORT_KEYS)) - F.bit_count("_gid")).cast("int")
    return rolled.select(
        level.alias("level"),
        *REPORT_KEYS,
        "sessions",
        "conversions",
        "transactions",
        as_money(F.col("revenue_cents")).alias("revenue"),
    ).orderBy("level", *REPORT_KEYS)
