"""The conversion report as it looked at earlier times, from the lines that had arrived by then.

Lines are reduced to one row per session and interval between two cuts. Running
over a session's intervals gives its versions: the facts known from one cut until
the next change. A version adds its figures to a report cell at the cut where it
begins and takes them away where it ends, so summing these changes along the cuts
gives every report at once. The work grows with the lines, not with the cuts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.money import as_money, sum_cents
from sessionlens.schemas import CENTS, NO_FEATURES_AD, REPORT_KEYS

MEASURES = ["sessions", "conversions", "transactions", "revenue_cents"]


def first_cut(arrival: Column, cuts: list[int], first: int = 0) -> Column:
    """Number of the first cut at or after an arrival (both in microseconds); len(cuts) after the last."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(arrival <= cuts[middle], first_cut(arrival, cuts[:middle], first)).otherwise(
        first_cut(arrival, cuts[middle + 1 :], first + middle + 1)
    )


def session_versions(sessions: DataFrame, features: DataFrame, orders: DataFrame, cuts: list[int]) -> DataFrame:
    """Each session's report key and figures per version, known from cut ``since`` and replaced at ``until``.

    The clean rows need ``received_at``."""

    def known(rows: DataFrame, *aggregates: Column) -> DataFrame:
        since = first_cut(F.unix_micros("received_at"), cuts).alias("since")
        return rows.select("*", since).where(F.col("since") < len(cuts)).groupBy("ssid", "since").agg(*aggregates)

    parts = [
        known(sessions, F.min(F.struct("st_s", "gr", "browser", "source", "site_id", "start_hour")).alias("kept")),
        known(features, F.min(F.struct("st_s", "ad")).alias("first_ad")),
        known(orders, F.count(F.lit(1)).alias("transactions"), sum_cents(F.col("revenue")).alias("revenue_cents")),
    ]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    changes = changes.groupBy("ssid", "since").agg(
        F.min("kept").alias("kept"),
        F.min("first_ad").alias("first_ad"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
    session = Window.partitionBy("ssid").orderBy("since")
    so_far = session.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = changes.select(
        "since",
        F.lead("since").over(session).alias("until"),
        F.min("kept").over(so_far).alias("kept"),
        F.min("first_ad").over(so_far).alias("first_ad"),
        F.coalesce(F.sum("transactions").over(so_far), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("revenue_cents").over(so_far), F.lit(0)).cast(CENTS).alias("revenue_cents"),
    )
    return versions.where("kept is not null").select(
        "since",
        "until",
        "kept.start_hour",
        "kept.site_id",
        "kept.gr",
        F.coalesce("first_ad.ad", F.lit(NO_FEATURES_AD)).alias("ad"),
        "kept.browser",
        F.lit(1).cast("bigint").alias("sessions"),
        (F.col("revenue_cents") > 0).cast("bigint").alias("conversions"),
        "transactions",
        "revenue_cents",
    )


def report_by_cut(sessions: DataFrame, features: DataFrame, orders: DataFrame, cuts: list[int]) -> DataFrame:
    """The hourly conversion report of every cut (sorted, in microseconds), with the cut's time."""
    versions = session_versions(sessions, features, orders, cuts)

    def change(cut: str, sign: int) -> Column:
        return F.struct(F.col(cut).alias("at"), *[(F.col(m) * sign).alias(m) for m in MEASURES[:3]], (F.col("revenue_cents") * sign).cast(CENTS).alias("revenue_cents"))

    both = F.filter(F.array(change("since", 1), change("until", -1)), lambda c: c["at"].isNotNull())
    deltas = versions.select(*REPORT_KEYS, F.inline(both)).groupBy(*REPORT_KEYS, "at").agg(*[F.sum(m).alias(m) for m in MEASURES])
    cell = Window.partitionBy(*REPORT_KEYS).orderBy("at")
    so_far = cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = deltas.select(
        *REPORT_KEYS, "at", F.coalesce(F.lead("at").over(cell), F.lit(len(cuts))).alias("next"), *[F.sum(m).over(so_far).alias(m) for m in MEASURES]
    )
    times = F.array(*[F.timestamp_micros(F.lit(c)) for c in cuts]).cast("array<timestamp>")
    held = states.where("sessions > 0").withColumn("place", F.explode(F.sequence("at", F.col("next") - 1)))
    return held.select(
        F.get(times, F.col("place")).alias("cut"),
        *REPORT_KEYS,
        *[F.col(m).cast("bigint").alias(m) for m in MEASURES[:3]],
        as_money(F.col("revenue_cents")).alias("revenue"),
    ).orderBy("cut", *REPORT_KEYS)
