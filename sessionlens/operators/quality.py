"""Data-quality audits: orphans, duplicates, defaults and reconciliation.

Counts are global aggregates with map-side partial counts. Row listings
that match keys against another table first find the qualifying keys from
distinct keys of both sides (reduced map-side, so a hot key costs one row
per task), then pick the rows of those keys: by broadcast when the counted
key set is small, else by a shuffle join that adaptive execution splits
when one key holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.money import cents
from sessionlens.schemas import REASONS, UNKNOWN_BROWSER


def percent(n: Column, total: Column, when_empty: Column | None = None) -> Column:
    """100 * n / total rounded half-up to 2 places; ``when_empty`` (NULL by
    default) when total is 0."""
    exact = F.try_divide(n.cast("decimal(38,0)") * 100, total.cast("decimal(38,0)"))
    value = F.round(exact, 2).cast("double")
    if when_empty is None:
        return value
    return F.when(total == 0, when_empty).otherwise(value)


def _without(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Rows whose ssid ``other`` does not have. One join, whose row side
    adaptive execution can split when a key is hot."""
    return rows.join(other.select("ssid"), "ssid", "left_anti")


def missing_ad(features_parsed: DataFrame) -> DataFrame:
    """Clean feature rows whose ad was absent or null and defaulted to -2.

    ``features_parsed`` are clean feature rows with the ``ad_given`` flag."""
    n = F.count_if(~F.col("ad_given"))
    total = F.count(F.lit(1))
    return features_parsed.agg(n.alias("n"), total.alias("total")).select(
        "n", "total", percent(F.col("n"), F.col("total"), F.lit(0.0)).alias("pct")
    )


def unknown_browsers(sessions: DataFrame) -> DataFrame:
    """Clean session rows whose browser is exactly 'Unknown'."""
    return sessions.agg(
        F.count_if(F.col("browser") == UNKNOWN_BROWSER).alias("n"),
        F.count(F.lit(1)).alias("total"),
    ).select("n", "total", percent(F.col("n"), F.col("total")).alias("pct"))


def orphan_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Order rows whose ssid has no clean session row."""
    return _without(orders, sessions).select(
        "line_id", "ssid", "st_s", "revenue"
    )


def orphan_features(features: DataFrame, sessions: DataFrame) -> DataFrame:
    """Feature rows whose ssid has no clean session row."""
    return _without(features, sessions).select(
        "line_id", "ssid", "st_s", "ad"
    )


def sessions_without_features(sessions: DataFrame, features: DataFrame) -> DataFrame:
    """Session rows (before de-duplication) whose ssid has no feature row."""
    return _without(sessions, features.select("ssid").distinct()).select(
        "line_id", "ssid", "start_hour", "site_id"
    )


def conflicting_keys(sessions: DataFrame) -> DataFrame:
    """Keys whose session rows disagree on the group."""
    per_key = sessions.groupBy("ssid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("gr").alias("n_gr")
    )
    return per_key.filter(F.col("n_gr") > 1)


def conflicting_rows(sessions: DataFrame) -> DataFrame:
    """Every session row of the keys that conflict on group, for review."""
    keys = conflicting_keys(sessions).select("ssid")
    return (
        sessions.join(keys, "ssid", "left_semi")
        .select("line_id", "ssid", "st_s", "gr", "browser", "source")
        .orderBy("ssid", "st_s", "line_id")
    )


def session_counts(sessions: DataFrame) -> DataFrame:
    """Session rows, and distinct keys."""
    per_key = sessions.groupBy("ssid").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
    )


def duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Keys seen more than once, and the surplus rows beyond one per key."""
    per_key = sessions.groupBy("ssid").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.agg(
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def conversion_mix(totals: DataFrame) -> DataFrame:
    """Keys with any order, exactly one order, and several orders."""
    return totals.agg(
        F.count(F.lit(1)).alias("keys_with_orders"),
        F.count_if(F.col("transactions") == 1).alias("keys_with_one_order"),
        F.count_if(F.col("transactions") > 1).alias("keys_with_several_orders"),
    )


def single_conversions(totals: DataFrame) -> DataFrame:
    """The keys that placed exactly one order, orphans included."""
    return totals.filter(F.col("transactions") == 1).select(
        "ssid", "revenue", "start_hour", "has_session"
    )


def reconcile(totals: DataFrame, facts: DataFrame) -> DataFrame:
    """The report's transactions and conversions against the orders table.

    ``totals`` is order_totals (with revenue_cents), ``facts`` the detailed
    session facts. Both are unioned into one input so that a single global
    aggregate yields the one-row result."""
    t = totals.select(
        F.col("transactions").alias("order_tx"),
        F.col("has_session"),
        (F.col("has_session") & (F.col("revenue_cents") <= 0)).alias("nonpositive"),
        F.lit(None).cast("bigint").alias("report_tx"),
        F.lit(None).cast("boolean").alias("converted"),
    )
    f = facts.select(
        F.lit(None).cast("bigint").alias("order_tx"),
        F.lit(None).cast("boolean").alias("has_session"),
        F.lit(None).cast("boolean").alias("nonpositive"),
        F.col("transactions").alias("report_tx"),
        F.col("converted"),
    )
    zero = F.lit(0).cast("bigint")
    return t.unionByName(f).agg(
        F.coalesce(F.sum("order_tx"), zero).cast("bigint").alias("order_rows"),
        F.coalesce(F.sum(F.when(~F.col("has_session"), F.col("order_tx"))), zero)
        .cast("bigint")
        .alias("orphan_order_rows"),
        F.coalesce(F.sum("report_tx"), zero).cast("bigint").alias("report_transactions"),
        F.count("order_tx").alias("order_keys"),
        F.count_if(~F.col("has_session")).alias("orphan_keys"),
        F.count_if("nonpositive").alias("nonpositive_keys"),
        F.count_if("converted").alias("report_conversions"),
    )


def _metric(dataset: str, metric: str, n: Column, total: Column) -> Column:
    return F.struct(
        F.lit(dataset).alias("dataset"),
        F.lit(metric).alias("metric"),
        n.cast("bigint").alias("n"),
        total.cast("bigint").alias("total"),
    )


def _per_key_and_reason(parsed: DataFrame, extra: list[Column]) -> DataFrame:
    """One pass over a parsed log: accepted rows grouped by ssid, rejected
    rows grouped by reason, in a single partial-then-final aggregation."""
    ok = F.col("reason").isNull()
    return parsed.groupBy(
        F.when(ok, F.col("ssid")).alias("ssid"), F.when(~ok, F.col("reason")).alias("why")
    ).agg(F.count(F.lit(1)).alias("rows"), *extra)


def quality_report(parsed_by_log: dict[str, DataFrame]) -> DataFrame:
    """All audit counts as one long table of (dataset, metric, n, total, pct).

    Each log is parsed once and aggregated once, by session key for its
    accepted rows and by reason for its rejected ones, in one shuffle. The
    three per-key tables are joined on ssid and every count, reject counts
    included, is taken in one global aggregate, then unpivoted with
    ``inline``."""
    unknown = F.count_if(F.col("browser") == UNKNOWN_BROWSER).alias("unknown")
    missing = F.count_if(~F.col("ad_given")).alias("missing_ad")
    revenue = F.sum(cents(F.col("revenue"))).alias("revenue_cents")
    grouped = {
        "sessions": _per_key_and_reason(parsed_by_log["sessions"], [unknown]),
        "features": _per_key_and_reason(parsed_by_log["features"], [missing]),
        "orders": _per_key_and_reason(parsed_by_log["orders"], [revenue]),
    }
    # Reject groups have a NULL ssid: they match nothing in the joins, their
    # per-key columns are NULL, and they carry their reason and row count in
    # <prefix>_why and <prefix>_rej for the reject counts. (A filter on the
    # grouping key would be pushed below the aggregate and re-run the parser,
    # so the split is a projection.)
    def per_key(log: str, prefix: str, names: dict[str, str]) -> DataFrame:
        known = F.col("ssid").isNotNull()
        return grouped[log].select(
            "ssid",
            *[F.when(known, F.col(src)).alias(dst) for src, dst in names.items()],
            F.col("why").alias(f"{prefix}_why"),
            F.when(~known, F.col("rows")).alias(f"{prefix}_rej"),
        )

    s = per_key("sessions", "s", {"rows": "s_rows", "unknown": "s_unknown"})
    f = per_key("features", "f", {"rows": "f_rows", "missing_ad": "f_missing"})
    o = per_key("orders", "o", {"rows": "o_rows", "revenue_cents": "o_rev"})
    keys = s.join(f, "ssid", "full_outer").join(o, "ssid", "full_outer")
    has_s = F.col("s_rows").isNotNull()
    zero = F.lit(0).cast("bigint")

    def total(c) -> Column:
        return F.coalesce(F.sum(c), zero).cast("bigint")

    def rejected(reason: str) -> Column:
        return total(
            F.coalesce(F.when(F.col("s_why") == reason, F.col("s_rej")), zero)
            + F.coalesce(F.when(F.col("f_why") == reason, F.col("f_rej")), zero)
            + F.coalesce(F.when(F.col("o_why") == reason, F.col("o_rej")), zero)
        ).alias(reason)

    all_lines = sum(
        (F.coalesce(F.col(x), zero) for x in ("s_rows", "s_rej", "f_rows", "f_rej", "o_rows", "o_rej")),
        zero,
    )
    counts = keys.agg(
        total("s_rows").alias("s_rows"),
        F.count("s_rows").alias("s_keys"),
        F.count_if(F.col("s_rows") > 1).alias("s_repeated"),
        total("s_unknown").alias("s_unknown"),
        total(F.when(F.col("f_rows").isNull(), F.col("s_rows"))).alias("s_without_features"),
        total("o_rows").alias("o_rows"),
        total(F.when(~has_s, F.col("o_rows"))).alias("o_orphans"),
        F.count("o_rows").alias("o_keys"),
        F.count_if(F.col("o_rows") == 1).alias("o_one"),
        F.count_if(F.col("o_rows") > 1).alias("o_several"),
        total("f_rows").alias("f_rows"),
        total(F.when(~has_s, F.col("f_rows"))).alias("f_orphans"),
        total("f_missing").alias("f_missing"),
        total(F.when(has_s, F.col("o_rows"))).alias("r_transactions"),
        F.count_if(has_s & (F.col("o_rev") > 0)).alias("r_conversions"),
        total(all_lines).alias("lines"),
        *[rejected(r) for r in REASONS],
    )
    c = F.col
    metric_rows = counts.select(
        F.inline(
            F.array(
                _metric("sessions", "rows", c("s_rows"), c("s_rows")),
                _metric("sessions", "distinct_keys", c("s_keys"), c("s_rows")),
                _metric("sessions", "repeated_keys", c("s_repeated"), c("s_rows")),
                _metric("sessions", "surplus_rows", c("s_rows") - c("s_keys"), c("s_rows")),
                _metric("sessions", "unknown_browser", c("s_unknown"), c("s_rows")),
                _metric("sessions", "without_features", c("s_without_features"), c("s_rows")),
                _metric("orders", "rows", c("o_rows"), c("o_rows")),
                _metric("orders", "orphan_rows", c("o_orphans"), c("o_rows")),
                _metric("orders", "keys_with_orders", c("o_keys"), c("o_rows")),
                _metric("orders", "keys_with_one_order", c("o_one"), c("o_rows")),
                _metric("orders", "keys_with_several_orders", c("o_several"), c("o_rows")),
                _metric("features", "rows", c("f_rows"), c("f_rows")),
                _metric("features", "orphan_rows", c("f_orphans"), c("f_rows")),
                _metric("features", "missing_ad", c("f_missing"), c("f_rows")),
                _metric("report", "transactions", c("r_transactions"), c("o_rows")),
                _metric("report", "conversions", c("r_conversions"), c("o_rows")),
                *[_metric("rejects", r, c(r), c("lines")) for r in REASONS],
            )
        )
    )
    return metric_rows.select(
        "dataset", "metric", "n", "total", percent(c("n"), c("total")).alias("pct")
    ).orderBy("dataset", "metric")


def preview(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order_by``, with their position ``rn``.

    The limit is the feature: Spark keeps a top-n per partition and merges
    them, so no partition ships more than ``n`` rows."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("rn", F.row_number().over(Window.orderBy(*order_by)).cast("int"))

