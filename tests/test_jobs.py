"""Jobs and sinks: cleaning job, publishing to TSV and a JDBC store, merge and diff."""

import os
import tempfile
from decimal import Decimal

import pytest

from sessionlens.operators.reports import shape_for_store
from sessionlens.operators.sessions import orders_per_session
from sessionlens.sources.landing import read_landing


def test_store_merges_browsers_that_differ_in_trailing_spaces(spark):
    cells = [("IE", 1, "10.10"), ("IE ", 2, "0.05"), ("ie", 3, "1.00"), (" IE", 4, "2.00")]
    report = spark.createDataFrame(
        [("2024-01-01 00:00", 1, 1, -3, b, n, 1, n, Decimal(r)) for b, n, r in cells],
        "start_hour string, site_id int, gr int, ad int, browser string, sessions long, conversions long, "
        "transactions long, revenue_cents decimal(38,2)",
    )
    rows = {r.browser: (r.ad, r.sessions, r.conversions, r.transactions, r.revenue) for r in shape_for_store(report).collect()}
    assert rows == {"IE": ("-3", 3, 2, 3, 10.15), "ie": ("-3", 3, 1, 3, 1.0), " IE": ("-3", 4, 1, 4, 2.0)}


def test_very_large_revenue_keeps_other_sums_exact(spark):
    orders = spark.createDataFrame([("a", 1e40), ("b", 0.1), ("b", 0.2), ("c", -1e300)], "ssid string, revenue double")
    sums = {r.ssid: r.revenue_cents for r in orders_per_session(orders).collect()}
    assert sums == {"a": Decimal("1e30"), "b": Decimal("0.30"), "c": Decimal("-1e30")}
