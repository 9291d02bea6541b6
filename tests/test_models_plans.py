"""Approximate queries within their bounds, the model's quality, and plan shape."""

import os

from pyspark.sql import functions as F

from sessionlens.functions.keys import visitor_of
from sessionlens.operators import models
from sessionlens.plans import analysis
from sessionlens.plans.inputs import CleanLogs


def test_approx_uniques_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = analysis.approx_hourly_uniques(spark, data_dir)
    exact = CleanLogs(spark, data_dir).sessions.groupBy("start_hour", "site_id").agg(
        F.count_distinct("ssid").alias("s"), F.count_distinct(visitor_of(F.col("ssid"))).alias("v")
    )
    for r in approx.join(exact, ["start_hour", "site_id"], "full_outer").collect():
        for est, true in ((r.sessions_approx, r.s), (r.visitors_approx, r.v)):
            assert est is not None and true is not None
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_revenue_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    orders = CleanLogs(spark, data_dir).orders
    for r in analysis.revenue_quantiles(spark, data_dir).collect():
        site = orders.filter(F.col("site_id") == r.site_id)
        n = site.count()
        assert n == r.orders
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = site.filter(F.col("revenue") < v).count() / n
            upto = site.filter(F.col("revenue") <= v).count() / n
            assert below <= q + 0.01 and upto >= q - 0.01
            assert site.filter(F.col("revenue") == v).count() > 0


def _auc(pos, neg):
    assert len(pos) >= 30 and len(neg) >= 30
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_ad_uplift_ranks_and_is_calibrated(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    facts = CleanLogs(spark, data_dir).facts.filter(F.col("start_s") >= 1710201600)
    rows = analysis.ad_uplift(spark, data_dir).join(facts.select("ssid", "ad", "converted"), "ssid", "full_outer").collect()
    chances = {-1: "p_none", 1: "p_1", 2: "p_2", 3: "p_3"}
    for r in rows:
        p = {ad: r[name] for ad, name in chances.items()}
        assert all(0 <= x <= 1 for x in p.values())
        assert r.best_ad == min(ad for ad in p if p[ad] == max(p.values())) and r.uplift == p[r.best_ad] - p[-1]
    own = [(r[chances[r.ad]], r.converted) for r in rows if r.ad in chances]
    assert _auc([p for p, c in own if c], [p for p, c in own if not c]) >= 0.6
    for ad, name in chances.items():
        shown = [r.converted for r in rows if r.ad == ad]
        if len(shown) >= 1000:
            assert abs(sum(shown) / len(shown) - sum(r[name] for r in rows) / len(rows)) <= 0.03


def test_ad_uplift_finds_the_ad_that_suits_a_site(spark):
    # Made-up sessions: ad 1 works on site 1, ad 2 on site 2; ad 3 was never shown.
    rows = [
        (f"{i}", i, ad, 1, site, "Chrome", *([None] * 4 if i % 7 == 0 else [1.0, 2.0, 3.0, float(i // 6 % 3)]), float(i // 6 % 10 < (8 if ad == site else 2)))
        for i, (ad, site) in enumerate((ad, site) for _ in range(100) for ad in (-1, 1, 2) for site in (1, 2))
    ]
    columns = "ssid string, start_s long, ad int, gr int, site_id int, browser string, x1 double, x2 double, x3 double, x4 double, label double"
    found = models.ad_uplift(spark.createDataFrame(rows, columns), 500).join(spark.createDataFrame(rows, columns), "ssid").collect()
    assert len(found) == 100 and all(r.best_ad == r.site_id and r.uplift > 0.3 for r in found)


def test_conversion_model_auc(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scores = analysis.conversion_model(spark, data_dir)
    facts = CleanLogs(spark, data_dir).facts
    final_day = facts.filter(F.col("start_s") >= 1710201600)
    joined = scores.join(final_day.select("ssid", "converted"), "ssid", "full_outer").collect()
    assert all(r.p is not None and 0.0 <= r.p <= 1.0 and r.converted is not None for r in joined)
    pos = [r.p for r in joined if r.converted]
    neg = [r.p for r in joined if not r.converted]
    assert _auc(pos, neg) >= 0.6


def test_model_inputs_parse_each_log_once(spark, small_dir, monkeypatch):
    plans = []
    stored = analysis._stored
    monkeypatch.setattr(analysis, "_stored", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df))
    rows = {r.ssid: r for r in analysis._model_inputs(spark, small_dir).collect()}
    assert plans[0].count("Generate explode") == 3
    bought, silent = rows["u5:1:1704071000"], rows["u3:2:1704070800"]
    assert (bought.x1, bought.x2, bought.ad, bought.label) == (2.0, 60.0, 2, 1.0)
    assert (silent.x1, silent.x4, silent.ad, silent.label) == (None, None, -3, 1.0)
    assert len(rows) == 5

    clustered = analysis.session_clusters(spark, small_dir).collect()
    assert plans[1].count("Generate explode") == 2  # orders tell nothing about clusters
    assert {(r.ssid, r.site_id, r.x1) for r in clustered} == {
        ("u1:1:1704067200", 1, 1.0), ("u2:1:1704070799", 1, 2.0), ("u4:2:1704070900", 2, 0.5), ("u5:1:1704071000", 1, 2.0)
    }
