"""Funnels, page moves, carts, channels and earlier reports against brute force on made-up rows."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import as_of, channels, events, reports
from sessionlens.operators.sessions import session_facts_detail
from sessionlens.schemas import LANDING_SCHEMA
from sessionlens.streaming import jobs as streams

KEYS = "ssid string, site_id int, st_s long, start_s long, start_hour string, st_hour string"


@pytest.fixture(scope="module")
def page_events():
    """Events with many ties in time and order, and lines that arrive twice."""
    rng = random.Random(3)
    rows = []
    for v in range(120):
        for _ in range(rng.randint(1, 12)):
            event = rng.choice(["view", "product", "cart", "checkout", "purchase", "purchase ", "Cart"])
            row = (f"v{v}:{v % 3}:0", v % 3, rng.randint(0, 6), rng.randint(1, 3), event, rng.choice(["/a", "/b?x=1", "/B"]))
            rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def clean_rows(spark, rows):
    return spark.createDataFrame(rows, "ssid string, site_id int, st_s long, seq long, event string, page string")


def test_step_funnel_matches_a_walk_through_each_session(spark, page_events):
    by_session = defaultdict(set)
    for ssid, _, st, seq, event, _ in page_events:
        by_session[ssid].add(((st, seq), event))
    sessions = [(f"v{v}:{v % 3}:0", v % 3, v % 2) for v in range(0, 130)][5:]
    times = defaultdict(list)
    for ssid, site, gr in sessions:
        at, reached = (-1, -1), []
        for step in events.FUNNEL:
            later = [t for t, event in by_session[ssid] if event == step and t > at]
            if not later:
                break
            at = min(later)
            reached.append(at[0])
        times[site, gr].append(reached)
    expected = set()
    for (site, gr), all_reached in times.items():
        before = len(all_reached)
        for i, step in enumerate(events.FUNNEL):
            n = sum(len(r) > i for r in all_reached)
            gaps = [r[i] - r[i - 1] for r in all_reached if len(r) > i] if i else []
            expected.add((site, gr, i + 1, step, n, n / before if before else None, sum(gaps) / len(gaps) if gaps else None))
            before = n
    found = events.step_funnel(spark.createDataFrame(sessions, "ssid string, site_id int, gr int"), clean_rows(spark, page_events))
    assert {tuple(r) for r in found.collect()} == expected


def test_page_flow_balances(spark, page_events):
    moves, visits = Counter(), defaultdict(set)
    by_session = defaultdict(set)
    for ssid, site, *rest in page_events:
        by_session[ssid, site].add(tuple(rest))
    for (ssid, site), rows in by_session.items():
        pages = [None, *(r[-1] for r in sorted(rows)), None]
        for pair in zip(pages, pages[1:]):
            moves[site, *pair] += 1
            visits[site, *pair].add(ssid)
    found = events.page_flow(clean_rows(spark, page_events)).collect()
    assert {tuple(r) for r in found} == {(*k, n, len(visits[k])) for k, n in moves.items()}


def test_related_products(spark, page_events):
    viewers = defaultdict(set)
    rows = [(f"v{v % 40}:{v % 3}:{v}", v % 3, 0, 0, event, page) for v, (_, _, _, _, event, page) in enumerate(page_events)]
    rows += [(f"w{i % 9}:1:{i}", 1, 0, 0, "product", f"/p{i * i % 17}?q={i}") for i in range(80)]
    for ssid, site, _, _, event, page in rows:
        if event == "product":
            viewers[site, page.split("?")[0]].add(ssid.split(":")[0])
    expected = set()
    for (site, product), seen in viewers.items():
        others = [(-len(seen & v) / len(seen | v), o, len(seen & v)) for (s, o), v in viewers.items() if s == site and o != product and seen & v]
        expected |= {(site, product, i, o, n, -score) for i, (score, o, n) in enumerate(sorted(others)[:10], start=1)}
    assert {tuple(r) for r in events.related_products(clean_rows(spark, rows)).collect()} == expected


def test_active_visitors(spark):
    rows = [("a:1:0", 1, 59, 1, "view", "/"), ("a:1:9", 1, 60, 1, "view", "/"), ("b:1:0", 1, 300, 1, "view", "/"), ("b:2:0", 2, 0, 1, "view", "/")]
    expected = {
        (site, minute, len(active))
        for site in (1, 2)
        for minute in range(0, 900, 60)
        if (active := {r[0][0] for r in rows if r[1] == site and minute - 300 <= r[2] < minute})
    }
    assert {tuple(r) for r in events.active_visitors(clean_rows(spark, rows * 2)).collect()} == expected


def test_active_visitors_stream_corrects_earlier_minutes(spark, tmp_path):
    """Lines made up for the test land in three runs, the last one with late and repeated events."""
    feed, out, progress = (str(tmp_path / name) for name in ("feed", "out", "progress"))
    landed = []
    for run in ([("a", 1000), ("b", 1010), ("a", 1100)], [("c", 9000)], [("c", 1020), ("a", 1000), ("d", 700)]):
        landed += run
        lines = [(i, "f", datetime(2024, 1, 1), f'{{"st":{st},"event":"view","page":"/","seq":1,"ssid":"{v}:1:0"}}') for i, (v, st) in enumerate(run)]
        spark.createDataFrame(lines, LANDING_SCHEMA).write.mode("append").parquet(feed)
        streams.active_visitors_stream(spark, feed, out, progress)
        expected = events.active_visitors(clean_rows(spark, [(f"{v}:1:0", 1, st, 1, "view", "/") for v, st in landed]))
        assert sorted(streams.active_visitors_table(spark, out).collect()) == sorted(expected.collect())
    assert not (tmp_path / "progress" / "state").exists()  # memory doesn't grow with the visitors


def test_left_carts(spark):
    rows = [
        ("late:1:0", 1, 5, 1, "cart", "/"), ("late:1:0", 1, 5, 1, "cart", "/"), ("late:1:0", 1, 5, 2, "cart", "/"), ("late:1:0", 1, 4, 9, "purchase", "/"),
        ("same:1:0", 1, 5, 1, "cart", "/"), ("same:1:0", 1, 5, 1, "purchase", "/"), ("none:1:0", 1, 5, 1, "view", "/"),
    ]
    assert [tuple(r) for r in events.abandoned_carts(events.cart_state(clean_rows(spark, rows))).collect()] == [("late:1:0", 1, 2, 5, 5)]


def test_channels(spark):
    names = {" Web ": "web", "HTTPS://Shop.example:80/x": "shop.example", "see http://a.b?u=http://c": "a.b", "": "", "\tx": "\tx", "http://": ""}
    rows = spark.createDataFrame([(n,) for n in names], "source string").select("source", channels.channel_of(F.col("source")))
    assert dict(tuple(r) for r in rows.collect()) == names


def test_attribution_shares_each_conversion_without_pairs(spark):
    rng = random.Random(8)
    rows = [(f"busy:1:{rng.randint(0, 9**6)}-{i}", 1, rng.randint(0, 900), rng.choice("abc"), rng.choice([0, 0, 5])) for i in range(3000)]
    rows += [(f"v{i % 9}:{i % 2}:{i}", i % 2, i % 7, rng.choice("abc"), rng.choice([0, 8])) for i in range(60)]
    first, last, shared = Counter(), Counter(), Counter()
    visits = defaultdict(list)
    for ssid, site, start, source, revenue in rows:
        visits[ssid.split(":")[0], site].append((start, ssid, source, revenue))
    for touches in visits.values():
        touches.sort()
        so_far = Counter()
        for i, (_, _, source, revenue) in enumerate(touches, start=1):
            so_far[source] += 1
            if revenue:
                first[touches[0][2]] += revenue
                last[source] += revenue
                for channel, n in so_far.items():
                    shared[channel] += revenue * n / i
    facts = spark.createDataFrame(rows, "ssid string, site_id int, start_s long, source string, revenue int").select(
        "*", (F.col("revenue") > 0).alias("converted"), F.col("revenue").cast("decimal(38,2)").alias("revenue_cents")
    )
    found = channels.conversion_attribution(facts)
    for r in found.collect():
        assert (r.first_revenue, r.last_revenue) == (first[r.channel], last[r.channel])
        assert r.shared_revenue == pytest.approx(shared[r.channel])


def test_reports_by_cut_equal_one_report_per_cut(spark):
    rng = random.Random(6)
    keys = [(f"u{i}:1:{i}", 1, i, f"h{i % 2}") for i in range(25)]

    def rows(n, *values):
        out = []
        for _ in range(n):
            ssid, site, start, hour = rng.choice(keys)
            out.append((ssid, site, rng.randint(0, 9), start, hour, "", rng.randint(0, 50), *(v() for v in values)))
        return out

    def frame(data, columns):
        at = F.timestamp_seconds("arrival").alias("received_at")
        return spark.createDataFrame(data, f"{KEYS}, arrival int, {columns}").select("*", at)

    sessions = frame(rows(60, lambda: rng.choice("xy"), lambda: rng.randint(1, 2), lambda: "s"), "browser string, gr int, source string")
    features = frame(rows(60, lambda: rng.randint(-1, 3)), "ad int")
    orders = frame(rows(60, lambda: rng.choice([-5.0, 2.5, 2.5])), "revenue double")
    cuts = [-1, 10, 11, 30, 50, 99]
    expected = []
    for cut in cuts:
        seen = [df.where(F.col("arrival") <= cut) for df in (sessions, features, orders)]
        expected += [(cut, *r) for r in reports.conversion_report(session_facts_detail(*seen)).collect()]
    found = as_of.report_by_cut(sessions, features, orders, [c * 1_000_000 for c in cuts])
    found = found.withColumn("cut", F.unix_seconds("cut"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert as_of.report_by_cut(sessions, features, orders, []).collect() == []
