"""Session histories against a plain sort of all rows; lost sessions and drift in odd cases."""

import random

from landing_files import write_landing
from sessionlens.operators import reports, visits
from sessionlens.plans import journeys

KEY = "ssid string, site_id int, st_s bigint, start_s bigint, start_hour string"
FIELDS = {
    "sessions": "browser string, gr int, source string",
    "orders": "revenue double",
    "features": "ad int, feature1 double, feature2 double, feature3 double, feature4 double",
    "events": "event string, page string, seq bigint",
}


def clean_logs(spark, rows):
    """Made-up clean rows: {log: [(ssid, st_s, *fields)]}; the start is the key's third part."""
    tables = {}
    for log, fields in FIELDS.items():
        full = [(r[0], int(r[0].split(":")[1]), r[1], int(r[0].split(":")[2]), "hour", *r[2:]) for r in rows.get(log, [])]
        tables[log] = spark.createDataFrame(full, f"{KEY}, {fields}")
    return tables


def test_histories_hold_every_row_in_order(spark):
    rng = random.Random(1)
    rows = {log: [] for log in FIELDS}
    for _ in range(400):
        ssid = rng.choice(["a:1:0"] * 6 + ["b:1:0", "b:2:60", "c:1:7"])  # one key holds most rows
        at = rng.choice([0, 59, 60, 61, 200, 86_400, -5])
        log = rng.choice(list(FIELDS))
        rows[log].append(
            {
                "sessions": (ssid, at, rng.choice(["IE", "é", "NA"]), rng.choice([1, 2]), "web"),
                "orders": (ssid, at, rng.choice([1.5, -2.0, 10.0])),
                "features": (ssid, at, rng.choice([1, -2]), 1.0, 2.0, rng.choice([3.0, 4.0]), 5.0),
                "events": (ssid, at, "view", rng.choice(["/a", "/b?c"]), rng.choice([1, 2, 10])),
            }[log]
        )
    expected = {}
    for log, lines in rows.items():
        names = [f.split()[0] for f in FIELDS[log].split(", ")]
        for ssid, at, *values in lines:
            fields = {"st_s": at, "log": log, **dict(zip(names, values))}
            expected.setdefault(ssid, []).append(tuple(fields.get(n) for n in visits.ENTRY))
    for entries in expected.values():
        entries.sort(key=lambda e: [(v is not None, v) for v in e])

    got = visits.session_histories(clean_logs(spark, rows), size=7).collect()
    documents = {(r.ssid, r.doc): [tuple(e) for e in r.entries] for r in got}
    assert len(documents) == len(got)
    assert documents == {(s, i // 7): e[i : i + 7] for s, e in expected.items() for i in range(0, len(e), 7)}
    assert {(r.ssid, r.site_id, r.start_s) for r in got} == {(s, int(s.split(":")[1]), int(s.split(":")[2])) for s in expected}
    assert visits.session_histories(clean_logs(spark, {})).count() == 0


def test_lost_sessions_take_the_nearest_browser(spark):
    sessions = [
        ("a:1:100", 100, "IE", 1, "web"),
        ("a:2:100", 100, "NA", 1, "web"),
        ("a:1:300", 300, "Chrome", 1, "web"),
        ("a:1:210", 210, "Unknown", 1, "web"),
        ("b:1:500", 500, "Safari", 1, "web"),
    ]
    orders = [("a:1:200", 1, 5.0), ("a:1:200", 2, -5.0), ("a:3:201", 1, 1.0), ("a:2:100", 1, 9.0), ("c:1:5", 1, 2.0)]
    t = clean_logs(spark, {"sessions": sessions, "orders": orders, "events": [("b:2:0", 0, "view", "/", 1)]})
    found = visits.restore_missing_sessions(t["sessions"], t["orders"], t["features"], t["events"])
    assert {(r.ssid, r.browser, r.browser_ssid, r.transactions, r.revenue, r.converted, r.ad) for r in found.collect()} == {
        ("a:1:200", "IE", "a:1:100", 2, 0.0, False, -3),  # as far from both: the earlier one
        ("a:3:201", "Chrome", "a:1:300", 1, 1.0, True, -3),
        ("b:2:0", "Safari", "b:1:500", 0, 0.0, False, -3),
        ("c:1:5", "Unknown", None, 1, 2.0, True, -3),
    }


def test_drift_needs_a_first_day_that_varies(spark):
    day = 86_400
    values = [(0, 0.1, 1.0), (1, 0.1, 2.0), (2, 0.1, 3.0), (day, 5.0, 9.0)]
    rows = [("a:1:0", at, 1, same, moving, 0.0, 0.0) for at, same, moving in values]
    drift = reports.feature_drift(clean_logs(spark, {"features": rows})["features"])
    got = {(r.day, r.feature): (r.shift, r.flagged, r.sd) for r in drift.collect()}
    assert got["1970-01-02", "feature1"] == (None, False, None)
    assert got["1970-01-02", "feature2"] == (7.0, True, None)
    assert got["1970-01-01", "feature2"] == (0.0, False, 1.0)


def test_queries_over_all_logs_parse_each_line_once(spark, tmp_path):
    """Made-up lines; the results come from clean rows on disk, not from the lines again."""
    key = '"st":7,"ssid":"a:1:5"'
    order, page = f'{{{key},"revenue":2.5}}', f'{{{key},"event":"view","page":"/","seq":1}}'
    lines = {"sessions": ["{"], "orders": [order], "features": ["{"], "events": [page]}
    folder = write_landing(spark, str(tmp_path), lines)
    histories, lost = journeys.session_histories(spark, folder), journeys.restore_missing_sessions(spark, folder)
    assert [(r.ssid, r.doc, [e.log for e in r.entries]) for r in histories.collect()] == [("a:1:5", 0, ["events", "orders"])]
    assert [(r.ssid, r.transactions, r.revenue) for r in lost.collect()] == [("a:1:5", 1, 2.5)]
    assert not [f for df in (histories, lost) for f in df.inputFiles() if "_log.parquet" in f]
