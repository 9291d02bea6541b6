"""The keyed table behind the streaming jobs: changes, replays, snapshots and stops."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from landing_files import write_landing
from sessionlens.schemas import LOG_NAMES
from sessionlens.sources.landing import read_landing
from sessionlens.streaming import jobs, state_table
from sessionlens.streaming.state_table import read_state, write_changes


def _table(spark, path):
    return {r.k: r.v for r in read_state(spark, path, "k").collect()}


def _changes(spark, rows):
    return spark.createDataFrame(list(rows.items()), "k string, v int")


def test_latest_change_wins_with_replays_and_snapshots(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sessionlens-state-"), "t")
    expected = {}
    for batch in range(7):
        rows = {f"k{i}": batch * 100 + i for i in range(batch, 20, 3)}
        for _ in range(2 if batch in (2, 5) else 1):  # a restart replays a batch
            write_changes(_changes(spark, rows), path, "k", batch, compact_every=3)
        expected |= rows
        assert _table(spark, path) == expected
    changed = os.listdir(os.path.join(path, "changes", "_batch=6"))
    assert sum(f.endswith(".parquet") for f in changed) <= 4  # a batch writes its own rows only


def test_stopped_snapshot_changes_nothing(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="sessionlens-state-"), "t")
    write_changes(_changes(spark, {"a": 1, "b": 2}), path, "k", 0)

    def stop(self):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(state_table.table_set.NewVersion, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            write_changes(_changes(spark, {"a": 3}), path, "k", 1, compact_every=2)
    assert _table(spark, path) == {"a": 3, "b": 2}
    write_changes(_changes(spark, {"a": 3}), path, "k", 1, compact_every=2)
    assert _table(spark, path) == {"a": 3, "b": 2}


def test_rows_of_all_batches_are_merged_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sessionlens-state-"), "t")

    def summed(rows):
        return rows.groupBy("k").agg(F.sum("v").cast("int").alias("v"))

    expected = {}
    for batch in range(7):
        rows = {f"k{i}": batch * 100 + i for i in range(batch, 20, 3)}
        for _ in range(2 if batch in (2, 5) else 1):  # a restart replays a batch
            write_changes(_changes(spark, rows), path, "k", batch, compact_every=3, merge=summed)
        expected = {k: expected.get(k, 0) + rows.get(k, 0) for k in expected | rows}
        assert {r.k: r.v for r in read_state(spark, path, "k", summed).collect()} == expected


def test_carts_of_a_visit_are_merged_over_batches(spark):
    # Made-up events: one visit buys in a later batch, the other repeats a cart event and adds one.
    def lines(rows):
        event = '{"st":%d,"event":"%s","page":"/","seq":%d,"ssid":"%s:1:0"}'
        return [event % (st, kind, seq, visit) for visit, st, kind, seq in rows]

    root = tempfile.mkdtemp(prefix="sessionlens-carts-")
    batches = [[("a", 1, "cart", 1), ("b", 1, "cart", 1)], [("a", 2, "purchase", 2), ("b", 1, "cart", 1), ("b", 3, "cart", 2)]]
    for i, rows in enumerate(batches):
        folder = write_landing(spark, os.path.join(root, f"part{i}"), {"events": lines(rows)})
        read_landing(spark, folder, "events").write.mode("append").parquet(os.path.join(root, "feed"))
        jobs.cart_stream(spark, os.path.join(root, "feed"), os.path.join(root, "carts"), os.path.join(root, "checkpoint"))
    left = jobs.abandoned_carts_table(spark, os.path.join(root, "carts")).collect()
    assert [tuple(r) for r in left] == [("b:1:0", 1, 2, 3, 3)]
    assert not os.path.exists(os.path.join(root, "checkpoint", "state"))


def test_ingest_counts_add_up_over_batches_without_state(spark, small_dir):
    root = tempfile.mkdtemp(prefix="sessionlens-ingest-")
    feeds = {log: os.path.join(root, "feed", log) for log in LOG_NAMES}
    landed = {log: read_landing(spark, small_dir, log) for log in LOG_NAMES}
    for part in range(2):  # lines of the same hour land in different batches
        for log, feed in feeds.items():
            landed[log].where(f"line_id % 2 = {part}").write.mode("append").parquet(feed)
        jobs.ingest_monitor_stream(spark, feeds, os.path.join(root, "monitor"), os.path.join(root, "checkpoint"))
    rows = jobs.ingest_monitor_table(spark, os.path.join(root, "monitor")).collect()
    assert len({(r.log, r.arrival_hour) for r in rows}) == len(rows)
    assert all(r.accepted + r.rejected == r.lines for r in rows)
    for log, lines in landed.items():
        assert sum(r.lines for r in rows if r.log == log) == lines.count()
    assert not os.path.exists(os.path.join(root, "checkpoint", "state"))


def test_hours_are_final_behind_the_watermark(spark):
    # Made-up sessions, by start hour and minute; each inner list lands as one batch.
    def line(visitor, hour, minute=0):
        start = 1704067200 + hour * 3600 + minute * 60
        return '{"st":%d,"browser":"Chrome","gr":1,"source":"web","ssid":"%s:1:%d"}' % (start, visitor, start)

    root = tempfile.mkdtemp(prefix="sessionlens-hourly-")
    batches = [
        [line("a", 0), line("a", 0), line("b", 1), line("c", 2, 20), line("d", 8, 30)],  # watermark 02:30: hours 0 and 1 are final
        [line("a", 0), line("late", 1), line("late", 2, 10), line("c", 2, 20), line("e", 2, 40), line("f", 9)],  # 03:00: hour 2 is
        [line("late", 2, 50), line("g", 3, 10)],  # nothing new is
    ]
    found = []
    for i, rows in enumerate(batches):
        folder = write_landing(spark, os.path.join(root, f"part{i}"), {"sessions": rows})
        read_landing(spark, folder, "sessions").write.mode("append").parquet(os.path.join(root, "feed"))
        jobs.hourly_sessions_stream(spark, os.path.join(root, "feed"), os.path.join(root, "hourly"), os.path.join(root, "checkpoint"))
        found.append([(r.start_hour[11:13], r.sessions) for r in jobs.hourly_sessions_table(spark, os.path.join(root, "hourly")).collect()])
    assert found == [[("00", 1), ("01", 1)], [("00", 1), ("01", 1), ("02", 2)], [("00", 1), ("01", 1), ("02", 2)]]
    assert not os.path.exists(os.path.join(root, "checkpoint", "state"))
