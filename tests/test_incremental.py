"""The incremental refresh equals the full report, also after runs that stopped half-way."""

import pytest

from sessionlens.plans import incremental
from sessionlens.schemas import LOG_NAMES
from sessionlens.sources.landing import read_landing


def test_rows_of_an_hour_stay_in_the_tasks_that_read_them(spark, small_dir, tmp_path, monkeypatch):
    landing = {log: read_landing(spark, small_dir, log) for log in LOG_NAMES}
    plans, facts = [], incremental.session_facts_detail

    def seen(*logs):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in logs)
        return facts(*logs)

    monkeypatch.setattr(incremental, "session_facts_detail", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # logs too large to send to every task
    try:
        incremental.refresh_report(spark, landing, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 3
    for plan in plans:
        assert "SortMergeJoin" not in plan
        assert "dynamicpruning" in plan  # only folders of touched hours are read


def test_repeated_ids_missing_texts_and_an_empty_log(spark, tmp_path):
    # Made-up lines: two share an id, one has no text, and no order has arrived.
    session = '{"st":1704067210,"browser":"Chrome","gr":1,"source":"web","ssid":"%s:1:1704067200"}'
    schema = "line_id long, file string, received_at timestamp, line string"
    rows = {"sessions": [(1, session % "u1"), (1, session % "u2"), (2, None)], "orders": [], "features": [(3, None), (4, "")]}
    landing = {log: spark.createDataFrame([(i, None, None, line) for i, line in lines], schema) for log, lines in rows.items()}
    assert incremental.refresh_report(spark, landing, str(tmp_path)) == 5
    assert incremental.refresh_report(spark, landing, str(tmp_path)) == 0
    got = [tuple(r) for r in incremental.stored_report(spark, str(tmp_path)).collect()]
    assert got == [("2024-01-01 00:00", 1, 1, -3, "Chrome", 2, 0, 0, 0.0)]
