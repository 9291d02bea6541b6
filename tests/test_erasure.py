"""Erasing visitors from logs and clean tables, on made-up lines."""

import json
import os
import tempfile

import pytest

from landing_files import write_landing
from sessionlens.operators.erasure import NameSearch
from sessionlens.plans import erasure


def _event(ssid, page="/"):
    return json.dumps({"st": 1704067210, "event": "view", "page": page, "seq": 1, "ssid": ssid})


@pytest.fixture(scope="module")
def logs(spark):
    session = '{"st":1704067210,"browser":"Chrome","gr":1,"source":"%s","ssid":"%s:1:1704067200"}'
    return write_landing(
        spark,
        tempfile.mkdtemp(prefix="sessionlens-erase-"),
        {
            "sessions": [session % ("web", "ab7"), session % ("friend of ab7", "cd1"), session % ("web", "AB7"), session % ("web", "cd1")],
            "orders": [],
            "features": ['{"st":1704067210,"ssid":"ab', '{"st":1704067210,"ssid":"xab7:1:17', "", "not json"],
            # The second key is written with an escape, so only the clean row shows the visitor.
            "events": [_event("cd1:1:1704067200"), _event("ab7:1:1704067200").replace("ab7", "\\u0061b7"), _event("cd1:1:1704067200", "/é+ü")],
        },
    )


def test_long_names_are_searched_without_parsing_every_line(spark, monkeypatch):
    # Made-up keys; the last one is written with an escape.
    name, other = "0123456789abcde7", "0123456789abcde8"
    events = [_event(f"{v}:1:1704067200") for v in (name, other, other, other)] + [_event(f"{name}:1:1704067200").replace("abc", "\\u0061bc")]
    logs = write_landing(spark, tempfile.mkdtemp(prefix="sessionlens-erase-"), {"sessions": [], "orders": [], "features": [], "events": events})
    parsed, parse = [], erasure.clean.parse_log

    def counted(lines, log, *args):
        parsed.append(lines.count())
        return parse(lines, log, *args)

    monkeypatch.setattr(erasure.clean, "parse_log", counted)
    listed = spark.createDataFrame([(name,)], "visitor string")
    counts = erasure.erase_visitors(spark, logs, listed, tempfile.mkdtemp(prefix="sessionlens-erased-")).collect()
    assert tuple(counts[3]) == ("events", 5, 2, 0, 3)
    # The line with an escape, the two erased ones, and the kept ones for the clean table.
    assert sum(parsed) == 1 + 2 + 3


def test_names_in_texts_that_cleaning_adds(spark, logs):
    listed = spark.createDataFrame([("-01-01 00",)], "visitor string")
    counts = erasure.erase_visitors(spark, logs, listed, tempfile.mkdtemp(prefix="sessionlens-erased-")).collect()
    assert [r.erased for r in counts] == [4, 0, 0, 3]


def test_nobody_to_erase(spark, logs):
    nobody = spark.createDataFrame([], "visitor string")
    counts = erasure.erase_visitors(spark, logs, nobody, tempfile.mkdtemp(prefix="sessionlens-erased-")).collect()
    assert all(r.erased == 0 and r.kept == r.lines for r in counts)


def test_search_finds_names_of_any_length_and_letters(spark):
    names = ["a", "b-c", "😀x", "]^", "\\d", "longer name"]
    texts = ["", None, "A", "xa", "b-", "b-c", "😀", "1😀x2", "]", "]^", "\\d", "5", "a longer nam", "longer  name"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    search = NameSearch(spark.createDataFrame([(n,) for n in names], "name string"))
    found = {r.id for r in search.holding(rows, ["text"], ["id"]).collect()}
    assert found == {i for i, t in enumerate(texts) if t and any(n in t for n in names)}
    with pytest.raises(ValueError):
        NameSearch(spark.createDataFrame([("",)], "name string"))


def test_a_log_is_read_once_to_erase_and_count(spark, logs, monkeypatch):
    read, original = spark.sparkContext.accumulator(0), erasure.read_landing

    def counted(spark, folder, log, **options):
        lines = original(spark, folder, log, **options)
        if folder != logs or log != "sessions":
            return lines

        def seen(row):
            read.add(1)
            return row

        return spark.createDataFrame(spark.sparkContext.parallelize(lines.collect(), 1).map(seen), lines.schema)

    monkeypatch.setattr(erasure, "read_landing", counted)
    listed = spark.createDataFrame([("ab7",)], "visitor string")
    counts = erasure.erase_visitors(spark, logs, listed, tempfile.mkdtemp(prefix="sessionlens-erased-")).collect()
    assert tuple(counts[0]) == ("sessions", 4, 2, 0, 2)
    assert read.value <= 3 * 4  # two searches, of the texts and of lines with escapes, then the erasure


def test_missing_texts_stay_and_repeated_ids_of_erased_lines_stop_the_run(spark):
    # Made-up lines. A line without text holds nobody.
    def erase(rows):
        folder = write_landing(spark, tempfile.mkdtemp(prefix="sessionlens-erase-"), {"sessions": [], "orders": [], "features": []})
        events = spark.createDataFrame(rows, "line_id long, line string").selectExpr("line_id", "'f' AS file", "timestamp'2024-01-01' AS received_at", "line")
        events.write.parquet(os.path.join(folder, "event_log.parquet"))
        listed = spark.createDataFrame([("ab7",)], "visitor string")
        return erasure.erase_visitors(spark, folder, listed, tempfile.mkdtemp(prefix="sessionlens-erased-")).collect()

    gone, other = _event("ab7:1:1704067200"), _event("cd1:1:1704067200")
    assert tuple(erase([(1, gone), (2, None), (3, other), (3, other)])[3]) == ("events", 4, 1, 0, 3)
    with pytest.raises(RuntimeError, match="previous tables kept"):
        erase([(1, gone), (1, gone), (2, other)])
