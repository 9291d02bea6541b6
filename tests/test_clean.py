"""Line-level cleaning rules, on lines made up for the tests."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from landing_files import write_landing
from sessionlens.functions.jsonfields import plain_values
from sessionlens.operators import clean
from sessionlens.plans.inputs import CleanLogs
from sessionlens.schemas import LOG_TABLES
from sessionlens.sources.landing import read_landing

GOOD_SESSION = '{"st":1704067210,"browser":"Chrome","gr":1,"source":"web","ssid":"u1:1:1704067200"}'

SESSION_CASES = [
    # (line, expected reason or None, expected browser when accepted)
    (GOOD_SESSION, None, "Chrome"),
    ('{"ssid":"u1:1:1704067200","gr":1,"source":"web","st":1704067210,"browser":"IE "}', None, "IE "),
    ('{"st": 1704067210, "gr": 2, "source": "a,b", "ssid": "u1:1:1704067200"}', None, "Unknown"),
    ('{"st":1704067210,"gr":2,"source":"browser","ssid":"u1:1:1704067200"}', None, "Unknown"),
    ('{"st":1704067210,"browser":null,"gr":2,"source":"x","ssid":"u1:1:1704067200"}', None, "Unknown"),
    ('{"st":1704067210,"browser":"Unknown","gr":2,"source":"x","ssid":"u1:1:1704067200"}', None, "Unknown"),
    ("", "malformed_json", None),
    ("   ", "malformed_json", None),
    ('{"st":1,', "malformed_json", None),
    ("HTTP/1.1 502 Bad Gateway", "malformed_json", None),
    ("[1,2]", "malformed_json", None),
    ('{"st":1704067210} trailing', "malformed_json", None),
    (GOOD_SESSION * 2, "malformed_json", None),
    (f"{GOOD_SESSION},{GOOD_SESSION}", "malformed_json", None),
    (GOOD_SESSION + " junk }", "malformed_json", None),
    (GOOD_SESSION + "] }", "malformed_json", None),
    (GOOD_SESSION.replace('"', "'"), "malformed_json", None),
    (GOOD_SESSION.replace(':1704067200"', ':1704067200\\n"'), "bad_session_key", None),
    ('{"st":1704067210,"gr":1,"source":"web"}', "missing_field", None),
    ('{"st":null,"was":1704067210,"gr":1,"source":"web","ssid":"u1:1:1704067200"}', "missing_field", None),
    ('{"ST":1704067210,"gr":1,"source":"web","ssid":"u1:1:1704067200"}', "missing_field", None),
    ('{"st":1704067210,"gr":1,"source":"web","ssid":"u1:1"}', "bad_session_key", None),
    ('{"st":1704067210,"gr":1,"source":"web","ssid":"u1:x:5"}', "bad_session_key", None),
    ('{"st":1704067210,"gr":1,"source":"web","ssid":"u1:1:5:9"}', "bad_session_key", None),
    ('{"st":1704067210,"gr":1,"source":"web","ssid":42}', "bad_session_key", None),
    ('{"st":99999999999999999,"gr":1,"source":"web","ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":"1704067210","gr":1,"source":"web","ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":1704067210.0,"gr":1,"source":"web","ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":-5,"gr":1,"source":"web","ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":1704067210,"gr":"1","source":"web","ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":1704067210,"gr":1,"source":7,"ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":1704067210,"gr":1,"source":"web","ssid":"u1:1:-5"}', "bad_value", None),
    ('{"st":1704067210,"gr":{"a":1,"b":2},"source":"web","ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":1704067210,"browser":["IE","x"],"gr":1,"source":"web","ssid":"u1:1:1704067200"}', "bad_value", None),
    ('{"st":1704067210,"gr":1,"source":"web","ssid":"u1:1:1704067200","extra":{"a":[1,2]}}', None, "Unknown"),
]

ORDER_CASES = [
    ('{"st":1704067400,"revenue":10.1,"ssid":"u1:1:1704067200"}', None),
    ('{"st":1704067400,"revenue":0,"ssid":"u1:1:1704067200"}', None),
    ('{"st":1704067400,"revenue":-7.5,"ssid":"u1:1:1704067200"}', None),
    ('{"st":1704067400,"revenue":NaN,"ssid":"u1:1:1704067200"}', "bad_value"),
    ('{"st":1704067400,"revenue":Infinity,"ssid":"u1:1:1704067200"}', "bad_value"),
    ('{"st":1704067400,"revenue":NaN}', "missing_field"),
    ('{"st":1704067400,"revenue":NaN,"ssid":"u1:1:1704067200"} {}', "malformed_json"),
    ('{"st":1704067400,"revenue":NaN,"ssid":"u1:1:1704067200"},{}', "malformed_json"),
    ('{"st":1704067400,"revenue":NaN,"ssid":"u1:1"}', "bad_session_key"),
    ('{"st":1704067400,"revenue":"10.1","ssid":"u1:1:1704067200"}', "bad_value"),
]

FEATURE_BASE = '"st":1704067220,"feature4":4.0,{ad}"feature3":3.0,"feature2":54,"feature1":1.0,"ssid":"u1:1:1704067200"'
FEATURE_CASES = [
    ('"ad":"-1",', None, -1, True),
    ('"ad":-1,', None, -1, True),
    ('"ad":"+3",', None, 3, True),
    ("", None, -2, False),
    ('"ad":null,', None, -2, False),
    ('"ad":"-2",', None, -2, True),
    ('"ad":"x",', "bad_value", None, None),
    ('"ad":"1.0",', "bad_value", None, None),
    ('"ad":1.5,', "bad_value", None, None),
    ('"ad":" 1",', "bad_value", None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    folder = tempfile.mkdtemp(prefix="sessionlens-clean-")
    write_landing(
        spark,
        folder,
        {
            "sessions": [c[0] for c in SESSION_CASES],
            "orders": [c[0] for c in ORDER_CASES],
            "features": ["{" + FEATURE_BASE.format(ad=c[0]) + "}" for c in FEATURE_CASES],
        },
    )
    logs = CleanLogs(spark, folder)
    return {log: logs.parsed(log).orderBy("line_id").collect() for log in ("sessions", "orders", "features")}


def test_session_reasons(parsed):
    for row, (line, reason, browser) in zip(parsed["sessions"], SESSION_CASES):
        assert row.line == line
        assert row.reason == reason, line
        if reason is None:
            assert row.browser == browser, line


def test_session_values(parsed):
    row = parsed["sessions"][2]
    assert (row.ssid, row.site_id, row.st_s, row.start_s, row.gr, row.source) == (
        "u1:1:1704067200", 1, 1704067210, 1704067200, 2, "a,b"
    )
    assert (row.st_hour, row.start_hour) == ("2024-01-01 00:00", "2024-01-01 00:00")


def test_order_reasons(parsed):
    for row, (line, reason) in zip(parsed["orders"], ORDER_CASES):
        assert row.reason == reason, line
    assert [r.revenue for r in parsed["orders"][:3]] == [10.1, 0.0, -7.5]


def test_feature_ads(parsed):
    for row, (_, reason, ad, given) in zip(parsed["features"], FEATURE_CASES):
        assert row.reason == reason
        if reason is None:
            assert (row.ad, row.ad_given, row.feature2) == (ad, given, 54.0)


def test_rows_plus_rejects_equal_lines(spark, small_dir):
    logs = CleanLogs(spark, small_dir)
    for log in ("sessions", "orders", "features"):
        lines = logs.landing(log).count()
        assert logs.clean(log).count() + logs.rejects(log).count() == lines


@pytest.mark.parametrize("log", list(LOG_TABLES))
def test_cleaning_compiles(spark, small_dir, capsys, log):
    """The JVM runs generated methods of more than 8000 bytes uncompiled, many times slower."""
    lines = read_landing(spark, small_dir, "sessions", spread=False)
    clean.accepted(clean.parse_log(lines, log), log).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_plain_lines_are_read_at_once_and_like_the_others(spark):
    """A space before an object takes a line off the short way, and must change nothing."""
    text = '"ssid":"0a:1:1709683207"'
    numbers = ["1", "-7", "0", "-0", "-0.0", "-0.5", "4e-05", "6.477764", "01", "1.", "123456789012345678901", '"1"', "null", "NaN"]
    lines = [f'{{"st":1709683300,"revenue":{n},{text}}}' for n in numbers]
    lines += [
        f'{{{text}, "revenue": 2.5, "st": 5}}',
        f'{{"st":1,"st":2,{text}}}',
        f'{{"st":1,"revenue":1,"revenue":2,{text}}}',
        f'{{"st":1,"revenue":1,{text},}}',
        f',"st":1,"revenue":1,{text}}}',
        f'{{"st":1,"revenue":1,{text}}} 1',
        '{"st":1,"revenue":1,"ssid":"a\tb:1:2"}',
        '{"st":1,"revenue":1,"ssid":"é:1:2"}',
        '{"st":1,"revenue":1,"ssid":"a:1:99999999999999"}',
        '{"st":1.0,"revenue":1,"ssid":"a:1:2"}',
    ]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    got = clean.parse_log(rows, "orders").drop("line").orderBy("line_id").collect()
    spaced = rows.withColumn("line", F.concat(F.lit(" "), "line"))
    assert [str(r) for r in got] == [str(r) for r in clean.parse_log(spaced, "orders").drop("line").orderBy("line_id").collect()]

    quick = plain_values("line", clean.LOG_FIELDS["orders"])[0].isNotNull()
    assert {lines[0], lines[5], lines[7], lines[14]} <= {r.line for r in rows.where(quick).collect()}

    # An optional field may lack; then none of the others may come twice.
    rest = f'"feature4":1,"feature3":1,"feature2":1,"feature1":1.5,{text}}}'
    lines = [f'{{"st":1,{rest}', f'{{"st":1,"ad":"2",{rest}', f'{{"st":1,"ad":2,{rest}', f'{{"st":1,"st":1,{rest}', f'{{"st":1,"ad":"x",{rest}']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    got = [(r.reason, r.ad if r.reason is None else None) for r in clean.parse_log(rows, "features").orderBy("line_id").collect()]
    spaced = rows.withColumn("line", F.concat(F.lit(" "), "line"))
    assert got == [(r.reason, r.ad if r.reason is None else None) for r in clean.parse_log(spaced, "features").orderBy("line_id").collect()]
    assert got[:3] == [(None, -2), (None, 2), (None, 2)] and got[3][0] and got[4][0] == "bad_value"
