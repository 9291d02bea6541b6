"""Shared fixtures: one local Spark session and small landing folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from landing_files import write_landing


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sessionlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


# A tiny hand-made data set; every value is invented for the tests.
# 1704067200 is 2024-01-01 00:00:00 UTC.
SMALL_SESSIONS = [
    '{"st":1704067210,"browser":"Chrome","gr":1,"source":"web","ssid":"u1:1:1704067200"}',
    '{"st":1704067300,"browser":"Chrome","gr":2,"source":"web","ssid":"u1:1:1704067200"}',
    '{"st":1704070900,"browser":"Chrome","gr":2,"source":"web","ssid":"u1:1:1704067200"}',
    '{"st":1704070805,"browser":"Chrome","gr":1,"source":"web","ssid":"u2:1:1704070799"}',
    '{"st":1704070810,"gr":2,"source":"app","ssid":"u3:2:1704070800"}',
    '{"st":1704070920,"browser":"NA","gr":2,"source":"app","ssid":"u4:2:1704070900"}',
    '{"st":1704071010,"browser":"IE","gr":1,"source":"web","ssid":"u5:1:1704071000"}',
]
SMALL_ORDERS = [
    '{"st":1704067400,"revenue":10.1,"ssid":"u1:1:1704067200"}',
    '{"st":1704074500,"revenue":20.2,"ssid":"u1:1:1704067200"}',
    '{"st":1704070850,"revenue":5.0,"ssid":"u3:2:1704070800"}',
    '{"st":1704070950,"revenue":7.5,"ssid":"u4:2:1704070900"}',
    '{"st":1704070990,"revenue":-7.5,"ssid":"u4:2:1704070900"}',
    '{"st":1704071100,"revenue":40.0,"ssid":"u5:1:1704071000"}',
    '{"st":1704071200,"revenue":99.0,"ssid":"u8:1:1704071150"}',
]
SMALL_FEATURES = [
    '{"st":1704067220,"feature4":4.0,"ad":"1","feature3":3.0,"feature2":10,"feature1":1.0,"ssid":"u1:1:1704067200"}',
    '{"st":1704070820,"feature4":4.0,"ad":"1","feature3":5.0,"feature2":20,"feature1":2.0,"ssid":"u2:1:1704070799"}',
    '{"st":1704071320,"feature4":4.0,"ad":"1","feature3":7.0,"feature2":30,"feature1":3.0,"ssid":"u9:1:1704071300"}',
    '{"st":1704070930,"feature4":1.0,"ad":"-1","feature3":2.0,"feature2":50,"feature1":0.5,"ssid":"u4:2:1704070900"}',
    '{"st":1704071020,"feature4":6.0,"ad":"2","feature3":8.0,"feature2":60,"feature1":1.0,"ssid":"u5:1:1704071000"}',
    '{"st":1704071030,"feature4":6.0,"ad":"2","feature3":8.0,"feature2":60,"feature1":3.0,"ssid":"u5:1:1704071000"}',
]


@pytest.fixture(scope="session")
def small_dir(spark):
    folder = tempfile.mkdtemp(prefix="sessionlens-small-")
    return write_landing(
        spark,
        folder,
        {"sessions": SMALL_SESSIONS, "orders": SMALL_ORDERS, "features": SMALL_FEATURES},
    )
