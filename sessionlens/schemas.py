"""Declared schemas and special values shared by every job.

Landing tables are read under a declared schema, never an inferred one.
"""

from pyspark.sql import types as T

# Landing table layout shared by the three raw logs.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Log name used in outputs -> landing table name.
LOG_TABLES = {
    "sessions": "session_log",
    "orders": "order_log",
    "features": "feature_log",
    "events": "event_log",
}
# The logs that the conversion reports are made of.
LOG_NAMES = ("sessions", "orders", "features")

PUBLISHED_REPORT_TABLE = "published_report"

# Special values of the clean and reported data.
UNKNOWN_BROWSER = "Unknown"  # session line without a browser
MISSING_AD = -2  # feature line without an ad
NO_FEATURES_AD = -3  # session without any feature line

# Reject reasons, in the order they are tried.
REASONS = ("malformed_json", "missing_field", "bad_session_key", "bad_value")

# Largest accepted epoch second: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_S = 253402300799

KEY_COLUMNS = ["ssid", "site_id", "st_s", "start_s", "st_hour", "start_hour"]

CLEAN_COLUMNS = {
    "sessions": ["line_id", *KEY_COLUMNS, "browser", "gr", "source"],
    "orders": ["line_id", *KEY_COLUMNS, "revenue"],
    "features": [
        "line_id",
        *KEY_COLUMNS,
        "ad",
        "feature1",
        "feature2",
        "feature3",
        "feature4",
    ],
    "events": ["line_id", *KEY_COLUMNS, "event", "page", "seq"],
}

REPORT_KEYS = ["start_hour", "site_id", "gr", "ad", "browser"]
REPORT_MEASURES = ["sessions", "conversions", "transactions", "revenue"]

FEATURES = ["feature1", "feature2", "feature3", "feature4"]

# Revenue is summed exactly in cents.
CENTS = T.DecimalType(38, 2)
