"""Cleaning: raw log lines to typed clean rows and quarantined rejects.

Every landing line ends in exactly one place: a clean row when it passes all
checks, or a reject with the first reason that applies. Parsing is a narrow,
per-line projection with no shuffle, so it scales with the number of input
files and partitions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.jsonfields import Field, parse_fields
from sessionlens.functions.timefmt import hour_label
from sessionlens.schemas import (
    CLEAN_COLUMNS,
    MISSING_AD,
    REASONS,
    UNKNOWN_BROWSER,
)

# Fields of a good line of each log; names are the keys in the JSON object.
LOG_FIELDS = {
    "sessions": [
        Field("st", "epoch"),
        Field("browser", "string", required=False, default=UNKNOWN_BROWSER),
        Field("gr", "int"),
        Field("source", "string"),
        Field("ssid", "ssid"),
    ],
    "orders": [
        Field("st", "epoch"),
        Field("revenue", "number"),
        Field("ssid", "ssid"),
    ],
    "features": [
        Field("st", "epoch"),
        Field("feature4", "number"),
        Field("ad", "ad", required=False, default=MISSING_AD),
        Field("feature3", "number"),
        Field("feature2", "number"),
        Field("feature1", "number"),
        Field("ssid", "ssid"),
    ],
    "events": [
        Field("st", "epoch"),
        Field("event", "string"),
        Field("page", "string"),
        Field("seq", "long"),
        Field("ssid", "ssid"),
    ],
}


def parse_log(
    landing: DataFrame, log: str, tz: str = "UTC", keys: dict[str, str] | None = None
) -> DataFrame:
    """Every landing line with its reject ``reason`` (NULL when accepted) and
    its typed clean columns. Landing columns are kept.

    Hours are those of time zone ``tz``. ``keys`` gives the keys that the
    lines use in place of the field names of LOG_FIELDS, such as
    ``{"st": "time"}``; other fields keep theirs."""
    if log not in LOG_FIELDS:
        raise ValueError(f"unknown log {log!r}")
    fields = [replace(f, key=(keys or {}).get(f.name)) for f in LOG_FIELDS[log]]
    parsed = parse_fields(landing, fields)
    ok = F.col("reason").isNull()
    return parsed.withColumns(
        {
            "st_s": F.col("st"),
            "st_hour": F.when(ok, hour_label(F.col("st"), tz)),
            "start_hour": F.when(ok, hour_label(F.col("start_s"), tz)),
        }
    )


def _keep_when(parsed: DataFrame, condition, columns: list) -> DataFrame:
    """Rows of ``parsed`` where ``condition`` holds, projected to ``columns``.

    A plain filter on the parse result would be pushed below the parsing
    projection and re-evaluate the parser inside the predicate. Exploding a
    one-element array that is NULL for unwanted rows selects the same rows
    while parsing each line exactly once."""
    row = F.struct(*columns)
    return parsed.select(F.explode(F.when(condition, F.array(row))).alias("_row")).select(
        "_row.*"
    )


def accepted(
    parsed: DataFrame, log: str, extra: tuple[str, ...] = (), only: tuple[str, ...] | None = None
) -> DataFrame:
    """Clean rows of a parsed log, in the clean table's column order, plus
    any ``extra`` columns of the parse result (such as ``received_at``).
    With ``only``, just these columns are made, which saves the work for the others."""
    return _keep_when(parsed, F.col("reason").isNull(), [*(only or CLEAN_COLUMNS[log]), *extra])


def rejected(parsed: DataFrame, log: str) -> DataFrame:
    """Rejected lines of a parsed log: log, line_id, raw line and reason."""
    return _keep_when(
        parsed,
        F.col("reason").isNotNull(),
        [F.lit(log).alias("log"), "line_id", "line", "reason"],
    )


def cleaning_summary(parsed_by_log: dict[str, DataFrame]) -> DataFrame:
    """One row per log: lines, accepted, rejected and a count per reason.

    Each log is reduced to a single row by a global aggregate (map-side
    partial counts), and the three one-row results are unioned."""
    parts = []
    for log, parsed in parsed_by_log.items():
        reason = F.col("reason")
        aggs = [
            F.count(F.lit(1)).alias("lines"),
            F.count_if(reason.isNull()).alias("accepted"),
            F.count_if(reason.isNotNull()).alias("rejected"),
        ] + [F.count_if(reason == r).alias(r) for r in REASONS]
        parts.append(parsed.agg(*aggs).select(F.lit(log).alias("log"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
