"""Small landing tables for tests."""

import os
from datetime import datetime, timedelta, timezone

from sessionlens.schemas import LANDING_SCHEMA, LOG_TABLES


def write_landing(spark, folder: str, logs: dict[str, list[str]]) -> str:
    """Write landing tables holding the given raw lines, one table per log.

    Line ids count up from 1 across all logs; arrival times are one second
    apart from 2024-01-01 00:00 UTC."""
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    line_id = 0
    for log, lines in logs.items():
        rows = []
        for i, line in enumerate(lines):
            line_id += 1
            rows.append((line_id, f"landing/{log}/dt=2024-01-01/c1-00.jsonl", base + timedelta(seconds=line_id), line))
        df = spark.createDataFrame(rows, LANDING_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{LOG_TABLES[log]}.parquet"))
    return folder
