"""The three logs of a data folder, cleaned on the fly.

Nothing is read or parsed until an action runs; each query plan reads only
the landing columns it needs (``line_id`` and ``line``, plus ``file`` and
``received_at`` for the ingestion audits).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators.clean import accepted, parse_log, rejected
from sessionlens.operators.sessions import session_facts_detail
from sessionlens.schemas import LOG_NAMES
from sessionlens.sources.landing import read_landing, read_published_report


class CleanLogs:
    """Landing, parsed, clean and rejected rows of the logs in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._parsed: dict[str, DataFrame] = {}

    def landing(self, log: str) -> DataFrame:
        return read_landing(self.spark, self.data_dir, log)

    def parsed(self, log: str) -> DataFrame:
        if log not in self._parsed:
            self._parsed[log] = parse_log(self.landing(log), log)
        return self._parsed[log]

    def clean(self, log: str, extra: tuple[str, ...] = ()) -> DataFrame:
        return accepted(self.parsed(log), log, extra)

    def rejects(self, log: str) -> DataFrame:
        return rejected(self.parsed(log), log)

    def all_rejects(self) -> DataFrame:
        out = self.rejects(LOG_NAMES[0])
        for log in LOG_NAMES[1:]:
            out = out.unionByName(self.rejects(log))
        return out

    @property
    def sessions(self) -> DataFrame:
        return self.clean("sessions")

    @property
    def orders(self) -> DataFrame:
        return self.clean("orders")

    @property
    def features(self) -> DataFrame:
        return self.clean("features")

    @cached_property
    def facts(self) -> DataFrame:
        """One detailed fact row per de-duplicated session."""
        return session_facts_detail(self.sessions, self.features, self.orders)

    def published_report(self) -> DataFrame:
        return read_published_report(self.spark, self.data_dir)
