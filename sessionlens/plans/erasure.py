"""Privacy erasure: the logs and clean tables without the visitors who asked to be forgotten."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import clean
from sessionlens.operators.erasure import NameSearch
from sessionlens.plans.jobs import fill_clean_tables
from sessionlens.schemas import CLEAN_COLUMNS, LOG_TABLES, UNKNOWN_BROWSER
from sessionlens.sources import storage, table_set
from sessionlens.sources.landing import read_landing, table_path


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def _can_be_added(search: NameSearch) -> bool:
    """Whether a name can be part of a text that cleaning adds: an hour label or the default browser."""
    label = F.lit("0000-00-00 00:00").contains(F.translate("piece", "123456789", "0" * 9))
    return not search.names.where(label | F.lit(UNKNOWN_BROWSER).contains(F.col("piece"))).isEmpty()


def _lines_holding(search: NameSearch, lines: DataFrame, log: str, parse_all: bool) -> DataFrame:
    """The ids of the lines whose text, or a text column of whose clean row, holds a name.

    Without escapes a clean row's texts stand in the line as they are, so only lines with
    escapes are parsed, unless ``parse_all``: for names that can be part of added texts."""
    others = lines if parse_all else lines.where(F.contains("line", F.lit("\\")))
    parsed = clean.parse_log(others.select("line_id", "line"), log)
    texts = [c for c in _text_columns(parsed) if c in CLEAN_COLUMNS[log]]
    found = search.holding(lines, ["line"], ["line_id"]).union(search.holding(parsed, texts, ["line_id"]))
    return found.distinct()


def erase_visitors(spark: SparkSession, data_dir: str, visitors: DataFrame, out_dir: str) -> DataFrame:
    """Write the four logs of ``data_dir``, and the clean tables and rejects made from them,
    without any trace of ``visitors`` (one text column).

    A line goes if its text, or a text column of its clean row, holds a listed visitor
    anywhere: in a truncated line, as part of a longer key, or in the source. Other lines
    stay as they are. All tables form one set in ``out_dir`` and become current in one step,
    after each was searched again; a run that fails or stops leaves the previous set. The
    set's folder can be read as a data folder, also by the next erasure. The set before it
    stays on disk until the run after next: delete it, and the input, to end the erasure.

    Returns per log its lines before, those erased (of them rejects), and those kept."""
    search = NameSearch(visitors)
    new = table_set.NewVersion(spark, out_dir)
    counts, parse_all = [], _can_be_added(search)
    for log, table in LOG_TABLES.items():
        lines = read_landing(spark, data_dir, log)
        found = _lines_holding(search, lines, log, parse_all).persist(StorageLevel.DISK_ONLY)
        # The lines meet the found ids once; what is written and counted is taken from this result.
        marked = lines.join(found.withColumn("erased", F.lit(True)), "line_id", "left").persist(StorageLevel.DISK_ONLY)
        try:
            storage.write_table(marked.where("erased IS NULL").select(*lines.columns), table_path(new.folder, table))
            erased, before = found.count(), marked.count()
            gone = clean.parse_log(marked.where("erased").select("line_id", "line"), log)
            rejects = gone.agg(F.count_if(F.col("reason").isNotNull())).first()[0]
        finally:
            marked.unpersist()
            found.unpersist()
        kept = read_landing(spark, new.folder, log, spread=False).count()
        if erased + kept != before:
            raise RuntimeError(f"{log}: {before} lines, but {erased} erased and {kept} kept; previous tables kept")
        counts.append((log, before, erased, rejects, kept))
    fill_clean_tables(spark, {log: read_landing(spark, new.folder, log) for log in LOG_TABLES}, new)
    for table in [*LOG_TABLES, "rejects", *(f"{t}.parquet" for t in LOG_TABLES.values())]:
        written = storage.read_table(spark, new.path(table))
        if search.occurs_in(written, _text_columns(written)):
            raise RuntimeError(f"{table} still holds a visitor to erase; previous tables kept")
    new.commit()
    return spark.createDataFrame(counts, "log string, lines long, erased long, erased_rejects long, kept long")
