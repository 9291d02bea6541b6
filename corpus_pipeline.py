"""Prepare a training corpus: filter, clean and pack the ``documents`` table.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's input. All stages but the last
return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.common import Stage
from sessionlens.llm.decontamination import remove_contaminated
from sessionlens.llm.near_duplicates import keep_one_of_each
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.queries import table, tokenizer_file
from sessionlens.llm.repeated_lines import remove_repeated_lines
from sessionlens.llm.toxicity import fit_toxicity, score_toxicity


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` doesn't call toxic.

    Without toxic or without clean labels all documents stay, as do those with a
    null or empty text unless most such labelled ones are toxic. Repeated rows fare alike."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    score = free_name(docs, "toxicity_score")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without later copies of repeated runs of lines; n_chars follows the text."""
    own = free_name(docs, "removed_lines_of_docs")
    cut = remove_repeated_lines(docs.withColumnRenamed("removed_lines", own))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    if "removed_lines" in docs.columns:
        cut = cut.drop("removed_lines").withColumnRenamed(own, "removed_lines")
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept below the checkpoint folder until the next is written."""
    stage = Stage(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage.keep(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
