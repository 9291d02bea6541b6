"""The text operators as runnable queries over a folder of Parquet tables.

``documents`` has doc_id and text, ``labels`` doc_id and toxic, ``benchmark``
item_id and text, ``pages`` page_id, url and html. The tokenizer is ``word_bpe_49k.json`` in the folder that the
environment variable TOKENIZER_DIR names; it must be there on every executor."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.collocations import collocations
from sessionlens.llm.common import Stage
from sessionlens.llm.decontamination import find_contamination
from sessionlens.llm.fingerprints import compare_with_next
from sessionlens.llm.html_text import extract_main_text
from sessionlens.llm.licenses import scan_licenses
from sessionlens.llm.near_duplicates import near_duplicates
from sessionlens.llm.packing import pack_documents
from sessionlens.llm.repeated_lines import remove_repeated_lines
from sessionlens.llm.secrets import find_secrets
from sessionlens.llm.token_store import read_token_store, write_token_store
from sessionlens.llm.toxicity import fit_toxicity, score_toxicity

#: Kinds of secrets that the digest of ``secret_spans`` covers.
DIGEST_KINDS = ("assign", "access", "hex")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and report what it holds."""
    path = Stage(spark, "token-store").folder
    write_token_store(table(spark, data_dir, "documents"), path, tokenizer_file())
    return read_token_store(spark, path)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and the next document."""
    return compare_with_next(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% or more of their three-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def repeated_runs_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return remove_repeated_lines(table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, not for training: every fifth, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the main kinds, and all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*DIGEST_KINDS))
    found = find_secrets(table(spark, data_dir, "documents"))
    return found.select("doc_id", *map(count, DIGEST_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return collocations(table(spark, data_dir, "documents"))
