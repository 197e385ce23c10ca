"""One function ``(spark, base_dir)`` per corpus query, each over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    exact_copies, fingerprints, importance, language, metric_join, packing, personal, perspectives, phrases, repeats, secrets, tiling, warc,
)
from vigil.session import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, in order or rearranged, with the share of the item they cover."""
    return tiling.contaminated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that links of at least 85 % common 4-word shingles connect."""
    return metric_join.near_copies(_table(spark, base_dir, "documents"), n=4, percent=85)


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document, and which of them only few owners hold."""
    return secrets.secret_report(_table(spark, base_dir, "documents"))


def exact_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.copy_report(_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, with a checksum of each piece's ids."""
    pieces = packing.packed_pieces(_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def conversations_by_perspective(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant."""
    return perspectives.perspectives(_table(spark, base_dir, "conversations"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of at least 50 words that several documents share."""
    return repeats.repeated_passages(_table(spark, base_dir, "documents"))


def languages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~language.is_held_out()))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", language.is_held_out().alias("held_out"), "lang_pred", "score")


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in every document, also in spellings that patterns miss."""
    docs = _table(spark, base_dir, "documents")
    return personal.personal_report(docs, personal.train(docs))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    return warc.archive_round_trip(_table(spark, base_dir, "pages"))


def fingerprint_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits from link to link."""
    return fingerprints.near_copies(_table(spark, base_dir, "documents"), n=3, budget=3)


def documents_like_the_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the word distribution of the benchmark, among all documents with their scores."""
    return importance.resampled(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), percent=10, least_words=20)


def collocations_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of up to four words in each language whose words belong together most."""
    return phrases.collocations(_table(spark, base_dir, "documents"), most_words=4, least=30, top=2000)
