"""Queries over a folder of corpus tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldweave.llm import (
    common_lines,
    conversations,
    decontamination,
    language_id,
    ngram_join,
    packing,
    periodic_runs,
    personal_data,
    quality_forest,
    repeated_text,
    secret_scan,
    web_archive,
    whitening,
)
from fieldweave.sources.tables import read_table


def joined_spans(spans: Column) -> Column:
    """An array of (kind, start, end) as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations that no longer one begins with, rendered for training."""
    return conversations.maximal_conversations(read_table(spark, folder, "conversations"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word sequences."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"), n=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of each document and whether it is good enough to train on."""
    return quality_forest.quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once. A character
    that such a string cuts through shows as a replacement character in ``text``."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the fixed patterns, their digest, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined_spans(F.filter("spans", lambda s: s.kind != "literal")), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of benchmark items in documents, exact or with a few edits."""
    return decontamination.contaminated_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from the web archives written of them."""
    pages = read_table(spark, folder, "pages")
    files = web_archive.write_archives(pages, web_archive.archive_folder(pages))
    return web_archive.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the fixed patterns, their digest, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.fixed and s.kind = '{kind}')) as long) as n_{kind}") for kind in personal_data.PATTERNS),
        F.sha2(joined_spans(F.filter("spans", lambda s: s.fixed)), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, and whether it is certain enough to keep the document."""
    return language_id.identify_languages(read_table(spark, folder, "documents"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents hold."""
    docs = read_table(spark, folder, "documents")
    return common_lines.drop_common_lines(docs, common_lines.index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along their four leading principal components, each scaled to variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document, as counts, digests and the strongest run."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return periodic_runs.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
