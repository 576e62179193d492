"""Jobs that apply the operators to the landed tables with production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, fill_in_middle, licenses, line_dedup, near_duplicates, packing, quality, repeated_spans, sharding,
                            toxicity, vector_codes, vector_duplicates, warc)
from marketlens.session import work_dir
from marketlens.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document; the model is fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_severity(docs, table(spark, data_dir, "labels"))
    return toxicity.severity(docs, model).select("doc_id", "expected_severity", "severity_grade", "toxic")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in the benchmark, and the items they come from."""
    found = decontamination.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated", "matches")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of the permitted lengths."""
    return packing.pack(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = work_dir(spark, "web_archives")
    files = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, files, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones hold."""
    return line_dedup.deduplicate_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed")


def vector_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return vector_duplicates.vector_duplicates(table(spark, data_dir, "embeddings"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families and notices of every document."""
    docs = table(spark, data_dir, "documents")
    return licenses.license_paragraphs(docs, licenses.fit_licenses(docs))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    left = repeated_spans.remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte code and error of every embedding."""
    codes, books = vector_codes.learn_codes(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    judged = quality.judge_quality(table(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"quality.measures.{c}") for c in counts], "quality.base_failed", "quality.kept", "quality.failed")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged to fill in its middle, with digests of the output and of the text rebuilt from it."""
    rearranged = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return fill_in_middle.restore_texts(rearranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
