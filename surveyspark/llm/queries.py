"""Named jobs over a folder of corpus tables; each returns one row for each document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm import (
    byte_bpe, exact_dedup, importance_resampling, language, license_scan, mixing, near_dedup,
    secret_scan, simhash, token_files, vector_clusters, warc)
from surveyspark.sources.storage import run_dir, write_and_read
from surveyspark.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones.

    ``held_out`` marks the third that the model never sees, to measure it on.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_language_model(docs, ~held_out)
    return language.identify_language(
        docs.select("doc_id", "text", held_out.alias("held_out")), model
    ).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document; the newest (largest id) stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="max")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and return each one's place and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(
        docs, run_dir(spark, "token-ids"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts of the plain kinds, their digest, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    plain = ("assign", "access", "hex")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", secret_scan.secrets_of("text").alias("found"))
    return docs.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(found, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
          for kind in plain),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC records, read them back and return what each record holds."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), run_dir(spark, "warc"))

    def page(name: str):
        return F.expr(f"try_cast(regexp_extract({name}, ':(-?[0-9]+)>', 1) AS long)")

    records = write_and_read(warc.read_records(index).select(
        page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")), "records")
    # A revisit's payload is that of the record it refers to.
    referred = records.filter("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id")).distinct()
    stored = (
        records.filter("refers_to IS NULL").join(referred, "page_id").dropDuplicates(["page_id"])
        .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("n"),
                F.col("payload_digest").alias("d"))
    )
    return records.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "n").alias("payload_bytes"),
        F.coalesce("payload_digest", "d").alias("payload_digest"), "record_type", "refers_to")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding among 40, with its distance and the clusters' inertia."""
    return vector_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the quarter drawn by that."""
    return importance_resampling.importance_ranks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of those that almost agree."""
    return simhash.simhash_duplicates(read_table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
