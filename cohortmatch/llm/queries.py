"""The corpus operations applied to a folder of tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.llm import (centroids, decontaminate, jaccard_join, line_dedup, packing,
                             quality_classifier, quality_rules, ranked_search, repeats, secret_scan,
                             sentence_pieces, sharding, token_files)
from cohortmatch.session import new_work_dir
from cohortmatch.sources.tables import read_table

PRIVATE_KEY = secret_scan.Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind and where they lie."""
    docs = read_table(spark, data_dir, "documents")
    rules = (*secret_scan.BASE_RULES, PRIVATE_KEY)
    ledger = secret_scan.scan_unseen(docs, rules)
    found = secret_scan.findings(docs, rules, ledger)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(r.kind) for r in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["rank"] <= len(secret_scan.BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 token ids: one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_contamination(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2("items", 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to compressed files and read back."""
    path = f"{new_work_dir(spark, 'token-files')}/corpus"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal weight, and where a ninth would take them."""
    stored = sharding.write_shards(read_table(spark, data_dir, "documents"), [1.0] * 8)
    return stored.select(
        "doc_id", (F.octet_length("text") + 1).cast("bigint").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"), "shard",
        "slot", sharding.rendezvous_shard(F.col("doc_id"), [1.0] * 9).alias("grown_shard"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's plain quality counts and whether it passes the rules."""
    return quality_rules.rate_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat, exactly or nearly, across the corpus."""
    return line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"))


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic and low-quality documents by their words, their source and its languages."""
    return quality_classifier.rate_sites(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "labels"),
                                         host=F.col("source"), path=F.col("lang"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat anywhere."""
    left = repeats.cut_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text made from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_pieces(read_table(spark, data_dir, "documents"), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return sentence_pieces.decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's cluster and distance, with the clusters' inertia and centroids."""
    return centroids.cluster_report(*centroids.cluster_vectors(read_table(spark, data_dir, "embeddings")))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item by their words."""
    return ranked_search.search(read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "benchmark"))
