"""The corpus operators applied to the ``documents`` table of a table store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import attention_lm, bpe, importance, line_dedup, mixing, quality, secret_scan, simhash, sketch
from carelens.llm import substring_dedup, token_counts, toxicity
from carelens.llm.text import read_documents


def _file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    plan = mixing.mixing_plan(read_documents(spark, base_dir), weights=(5, 2, 1), max_repeat=3)
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "doc.source", "rate", "copies")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without line runs that an earlier document has."""
    return line_dedup.drop_repeated_lines(read_documents(spark, base_dir)).select("doc.doc_id", "text", "removed_lines")


def encoded_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every text's ids and of the text decoded from them."""
    made = bpe.round_trip(read_documents(spark, base_dir), _file("byte_bpe_50k.json", tokenizer_dir))
    return made.select("doc.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the current policy."""
    ledger = quality.quality_ledger(read_documents(spark, base_dir))
    return ledger.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.rejected("base").alias("base_failed"), (~quality.rejected("v1")).alias("kept"),
                         "failures")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its group of near-duplicates."""
    groups = simhash.near_duplicates(read_documents(spark, base_dir), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's expected severity, from a model of the labelled ones."""
    docs = read_documents(spark, base_dir)
    model = toxicity.fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return toxicity.severity(docs, model).select("doc.doc_id", "severity", "p_toxic", "toxic")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind."""
    found = secret_scan.scan_secrets(read_documents(spark, base_dir))
    counts = [secret_scan.count_of(k.name).alias(f"n_{k.name}") for k in secret_scan.KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(secret_scan.joined("known"), 256).alias("base_sha256"),
                        secret_scan.joined("spans").alias("spans"))


def attention_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability under the attention model and a word-frequency baseline."""
    return attention_lm.score(read_documents(spark, base_dir))


def document_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's sketch, compared with an edited copy and with the next document."""
    return sketch.neighbour_likeness(read_documents(spark, base_dir))


def token_totals(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    counted = token_counts.count_tokens(read_documents(spark, base_dir), _file("piece_bpe_32k.model", tokenizer_dir))
    return counted.select("doc.doc_id", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document occur earlier in passages of 20 words, and a digest of the others."""
    kept = substring_dedup.drop_repeated_passages(read_documents(spark, base_dir), width=20)
    gone = F.aggregate("removed", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc.doc_id", "n_words", gone.cast("long").alias("n_removed"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and its rank in a sample of 5 % drawn by it."""
    target = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return importance.resample(read_documents(spark, base_dir), target, percent=5, min_words=20, seed=42)
