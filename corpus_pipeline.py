"""Turn the ``documents`` table into a deduplicated, mixed and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that the next
one works on.  ``run`` applies the stages in order, writing each one's result to
the shared checkpoint folder, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import bpe, line_dedup, mixing, quality, simhash
from carelens.llm.text import read_documents
from carelens.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.keep_good(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs of 50 words or more that an earlier document has."""
    shorter = line_dedup.without_repeated_lines(docs, min_words=50)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle=4, max_bits=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the sources until their shares follow the weights."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), max_repeat=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and decode the ids again as the text that they stand for."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    made = bpe.encode(docs, path)
    return made.select("doc.doc_id", "doc.lang", "doc.source", F.size("token_ids").cast("long").alias("n_tokens"),
                       "token_ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``."""
    folder, docs = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}", read_documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
