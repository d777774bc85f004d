"""From raw documents to packed training tokens, stage by stage.

Each stage takes what the one before kept, as a table with the columns of ``documents``, and its result is written and
read again, so a lost executor costs at most one stage. The last stage returns the report of the token table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import decontamination, mixing, quality, simhash, token_files
from barwise.session import scratch_path, table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that rank as poor."""
    return quality.keep_good(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs, shingle=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that sources have their target shares."""
    return mixing.mixed_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token table to the shared folder and report each document from it."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_digests(spark, path)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_test_items),
    ("mixing", mix_sources),
    ("token_files", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``, with each result kept in the shared folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
