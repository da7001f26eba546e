"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept. All but the last return the columns of
`documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm.credentials import redact_live_secrets
from claimlens.llm.decontamination import benchmark_overlaps
from claimlens.llm.jobs import read, tokenizer_file
from claimlens.llm.language import keep_known_languages, train_languages
from claimlens.llm.near_duplicates import near_duplicates
from claimlens.llm.packing import pack_pieces, tokenised_pieces
from claimlens.operators.common import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that the labelled documents have."""
    return keep_known_languages(docs, train_languages(read(spark, sf_dir, "documents")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id."""
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold part of a benchmark item."""
    return docs.join(benchmark_overlaps(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "doc_id", "left_anti")


def without_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret that looks live."""
    return redact_live_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_pieces(tokenised_pieces(docs, tokenizer_file()))


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("without_live_secrets", without_live_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, each written as Parquet and read by the next."""
    folder = f"{work_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
