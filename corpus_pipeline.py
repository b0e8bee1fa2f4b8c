"""The corpus pipeline: from raw documents to token files, one stage after the other.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before
it kept and ``sf_dir`` the folder of the other tables, and returns the documents it
keeps, with all their columns; the last one returns the list of written documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, jaccard_join, mixing, token_files, toxicity
from tidemark.session import materialized, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects; empty ones stay."""
    scored = toxicity.with_toxicity(docs, toxicity.train_on_tables(spark, sf_dir), "pipeline_toxicity")
    return scored.where(f"pipeline_toxicity < {toxicity.THRESHOLD}").drop("pipeline_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    copies = jaccard_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(materialized(copies, "near_copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that repeat an item of the benchmark."""
    found = decontamination.benchmark_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(materialized(found.select("doc_id").distinct(), "benchmark_copies"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token-id files and list their documents as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_files(token_files.write_token_files(docs, run_dir(spark, "token_ids"), tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources", mix_sources),
    ("token-id output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), f"stage_{name.replace(' ', '_')}")
    return docs
