"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of (spark, docs, tables_dir) and works on everything
its predecessor kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm import benchmark_leaks, near_duplicates, secret_owners, sentencepieces, toxicity_model
from ticketlake.session import settle
from ticketlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity_model.without_toxic(docs, toxicity_model.train(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return near_duplicates.one_per_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with live-looking secrets cut out of their texts."""
    return secret_owners.redact(docs).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id and token ids of every document."""
    return sentencepieces.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each one keeps is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name)
    return docs
