"""Corpus jobs over the tables ``documents``, ``labels`` and ``benchmark``.

Each job applies one operator of this package to whole tables and condenses
its output to digest columns that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import (
    benchmark_leaks,
    collocations,
    hard_negatives,
    katz_model,
    license_votes,
    near_duplicates,
    quality_model,
    quality_rules,
    secret_owners,
    sentencepieces,
    simhashes,
    toxicity_model,
)
from ticketlake.llm.columns import plain_words
from ticketlake.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose 3-word shingle sets overlap by 85 per cent or more; keep the first of each group."""
    docs = read_table(spark, tables_dir, "documents")
    found = near_duplicates.near_duplicate_components(docs, width=3, percent=85)
    return found.withColumn("kept", F.expr("doc_id <=> component_id"))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests stand for the ids and the text."""
    encoded = sentencepieces.encode(read_table(spark, tables_dir, "documents"))
    return sentencepieces.decode(encoded).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def quality_rule_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the standard rule policy; the ledger row behind each verdict is included."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.STANDARD).alias("kept"), "n_lines", "n_capitals", "failed")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and where it lies."""
    return benchmark_leaks.overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document by kind and position, and how many of them look live."""
    found = secret_owners.scan(read_table(spark, tables_dir, "documents"))
    names = ", ".join(f"'{k.name}'" for k in secret_owners.KINDS)
    n_base = len(secret_owners.BASE_KINDS)

    def listed(spans: str) -> str:
        return (f"array_join(transform({spans}, "
                f"s -> concat_ws(':', get(array({names}), s.no), s.start, s.start + s.size)), ',')")

    counts = [F.expr(f"CAST(size(filter(spans, s -> s.no = {no})) AS BIGINT)").alias(f"n_{kind.name}")
              for no, kind in enumerate(secret_owners.BASE_KINDS)]
    return found.select(
        "doc_id", *counts,
        F.sha2(F.expr(listed(f"filter(spans, s -> s.no < {n_base})")), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"),
        F.expr("CAST(size(filter(spans, s -> NOT s.example)) AS BIGINT)").alias("n_live"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = license_votes.spans(docs).groupBy("doc_id").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.expr("IF(exact, CAST(first_word AS BIGINT), NULL)")).alias("first_word"),
        F.max(F.expr("IF(exact, CAST(first_word AS BIGINT), NULL)")).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.expr("IF(exact, label, NULL)"))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    sizes = docs.select("doc_id", F.size(plain_words("text")).cast("bigint").alias("n_words"))
    return sizes.join(found, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to judge the scores by."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(4) != 2)
    found = toxicity_model.score(docs, toxicity_model.train(docs, labels))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "toxic")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to judge the scores by."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(4) != 2)
    found = quality_model.score(docs, quality_model.train(docs, labels))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model; a seventh of the documents is not learned from."""
    found = katz_model.score(read_table(spark, tables_dir, "documents"), F.coalesce(_fold(7) != 2, F.lit(True)), order=2)
    return found.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def cohesive_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cohesive phrases of every language, with the counts behind their scores."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def hard_negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector. A seventh of the labels is shifted by one, as if mislabelled."""
    rows = read_table(spark, tables_dir, "embeddings")
    shifted = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.hard_negatives(shifted, F.col("vec_id") % 100 == 0)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two of 64 bits."""
    found = simhashes.simhash_components(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
