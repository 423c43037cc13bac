"""Patterns across tickets: problems reported twice, and tags that go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.versions import LAST_UPDATE_TS, valid_id, with_last_update
from ticketlake.plans.tickets import ticket_current_state_frame
from ticketlake.session import settle
from ticketlake.sources import tables

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Keeps a share computed in floating point from missing a count that just reaches it.
SLACK = 1e-9


def similar_pairs(items: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of ``items`` (id, scopes, words) with a common scope and similar word sets: id, other_id, similarity.

    Similarity is the share of common words in all words of the two. An item's
    words are put in order of how rare they are. Two items as similar as asked
    for must then meet in one of the first ``n - ceil(min_similarity * n) + 1``
    words of both, so only these rarest words are joined on, within a scope;
    frequent words bring hardly anything together.
    """
    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    ranked = items.select("id", F.explode("words").alias("word")).join(counts, "word").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    n = F.size("ranked")
    prefix = F.expr("transform(ranked, r -> r.word)")
    first = F.slice(prefix, F.lit(1), (n - F.ceil(n * F.lit(min_similarity) - SLACK) + 1).cast("int"))
    keyed = settle(items.join(ranked.select("id", first.alias("first")), "id").select(
        "id", "words", F.size("words").alias("n"), F.explode("scopes").alias("scope"), "first").select(
        "id", "words", "n", "scope", F.explode("first").alias("word")), "rare_words")

    other = keyed.select("scope", "word", *[F.col(c).alias(f"other_{c}") for c in ("id", "words", "n")])
    met = keyed.join(other, ["scope", "word"]).where("id < other_id").where(
        F.least("n", "other_n") >= F.greatest("n", "other_n") * F.lit(min_similarity) - SLACK)
    common = F.size(F.array_intersect("words", "other_words"))
    scored = met.select("id", "other_id", (common / (F.col("n") + F.col("other_n") - common)).alias("similarity"))
    return scored.where(F.col("similarity") >= min_similarity).distinct()


def duplicate_ticket_subjects(spark: SparkSession, tables_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of tickets that share a client and have similar subjects.

    ``min_similarity`` is above 0. Subjects without words pair with nothing.
    """
    versions = with_last_update(tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select(
        "seq", "id", "lastUpdate", "subject", F.col("clients.id").alias("clients"))).where(valid_id())
    newest = latest_per_key(versions, "id", [LAST_UPDATE_TS, "seq"], ["subject", "clients"])
    words = F.array_distinct(F.regexp_extract_all(F.lower("subject"), F.lit(WORD), F.lit(0)))
    items = newest.select("id", F.array_distinct(F.array_compact("clients")).alias("scopes"), words.alias("words"))
    return similar_pairs(settle(items.where("size(words) > 0 AND size(scopes) > 0"), "ticket_words"), min_similarity)


def tag_associations(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Rules that predict one tag of a ticket from its others.

    One row per tag in each set of tags that at least ``min_share`` of all
    tickets carry. Frequent sets come from Spark's FP-growth; their number, and
    that of the frequent tags it keeps on the driver, is bounded by the share,
    not by the number of tickets.
    """
    tags = F.array("tag1", "tag2", "tag3", "tag4", "tag5")
    state = ticket_current_state_frame(spark, tables_dir)
    baskets = settle(state.select(F.array_distinct(F.array_remove(F.array_compact(tags), "")).alias("items")), "ticket_tags")
    total = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=max(min_share - SLACK, 0.0)).fit(baskets)
    sets = settle(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("tickets")).where(
        F.col("tickets") / F.lit(max(total, 1)) >= min_share), "frequent_tags")
    rules = sets.where("size(items) > 1").select("items", "tickets", F.explode("items").alias("consequent")).withColumn(
        "others", F.array_remove("items", F.col("consequent")))
    having = sets.select(F.col("items").alias("others"), F.col("tickets").alias("having"))
    alone = sets.where("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("tickets").alias("alone"))
    confidence = F.col("tickets") / F.col("having")
    return rules.join(having, "others").join(alone, "consequent").select(
        F.array_join("others", ",").alias("antecedent"), "consequent", "tickets", confidence.alias("confidence"),
        (confidence / (F.col("alone") / F.lit(total))).alias("lift"))
