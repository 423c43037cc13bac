"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words; hashing only the marked words
makes a hit survive a changed word at any position the mask skips. All
documents' seed hashes are joined with those of the benchmark. Each hit fixes
an alignment of item and document, and the words around the hit are compared
one by one: only a stretch that mostly agrees is a leak. So a passage is found
with words changed, however long its item, while a shared phrase or chance
matches elsewhere in a long item count for nothing.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.columns import gram_hashes, plain_words
from ticketlake.session import settle

# 1: the word at this offset is hashed; 0: it may be any word.
MASKS = ("1101011", "1110101", "1011011")
# Words before and after a hit that are compared at least.
AROUND = 10


def _item_seeds(benchmark: DataFrame, masks: tuple[str, ...], shortest: int) -> tuple[DataFrame, tuple[str, ...]]:
    """Seeds of all items with the item's words around each, and the masks that documents need.

    Items shorter than the masks are hashed whole, with a mask of their length.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", plain_words("text").alias("words"))
    items = settle(items.withColumn("size", F.size("words")).where(F.col("size") >= shortest).distinct(), "benchmark_items")
    short = items.where(F.col("size") < len(masks[0]))
    whole = tuple("1" * r["size"] for r in short.select("size").distinct().orderBy("size").collect())
    seeds = gram_hashes(items.where(F.col("size") >= len(masks[0])), masks, "item_id")
    if whole:
        seeds = seeds.unionByName(gram_hashes(short, masks + whole, "item_id"))
    # Windows begin at multiples of AROUND, so that neighbouring hits share them.
    start = F.expr(f"greatest((at DIV {AROUND} - 1) * {AROUND}, 0L)").cast("int")
    around = seeds.withColumn("start", start).selectExpr(
        "item_id", "gram", "at AS item_at", "start", f"slice(hashes, start + 1, {3 * AROUND + len(masks[0])}) AS item")
    return settle(around.distinct(), "benchmark_seeds"), masks + whole


def overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, stretch: int = 16,
             percent: int = 75, shortest: int = 3, block_rows: int = 200_000) -> DataFrame:
    """Leaks as doc_id, item_id, first_word, n_words, n_same.

    A document leaks an item if, in ``stretch`` consecutive words around a hit,
    at least ``percent`` per cent agree with the item at the same offsets.
    Items of fewer words are compared as a whole; those shorter than a mask
    must stand in the document unchanged, and those of fewer than ``shortest``
    words prove nothing and take no part. ``first_word`` is where the item
    would begin in the document (negative if it hangs over), and ``n_same`` of
    ``n_words`` compared words agree at the pair's best place.

    The benchmark's seeds, each with a bounded number of words, are broadcast in
    blocks of at most ``block_rows`` rows, however many there are; every block
    meets all documents. Null texts and null ids take no part. Rows that
    repeat a doc_id count as one document.
    """
    items, all_masks = _item_seeds(benchmark, masks, shortest)
    blocks = max(1, ceil(items.count() / block_rows))

    words = docs.where("doc_id IS NOT NULL").select("doc_id", plain_words("text").alias("words"))
    seeds = gram_hashes(words, all_masks, "doc_id")
    found = None
    for block in range(blocks):
        part = items.where(F.expr(f"pmod(xxhash64(gram, item_id, item_at), {blocks}) = {block}"))
        hits = seeds.join(F.broadcast(part), "gram").selectExpr(
            "doc_id", "item_id", "at - item_at AS first_word", "start", "item",
            "slice(hashes, greatest(at - item_at + start, 0) + 1, size(item)) AS here")
        found = hits if found is None else found.unionByName(hits)
    # Each window of an alignment is compared once, however many seeds hit it.
    aligned = found.groupBy("doc_id", "item_id", "first_word", "start").agg(
        F.any_value("item").alias("item"), F.any_value("here").alias("here"))
    agreeing = aligned.withColumn("same", F.expr(
        "transform(item, (w, k) -> IF(w <=> get(here, k + least(first_word + start, 0)), 1, 0))")).withColumn(
        "n_words", F.expr(f"least({stretch}, size(item))"))
    best_stretch = ("array_max(transform(sequence(0, size(same) - n_words),"
                    " k -> aggregate(slice(same, k + 1, n_words), 0, (n, bit) -> n + bit)))")
    needed = f"IF(n_words < {len(masks[0])}, n_words, ceil(n_words * {percent} / 100))"
    leaked = agreeing.withColumn("n_same", F.expr(best_stretch)).where(f"n_same >= {needed}")
    best = leaked.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_same", (-F.col("first_word")).alias("before"), "n_words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.n_same")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    return docs.join(overlaps(docs, benchmark, **parameters).select("doc_id").distinct(), "doc_id", "left_anti")
