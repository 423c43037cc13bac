"""Phrases whose words stand together more often than chance would have it.

Only one kind of window is counted: at every word, up to ``LONGEST`` words of
its piece. A phrase of any length starts as many windows as it occurs, so a
ROLLUP over the window's columns gives the counts of all shorter phrases, and
no other n-gram is ever listed.

Few windows are worth their five words. A phrase cannot be more frequent than
any pair of neighbours in it, so pairs are counted first, as 64-bit hashes, and
a window ends before the first pair that is too rare. The frequent pairs reach
the tasks as a bitmap of fixed size: where two pairs share a bit, a window may
be longer than needed, which changes no count that matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.tokens import mix, word_hashes
from ticketlake.session import settle, ship_package

LONGEST = 5
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
NO_LANG = "und"
BITMAP_BITS = 26
BATCH_BYTES = 8 << 20
# Ends a piece: no phrase reaches across.
PIECE_END = r"[.,;:!?\x0A-\x0D]"
_RADIX = np.uint64(0x9E3779B97F4A7C15)


def _pieces(docs: DataFrame) -> DataFrame:
    """(mark, lang, piece) of every text; ``mark`` is the language as a number."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG))
    return docs.select(F.xxhash64(lang).alias("mark"), lang.alias("lang"),
                       F.explode(F.split(F.col("text").cast("string"), PIECE_END)).alias("piece"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches joined to larger ones, so that more repeated windows meet."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _pairs(marks: pa.Array, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word in its language, and of the pair it starts; 0 where its piece ends."""
    own = mix(words + np.repeat(marks.to_numpy().view(np.uint64), np.diff(bounds)) * _RADIX)
    pairs = np.zeros(len(words), np.uint64)
    pairs[:-1] = mix(own[:-1] * _RADIX + own[1:]) | np.uint64(1)
    pairs[bounds[1:][bounds[1:] > 0] - 1] = 0
    return own, pairs


def frequent_pairs(pieces: DataFrame, least: int) -> np.ndarray:
    """Bitmap over the hashes of all pairs of neighbouring words that occur ``least`` times in a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            pairs = _pairs(batch.column(0), *word_hashes(batch.column(1)))[1]
            found, n = np.unique(pairs[pairs != 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["pair", "n"])

    frequent = pieces.select("mark", "piece").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = frequent.selectExpr(f"shiftrightunsigned(pair, {64 - BITMAP_BITS}) AS bit").groupBy(
        F.expr("shiftright(bit, 6)").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits"))
    found = bits.toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _reach(pairs: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """How many words the window at each word has: as long as its pairs are frequent, ``LONGEST`` at most."""
    bit = pairs >> np.uint64(64 - BITMAP_BITS)
    joined = (pairs != 0) & (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    reach = np.ones(len(pairs), np.int64)
    for _ in range(LONGEST - 1):
        reach[:-1] = np.where(joined[:-1], np.minimum(reach[1:] + 1, LONGEST), 1)
    return reach


def window_counts(pieces: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """lang, w1 ... w5 and n: how often each window occurs. A shorter window is filled up with ''."""
    shared = pieces.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            words, bounds = word_hashes(batch.column(2))
            own, pairs = _pairs(batch.column(0), words, bounds)
            reach = _reach(pairs, shared.value)
            keys = own.copy()
            for k in range(1, LONGEST):
                longer = np.flatnonzero(reach > k)
                keys[longer] = mix(keys[longer] * _RADIX + own[longer + k])
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            order = np.argsort(first)
            first, n = first[order], n[order]
            rows = np.searchsorted(bounds, first, side="right") - 1
            columns, row, split = [[] for _ in WORDS], -1, []
            for at, i, size in zip((first - bounds[rows]).tolist(), rows.tolist(), reach[first].tolist()):
                if i != row:
                    row, split = i, batch.column(2)[i].as_buffer().to_pybytes().lower().split()
                window = split[at:at + size]
                for column, word in zip(columns, window + [b""] * (LONGEST - size)):
                    column.append(word)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).take(pa.array(rows)), *[pa.array(c, pa.binary()).cast(pa.string()) for c in columns],
                 pa.array(n)], names=["lang", *WORDS, "n"])

    ddl = ", ".join(["lang string", *[f"{w} string" for w in WORDS], "n bigint"])
    return pieces.select("mark", "lang", "piece").mapInArrow(count, ddl).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of all phrases that occur ``least`` times, and (lang, n) with all words."""
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f")).where("lang IS NOT NULL")
    # Columns that the ROLLUP summed over are null; the phrase is what it grouped by.
    kept = sums.select("lang", F.array_compact(F.array(*WORDS)).alias("phrase"), "f").withColumn("words", F.size("phrase"))
    kept = settle(kept.where((F.col("f") >= least) | (F.col("words") == 0)), "phrases")
    totals = kept.where("words = 0").select("lang", F.col("f").alias("n"))
    return kept.where("words > 0 AND NOT array_contains(phrase, '')"), totals


def collocations(docs: DataFrame, least: int = 100, percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, most cohesive first.

    Reads lang and text. Texts are lower-cased (A-Z) and cut into pieces at
    punctuation and line ends; words are what spaces and tabs separate. A
    phrase that occurs ``a`` times, ``least`` or more, is scored at each place
    it can be cut in two: ``floor(1000 * a * n / (l * r))``, with ``l`` and
    ``r`` the counts of its parts and ``n`` all words of the language. The
    lowest score counts (on ties, the first cut). Phrases inside a longer one
    that occurs at least ``percent`` per cent as often are left out.

    Null, empty and blank texts have no words; rows without a language count
    as ``und``; repeated rows count as often as they occur. An empty table
    gives no rows. Returns lang, rank, phrase, a, l, r, n and score.
    """
    ship_package(docs.sparkSession)
    pieces = _pieces(docs)
    windows = window_counts(pieces, frequent_pairs(pieces, least))
    phrases, totals = phrase_counts(windows, least)
    several = phrases.where("words > 1").withColumnRenamed("f", "a")

    shorter = several.select("lang", F.explode(F.array(
        F.expr("slice(phrase, 1, words - 1)"), F.expr("slice(phrase, 2, words - 1)"))).alias("phrase"), F.col("a").alias("longer"))
    inside = shorter.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    open_ended = several.join(inside, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * longer < {percent} * a").drop("longer")

    cuts = open_ended.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumns({
        "left": F.expr("slice(phrase, 1, cut)"), "right": F.expr("slice(phrase, cut + 1, words)")})
    parts = phrases.select("lang", "phrase", "f")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"phrase": side, "f": count}), ["lang", side])
    # Decimals, as the products may pass 64 bits.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0))) div"
                   " (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    listed = lowest.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "least.l", "least.r", "n", "least.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
