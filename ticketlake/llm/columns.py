"""Spark SQL building blocks for text columns; no Python runs on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_PLAIN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: str) -> Column:
    """Maximal runs of characters other than ASCII white space, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")


def plain_words(text: str) -> Column:
    """Lower-case runs of ASCII letters and digits and of all non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_PLAIN), "")


def gram_hashes(rows: DataFrame, masks: tuple[str, ...], *keep: str) -> DataFrame:
    """``keep``, ``hashes``, ``at`` and ``gram``: every mask's hash at every word of ``words``.

    A mask is a text of 1 (this word is hashed) and 0 (it may be any word);
    where it would run past the last word there is no row. ``hashes`` has the
    hashes of the row's words. Only that first step walks arrays in
    expressions; the rest runs as generated code, row by row.
    """
    def gram(no: int, mask: str) -> str:
        chosen = ", ".join(f"get(hashes, at + {k})" for k, bit in enumerate(mask) if bit == "1")
        return f"IF(at + {len(mask)} <= size(hashes), xxhash64({no}, {chosen}), NULL)"
    hashed = rows.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    placed = hashed.select(*keep, "hashes", F.posexplode_outer("hashes").alias("at", "word")).drop("word")
    grams = F.array(*[F.expr(gram(no, mask)) for no, mask in enumerate(masks)])
    return placed.select(*keep, "hashes", "at", F.explode(grams).alias("gram")).where("gram IS NOT NULL")
