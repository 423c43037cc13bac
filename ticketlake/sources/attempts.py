"""Requests to the ticket API, recorded try by try.

``listing_attempts`` and ``detail_attempts`` hold one row per try: which page
or ticket it asked for, the number of the try, and the status that came back
(null when nothing did). What a run made of them is decided here, by
aggregation: a client repeats a request until it is answered, refused, or has
used up its tries. Rows of tries beyond that point don't count, so the same
recording can be read under another limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.operators.versions import valid_id

MAX_TRIES = 5
ANSWERED = 200
# Refusals that may pass: request timeout, too early, too many requests.
PASSING_REFUSALS = (408, 425, 429)

PAGE = ["slice_start", "skip"]
TICKET = ["ticket_id"]


def is_final(status: str = "http_status") -> Column:
    """Whether asking again is pointless: an answer, or a refusal that stays."""
    s = F.col(status)
    return F.coalesce((s < 500) & ~s.isin(*PASSING_REFUSALS), F.lit(False))


def made_tries(attempts: DataFrame, request: Sequence[str], limit: int = MAX_TRIES) -> DataFrame:
    """The rows of ``attempts`` that a client with at most ``limit`` tries per request makes.

    A request has few tries, so the window never holds much.
    """
    first_final = F.min(F.when(is_final(), F.col("attempt"))).over(Window.partitionBy(*request))
    last = F.least(F.lit(limit), first_final)
    return attempts.withColumn("_last", last).where(F.col("attempt") <= F.col("_last")).drop("_last")


def outcomes(made: DataFrame, request: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per request: ``tries``, and the ``keep`` columns of its last try."""
    last = F.max_by(F.struct(*keep), F.struct("attempt", "request_id"))
    found = made.groupBy(*request).agg(F.count("*").alias("tries"), last.alias("_last"))
    return found.select(*request, "tries", *[F.col(f"_last.{c}").alias(c) for c in keep])


def page_outcomes(made: DataFrame) -> DataFrame:
    """What became of every page of every slice, up to the slice's first empty page.

    A page that failed for good does not end its slice: the pages behind it count.
    """
    pages = outcomes(made, PAGE, ["slice_end", "page_size", "http_status", "ids"])
    empty = (F.col("http_status") == ANSWERED) & (F.size("ids") == 0)
    ends = pages.where(empty).groupBy("slice_start").agg(F.min("skip").alias("_end"))
    within = F.col("_end").isNull() | (F.col("skip") <= F.col("_end"))
    return pages.join(ends, "slice_start", "left").where(within).drop("_end")


def listed_entries(pages: DataFrame) -> DataFrame:
    """One row per valid id of an answered page, and one without id per page that failed."""
    failed = F.coalesce(F.col("http_status") != ANSWERED, F.lit(True))
    entries = pages.select("slice_start", "slice_end", "skip", "tries", "http_status", failed.alias("failed"),
                           F.posexplode_outer(F.when(~failed, F.col("ids"))).alias("_pos", "_entry"))
    rows = entries.select("slice_start", "slice_end", "skip", (F.col("_pos") + 1).cast("int").alias("position"),
                          F.col("_entry.id").alias("id"), "tries", "http_status", "failed")
    return rows.where(F.col("failed") | valid_id())
