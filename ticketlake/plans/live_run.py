"""One live run of the ticket API: list what changed, fetch every listed ticket,
land all answers.

The connector (``sources.ticket_api``) writes every try it makes to
``listing_attempts`` and ``detail_attempts``; these jobs decide from the rows
what became of each page and ticket, and never ask the API themselves.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.timestamps import window_bounds
from ticketlake.operators.versions import without_copies
from ticketlake.plans.ingest import changed_ids
from ticketlake.plans.tickets import DEFAULT_AS_OF, LOOKBACK_DAYS
from ticketlake.session import new_workspace
from ticketlake.sources import attempts, tables
from ticketlake.sources.attempts import ANSWERED, MAX_TRIES, PAGE, TICKET, made_tries
from ticketlake.sources.listing import overlapping

_PAGE_COLUMNS = ["request_id", "slice_start", "slice_end", "skip", "page_size", "requested_at", "http_status", "ids"]


def _page_tries(spark: SparkSession, tables_dir: str, as_of: date, lookback_days: int, limit: int) -> DataFrame:
    """The tries made at pages of slices that overlap the window."""
    recorded = tables.read_table(spark, tables_dir, tables.LISTING_ATTEMPTS)
    return made_tries(overlapping(recorded, *window_bounds(as_of, lookback_days)), PAGE, limit)


def _ticket_tries(spark: SparkSession, tables_dir: str, ids: DataFrame, limit: int) -> DataFrame:
    """The tries made at the documents of ``ids``."""
    recorded = tables.read_table(spark, tables_dir, tables.DETAIL_ATTEMPTS)
    asked = recorded.join(ids.select(F.col("id").alias("ticket_id")), "ticket_id", "left_semi")
    return made_tries(asked, TICKET, limit)


def live_change_listing(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                        lookback_days: int = LOOKBACK_DAYS, limit: int = MAX_TRIES) -> DataFrame:
    """Ids that a live run lists for the window, one row per place on a page.

    Each slice is paged until an empty page. A page that no try got is a row
    with ``failed`` true and without id, and the pages behind it still count.
    """
    made = _page_tries(spark, tables_dir, as_of, lookback_days, limit)
    return attempts.listed_entries(attempts.page_outcomes(made))


def live_detail_fetch(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                      lookback_days: int = LOOKBACK_DAYS, limit: int = MAX_TRIES) -> DataFrame:
    """Per listed ticket, what a live run gets for it: the document, or an error.

    ``tries`` counts the requests made; ``http_status`` is null if the last one
    timed out. A listed ticket that was never asked for has no tries.
    """
    listed = live_change_listing(spark, tables_dir, as_of, lookback_days, limit)
    ids = listed.where("id IS NOT NULL").select("id").distinct()
    made = _ticket_tries(spark, tables_dir, ids, limit)
    got = attempts.outcomes(made, TICKET, ["requested_at", "http_status", "payload"])
    found = ids.join(got.withColumnRenamed("ticket_id", "id"), "id", "left")
    answered = F.coalesce(F.col("http_status") == ANSWERED, F.lit(False))
    error = (F.when(answered, None).when(F.col("tries").isNull(), "not requested")
             .when(F.col("http_status").isNull(), "timed out").otherwise(F.format_string("http %d", "http_status")))
    return found.select("id", F.col("requested_at").alias("fetched_at"), "http_status",
                        F.coalesce("tries", F.lit(0).cast("long")).alias("tries"),
                        F.when(answered, F.col("payload")).alias("payload"), error.alias("error"))


def _failures(page_tries: DataFrame, ticket_tries: DataFrame) -> DataFrame:
    """Pages and tickets that a run did not get, with the status of the last try."""
    pages = attempts.page_outcomes(page_tries).withColumn("id", F.lit(None).cast("bigint"))
    tickets = attempts.outcomes(ticket_tries, TICKET, ["http_status"]).select(
        F.lit(None).cast("timestamp_ntz").alias("slice_start"), F.lit(None).cast("int").alias("skip"),
        F.col("ticket_id").alias("id"), "tries", "http_status")
    both = pages.select(tickets.columns).unionByName(tickets)
    return both.where(F.coalesce(F.col("http_status") != ANSWERED, F.lit(True)))


def land_live_run(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                  lookback_days: int = LOOKBACK_DAYS, limit: int = MAX_TRIES,
                  landing: str | None = None) -> DataFrame:
    """Land a live run's answers and return the raw responses including them.

    Under ``landing`` (a new folder by default) the run adds its listing
    answers to ``id_pages``, its document answers to ``ticket_payloads``, and
    writes a ``failures`` table of the pages and tickets it could not get.
    Rows already landed are not added again, so a run can be repeated at any
    time. The tickets to fetch are read from the landed pages.
    """
    landing = landing or new_workspace(spark, "land_live_run")
    page_tries = _page_tries(spark, tables_dir, as_of, lookback_days, limit)
    answers = page_tries.where("http_status IS NOT NULL").select(*_PAGE_COLUMNS)
    pages = tables.append_new(answers, tables.table_path(landing, tables.ID_PAGES), "request_id")

    ticket_tries = _ticket_tries(spark, tables_dir, changed_ids(pages, as_of, lookback_days), limit)
    before = tables.read_table(spark, tables_dir, tables.TICKET_PAYLOADS)
    responses = ticket_tries.where("http_status IS NOT NULL").select(
        F.col("request_id").alias("seq"), F.col("requested_at").alias("fetched_at"), "http_status", "payload")
    new = responses.join(before.select("seq"), "seq", "left_anti")
    landed = tables.append_new(new, tables.table_path(landing, tables.TICKET_PAYLOADS), "seq")
    tables.write_table(_failures(page_tries, ticket_tries), f"{new_workspace(spark, 'live_run_failures')}")
    return without_copies(before.select(*landed.columns)).unionByName(landed)
