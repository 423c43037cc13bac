"""Every state a ticket's report row has had, so that reports can be rerun as of any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.timestamps import hour_start
from ticketlake.operators.catalog import CatalogField
from ticketlake.operators.render import render_report
from ticketlake.operators.sequence import with_next, with_previous
from ticketlake.operators.versions import LAST_UPDATE_TS, valid_id, with_last_update
from ticketlake.plans.tickets import load_catalog, load_versions
from ticketlake.schema import REPORT_NAMES
from ticketlake.session import new_workspace, settle
from ticketlake.sources import tables

ORDER = ["valid_from", "seq"]


def report_states(versions: DataFrame, catalog: list[CatalogField]) -> DataFrame:
    """seq, valid_from, valid_to and the report row of each state, per ticket without a gap.

    A version whose row equals the one before it, but for last_update, goes on
    with that state; repeated deliveries do so too. Rows are compared by the
    digest of their JSON text, so only digests travel between neighbours, and a
    ticket's versions are spread over tasks by hour. Every version is rendered
    once, into a table that the found states then take their rows from.
    """
    v = with_last_update(versions).where(valid_id() & F.col(LAST_UPDATE_TS).isNotNull())
    rows = render_report(v, catalog, beside=["seq", LAST_UPDATE_TS]).withColumnRenamed(LAST_UPDATE_TS, "valid_from")
    content = F.sha2(F.to_json(F.struct(*[c for c in REPORT_NAMES if c != "last_update"])), 256)
    rendered = settle(rows.withColumns({"content": content, "row": F.monotonically_increasing_id()}), "report_states")
    compared = with_previous(rendered.select("row", "id", *ORDER, "content"), "id", ORDER, ["content"], hour_start("valid_from"))
    starts = compared.where("NOT has_previous OR content <> previous_content").select("row", "id", *ORDER)
    states = with_next(starts, "id", ORDER, ["valid_from"], hour_start("valid_from"))
    ends = states.select("row", F.col("next_valid_from").alias("valid_to"))
    return rendered.join(ends.hint("shuffle_hash"), "row").select("seq", "valid_from", "valid_to", *REPORT_NAMES)


def ticket_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The states of every ticket's report row with their validity intervals, written as a table."""
    states = report_states(load_versions(spark, tables_dir), load_catalog(spark, tables_dir))
    return tables.write_table(states, new_workspace(spark, "ticket_report_history"))
