"""Ticket report snapshots: the windowed daily batch and the full current state.

Plan shape (both):

    scan ticket_versions (pruned to the columns the report reads,
      window pre-filter pushed to Parquet)
    -> valid id, parsed lastUpdate (narrow)
    -> max_by per id  (partial aggregate, one shuffle on id, skew-safe)
    -> render 51 columns (narrow, codegen)
    -> write a new snapshot
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators.catalog import CatalogField, collect_catalog
from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.render import REPORT_INPUTS, render_report
from ticketlake.operators.versions import (
    LAST_UPDATE_TS,
    change_window_filter,
    valid_id,
    with_last_update,
)
from ticketlake.schema import DOCUMENT_FIELDS, validate_documents
from ticketlake.session import new_workspace
from ticketlake.sources import tables

# Run date used when a job is called without one.
DEFAULT_AS_OF = date(2025, 7, 15)
LOOKBACK_DAYS = 7

DOC_COLUMNS = [n for n, _ in DOCUMENT_FIELDS if n != "id"]
# Document fields the report reads (besides id).
RENDER_COLUMNS = [c for c in REPORT_INPUTS if c != "id"]


def latest_documents(versions: DataFrame, tie_breaker: str = "seq",
                     keep: list[str] | None = None) -> DataFrame:
    """Latest document per valid id: greatest parsed lastUpdate, then ``tie_breaker``.

    Expects ``last_update_utc`` to be present. Only ``keep`` document fields
    (default: those the report reads) travel through the aggregate, so the
    scan reads nothing else. Repeated deliveries need no special care:
    identical rows cannot change a maximum.
    """
    fields = RENDER_COLUMNS if keep is None else list(keep)
    return latest_per_key(
        versions.where(valid_id("id")), "id",
        order=[LAST_UPDATE_TS, tie_breaker],
        keep=fields + [LAST_UPDATE_TS, tie_breaker],
    )


def window_batch(versions: DataFrame, catalog: list[CatalogField], as_of: date,
                 lookback_days: int = LOOKBACK_DAYS, tie_breaker: str = "seq") -> DataFrame:
    """The daily batch: tickets changed in the window, each rendered from its
    latest version in the window."""
    in_window = change_window_filter(versions, as_of, lookback_days)
    return render_report(latest_documents(in_window, tie_breaker), catalog)


def current_state(versions: DataFrame, catalog: list[CatalogField], tie_breaker: str = "seq") -> DataFrame:
    """Every ticket rendered from its latest version over the whole history."""
    return render_report(latest_documents(with_last_update(versions), tie_breaker), catalog)


def load_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_documents(tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS))


def load_catalog(spark: SparkSession, tables_dir: str) -> list[CatalogField]:
    """The resolved field catalog."""
    return collect_catalog(tables.read_table(spark, tables_dir, tables.FIELD_CATALOG))


def ticket_snapshot_frame(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                          lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The windowed batch as a lazy frame (not written)."""
    return window_batch(load_versions(spark, tables_dir), load_catalog(spark, tables_dir),
                        as_of, lookback_days)


def ticket_current_state_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-history current state as a lazy frame (not written)."""
    return current_state(load_versions(spark, tables_dir), load_catalog(spark, tables_dir))


def ticket_snapshot(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Tickets changed in the eight local days ending ``as_of``, one report row
    each, written as a new table snapshot and returned read back."""
    batch = ticket_snapshot_frame(spark, tables_dir, as_of, lookback_days)
    return tables.write_table(batch, new_workspace(spark, "ticket_snapshot"))


def ticket_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every ticket over the whole feed, written as a table."""
    state = ticket_current_state_frame(spark, tables_dir)
    return tables.write_table(state, new_workspace(spark, "ticket_current_state"))
