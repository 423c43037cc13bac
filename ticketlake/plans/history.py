"""Jobs over the version history: windows, last-write-wins, status timelines,
landing delays and re-deliveries.

One long-running ticket may hold a large share of the history, so nothing
here partitions by ticket alone: last-write-wins is an aggregate with
map-side combining, and consecutive-version pairs come from
``operators.sequence.with_next``, which works on (ticket, hour) groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import text as X
from ticketlake.functions import timestamps as TS
from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.sequence import with_next
from ticketlake.operators.versions import (
    LAST_UPDATE_TS,
    change_window_filter,
    once_per_seq,
    valid_id,
    with_last_update,
)
from ticketlake.plans.tickets import DEFAULT_AS_OF, LOOKBACK_DAYS
from ticketlake.sources import tables


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS)


def change_window(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Versions whose last update falls in the eight local days ending ``as_of``."""
    v = _versions(spark, tables_dir).select("seq", "id", "lastUpdate")
    kept = change_window_filter(v, as_of, lookback_days)
    return once_per_seq(kept.select("seq", "id", LAST_UPDATE_TS))


def latest_per_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid id: the winning version's seq, its parsed last update and the
    number of distinct versions."""
    v = with_last_update(_versions(spark, tables_dir).select("seq", "id", "lastUpdate")).where(valid_id())
    winners = latest_per_key(v, "id", order=[LAST_UPDATE_TS, "seq"], keep=["seq", LAST_UPDATE_TS])
    # Distinct count by (id, seq) first: the hot ticket's versions spread over
    # all tasks by seq before being counted per id.
    counts = v.select("id", "seq").distinct().groupBy("id").agg(F.count("*").alias("versions"))
    return winners.join(counts, "id").select("id", "seq", LAST_UPDATE_TS, "versions")


def timeline_versions(versions: DataFrame) -> DataFrame:
    """Distinct versions with a valid id and a parseable last update:
    (seq, id, status, owner_id, valid_from, landed_at)."""
    v = with_last_update(versions.select(
        "seq", "id", "status", F.col("owner").getField("id").alias("owner_id"), "lastUpdate", "landed_at"))
    v = v.where(valid_id() & F.col(LAST_UPDATE_TS).isNotNull())
    return once_per_seq(v.select(
        "seq", "id", X.normalize_status("status").alias("status"), "owner_id",
        F.col(LAST_UPDATE_TS).alias("valid_from"), "landed_at"))


def _ordered(df: DataFrame) -> DataFrame:
    """Add the next version's values per id (by valid_from, then seq), cutting
    each ticket's timeline into clock hours so no task holds a whole ticket."""
    nxt = with_next(df, "id", ["valid_from", "seq"], ["valid_from", "status", "owner_id"],
                    bucket=TS.hour_start("valid_from"))
    return nxt.withColumnRenamed("next_valid_from", "next_from").withColumnRenamed("next_owner_id", "next_owner")


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every version's normalized status."""
    t = _ordered(timeline_versions(_versions(spark, tables_dir)))
    return t.select("seq", "id", "status", "valid_from", F.col("next_from").alias("valid_to"))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of a ticket."""
    t = _ordered(timeline_versions(_versions(spark, tables_dir)))
    pairs = t.where(F.col("has_next") & (F.col("status") != F.col("next_status")))
    return (pairs.groupBy(F.col("status").alias("from_status"), F.col("next_status").alias("to_status"))
                 .agg(F.count("*").alias("transitions"), F.count_distinct("id").alias("tickets")))


def reopened_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that went from a finished status back to an open one."""
    t = _ordered(timeline_versions(_versions(spark, tables_dir)))
    closed = F.col("status").isin(*X.CLOSED_STATUSES)
    next_closed = F.col("next_status").isin(*X.CLOSED_STATUSES)
    reopen = t.where(F.col("has_next") & closed & ~next_closed)
    return reopen.groupBy("id").agg(F.count("*").alias("reopen_count"))


def owner_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each ticket's owner changed between consecutive versions."""
    t = _ordered(timeline_versions(_versions(spark, tables_dir)))
    changed = F.col("has_next") & ~F.col("owner_id").eqNullSafe(F.col("next_owner"))
    per_id = t.groupBy("id").agg(
        F.sum(changed.cast("long")).alias("reassignments"),
        F.max_by("owner_id", F.struct("valid_from", "seq")).alias("last_owner_id"))
    return per_id.where(F.col("reassignments") > 0)


def version_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last version per ticket per local day, with that day's version count."""
    t = timeline_versions(_versions(spark, tables_dir)).withColumn("day", TS.to_local_date("valid_from"))
    return t.groupBy("id", "day").agg(
        F.max_by("seq", F.struct("valid_from", "seq")).alias("seq"),
        F.count("*").alias("versions"))


def landing_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: versions, late versions (>24 h) and the largest lag."""
    v = with_last_update(_versions(spark, tables_dir).select("seq", "landed_at", "lastUpdate"))
    v = once_per_seq(v.select("seq", "landed_at", LAST_UPDATE_TS))
    lag = TS.hours_between(LAST_UPDATE_TS, "landed_at")
    return v.groupBy(F.col("landed_at").cast("date").alias("day")).agg(
        F.count("*").alias("versions"),
        F.sum((lag > 24).cast("long")).alias("late_versions"),
        F.max(lag).alias("max_lag_hours"),
    ).select("day", "versions", F.coalesce("late_versions", F.lit(0).cast("long")).alias("late_versions"),
             "max_lag_hours")


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day: all rows, distinct versions and re-deliveries."""
    v = _versions(spark, tables_dir).select("seq", F.col("landed_at").cast("date").alias("day"))
    per_seq = v.groupBy("day", "seq").agg(F.count("*").alias("n"))
    return per_seq.groupBy("day").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_seq"),
    ).select("day", "rows", "distinct_seq", (F.col("rows") - F.col("distinct_seq")).alias("repeated_rows"))
