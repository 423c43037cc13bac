"""Operators on the landed version history (``ticket_versions``)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.timestamps import parse_iso_timestamp, window_bounds

LAST_UPDATE_TS = "last_update_utc"


def once_per_seq(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries.

    Rows with the same ``seq`` are byte-identical re-deliveries, so removing
    exact duplicates of the projected columns keeps one per ``seq``. Doing it
    on the projection (after the narrow work, before any output) keeps the
    shuffle as small as the result, and a hash aggregate with map-side
    combining handles it.
    """
    return df.distinct()


def without_copies(table: DataFrame) -> DataFrame:
    """Rows of a stored table with exact copies once, for rows too wide for ``once_per_seq``.

    Dropping duplicates of whole rows holds them all in the tasks' memory. Here
    a first pass finds which rows have copies, by seq and digest, and which
    copy to keep, by its place in the files. Only that short list is held while
    the rows stream past it.
    """
    columns = table.columns
    rows = table.select("*", F.xxhash64(*columns).alias("_digest"),
                        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
    repeated = rows.groupBy(F.col("seq").alias("_seq"), F.col("_digest").alias("_same")).agg(
        F.min("_place").alias("_kept"), F.count("*").alias("_copies")).where("_copies > 1")
    same = F.col("seq").eqNullSafe(F.col("_seq")) & (F.col("_digest") == F.col("_same"))
    return rows.join(repeated.hint("shuffle_hash"), same, "left").where("_kept IS NULL OR _kept = _place").select(*columns)


def valid_id(col: str = "id") -> Column:
    """Ticket ids are positive integers; null and 0 mark a record without one."""
    c = F.col(col)
    return c.isNotNull() & (c != 0)


def with_last_update(df: DataFrame, name: str = LAST_UPDATE_TS) -> DataFrame:
    """Add the parsed ``lastUpdate`` (UTC, microseconds kept)."""
    return df.withColumn(name, parse_iso_timestamp("lastUpdate"))


def last_update_prefilter(as_of: date, lookback_days: int = 7) -> Column:
    """A superset filter on the raw ``lastUpdate`` text that Parquet can push down.

    Any text that parses into the window starts with a ``yyyy-MM-dd`` between the
    first and the day after the last local day, so comparing the raw text
    with those two date strings skips row groups without changing the result.
    """
    first = (as_of - timedelta(days=lookback_days)).isoformat()
    after_last = (as_of + timedelta(days=2)).isoformat()
    return (F.col("lastUpdate") >= F.lit(first)) & (F.col("lastUpdate") < F.lit(after_last))


def change_window_filter(df: DataFrame, as_of: date, lookback_days: int = 7,
                         ts_col: str = LAST_UPDATE_TS) -> DataFrame:
    """Keep versions whose parsed last update lies in the whole local days
    ``as_of - lookback_days`` .. ``as_of``: ``lo <= t < hi`` with
    ``lo = (as_of - lookback) 03:00 UTC`` and ``hi = (as_of + 1) 03:00 UTC``.
    Adds ``ts_col`` if the frame does not have it yet.
    """
    if ts_col not in df.columns:
        df = df.where(last_update_prefilter(as_of, lookback_days)).transform(
            lambda d: with_last_update(d, ts_col))
    lo, hi = window_bounds(as_of, lookback_days)
    return df.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))
