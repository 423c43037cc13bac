"""Keeping the report table up to date: merges, the daily lookback sync and
the replay of the run log.

Tables are plain Parquet written by Spark, and no table is ever overwritten:
the lookback sync writes the merged report as a new table, and the replay
appends the rows its runs changed to a table of changes, from which the newest
row per ticket is taken on reading. A failed write leaves what was there.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.timestamps import to_local_date
from ticketlake.operators.joins import join_dimension
from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.merge import keyed_merge, merge_counts
from ticketlake.operators.render import render_report
from ticketlake.operators.versions import (
    LAST_UPDATE_TS,
    last_update_prefilter,
    once_per_seq,
    valid_id,
    with_last_update,
)
from ticketlake.plans.tickets import (
    DEFAULT_AS_OF,
    LOOKBACK_DAYS,
    RENDER_COLUMNS,
    load_catalog,
    load_versions,
    ticket_current_state_frame,
    ticket_snapshot_frame,
)
from ticketlake.schema import REPORT_DDL, REPORT_NAMES
from ticketlake.session import new_workspace
from ticketlake.sources import tables

# What decides which of a ticket's changed rows holds: the run, then the version.
CHANGE_ORDER = ["run_as_of", "run_id", LAST_UPDATE_TS, "seq"]
CHANGES_DDL = f"run_as_of date, run_id bigint, {LAST_UPDATE_TS} timestamp_ntz, seq bigint, {REPORT_DDL}"


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TICKET_REPORT).select(*REPORT_NAMES)


def keyed_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report merged with every ticket's current state by id."""
    return keyed_merge(_report(spark, tables_dir), ticket_current_state_frame(spark, tables_dir))


def merge_counts_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How the windowed batch for ``as_of`` would change the stored report."""
    return merge_counts(_report(spark, tables_dir), ticket_snapshot_frame(spark, tables_dir, as_of))


def lookback_sync(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Daily sync: re-read the last ``lookback_days + 1`` local days of changes
    and upsert them into the report table by id.

    Writes three new tables: the batch (so that it is computed once), the
    counts of inserted, updated and unchanged rows, and the merged report.
    """
    work = new_workspace(spark, "lookback_sync")
    report = _report(spark, tables_dir)
    batch = tables.write_table(ticket_snapshot_frame(spark, tables_dir, as_of, lookback_days), f"{work}/batch")
    tables.write_table(merge_counts(report, batch), f"{work}/counts")
    return tables.write_table(keyed_merge(report, batch), f"{work}/report")


def runs_by_day(runs: DataFrame) -> DataFrame:
    """Per covered local day its runs, last one first: (day, runs)."""
    days = F.explode(F.sequence(F.date_sub("as_of", F.col("lookback_days")), F.col("as_of")))
    run = F.struct(F.col("as_of").alias("run_as_of"), "run_id", "started_at")
    return runs.select(days.alias("day"), run.alias("run")).groupBy("day").agg(
        F.sort_array(F.collect_list("run"), asc=False).alias("runs"))


def replay_batch(versions: DataFrame, runs: DataFrame, catalog) -> DataFrame:
    """The rows that a sequence of lookback runs leaves behind, in one pass.

    A run upserts, for every id changed in its window and landed before it
    started, that id's latest such version. An id thus ends with the row of
    the last run that touched it. A version can only matter to the last run
    that sees it, and that run is the first fit in the list of its local day;
    so no version is ever copied, and the greatest ``CHANGE_ORDER`` wins.
    """
    v = with_last_update(versions).where(valid_id() & F.col(LAST_UPDATE_TS).isNotNull())
    seen = join_dimension(v.withColumn("day", to_local_date(LAST_UPDATE_TS)), runs_by_day(runs), ["day"],
                          spread_by="seq")
    last = seen.withColumn("run", F.expr("get(filter(runs, r -> r.started_at > landed_at), 0)")).where("run IS NOT NULL")
    last = last.withColumns({"run_as_of": F.col("run.run_as_of"), "run_id": F.col("run.run_id")})
    newest = latest_per_key(last, "id", order=CHANGE_ORDER, keep=[*CHANGE_ORDER, *RENDER_COLUMNS])
    return render_report(newest, catalog, beside=CHANGE_ORDER)


def schedule_replay(spark: SparkSession, tables_dir: str, work: str | None = None,
                    runs_per_step: int | None = None, steps: int | None = None) -> DataFrame:
    """Replay the run log (stopped and failed runs redone) over the stored
    report and return the table after the last run.

    Outstanding runs are applied in ``as_of`` order, all at once or
    ``runs_per_step`` at a time, for at most ``steps`` steps. Under ``work`` (a
    new folder by default) each step appends its rows to ``changes`` and then
    its runs to ``completed``. Called again with the same folder, the replay
    goes on with the first run not recorded there; if it broke off between the
    two writes, that step's rows come twice, which changes no result.
    """
    work = work or new_workspace(spark, "schedule_replay")
    log = tables.read_table(spark, tables_dir, tables.SYNC_RUNS)
    versions, catalog = load_versions(spark, tables_dir), load_catalog(spark, tables_dir)
    while steps is None or steps > 0:
        completed = tables.open_table(spark, f"{work}/completed", "run_id bigint")
        runs = log.join(completed, "run_id", "left_anti").orderBy("as_of", "run_id")
        if runs.isEmpty():
            break
        runs = runs.limit(runs_per_step) if runs_per_step else runs
        first, last = runs.agg(F.min(F.date_sub("as_of", F.col("lookback_days"))), F.max("as_of")).first()
        covered = versions.where(last_update_prefilter(last, (last - first).days))
        replay_batch(covered, runs, catalog).write.mode("append").parquet(f"{work}/changes")
        runs.select("run_id").write.mode("append").parquet(f"{work}/completed")
        steps = None if steps is None else steps - 1
    changes = tables.open_table(spark, f"{work}/changes", CHANGES_DDL)
    return keyed_merge(_report(spark, tables_dir), latest_per_key(changes, "id", CHANGE_ORDER, REPORT_NAMES[1:]))


def missed_by_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that landed too late for every scheduled run whose window covers them.

    Only the last run to start counts, so each covered day has one row and no
    version meets more than one run.
    """
    runs = tables.read_table(spark, tables_dir, tables.SYNC_RUNS)
    day = F.explode(F.sequence(F.date_sub("as_of", F.col("lookback_days")), F.col("as_of")))
    last_start = runs.select(day.alias("day"), "started_at").groupBy("day").agg(F.max("started_at").alias("last_start"))
    v = with_last_update(tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select(
        "seq", "id", "landed_at", "lastUpdate")).where(valid_id() & F.col(LAST_UPDATE_TS).isNotNull())
    covered = join_dimension(v.withColumn("day", to_local_date(LAST_UPDATE_TS)), last_start, ["day"], spread_by="seq",
                             how="left")
    missed = covered.where("last_start IS NULL OR last_start <= landed_at")
    return once_per_seq(missed.select("seq", "id", LAST_UPDATE_TS, "landed_at"))
