"""Analytics over the tickets' current state.

Most reports start from ``current_state`` (the 51-column rendering of each
ticket's latest version over the whole feed) and end in a grouped aggregate;
aggregates combine on the map side, so a dominant group (one team, one
client) costs one partial row per task in the shuffle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions import text as X
from ticketlake.functions import timestamps as TS
from ticketlake.operators.sequence import with_next
from ticketlake.operators.versions import LAST_UPDATE_TS, once_per_seq, valid_id, with_last_update
from ticketlake.plans.tickets import latest_documents, load_versions, ticket_current_state_frame
from ticketlake.sources import tables

# First and last local day the feed covers; the end of the last day is the
# reference instant for tickets still waiting on their deadline.
FEED_FIRST_DAY = date(2025, 6, 1)
FEED_LAST_DAY = date(2025, 7, 31)
FEED_END = datetime(2025, 8, 1)


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_current_state_frame(spark, tables_dir)


def _latest_raw(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """Latest document per valid id with the ``keep`` fields as landed."""
    return latest_documents(with_last_update(load_versions(spark, tables_dir)), keep=keep)


def _open(status: str = "status", deleted: str = "is_deleted"):
    return X.is_open(status, deleted)


def sla_breach_report(spark: SparkSession, tables_dir: str, as_of_end: datetime = FEED_END) -> DataFrame:
    """Current tickets with an SLA deadline: when they were done and whether
    they missed it (or, still open, passed it before ``as_of_end``)."""
    s = _state(spark, tables_dir).where(F.col("sla_solution_date").isNotNull())
    done = F.coalesce("resolved_in", "closed_in")
    breached = F.when(done.isNotNull(), done > F.col("sla_solution_date")).otherwise(
        F.col("sla_solution_date") < F.lit(str(as_of_end)).cast("timestamp_ntz"))
    return s.select("id", "sla_solution_date", done.alias("done_at"), breached.alias("breached"))


def resolution_hours_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owning team: resolved tickets and mean and longest hours to resolution."""
    s = _state(spark, tables_dir).where(F.col("resolved_in").isNotNull() & F.col("created_date").isNotNull())
    hours = TS.hours_between("created_date", "resolved_in")
    return s.groupBy("owner_team").agg(
        F.count("*").alias("resolved"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))


def approx_resolution_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per owning team: approximate median and 90th percentile of resolution hours.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; with ``accuracy`` 10,000 the rank error is at most n/10,000.
    """
    s = _state(spark, tables_dir).where(F.col("resolved_in").isNotNull() & F.col("created_date").isNotNull())
    hours = TS.hours_between("created_date", "resolved_in")
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return s.groupBy("owner_team").agg(F.count("*").alias("resolved"), q.alias("q")).select(
        "owner_team", "resolved", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def owner_open_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets per owner and the creation time of the oldest."""
    s = _state(spark, tables_dir).where(_open())
    return s.groupBy("owner_business_name").agg(
        F.count("*").alias("open_tickets"), F.min("created_date").alias("oldest_created"))


def deleted_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tickets flagged as deleted (they stay in the report)."""
    s = _state(spark, tables_dir).where(F.col("is_deleted") == F.lit(True))
    return s.select("id", "last_update", "status")


def plant_downtime_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant downtime in days from the custom start and solution dates."""
    s = _state(spark, tables_dir).where(
        F.col("plant_downtime_start_date").isNotNull() & F.col("plant_downtime_solution_date").isNotNull())
    return s.select(
        "id", F.col("plant_downtime_start_date").alias("start_date"),
        F.col("plant_downtime_solution_date").alias("end_date"),
        F.datediff("plant_downtime_solution_date", "plant_downtime_start_date").alias("downtime_days"))


def monthly_service_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service cost and real client charge per month of last update and team."""
    s = _state(spark, tables_dir)
    month = F.trunc(F.col("last_update").cast("date"), "month")
    return s.groupBy(month.alias("month"), "responsible_team").agg(
        F.count("*").alias("tickets"),
        F.sum("service_cost").cast("decimal(28,4)").alias("service_cost"),
        F.sum("real_client_charge").cast("decimal(28,4)").alias("real_client_charge"))


def client_charge_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real minus estimated client charge, exact, per ticket that has both."""
    s = _state(spark, tables_dir).where(
        F.col("real_client_charge").isNotNull() & F.col("estimated_client_charge").isNotNull())
    gap = (F.col("real_client_charge") - F.col("estimated_client_charge")).cast("decimal(19,4)")
    return s.select("id", "real_client_charge", "estimated_client_charge", gap.alias("gap"))


def payment_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments due per day, from entry and final payment dates and values."""
    s = _state(spark, tables_dir)
    entry = s.select(F.col("payment_entry_date").alias("day"), F.col("entry_value").alias("amount"))
    final = s.select(F.col("final_payment_date").alias("day"), F.col("final_payment_value").alias("amount"))
    payments = entry.unionByName(final).where(F.col("day").isNotNull() & F.col("amount").isNotNull())
    return payments.groupBy("day").agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(28,4)").alias("amount"))


def resolved_per_day_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets resolved per local day and owning team."""
    s = _state(spark, tables_dir).where(F.col("resolved_in").isNotNull())
    return s.groupBy(F.col("resolved_in").cast("date").alias("day"), "owner_team").agg(
        F.count("*").alias("resolved"))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current tickets carry each cleaned tag."""
    s = _state(spark, tables_dir)
    tags = s.select("id", F.explode(F.array("tag1", "tag2", "tag3", "tag4", "tag5")).alias("tag"))
    tags = tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    return tags.distinct().groupBy("tag").agg(F.count("*").alias("tickets"))


def report_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose stored report row differs from the rebuilt current state,
    with the names of the differing columns in report order."""
    stored = tables.read_table(spark, tables_dir, tables.TICKET_REPORT)
    rebuilt = _state(spark, tables_dir)
    cols = [c for c in rebuilt.columns if c != "id"]
    a = stored.select("id", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = rebuilt.select("id", *[F.col(c).alias(f"b_{c}") for c in cols])
    j = a.join(b, "id")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in cols]))
    return j.select("id", diff.alias("columns")).where(F.size("columns") > 0)


def client_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tickets per client id, with the client's smallest known name."""
    latest = _latest_raw(spark, tables_dir, ["clients"])
    c = latest.select("id", F.explode("clients").alias("c")).where(F.col("c.id").isNotNull())
    return c.groupBy(F.col("c.id").alias("client_id")).agg(
        F.count_distinct("id").alias("tickets"), F.min("c.businessName").alias("business_name"))


def survey_response_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: closed tickets, how many got a survey response, and the share."""
    latest = _latest_raw(spark, tables_dir, ["status", "ownerTeam", "satisfactionSurveyResponses"])
    latest = latest.where(X.is_closed("status"))
    surveyed = (F.coalesce(F.size("satisfactionSurveyResponses"), F.lit(0)) > 0).cast("long")
    g = latest.groupBy(X.text_or_empty("ownerTeam").alias("owner_team")).agg(
        F.count("*").alias("closed"), F.sum(surveyed).alias("surveyed"))
    return g.select("owner_team", "closed", "surveyed", (F.col("surveyed") / F.col("closed")).alias("rate"))


def client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known contact details of every client on any version, and the
    number of distinct tickets naming the client."""
    v = with_last_update(tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS)
                         .select("seq", "id", "lastUpdate", "clients"))
    v = v.where(F.col(LAST_UPDATE_TS).isNotNull())
    c = v.select("seq", "id", LAST_UPDATE_TS, F.posexplode("clients").alias("pos", "c"))
    c = c.where(F.col("c.id").isNotNull())
    pick = F.max_by(F.struct("c.businessName", "c.email", "c.phone"),
                    F.struct(LAST_UPDATE_TS, "seq", (-F.col("pos")).alias("p")))
    ticket = F.when(valid_id(), F.col("id"))
    g = c.groupBy(F.col("c.id").alias("client_id")).agg(
        pick.alias("d"), F.count_distinct(ticket).alias("tickets"))
    return g.select("client_id", F.col("d.businessName").alias("business_name"),
                    F.col("d.email").alias("email"), F.col("d.phone").alias("phone"), "tickets")


def approx_distinct_tickets_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickets updated per local day (HyperLogLog++)."""
    v = with_last_update(tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select("id", "lastUpdate"))
    v = v.where(valid_id() & F.col(LAST_UPDATE_TS).isNotNull())
    return v.groupBy(TS.to_local_date(LAST_UPDATE_TS).alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("tickets"))


def open_backlog_daily(spark: SparkSession, tables_dir: str, first_day: date = FEED_FIRST_DAY,
                       last_day: date = FEED_LAST_DAY) -> DataFrame:
    """Open tickets at the end of each local day.

    Each version is in force from its local day until the local day of the
    ticket's next version. Instead of listing every (ticket, day) pair, an
    open version adds +1 on its first day in force and -1 on the day it is
    replaced; a running sum over the (few) days gives the backlog.
    """
    v = with_last_update(load_versions(spark, tables_dir).select("seq", "id", "status", "isDeleted", "lastUpdate"))
    v = v.where(valid_id() & F.col(LAST_UPDATE_TS).isNotNull())
    v = once_per_seq(v.select("seq", "id", LAST_UPDATE_TS,
                              X.is_open("status", "isDeleted").alias("open")))
    seqd = with_next(v, "id", [LAST_UPDATE_TS, "seq"], [LAST_UPDATE_TS], bucket=TS.hour_start(LAST_UPDATE_TS))
    start = TS.to_local_date(LAST_UPDATE_TS)
    end = TS.to_local_date(f"next_{LAST_UPDATE_TS}")
    first, last = F.lit(first_day), F.lit(last_day)
    spans = seqd.where(F.col("open")).select(
        F.greatest(start, first).alias("s"), F.when(F.col("has_next"), end).alias("e"))
    spans = spans.where((F.col("s") <= last) & (F.col("e").isNull() | (F.col("e") > F.col("s"))))
    # Both events of a span from one pass: +1 on its first day, -1 on the day
    # it is replaced (when that day is inside the range).
    ends = F.when(F.col("e").isNotNull() & (F.col("e") <= last), F.struct(F.col("e").alias("day"), F.lit(-1).alias("d")))
    events = F.array_compact(F.array(F.struct(F.col("s").alias("day"), F.lit(1).alias("d")), ends))
    deltas = spans.select(F.explode(events).alias("ev")).select("ev.day", "ev.d")
    per_day = deltas.groupBy("day").agg(F.sum("d").alias("d"))
    # One row per day of the report range; the running sum runs over these few rows.
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    running = days.join(per_day, "day", "left").select(
        "day", F.sum(F.coalesce("d", F.lit(0))).over(Window.orderBy("day")).cast("long").alias("open_tickets"))
    return running


def team_sla_compliance(spark: SparkSession, tables_dir: str, as_of_end: datetime = FEED_END) -> DataFrame:
    """Per owning team: tickets with an SLA deadline, how many missed it, and
    the share kept (the team-level view of ``sla_breach_report``)."""
    state = _state(spark, tables_dir).select("id", "owner_team")
    flagged = sla_breach_report(spark, tables_dir, as_of_end).join(state, "id")
    g = flagged.groupBy("owner_team").agg(
        F.count("*").alias("tickets"), F.sum(F.col("breached").cast("long")).alias("breached"))
    return g.select("owner_team", "tickets", "breached",
                    (1 - F.col("breached") / F.col("tickets")).alias("kept_share"))
