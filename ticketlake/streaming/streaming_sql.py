"""DuckDB reference SQL for the final results of the streaming jobs."""

from __future__ import annotations

from ticketlake.plans.report_sql import iso_ts, latest_cte, render_ctes
from ticketlake.schema import REPORT_NAMES

# Each landed version once.
STREAM_DEDUP_DELIVERIES_SQL = "SELECT DISTINCT seq, id, landed_at FROM ticket_versions"

# Versions landing more than a day after their last update.
LATE_ARRIVAL_ALERTS_SQL = f"""
SELECT DISTINCT seq, id, (epoch_us(landed_at) - epoch_us(lu)) / 3600e6 AS lag_hours
FROM (SELECT seq, id, landed_at, {iso_ts('lastUpdate')} AS lu FROM ticket_versions)
WHERE lu IS NOT NULL AND landed_at - lu > INTERVAL 24 HOUR
"""

# Distinct versions per landing hour.
HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', landed_at) AS window_start, count(DISTINCT seq) AS versions
FROM ticket_versions GROUP BY ALL
"""

# Tickets per normalized status of their latest version.
STREAM_STATUS_COUNTS_SQL = latest_cte("lu IS NOT NULL") + """
SELECT lower(regexp_replace(coalesce(status, ''), '^\\s+|\\s+$', '', 'g')) AS status, count(*) AS tickets
FROM latest GROUP BY ALL
"""

# The stored report after applying every ticket's newest version unless the
# stored row is newer.
STREAMING_SYNC_SQL = latest_cte("lu IS NOT NULL") + render_ctes("latest") + f"""
SELECT {", ".join(f"CASE WHEN take THEN b_{c} ELSE t_{c} END AS {c}" for c in REPORT_NAMES)}
FROM (SELECT {", ".join(f"b.{c} AS b_{c}" for c in REPORT_NAMES)}, {", ".join(f"t.{c} AS t_{c}" for c in REPORT_NAMES)},
             b.id IS NOT NULL AND (t.id IS NULL OR t.last_update IS NULL OR NOT (t.last_update > b.last_update)) AS take
      FROM report b FULL OUTER JOIN ticket_report t ON b.id = t.id)
"""

# Deadlines that passed while the ticket's newest landed version was open.
SLA_DEADLINE_ALERTS_SQL = f"""
WITH v AS (
  SELECT DISTINCT id, seq, landed_at, coalesce({iso_ts('lastUpdate')}, TIMESTAMP '1000-01-01') AS lu,
         CASE WHEN lower(regexp_replace(coalesce(status, ''), '^\\s+|\\s+$', '', 'g'))
                     NOT IN ('resolvido', 'fechado', 'cancelado') AND isDeleted IS NOT TRUE
              THEN date_trunc('second', {iso_ts('slaSolutionDate')}) END AS deadline
  FROM ticket_versions WHERE id IS NOT NULL AND id <> 0
), newest AS (
  -- A version is a state only if no version landed by then is newer.
  SELECT * FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v w WHERE w.id = v.id AND w.landed_at <= v.landed_at AND (w.lu > v.lu OR (w.lu = v.lu AND w.seq > v.seq)))
), states AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS until FROM newest
), overdue AS (
  SELECT id, deadline, greatest(deadline, landed_at) AS moment, seq FROM states
  WHERE deadline IS NOT NULL AND (greatest(deadline, landed_at) < until
        OR (until IS NULL AND greatest(deadline, landed_at) <= (SELECT max(landed_at) FROM ticket_versions)))
)
SELECT id, deadline AS deadline_utc, min(moment) AS alerted_at, arg_min(seq, moment) AS seq FROM overdue GROUP BY ALL
"""
