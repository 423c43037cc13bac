"""DuckDB reference SQL for the merge jobs (independent checks)."""

from __future__ import annotations

from ticketlake.plans.report_sql import EFFECTIVE_CATALOG_SQL, SNAPSHOT_WINDOW, iso_ts, latest_cte, render_ctes
from ticketlake.schema import REPORT_NAMES

_COLS = ", ".join(REPORT_NAMES)


def _merged(batch_where: str) -> str:
    return latest_cte(batch_where) + render_ctes("latest") + f"""
SELECT {_COLS} FROM report
UNION ALL
SELECT {_COLS} FROM ticket_report WHERE id NOT IN (SELECT id FROM report)
"""


# The stored report merged with the current state of every ticket.
KEYED_MERGE_SQL = _merged("TRUE")

# The stored report after upserting the window ending 2025-07-15.
LOOKBACK_SYNC_SQL = _merged(SNAPSHOT_WINDOW)

_SAME = " AND ".join(f"b.{c} IS NOT DISTINCT FROM t.{c}" for c in REPORT_NAMES)

# Inserted, updated and unchanged rows of that upsert.
MERGE_COUNTS_SQL = latest_cte(SNAPSHOT_WINDOW) + render_ctes("latest") + f"""
, acts AS (
  SELECT CASE WHEN t.id IS NULL THEN 'inserted' WHEN {_SAME} THEN 'unchanged' ELSE 'updated' END AS action
  FROM report b LEFT JOIN ticket_report t ON b.id = t.id)
SELECT a.action, count(acts.action) AS rows
FROM (VALUES ('inserted'), ('updated'), ('unchanged')) a(action) LEFT JOIN acts ON a.action = acts.action
GROUP BY a.action
"""

# The stored report after replaying every logged run in as_of order, each run
# upserting its window's latest versions among those landed before it started.
SCHEDULE_REPLAY_SQL = f"""
WITH eff AS ({EFFECTIVE_CATALOG_SQL}),
v AS (SELECT *, {iso_ts('lastUpdate')} AS lu FROM ticket_versions WHERE id IS NOT NULL AND id <> 0),
runs AS (SELECT *, row_number() OVER (ORDER BY as_of, run_id) AS ord FROM sync_runs),
run_days AS (
  SELECT ord, started_at,
         CAST(unnest(generate_series(CAST(as_of AS TIMESTAMP) - lookback_days * INTERVAL 1 DAY,
                                     CAST(as_of AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM runs),
hits AS (
  SELECT v.*, r.ord FROM v JOIN run_days r ON CAST(v.lu - INTERVAL 3 HOUR AS DATE) = r.day
  WHERE v.lu IS NOT NULL AND v.landed_at < r.started_at),
latest AS (
  SELECT * EXCLUDE (ord) FROM hits
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ord DESC, lu DESC, seq DESC) = 1)""" + render_ctes("latest") + f"""
SELECT {_COLS} FROM report
UNION ALL
SELECT {_COLS} FROM ticket_report WHERE id NOT IN (SELECT id FROM report)
"""

# Versions that no covering run started after.
MISSED_BY_SCHEDULE_SQL = f"""
SELECT seq, id, lu AS last_update_utc, landed_at
FROM (SELECT DISTINCT seq, id, {iso_ts('lastUpdate')} AS lu, landed_at FROM ticket_versions WHERE id IS NOT NULL AND id <> 0) v
WHERE lu IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sync_runs r
  WHERE r.started_at > v.landed_at AND CAST(v.lu - INTERVAL 3 HOUR AS DATE) BETWEEN r.as_of - r.lookback_days AND r.as_of)
"""
