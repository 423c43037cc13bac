"""DuckDB reference SQL for the history jobs (independent checks)."""

from __future__ import annotations

from ticketlake.plans.report_sql import iso_ts

_VALID = "id IS NOT NULL AND id <> 0"
_NORM = "lower(regexp_replace(coalesce(status, ''), '^\\s+|\\s+$', '', 'g'))"

_TIMELINE = f"""
WITH t AS (
  SELECT DISTINCT seq, id, {_NORM} AS status, owner.id AS owner_id, {iso_ts('lastUpdate')} AS valid_from, landed_at
  FROM ticket_versions WHERE {_VALID}
), tl AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, lead(status) OVER w AS next_status,
         lead(owner_id) OVER w AS next_owner, lead(seq) OVER w IS NOT NULL AS has_next
  FROM t WHERE valid_from IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY valid_from, seq)
)
"""

# Versions whose last update lies in the local days 2025-07-08 .. 2025-07-15.
CHANGE_WINDOW_SQL = f"""
SELECT DISTINCT seq, id, lu AS last_update_utc FROM (
  SELECT seq, id, {iso_ts('lastUpdate')} AS lu FROM ticket_versions)
WHERE lu >= TIMESTAMP '2025-07-08 03:00:00' AND lu < TIMESTAMP '2025-07-16 03:00:00'
"""

# Winning version per valid id and the id's number of distinct versions.
LATEST_PER_KEY_SQL = f"""
WITH v AS (SELECT DISTINCT seq, id, {iso_ts('lastUpdate')} AS lu FROM ticket_versions WHERE {_VALID})
SELECT id, arg_max(seq, (lu IS NOT NULL, coalesce(lu, TIMESTAMP '1900-01-01'), seq)) AS seq,
       max(lu) AS last_update_utc, count(DISTINCT seq) AS versions
FROM v GROUP BY id
"""

# Validity interval of each version's normalized status.
STATUS_HISTORY_SQL = _TIMELINE + "SELECT seq, id, status, valid_from, valid_to FROM tl"

# Status changes between consecutive versions.
STATUS_TRANSITIONS_SQL = _TIMELINE + """
SELECT status AS from_status, next_status AS to_status, count(*) AS transitions, count(DISTINCT id) AS tickets
FROM tl WHERE has_next AND status <> next_status GROUP BY ALL
"""

# Closed -> open transitions per ticket.
REOPENED_TICKETS_SQL = _TIMELINE + """
SELECT id, count(*) AS reopen_count FROM tl
WHERE has_next AND status IN ('resolvido', 'fechado', 'cancelado')
  AND next_status NOT IN ('resolvido', 'fechado', 'cancelado')
GROUP BY id
"""

# Owner changes between consecutive versions.
OWNER_REASSIGNMENTS_SQL = _TIMELINE + """
SELECT id, sum(CASE WHEN has_next AND owner_id IS DISTINCT FROM next_owner THEN 1 ELSE 0 END) AS reassignments,
       arg_max_null(owner_id, (valid_from, seq)) AS last_owner_id
FROM tl GROUP BY id HAVING reassignments > 0
"""

# Last version per ticket and local day.
VERSION_COMPACTION_SQL = _TIMELINE + """
SELECT id, CAST(valid_from - INTERVAL 3 HOUR AS DATE) AS day, arg_max(seq, (valid_from, seq)) AS seq,
       count(*) AS versions
FROM tl GROUP BY ALL
"""

# Landing delay per UTC landing day.
LANDING_LAG_DAILY_SQL = f"""
WITH v AS (SELECT DISTINCT seq, landed_at, {iso_ts('lastUpdate')} AS lu FROM ticket_versions)
SELECT CAST(landed_at AS DATE) AS day, count(*) AS versions,
       count(*) FILTER (WHERE landed_at - lu > INTERVAL 24 HOUR) AS late_versions,
       max(epoch_us(landed_at) - epoch_us(lu)) / 3600e6 AS max_lag_hours
FROM v GROUP BY ALL
"""

# Rows, distinct versions and re-deliveries per UTC landing day.
DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT CAST(landed_at AS DATE) AS day, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
       count(*) - count(DISTINCT seq) AS repeated_rows
FROM ticket_versions GROUP BY ALL
"""
