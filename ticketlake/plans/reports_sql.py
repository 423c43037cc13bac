"""DuckDB reference SQL for the analytics jobs (independent checks)."""

from __future__ import annotations

from ticketlake.plans.report_sql import iso_ts, latest_cte, render_ctes
from ticketlake.schema import REPORT_NAMES

_STATE = latest_cte("TRUE") + render_ctes("latest")
_NORM = "lower(regexp_replace(coalesce({s}, ''), '^\\s+|\\s+$', '', 'g'))"
_OPEN = f"({_NORM.format(s='status')} NOT IN ('resolvido', 'fechado', 'cancelado') AND is_deleted IS NOT TRUE)"
_HOURS = "(epoch_us(resolved_in) - epoch_us(created_date)) / 3600e6"

# Current tickets with an SLA deadline and whether it was missed.
SLA_BREACH_REPORT_SQL = _STATE + """
SELECT id, sla_solution_date, coalesce(resolved_in, closed_in) AS done_at,
       CASE WHEN coalesce(resolved_in, closed_in) IS NOT NULL THEN coalesce(resolved_in, closed_in) > sla_solution_date
            ELSE sla_solution_date < TIMESTAMP '2025-08-01 00:00:00' END AS breached
FROM report WHERE sla_solution_date IS NOT NULL
"""

# Resolved tickets and hours to resolution per team.
RESOLUTION_HOURS_BY_TEAM_SQL = _STATE + f"""
SELECT owner_team, count(*) AS resolved, avg({_HOURS}) AS avg_hours, max({_HOURS}) AS max_hours
FROM report WHERE resolved_in IS NOT NULL AND created_date IS NOT NULL GROUP BY owner_team
"""

# Open tickets per owner.
OWNER_OPEN_WORKLOAD_SQL = _STATE + f"""
SELECT owner_business_name, count(*) AS open_tickets, min(created_date) AS oldest_created
FROM report WHERE {_OPEN} GROUP BY owner_business_name
"""

# Deleted-flagged current tickets.
DELETED_TICKETS_SQL = _STATE + "SELECT id, last_update, status FROM report WHERE is_deleted"

# Downtime days per ticket.
PLANT_DOWNTIME_DAYS_SQL = _STATE + """
SELECT id, plant_downtime_start_date AS start_date, plant_downtime_solution_date AS end_date,
       CAST(plant_downtime_solution_date - plant_downtime_start_date AS INTEGER) AS downtime_days
FROM report WHERE plant_downtime_start_date IS NOT NULL AND plant_downtime_solution_date IS NOT NULL
"""

# Cost and charge per month and responsible team.
MONTHLY_SERVICE_COST_SQL = _STATE + """
SELECT CAST(date_trunc('month', last_update) AS DATE) AS month, responsible_team, count(*) AS tickets,
       CAST(sum(service_cost) AS DECIMAL(28,4)) AS service_cost,
       CAST(sum(real_client_charge) AS DECIMAL(28,4)) AS real_client_charge
FROM report GROUP BY ALL
"""

# Real minus estimated client charge.
CLIENT_CHARGE_GAP_SQL = _STATE + """
SELECT id, real_client_charge, estimated_client_charge, real_client_charge - estimated_client_charge AS gap
FROM report WHERE real_client_charge IS NOT NULL AND estimated_client_charge IS NOT NULL
"""

# Payments due per day.
PAYMENT_SCHEDULE_SQL = _STATE + """
SELECT day, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,4)) AS amount FROM (
  SELECT payment_entry_date AS day, entry_value AS amount FROM report
  UNION ALL SELECT final_payment_date, final_payment_value FROM report)
WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY day
"""

# Resolved tickets per local day and team.
RESOLVED_PER_DAY_TEAM_SQL = _STATE + """
SELECT CAST(resolved_in AS DATE) AS day, owner_team, count(*) AS resolved
FROM report WHERE resolved_in IS NOT NULL GROUP BY ALL
"""

# Current tickets per tag.
TAG_FREQUENCY_SQL = _STATE + """
SELECT tag, count(DISTINCT id) AS tickets FROM (
  SELECT id, unnest([tag1, tag2, tag3, tag4, tag5]) AS tag FROM report)
WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""

# Current tickets per client.
CLIENT_TICKET_COUNTS_SQL = latest_cte("TRUE") + """
SELECT c.id AS client_id, count(DISTINCT id) AS tickets, min(c.businessName) AS business_name
FROM (SELECT id, unnest(clients) AS c FROM latest) WHERE c.id IS NOT NULL GROUP BY c.id
"""

# Survey response share of closed tickets per team.
SURVEY_RESPONSE_RATE_SQL = latest_cte("TRUE") + f"""
SELECT coalesce(ownerTeam, '') AS owner_team, count(*) AS closed,
       sum(CASE WHEN len(satisfactionSurveyResponses) > 0 THEN 1 ELSE 0 END) AS surveyed,
       sum(CASE WHEN len(satisfactionSurveyResponses) > 0 THEN 1 ELSE 0 END) / count(*) AS rate
FROM latest WHERE {_NORM.format(s='status')} IN ('resolvido', 'fechado', 'cancelado') GROUP BY ALL
"""

# Latest contact details per client.
CLIENT_DIRECTORY_SQL = f"""
WITH v AS (SELECT DISTINCT seq, id, {iso_ts('lastUpdate')} AS lu, clients FROM ticket_versions),
cl AS (SELECT seq, id, lu, unnest(clients) AS k, generate_subscripts(clients, 1) AS pos FROM v WHERE lu IS NOT NULL)
SELECT k.id AS client_id, arg_max_null(k.businessName, (lu, seq, -pos)) AS business_name,
       arg_max_null(k.email, (lu, seq, -pos)) AS email, arg_max_null(k.phone, (lu, seq, -pos)) AS phone,
       count(DISTINCT CASE WHEN id IS NOT NULL AND id <> 0 THEN id END) AS tickets
FROM cl WHERE k.id IS NOT NULL GROUP BY k.id
"""

# Open tickets at the end of each local day.
OPEN_BACKLOG_DAILY_SQL = f"""
WITH v AS (SELECT DISTINCT seq, id, {iso_ts('lastUpdate')} AS lu, {_NORM.format(s='status')} AS st, isDeleted
           FROM ticket_versions WHERE id IS NOT NULL AND id <> 0),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY)) AS DATE) AS day),
pick AS (
  SELECT d.day, v.id, arg_max(v.st, (v.lu, v.seq)) AS st, arg_max_null(v.isDeleted, (v.lu, v.seq)) AS del
  FROM d JOIN v ON v.lu IS NOT NULL AND v.lu - INTERVAL 3 HOUR < d.day + INTERVAL 1 DAY
  GROUP BY d.day, v.id)
SELECT d.day, count(pick.id) FILTER (WHERE st NOT IN ('resolvido', 'fechado', 'cancelado') AND del IS NOT TRUE)
       AS open_tickets
FROM d LEFT JOIN pick ON d.day = pick.day GROUP BY d.day
"""


def _drift() -> str:
    cols = [c for c in REPORT_NAMES if c != "id"]
    checks = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in cols)
    return _STATE + f"""
SELECT a.id, list_filter([{checks}], lambda x: x IS NOT NULL) AS columns
FROM ticket_report a JOIN report b ON a.id = b.id
WHERE len(list_filter([{checks}], lambda x: x IS NOT NULL)) > 0
"""


# Drifted report rows and the differing columns.
REPORT_DRIFT_SQL = _drift()

# Deadlines kept and missed per owning team.
TEAM_SLA_COMPLIANCE_SQL = _STATE + """
SELECT owner_team, count(*) AS tickets,
       sum(CASE WHEN breached THEN 1 ELSE 0 END) AS breached,
       1 - sum(CASE WHEN breached THEN 1 ELSE 0 END) / count(*) AS kept_share
FROM (SELECT owner_team,
             CASE WHEN coalesce(resolved_in, closed_in) IS NOT NULL THEN coalesce(resolved_in, closed_in) > sla_solution_date
                  ELSE sla_solution_date < TIMESTAMP '2025-08-01 00:00:00' END AS breached
      FROM report WHERE sla_solution_date IS NOT NULL)
GROUP BY owner_team
"""
