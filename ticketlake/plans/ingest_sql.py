"""DuckDB reference SQL for the raw-response jobs (independent checks)."""

from __future__ import annotations

import json

from ticketlake.plans.report_sql import EFFECTIVE_CATALOG_SQL, SNAPSHOT_WINDOW, iso_ts, render_ctes
from ticketlake.schema import DOCUMENT_FIELDS

_SCALARS = {"bigint": "BIGINT", "string": "VARCHAR", "boolean": "BOOLEAN", "int": "INTEGER"}


def _split_top(s: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in s:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return parts


def json_structure(ddl: str):
    """A DuckDB json_transform structure for a Spark type string."""
    if ddl.startswith("array<"):
        return [json_structure(ddl[6:-1])]
    if ddl.startswith("struct<"):
        fields = _split_top(ddl[7:-1])
        return {f.split(":", 1)[0]: json_structure(f.split(":", 1)[1]) for f in fields}
    return _SCALARS[ddl]


_STRUCTURE = json.dumps({n: json_structure(t) for n, t in DOCUMENT_FIELDS})
_NAMES = ", ".join(f'd."{n}" AS "{n}"' for n, _ in DOCUMENT_FIELDS)
_ACCEPTED = ("http_status = 200 AND payload IS NOT NULL AND NOT regexp_full_match(payload, '\\s*') "
             "AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') = 'OBJECT'")

_DOCS = f"""
docs AS (
  SELECT seq, fetched_at, {_NAMES}
  FROM (SELECT seq, fetched_at, CASE WHEN {_ACCEPTED} THEN json_transform(payload, '{_STRUCTURE}') END AS d
        FROM ticket_payloads WHERE {_ACCEPTED}))
"""

# Accepted responses as typed documents.
JSON_RECORDS_SCAN_SQL = "WITH " + _DOCS + "SELECT DISTINCT * FROM docs"

# Versions and parsed documents side by side.
APPEND_BATCHES_SQL = "WITH " + _DOCS + """
SELECT 'versions' AS source, seq, id, lastUpdate AS last_update FROM ticket_versions
UNION ALL SELECT 'payloads', seq, id, lastUpdate FROM docs
"""

_LATEST_DOCS = f"""
WITH eff AS ({EFFECTIVE_CATALOG_SQL}),
{_DOCS.strip()},
v AS (SELECT *, {iso_ts('lastUpdate')} AS lu FROM docs WHERE id IS NOT NULL AND id <> 0),
latest AS (
  SELECT * FROM v WHERE {SNAPSHOT_WINDOW}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lu DESC NULLS LAST, seq DESC) = 1
)"""

# The windowed snapshot rendered from the accepted documents.
JSON_TICKET_SNAPSHOT_SQL = _LATEST_DOCS + render_ctes("latest") + "SELECT * FROM report"

_LISTED = """
listed AS (
  SELECT DISTINCT e.id AS id FROM (SELECT unnest(ids) AS e FROM id_pages WHERE http_status = 200)
  WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> 0)
"""

# Each listed id with its newest landed document, or missing.
DETAIL_LOOKUP_SQL = "WITH " + _DOCS + "," + _LISTED + """
, newest AS (
  SELECT id, seq, fetched_at FROM docs WHERE id IS NOT NULL AND id <> 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1)
SELECT l.id, n.seq, n.fetched_at, CASE WHEN n.seq IS NULL THEN 'missing' ELSE 'found' END AS status
FROM listed l LEFT JOIN newest n ON l.id = n.id
"""

_WINDOW_SLICES = ("slice_start < TIMESTAMP '2025-07-16 03:00:00' AND slice_end >= TIMESTAMP '2025-07-08 03:00:00'")

# Ids listed on successful pages of slices overlapping the window.
PAGED_CHANGE_SCAN_SQL = f"""
SELECT e.id AS id, count(DISTINCT slice_start) AS slices
FROM (SELECT slice_start, unnest(ids) AS e FROM id_pages WHERE http_status = 200 AND {_WINDOW_SLICES})
WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> 0 GROUP BY e.id
"""

# The landed history with accepted documents appended by new seq.
LAND_RAW_PAYLOADS_SQL = "WITH " + _DOCS + """
SELECT DISTINCT * FROM ticket_versions
UNION ALL
SELECT DISTINCT seq, fetched_at AS landed_at, * EXCLUDE (seq, fetched_at) FROM docs
WHERE seq NOT IN (SELECT seq FROM ticket_versions)
"""

# The ids listed in the window, each rendered from its newest landed document.
LISTED_TICKET_SNAPSHOT_SQL = f"""
WITH eff AS ({EFFECTIVE_CATALOG_SQL}),
{_DOCS.strip()},
ids AS (
  SELECT DISTINCT e.id AS id
  FROM (SELECT unnest(ids) AS e FROM id_pages WHERE http_status = 200 AND {_WINDOW_SLICES})
  WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> 0),
latest AS (
  SELECT d.* FROM docs d JOIN ids USING (id)
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.fetched_at DESC, d.seq DESC) = 1
)""" + render_ctes("latest") + "SELECT * FROM report"
