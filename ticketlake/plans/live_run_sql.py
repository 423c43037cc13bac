"""Reference SQL (DuckDB) of the live run jobs."""

# Tries at most five per request, up to an answer or a refusal that stays.
_MADE = """
    SELECT * EXCLUDE (last_try) FROM (
        SELECT *, least(5, min(attempt) FILTER (http_status < 500 AND http_status NOT IN (408, 425, 429))
                            OVER (PARTITION BY {request})) AS last_try
        FROM {tries})
    WHERE attempt <= last_try"""

_WINDOW = """
    SELECT * FROM listing_attempts
    WHERE slice_start < TIMESTAMP '2025-07-16 03:00:00' AND slice_end >= TIMESTAMP '2025-07-08 03:00:00'"""

_LISTED = f"""
    SELECT DISTINCT entry.id AS id
    FROM (SELECT unnest(ids) AS entry
          FROM ({_MADE.format(request="slice_start, skip", tries=f"({_WINDOW})")}) WHERE http_status = 200)
    WHERE entry.id <> 0"""

LAND_LIVE_RUN_SQL = f"""
SELECT DISTINCT seq, fetched_at, http_status, payload FROM ticket_payloads
UNION ALL
SELECT request_id, requested_at, http_status, payload
FROM ({_MADE.format(request="ticket_id", tries="detail_attempts")})
WHERE http_status IS NOT NULL AND ticket_id IN ({_LISTED})
  AND request_id NOT IN (SELECT seq FROM ticket_payloads)
"""
