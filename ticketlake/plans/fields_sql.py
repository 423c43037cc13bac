"""DuckDB reference SQL for the field-level, data-quality, link and listing
jobs (independent checks)."""

from __future__ import annotations

from ticketlake.plans.report_sql import _WS, EFFECTIVE_CATALOG_SQL, iso_ts, latest_cte, money_ctes

_DT = [("createdDate", "created_date"), ("resolvedIn", "resolved_in"), ("closedIn", "closed_in"),
       ("canceledIn", "canceled_in"), ("slaSolutionDate", "sla_solution_date"),
       ("lastActionDate", "last_action_date"), ("lastUpdate", "last_update")]


def _per_seq(select: str) -> str:
    return f"SELECT DISTINCT seq, {select} FROM ticket_versions"


# The seven date-times parsed as UTC readings.
PARSE_TIMESTAMPS_SQL = _per_seq(", ".join(f"{iso_ts(s)} AS {o}_utc" for s, o in _DT))

# ... moved to local wall clock.
SHIFT_TO_LOCAL_SQL = _per_seq(", ".join(f"({iso_ts(s)}) - INTERVAL 3 HOUR AS {o}_local" for s, o in _DT))

# ... rendered day-first.
FORMAT_DAY_FIRST_SQL = _per_seq(", ".join(
    f"strftime(({iso_ts(s)}) - INTERVAL 3 HOUR, '%d/%m/%Y %H:%M:%S') AS {o}_text" for s, o in _DT))

# ... and read back as ISO text (whole seconds).
DAY_FIRST_TO_ISO_SQL = _per_seq(", ".join(
    f"strftime(date_trunc('second', ({iso_ts(s)}) - INTERVAL 3 HOUR), '%Y-%m-%d %H:%M:%S') AS {o}_iso"
    for s, o in _DT))

_VALUES = f"""
WITH eff AS ({EFFECTIVE_CATALOG_SQL}),
vf AS (SELECT DISTINCT v.seq, e.field_id, e.kind, e.out_column, v.customFieldValues AS cfv
       FROM ticket_versions v, eff e),
p AS (SELECT *, list_position(list_transform(cfv, lambda x: x.customFieldId), field_id) AS pos FROM vf),
en AS (SELECT *, CASE WHEN coalesce(pos, 0) > 0 THEN cfv[pos] END AS e FROM p),
a AS (SELECT *, coalesce(nullif(e.value, ''), (e.items)[1].customFieldItem) AS ans FROM en),
val AS (SELECT seq, field_id, kind, out_column,
               CASE WHEN ans IS NULL OR ans IN ('n/a', 'N/A') THEN '' ELSE ans END AS v_ FROM a)
"""

# Every catalog field's answer per version.
CUSTOM_FIELD_LOOKUP_SQL = _VALUES + "SELECT seq, field_id, v_ AS value FROM val"

# Date answers as local dates.
CUSTOM_FIELD_LOCAL_DATE_SQL = _VALUES + f"""
SELECT seq, out_column, CAST(({iso_ts("nullif(v_, '')")}) - INTERVAL 3 HOUR AS DATE) AS local_date
FROM val WHERE kind = 'date' AND out_column IS NOT NULL
"""

# Date answers read day-first.
PARSE_DAY_FIRST_DATE_SQL = _VALUES + r"""
SELECT seq, field_id, v_ AS value,
       CASE WHEN regexp_full_match(v_, '\d{1,2}/\d{1,2}/\d{4}') THEN TRY_CAST(try_strptime(v_, '%d/%m/%Y') AS DATE) END
       AS parsed
FROM val WHERE kind = 'date' AND v_ <> ''
"""

_MONEY = _VALUES + ", mv AS (SELECT * FROM val WHERE kind = 'money' AND out_column IS NOT NULL),\n" + \
    money_ctes("mv", [""])[0] + "\n"

# Money answers without symbol and outer white space.
STRIP_CURRENCY_SQL = _MONEY + f"""
SELECT seq, out_column, regexp_replace(replace(v_, 'R$', ''), '^{_WS}+|{_WS}+$', '', 'g') AS amount_text FROM mv
"""

# ... with blank text as null.
BLANK_TO_NULL_SQL = _MONEY + "SELECT seq, out_column, t_ AS amount_text FROM mm"

# ... parsed as exact amounts.
PARSE_DECIMAL_COMMA_SQL = _MONEY + "SELECT seq, out_column, m_ AS amount FROM mm"

# ... as doubles.
NAN_TO_NULL_SQL = _MONEY + "SELECT seq, out_column, CAST(m_ AS DOUBLE) AS amount_double FROM mm"

# Present but unreadable amounts.
MONEY_PARSE_FAILURES_SQL = _MONEY + "SELECT seq, out_column, t_ AS amount_text FROM mm WHERE t_ IS NOT NULL AND m_ IS NULL"

# Present but unparseable date texts.
DATE_PARSE_FAILURES_SQL = _VALUES + f"""
, tops AS (
  {" UNION ALL ".join(f"SELECT DISTINCT seq, '{s}' AS field, {s} AS text FROM ticket_versions" for s, _ in _DT)}
  UNION ALL SELECT seq, out_column, v_ FROM val WHERE kind = 'date' AND out_column IS NOT NULL)
SELECT seq, field, text FROM tops WHERE text IS NOT NULL AND text <> '' AND ({iso_ts('text')}) IS NULL
"""

# One entry per field id, the later entry winning.
EFFECTIVE_FIELD_CATALOG_SQL = EFFECTIVE_CATALOG_SQL

# Fill by declared type.
FILL_NULLS_BY_TYPE_SQL = _per_seq(", ".join(
    [f"coalesce({c}, '') AS {c}" for c in ["subject", "serviceFirstLevel", "category", "urgency", "status",
                                          "justification", "ownerTeam"] + [s for s, _ in _DT]]
    + ["isDeleted"]
    + [f"coalesce({c}, 0) AS {c}" for c in ["lifeTimeWorkingTime", "stoppedTime", "stoppedTimeWorkingTime",
                                           "slaSolutionTime", "slaResponseTime"]]))

# Parent flag.
PARENT_CHILD_FLAG_SQL = _per_seq("CASE WHEN len(parentTickets) = 0 THEN 'Pai' ELSE 'Filho' END AS relative_tickets")

# Nested fields left out.
DROP_COLUMNS_SQL = ("SELECT * EXCLUDE (owner, createdBy, tags, parentTickets, childrenTickets, customFieldValues) "
                    "FROM ticket_versions")

# Renamed and ordered.
RENAME_AND_SELECT_SQL = """
SELECT id, subject, serviceFirstLevel AS service_first_level, category, urgency, status, justification,
       isDeleted AS is_deleted, createdDate AS created_date, lastUpdate AS last_update, resolvedIn AS resolved_in,
       canceledIn AS canceled_in, closedIn AS closed_in, ownerTeam AS owner_team,
       owner.businessName AS owner_business_name, lifeTimeWorkingTime AS life_time_working_time,
       stoppedTime AS stopped_time, stoppedTimeWorkingTime AS stopped_time_working_time,
       slaSolutionTime AS sla_solution_time, slaResponseTime AS sla_response_time,
       slaSolutionDate AS sla_solution_date, lastActionDate AS last_action_date
FROM ticket_versions
"""

_PERSON = ["id", "businessName", "email", "phone", "personType", "profileType"]

# Owner and creator records lifted.
FLATTEN_OWNER_SQL = _per_seq(", ".join(f"owner.{k} AS owner_{k}" for k in _PERSON))
FLATTEN_CREATOR_SQL = _per_seq(", ".join(f"createdBy.{k} AS createdBy_{k}" for k in _PERSON))

_TAGS = ("regexp_replace(coalesce(array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ','), ''), "
         "'[\\[\\]'' ]', '', 'g')")

# Cleaned tag text and the five tag columns.
CLEAN_TAGS_SQL = _per_seq(f"{_TAGS} AS tags_text")
SPLIT_TAGS_SQL = _per_seq(", ".join(f"(string_split({_TAGS}, ','))[{i}] AS tag{i}" for i in range(1, 6)))

# Link ids as text.
PARENT_TICKET_IDS_SQL = _per_seq(
    "coalesce(array_to_string(list_filter(list_transform(parentTickets, lambda x: x.id), lambda y: y IS NOT NULL)"
    ", ', '), '') AS parent_ticket_ids")
CHILD_TICKET_IDS_SQL = _per_seq(
    "coalesce(array_to_string(list_filter(list_transform(childrenTickets, lambda x: x.id), lambda y: y IS NOT NULL)"
    ", ', '), '') AS children_ticket_ids")

# The nested fields as they are (the round trip of serialize + parse).
PARSE_NESTED_SQL = _per_seq("owner, createdBy, tags, clients, satisfactionSurveyResponses, parentTickets, "
                            "childrenTickets, customFieldValues")

# Catalog-less custom field ids.
UNKNOWN_CUSTOM_FIELDS_SQL = """
WITH v AS (SELECT DISTINCT seq, customFieldValues FROM ticket_versions),
e AS (SELECT seq, unnest(customFieldValues).customFieldId AS field_id FROM v)
SELECT field_id, count(*) AS entries, count(DISTINCT seq) AS versions FROM e
WHERE field_id IS NOT NULL AND field_id NOT IN (SELECT field_id FROM field_catalog) GROUP BY field_id
"""

# Repeated custom field ids in one list.
DUPLICATE_CUSTOM_FIELD_ENTRIES_SQL = """
WITH v AS (SELECT DISTINCT seq, customFieldValues FROM ticket_versions),
e AS (SELECT seq, unnest(customFieldValues) AS e, generate_subscripts(customFieldValues, 1) AS pos FROM v)
SELECT seq, e.customFieldId AS field_id, count(*) AS entries, arg_min_null(e.value, pos) AS first_value
FROM e WHERE e.customFieldId IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

# Answer share per catalog field over current tickets.
CUSTOM_FIELD_COVERAGE_SQL = latest_cte("TRUE") + """
, eff2 AS (SELECT field_id FROM eff),
a AS (
  SELECT l.id, e.field_id,
         list_position(list_transform(l.customFieldValues, lambda x: x.customFieldId), e.field_id) AS pos,
         l.customFieldValues AS cfv
  FROM latest l, eff2 e),
b AS (SELECT *, CASE WHEN coalesce(pos, 0) > 0 THEN cfv[pos] END AS en FROM a),
c AS (SELECT *, coalesce(nullif(en.value, ''), (en.items)[1].customFieldItem) AS ans FROM b)
SELECT field_id, count(*) AS tickets,
       count(*) FILTER (WHERE ans IS NOT NULL AND ans NOT IN ('n/a', 'N/A', '')) AS answered,
       count(*) FILTER (WHERE ans IS NOT NULL AND ans NOT IN ('n/a', 'N/A', '')) / count(*) AS share
FROM c GROUP BY field_id
"""

_EDGES = latest_cte("TRUE") + """
, pe AS (SELECT unnest(parentTickets).id AS parent_id, id AS child_id, 1 AS p, 0 AS c FROM latest),
ce AS (SELECT id AS parent_id, unnest(childrenTickets).id AS child_id, 0 AS p, 1 AS c FROM latest),
edges AS (
  SELECT parent_id, child_id,
         CASE WHEN max(p) = 1 AND max(c) = 1 THEN 'both' WHEN max(p) = 1 THEN 'parent_list' ELSE 'child_list' END
         AS found_in
  FROM (SELECT * FROM pe UNION ALL SELECT * FROM ce)
  WHERE parent_id IS NOT NULL AND child_id IS NOT NULL GROUP BY parent_id, child_id)
"""

# Parent-child edges between current tickets.
TICKET_LINK_EDGES_SQL = _EDGES + "SELECT * FROM edges"

# Edges pointing at ids never seen.
DANGLING_LINKS_SQL = _EDGES + """
, known AS (SELECT DISTINCT id FROM ticket_versions WHERE id IS NOT NULL AND id <> 0)
SELECT parent_id, child_id,
       CASE WHEN parent_id NOT IN (SELECT id FROM known) AND child_id NOT IN (SELECT id FROM known) THEN 'both'
            WHEN parent_id NOT IN (SELECT id FROM known) THEN 'parent' ELSE 'child' END AS missing
FROM edges
WHERE parent_id NOT IN (SELECT id FROM known) OR child_id NOT IN (SELECT id FROM known)
"""

# Valid listed ids with their position.
VALID_ID_PROJECTION_SQL = """
SELECT request_id, pos AS position, e.id AS id FROM (
  SELECT request_id, unnest(ids) AS e, CAST(generate_subscripts(ids, 1) AS INTEGER) AS pos
  FROM id_pages WHERE http_status = 200)
WHERE e IS NOT NULL AND e.id IS NOT NULL AND e.id <> 0
"""

# Per-slice completeness of the paged listing.
LISTING_COMPLETENESS_SQL = """
WITH s AS (
  SELECT slice_start, skip, max(page_size) AS ps,
         bool_or(http_status = 200 AND len(ids) = 0) AS empty_ok,
         bool_or(http_status = 200 AND len(ids) > 0) AS full_ok
  FROM id_pages GROUP BY slice_start, skip),
e AS (SELECT slice_start, min(skip) FILTER (WHERE empty_ok) AS end_skip, max(ps) AS ps FROM s GROUP BY slice_start),
c AS (SELECT s.slice_start, count(*) AS covered FROM s JOIN e USING (slice_start)
      WHERE s.full_ok AND s.skip % e.ps = 0 AND s.skip < e.end_skip GROUP BY s.slice_start)
SELECT p.slice_start, max(p.slice_end) AS slice_end, count(*) AS requests,
       count(*) FILTER (WHERE p.http_status <> 200) AS failed_requests,
       coalesce(any_value(e.end_skip) IS NOT NULL AND coalesce(any_value(c.covered), 0) = ceil(any_value(e.end_skip) / any_value(e.ps)), false) AS complete
FROM id_pages p JOIN e USING (slice_start) LEFT JOIN c USING (slice_start)
GROUP BY p.slice_start
"""

# Quarantined responses.
PAYLOAD_QUARANTINE_SQL = """
SELECT DISTINCT seq, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN payload IS NULL OR regexp_full_match(payload, '\\s*') THEN 'empty'
            ELSE 'malformed' END AS reason, payload
FROM ticket_payloads
WHERE http_status <> 200 OR payload IS NULL
   OR coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') <> 'OBJECT'
"""

# Families: smallest id reachable through links, and the family size.
TICKET_FAMILIES_SQL = _EDGES.replace("WITH eff AS", "WITH RECURSIVE eff AS", 1) + """
, und AS (SELECT parent_id AS a, child_id AS b FROM edges UNION SELECT child_id, parent_id FROM edges),
reach(node, lab) AS (
  SELECT a, a FROM und
  UNION
  SELECT r.node, u.b FROM reach r JOIN und u ON r.lab = u.a),
fam AS (SELECT node, min(lab) AS family_id FROM reach GROUP BY node)
SELECT node AS id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM fam
"""

# Nested fields as compact JSON text.
SERIALIZE_NESTED_SQL = _per_seq(
    "to_json(owner) AS owner_json, to_json(createdBy) AS created_by_json, to_json(tags) AS tags_json, "
    "to_json(clients) AS clients_json, to_json(satisfactionSurveyResponses) AS surveys_json, "
    "to_json(parentTickets) AS parents_json, to_json(childrenTickets) AS children_json, "
    "to_json(customFieldValues) AS custom_fields_json")
