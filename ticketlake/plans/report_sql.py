"""DuckDB reference SQL for the report rendering, used as an independent
check of the Spark jobs (tests run it over the same Parquet tables, registered
as views under their table names).

The SQL is written from the rules, not from the Spark expressions: regular
expressions run on RE2, casts follow DuckDB, and rounding is done by hand.
"""

from __future__ import annotations

from ticketlake.schema import CUSTOM_REPORT_COLUMNS, REPORT_NAMES, REPORT_TYPES

# Any Unicode white space, as a RE2 character class.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def iso_ts(col: str, whole_seconds: bool = False) -> str:
    """ISO text -> TIMESTAMP or NULL."""
    frac = r"regexp_replace({x}, '\.\d+$', '')" if whole_seconds else r"regexp_replace({x}, '(\.\d{{6}})\d+$', '\1')"
    body = frac.format(x=f"regexp_replace(replace({col}, 'T', ' '), 'Z$', '')")
    return (
        f"CASE WHEN regexp_full_match({col}, "
        r"'\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?)?Z?') "
        f"THEN TRY_CAST({body} AS TIMESTAMP) END"
    )


def money_ctes(prev: str, names: list[str]) -> tuple[str, str]:
    """CTEs turning answer columns ``v_<n>`` into ``m_<n>`` DECIMAL(18,4) amounts
    (half away from zero, NULL when unreadable). Returns (cte text, last cte)."""
    steps = []

    def stage(name, body_for):
        cols = ", ".join(f"{body_for(n)} AS {name}_{n}" for n in names)
        return cols

    t = stage("t", lambda n: f"nullif(regexp_replace(replace(v_{n}, 'R$', ''), '^{_WS}+|{_WS}+$', '', 'g'), '')")
    steps.append(("mt", t))
    p = stage("p", lambda n: (f"replace(CASE WHEN regexp_full_match(t_{n}, "
                              f"'-?\\d{{1,3}}((\\.\\d{{3}})+,\\d+|(\\.\\d{{3}}){{2,}})') "
                              f"THEN replace(t_{n}, '.', '') ELSE t_{n} END, ',', '.')"))
    steps.append(("mp", p))
    parts = stage("q", lambda n: (f"regexp_full_match(p_{n}, '-?\\d+(\\.\\d+)?') AS ok_{n}, starts_with(p_{n}, '-') AS neg_{n}, "
                                  f"regexp_extract(p_{n}, '^-?(\\d+)', 1) AS ip_{n}, "
                                  f"rpad(regexp_extract(p_{n}, '\\.(\\d+)$', 1), 5, '0')"))
    steps.append(("mq", parts))
    mag = stage("g", lambda n: (f"TRY_CAST(ip_{n} || '.' || substr(q_{n}, 1, 4) AS DECIMAL(38,4)) "
                                f"+ CASE WHEN substr(q_{n}, 5, 1) >= '5' THEN 0.0001 ELSE 0 END"))
    steps.append(("mg", mag))
    m = stage("m", lambda n: f"CASE WHEN ok_{n} THEN TRY_CAST(CASE WHEN neg_{n} THEN -g_{n} ELSE g_{n} END AS DECIMAL(18,4)) END")
    steps.append(("mm", m))
    text = []
    for name, cols in steps:
        text.append(f"{name} AS (SELECT *, {cols} FROM {prev})")
        prev = name
    return ",\n".join(text), prev


EFFECTIVE_CATALOG_SQL = """
SELECT field_id,
       arg_max(label, entry_no) AS label,
       arg_max(kind, entry_no) AS kind,
       arg_max(out_column, entry_no) AS out_column,
       CAST(field_id AS VARCHAR) || '_' || arg_max(label, entry_no) AS column_name
FROM field_catalog GROUP BY field_id
"""


def _text(c: str) -> str:
    return f"coalesce({c}, '')"


def _local(c: str) -> str:
    return f"({iso_ts(c, True)}) - INTERVAL 3 HOUR"


def render_ctes(src: str, beside: str = "") -> str:
    """CTE chain (starting with a comma) ending in ``report``: ``beside`` and the 51
    report columns over documents in relation ``src``. Needs CTE ``eff``."""
    outs = list(CUSTOM_REPORT_COLUMNS)
    fid = {n: f"(SELECT max(field_id) FROM eff WHERE out_column = '{n}')" for n in outs}
    kind = {n: f"(SELECT max(kind) FROM eff WHERE out_column = '{n}')" for n in outs}
    tags = ("string_split(regexp_replace(coalesce(array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ','), ''),"
            " '[\\[\\]'' ]', '', 'g'), ',')")
    c0 = ", ".join(f"list_position(list_transform(customFieldValues, lambda x: x.customFieldId), {fid[n]}) AS pos_{n}"
                   for n in outs)
    c1 = ", ".join(f"CASE WHEN coalesce(pos_{n}, 0) > 0 THEN customFieldValues[pos_{n}] END AS e_{n}" for n in outs)
    c2 = ", ".join(f"coalesce(nullif(e_{n}.value, ''), (e_{n}.items)[1].customFieldItem) AS a_{n}" for n in outs)
    c3 = ", ".join(f"CASE WHEN a_{n} IS NULL OR a_{n} IN ('n/a', 'N/A') THEN '' ELSE a_{n} END AS v_{n}" for n in outs)
    c4 = ", ".join(f"{kind[n]} AS k_{n}" for n in outs)
    ctes = [
        f"r0 AS (SELECT *, {tags} AS tag_list, {c0} FROM {src})",
        f"r1 AS (SELECT *, {c1} FROM r0)",
        f"r2 AS (SELECT *, {c2} FROM r1)",
        f"r3 AS (SELECT *, {c3}, {c4} FROM r2)",
    ]
    mtext, last = money_ctes("r3", outs)
    ctes.append(mtext)
    exprs = {
        "id": "id",
        "subject": _text("subject"),
        "service_first_level": _text("serviceFirstLevel"),
        "category": _text("category"),
        "urgency": _text("urgency"),
        "status": _text("status"),
        "justification": _text("justification"),
        "is_deleted": "isDeleted",
        "created_date": _local("createdDate"),
        "last_update": _local("lastUpdate"),
        "resolved_in": _local("resolvedIn"),
        "canceled_in": _local("canceledIn"),
        "closed_in": _local("closedIn"),
        "owner_team": _text("ownerTeam"),
        "owner_business_name": "owner.businessName",
        "life_time_working_time": "coalesce(lifeTimeWorkingTime, 0)",
        "stopped_time": "coalesce(stoppedTime, 0)",
        "stopped_time_working_time": "coalesce(stoppedTimeWorkingTime, 0)",
        "sla_solution_time": "coalesce(slaSolutionTime, 0)",
        "sla_response_time": "coalesce(slaResponseTime, 0)",
        "sla_solution_date": _local("slaSolutionDate"),
        "last_action_date": _local("lastActionDate"),
        "relative_tickets": "CASE WHEN len(parentTickets) = 0 THEN 'Pai' ELSE 'Filho' END",
    }
    for i in range(5):
        exprs[f"tag{i + 1}"] = f"tag_list[{i + 1}]"
    for n in outs:
        typ = REPORT_TYPES[n]
        if typ == "date":
            exprs[n] = (f"CASE WHEN k_{n} = 'date' THEN "
                        f"CAST(({iso_ts(f'nullif(v_{n}, {chr(39)}{chr(39)})')}) - INTERVAL 3 HOUR AS DATE) END")
        elif typ.startswith("decimal"):
            exprs[n] = f"CASE WHEN k_{n} = 'money' THEN m_{n} END"
        else:
            exprs[n] = f"CASE WHEN k_{n} IS NULL THEN '' ELSE v_{n} END"
    select = ",\n  ".join(f"{exprs[n]} AS {n}" for n in REPORT_NAMES)
    ctes.append(f"report AS (SELECT {beside}{select} FROM {last})")
    return ",\n" + ",\n".join(ctes) + "\n"


def latest_cte(where: str) -> str:
    """CTEs ``eff`` and ``latest``: one version per valid id among those matching ``where``."""
    return f"""
WITH eff AS ({EFFECTIVE_CATALOG_SQL}),
v AS (SELECT *, {iso_ts('lastUpdate')} AS lu FROM ticket_versions WHERE id IS NOT NULL AND id <> 0),
latest AS (
  SELECT * FROM v WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lu DESC NULLS LAST, seq DESC) = 1
)"""


SNAPSHOT_WINDOW = "lu >= TIMESTAMP '2025-07-08 03:00:00' AND lu < TIMESTAMP '2025-07-16 03:00:00'"

# Tickets changed in the eight local days ending 2025-07-15, as report rows.
TICKET_SNAPSHOT_SQL = latest_cte(SNAPSHOT_WINDOW) + render_ctes("latest") + "SELECT * FROM report"

# Every ticket's latest version over the whole feed, as report rows.
TICKET_CURRENT_STATE_SQL = latest_cte("TRUE") + render_ctes("latest") + "SELECT * FROM report"

_CONTENT = "row(" + ", ".join(n for n in REPORT_NAMES if n != "last_update") + ")"

# Runs of consecutive versions with the same report row, apart from last_update.
TICKET_REPORT_HISTORY_SQL = f"""
WITH eff AS ({EFFECTIVE_CATALOG_SQL}),
v AS (SELECT *, {iso_ts('lastUpdate')} AS lu FROM ticket_versions WHERE id IS NOT NULL AND id <> 0
      QUALIFY row_number() OVER (PARTITION BY seq) = 1),
dated AS (SELECT * FROM v WHERE lu IS NOT NULL)""" + render_ctes("dated", "seq, lu AS valid_from, ") + f""",
compared AS (
  SELECT *, lag(seq) OVER w IS NULL OR {_CONTENT} IS DISTINCT FROM lag({_CONTENT}) OVER w AS starts
  FROM report WINDOW w AS (PARTITION BY id ORDER BY valid_from, seq))
SELECT seq, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, seq) AS valid_to,
       {", ".join(REPORT_NAMES)}
FROM compared WHERE starts
"""
