"""Approximate aggregates within their stated error, and the data-dependent
width of the spread client and survey columns, against exact computations."""

from __future__ import annotations

from conftest import assert_same_rows, duck
from ticketlake.plans import fields, reports
from ticketlake.plans.report_sql import iso_ts
from ticketlake.plans.reports_sql import _STATE


def test_approx_distinct_tickets_within_five_percent(spark, sf001):
    got = {r.day: r.tickets for r in reports.approx_distinct_tickets_daily(spark, sf001).collect()}
    exact = dict(duck(sf001, f"""
        SELECT CAST(lu - INTERVAL 3 HOUR AS DATE) AS day, count(DISTINCT id) FROM (
          SELECT id, {iso_ts('lastUpdate')} AS lu FROM ticket_versions WHERE id IS NOT NULL AND id <> 0)
        WHERE lu IS NOT NULL GROUP BY ALL"""))
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_percentiles_hit_an_allowed_rank(spark, sf001):
    got = {r.owner_team: r for r in reports.approx_resolution_percentiles(spark, sf001).collect()}
    hours = duck(sf001, _STATE + """
        SELECT owner_team, list_sort(list((epoch_us(resolved_in) - epoch_us(created_date)) / 3600e6))
        FROM report WHERE resolved_in IS NOT NULL AND created_date IS NOT NULL GROUP BY owner_team""")
    assert set(got) == {t for t, _ in hours}
    for team, values in hours:
        n = len(values)
        assert got[team].resolved == n
        for q, value in ((0.5, got[team].p50_hours), (0.9, got[team].p90_hours)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - value) < 1e-9]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (team, q)


def _width(tables, col):
    return duck(tables, f"SELECT coalesce(max(len({col})), 0) FROM ticket_versions")[0][0]


def _slots_sql(col, width, keys):
    cols = []
    for i in range(width):
        for k in keys:
            cols.append(f"CASE WHEN coalesce(len({col}), 0) > {i} THEN CAST({col}[{i + 1}].{k} AS VARCHAR) ELSE '' END "
                        f"AS {col}_{i}_{k}")
    return f"SELECT DISTINCT seq, {', '.join(cols)} FROM ticket_versions"


def test_client_contact_fields_follow_the_longest_list(spark, odd):
    keys = ["id", "businessName", "email", "phone"]
    width = _width(odd, "clients")
    df = fields.client_contact_fields(spark, odd)
    assert len(df.columns) == 1 + 4 * width
    assert_same_rows(df.collect(), duck(odd, _slots_sql("clients", width, keys)), "client_contact_fields")
    wide = fields.widen_clients(spark, odd)
    assert len(wide.columns) == 1 + width


def test_survey_columns_follow_the_longest_list(spark, sf001):
    keys = ["id", "businessName", "email", "phone"]
    col = "satisfactionSurveyResponses"
    width = _width(sf001, col)
    df = fields.widen_survey_responses(spark, sf001)
    assert_same_rows(df.collect(), duck(sf001, _slots_sql(col, width, keys)), "widen_survey_responses")
