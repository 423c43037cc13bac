"""The ticket API: paging and tries of the connector against in-process fakes, what
becomes of recorded tries, and the landing of a live run."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from conftest import assert_same_rows, duck
from ticketlake.plans import live_run, live_run_sql
from ticketlake.sources import attempts
from ticketlake.sources.ticket_api import LISTING_DDL, RetryPolicy, cut_slices, fetch_documents, list_slice

DAY = datetime(2025, 7, 10)
AT_ONCE = RetryPolicy(tries=3, backoff_s=0.0)


def test_slices_cover_the_window_without_overlap():
    s = cut_slices(datetime(2025, 7, 1), datetime(2025, 7, 2), 6)
    assert len(s) == 4 and s[0][1].isoformat() == "2025-07-01T05:59:59.999999" and s[-1][0].hour == 18


def fake_api(answers):
    """A made-up API: per page (by offset) or ticket, the answers of its tries in turn; the last one stays."""
    class Fake:
        def __init__(self):
            self.answers = {k: list(v) for k, v in answers.items()}

        def list_page(self, start, end, skip, top):
            left = self.answers.get(skip, [(503, None)])
            return left.pop(0) if len(left) > 1 else left[0]

        def get_document(self, ticket_id):
            return self.list_page(None, None, ticket_id, None)

    return Fake()


def test_a_failed_page_does_not_end_its_slice(spark):
    api = fake_api({0: [(None, None), (200, [{"id": 1}, None, {"id": 0}])], 2: [(503, None)], 4: [(200, [{"id": 2}])],
                   6: [(200, [])]})
    rows = list(list_slice(api, DAY, DAY, 2, AT_ONCE))
    assert [(r[3], r[5], r[7]) for r in rows] == [(0, 1, None), (0, 2, 200), (2, 1, 503), (2, 2, 503), (2, 3, 503),
                                                  (4, 1, 200), (6, 1, 200)]
    made = attempts.made_tries(spark.createDataFrame(rows, LISTING_DDL), attempts.PAGE)
    listed = attempts.listed_entries(attempts.page_outcomes(made)).collect()
    assert sorted((r.skip, r.position or 0, r.id or 0, r.failed) for r in listed) == [
        (0, 1, 1, False), (2, 0, 0, True), (4, 1, 2, False)]


def test_a_slice_that_never_answers_is_left():
    assert len(list(list_slice(fake_api({}), DAY, DAY, 20, AT_ONCE))) == 9


def test_every_try_at_a_document_is_a_row(spark):
    api = fake_api({1: [(200, "one")], 2: [(503, None), (429, "busy"), (200, "two")], 4: [(404, None)]})
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (0,), (None,), (2,)], "id bigint")
    rows = fetch_documents(ids.coalesce(1), lambda: api, AT_ONCE).collect()
    assert sorted((r.ticket_id, r.attempt, r.http_status, r.payload) for r in rows if r.ticket_id != 3) == [
        (1, 1, 200, "one"), (2, 1, 503, None), (2, 2, 429, "busy"), (2, 3, 200, "two"), (4, 1, 404, None)]
    assert [r.attempt for r in rows if r.ticket_id == 3] == [1, 2, 3]


def test_tries_count_up_to_an_answer_a_refusal_or_the_limit(spark):
    tries = [(1, 1, 500), (1, 2, None), (1, 3, 200), (1, 4, 200), (2, 1, 404), (2, 2, 200)] + [
        (3, n, 429) for n in range(1, 7)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(tries)],
                                 "request_id int, ticket_id int, attempt int, http_status int")
    made = attempts.made_tries(rows, attempts.TICKET, 5)
    assert sorted((r.ticket_id, r.attempt) for r in made.collect()) == [
        (1, 1), (1, 2), (1, 3), (2, 1)] + [(3, n) for n in range(1, 6)]


def test_landed_live_run_matches_the_reference(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(live_run.land_live_run(spark, folder).collect(), duck(folder, live_run_sql.LAND_LIVE_RUN_SQL))


def test_fetched_documents_come_with_their_outcome(spark, sf001):
    got = live_run.live_detail_fetch(spark, sf001).collect()
    assert {r.error is None for r in got} == {True, False}
    assert all((r.http_status == 200) == (r.error is None) for r in got)
    assert len({r.id for r in got}) == len(got)


def test_merge_statement_quotes_and_covers_all_columns():
    from ticketlake.sources.jdbc_report import merge_statement, quote
    sql = merge_statement("report", "report_staging", ["id", "status", 'we"ird'])
    assert sql.startswith('MERGE INTO "report" t USING "report_staging" s ON t."id" = s."id"')
    assert '"status" = s."status"' in sql and '"we""ird" = s."we""ird"' in sql
    assert quote("a`b", "mysql") == "`a``b`"
    my = merge_statement("report", "stg", ["id", "status"], dialect="mysql")
    assert my.endswith("ON DUPLICATE KEY UPDATE `status` = VALUES(`status`)")
