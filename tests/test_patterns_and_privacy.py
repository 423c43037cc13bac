"""Similar subjects, tags that go together, raw document keys and pseudonyms, against plain Python."""

from __future__ import annotations

import hashlib
import hmac
import json
import os
import unicodedata
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ticketlake.plans import patterns, privacy, tickets
from ticketlake.schema import CONTACT_KEYS, VERSION_FIELDS

PEOPLE = ["owner", "createdBy", "clients", "satisfactionSurveyResponses"]


def words(subject):
    text = "".join(c if c.isalpha() or c.isdecimal() or unicodedata.category(c)[0] == "M" else " "
                   for c in (subject or "").lower())
    return frozenset(text.split())


def brute_pairs(rows, least):
    found = set()
    for (a, one, x), (b, two, y) in combinations(sorted(rows), 2):
        if x and y and {c for c in one if c} & {c for c in two if c} and len(x & y) / len(x | y) >= least:
            found.add((a, b, len(x & y) / len(x | y)))
    return found


@pytest.mark.parametrize("least", [0.5, 0.2])
def test_similar_subjects_of_the_feed(spark, sf001, least):
    newest = tickets.latest_documents(patterns.with_last_update(tickets.load_versions(spark, sf001)), keep=["subject", "clients"])
    rows = [(r.id, [c.id for c in r.clients or [] if c], words(r.subject)) for r in newest.collect()]
    got = patterns.duplicate_ticket_subjects(spark, sf001, least).collect()
    assert len(got) > 5 and {tuple(r) for r in got} == brute_pairs(rows, least) and len(set(got)) == len(got)


def test_no_pair_is_lost_to_common_words(spark):
    made = [(i, ["c", "d"], frozenset(["the", "pump", f"w{i % 3}", f"x{i % 5}"][:2 + i % 3])) for i in range(60)]
    items = spark.createDataFrame([(i, s, sorted(w)) for i, s, w in made], "id bigint, scopes array<string>, words array<string>")
    assert {tuple(r) for r in patterns.similar_pairs(items, 0.5).collect()} == brute_pairs(made, 0.5)


def test_tag_rules_have_exact_counts(spark, sf001):
    state = tickets.ticket_current_state_frame(spark, sf001).select("tag1", "tag2", "tag3", "tag4", "tag5").collect()
    baskets = [{t for t in r if t} for r in state]

    def having(tags):
        return sum(set(tags) <= b for b in baskets)

    sets = {s for b in baskets for k in range(2, 6) for s in combinations(sorted(b), k)}
    expected = {}
    for s in sets:
        n = having(s)
        if n / len(baskets) >= 0.01:
            for tag in s:
                others = [t for t in s if t != tag]
                confidence = n / having(others)
                expected[",".join(others), tag] = (n, confidence, confidence / (having([tag]) / len(baskets)))
    got = {(r.antecedent, r.consequent): (r.tickets, r.confidence, r.lift) for r in patterns.tag_associations(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_people_become_tokens_and_nothing_else_changes(spark, sf001, odd):
    # The secret is made up for the test.
    secret = b"made-up secret"

    def token(field, value):
        return value and hmac.new(secret, f"{field}:{value}".encode(), hashlib.sha256).hexdigest()

    def hidden(value):
        if isinstance(value, list):
            return [hidden(v) for v in value]
        return value and {k: token(k, v) if k in CONTACT_KEYS else v for k, v in value.items()}

    for folder in (sf001, odd):
        raw = spark.read.parquet(os.path.join(folder, "ticket_versions.parquet")).select(*[n for n, _ in VERSION_FIELDS])
        before = {r.seq: r.asDict(recursive=True) for r in raw.collect()}
        got = privacy.pseudonymized_history(spark, folder, secret).collect()
        assert len(got) == len(before)
        for row in got:
            old = before[row.seq]
            assert row.asDict(recursive=True) == {k: hidden(v) if k in PEOPLE else v for k, v in old.items()}


def test_the_secret_shows_in_no_plan_or_error(spark, sf001, monkeypatch):
    secret = "made-up-secret-value"
    monkeypatch.setenv(privacy.SECRET_VARIABLE, secret)
    frame = privacy.pseudonymized_history(spark, sf001)
    frame.count()
    pads = [p.decode("latin-1") for p in privacy.hmac_pads(secret.encode())]
    shown = frame._jdf.queryExecution().toString()
    with pytest.raises(Exception) as failed:
        frame.withColumn("seq", F.raise_error(F.lit("made to fail"))).collect()
    for text in (shown, str(failed.value)):
        assert secret not in text and not any(p[:20] in text or p.encode("latin-1").hex()[:40] in text.lower() for p in pads)
    assert privacy.pseudonymized_history(spark, sf001).select("owner").distinct().exceptAll(frame.select("owner").distinct()).isEmpty()
