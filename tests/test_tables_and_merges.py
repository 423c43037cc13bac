"""Merges, snapshot tables, raw payloads, the id listing and the link graph."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from ticketlake.operators.graph import connected_components
from ticketlake.operators.merge import guarded_merge, keyed_merge, merge_counts
from ticketlake.plans import sync
from ticketlake.sources import  tables

ROWS = "id bigint, a string, b int"


def test_keyed_merge_overwrites_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (3, "z", 3)], ROWS)
    batch = spark.createDataFrame([(2, None, 20), (4, "new", 4)], ROWS)
    once = keyed_merge(target, batch)
    twice = keyed_merge(once, batch)
    expected = [(1, "x", 1), (2, None, 20), (3, "z", 3), (4, "new", 4)]
    assert normalize(once.collect()) == normalize(expected)
    assert normalize(twice.collect()) == normalize(expected)


def test_merge_counts_one_of_each(spark):
    target = spark.createDataFrame([(1, "x", 1), (2, "y", None)], ROWS)
    batch = spark.createDataFrame([(1, "x", 1), (2, "y", 5), (3, "n", None)], ROWS)
    got = dict((r.action, r.rows) for r in merge_counts(target, batch).collect())
    assert got == {"inserted": 1, "updated": 1, "unchanged": 1}


def test_guarded_merge_keeps_newer_rows(spark):
    target = spark.createDataFrame([(1, "old", 5), (2, "keep", 9), (3, "nullts", None)], ROWS)
    batch = spark.createDataFrame([(1, "new", 6), (2, "stale", 3), (3, "fill", 1), (4, "add", 0)], ROWS)
    merged = guarded_merge(target, batch, "id", lambda b, t: t["b"].isNull() | ~(t["b"] > b["b"]))
    assert normalize(merged.collect()) == normalize([(1, "new", 6), (2, "keep", 9), (3, "fill", 1), (4, "add", 0)])


def test_appending_the_same_rows_again_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], ROWS)
    assert tables.append_new(first, path, "id").count() == 2
    again = tables.append_new(spark.createDataFrame([(2, "other", 0), (3, "c", None)], ROWS), path, "id")
    assert normalize(again.collect()) == normalize([(1, "a", 1), (2, "b", 2), (3, "c", None)])


def test_a_failed_append_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.append_new(spark.createDataFrame([(1, "a", 1)], ROWS), path, "id")
    bad = spark.createDataFrame([(2, "b", 2)], ROWS).withColumn("a", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception):
        tables.append_new(bad, path, "id")
    assert [tuple(r) for r in tables.open_table(spark, path, ROWS).collect()] == [(1, "a", 1)]


def _pages(spark, rows):
    t0 = dt.datetime(2025, 7, 1)
    t1 = dt.datetime(2025, 7, 1, 5, 59, 59)
    data = [(i, t0 + dt.timedelta(hours=6 * s), t1 + dt.timedelta(hours=6 * s), skip, 20, t0, status, ids)
            for i, (s, skip, status, ids) in enumerate(rows)]
    return spark.createDataFrame(data, "request_id bigint, slice_start timestamp_ntz, slice_end timestamp_ntz, "
                                       "skip int, page_size int, requested_at timestamp_ntz, http_status int, "
                                       "ids array<struct<id:bigint>>")


def brute_force_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (11, 10), (5, 5), (20, 21), (21, 22), (22, 23), (23, 24), (24, 20),
             (100, 7), (7, 3)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_force_components(edges)


def test_replay_resumes_to_the_same_table(spark, sf001):
    scratch = os.path.dirname(spark.conf.get("spark.checkpoint.dir"))
    work = tempfile.mkdtemp(dir=scratch)
    full = sync.schedule_replay(spark, sf001)
    sync.schedule_replay(spark, sf001, work, runs_per_step=20, steps=1)
    assert spark.read.parquet(f"{work}/completed").count() == 20
    resumed = sync.schedule_replay(spark, sf001, work, runs_per_step=20)
    assert normalize(full.collect()) == normalize(resumed.collect())
    runs = spark.read.parquet(f"{work}/completed")
    assert runs.count() == runs.distinct().count() == tables.read_table(spark, sf001, tables.SYNC_RUNS).count()


def test_salted_dimension_join_equals_broadcast(spark):
    from ticketlake.operators.joins import join_dimension
    fact = spark.range(2000).select(F.col("id").alias("seq"), (F.col("id") % 3).alias("day"))
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "day bigint, run string")
    small = join_dimension(fact, dim, ["day"], spread_by="seq")
    salted = join_dimension(fact, dim, ["day"], spread_by="seq", max_broadcast_rows=0, salt_buckets=5)
    assert normalize(small.collect()) == normalize(salted.collect())
    assert small.count() == 2000 // 3 + 1 + 2 * (2000 // 3 + 1)


def test_connected_components_on_random_graphs(spark):
    import random
    rng = random.Random(11)
    chain = [(i, i + 1) for i in range(200, 260)]                 # long path: many hops, few rounds
    star = [(1000, 1000 + k) for k in range(1, 40)]               # hub
    noise = [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(120)]
    edges = chain + star + noise + [(999, 999)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_force_components(edges)


def test_next_version_across_hours_for_a_hot_key(spark):
    import random

    from ticketlake.functions import timestamps as TS
    from ticketlake.operators.sequence import with_next
    rng = random.Random(3)
    base = dt.datetime(2025, 7, 1)
    # One hot key with many versions spread over hours, a few small keys.
    rows = [(1, i, base + dt.timedelta(minutes=rng.randrange(0, 600)), f"s{i % 4}") for i in range(400)]
    rows += [(k, 1000 + k * 10 + j, base + dt.timedelta(hours=j * 5), "x") for k in (2, 3) for j in range(3)]
    df = spark.createDataFrame(rows, "id bigint, seq bigint, t timestamp_ntz, st string")
    got = {r.seq: (r.next_seq, r.next_st, r.has_next)
           for r in with_next(df, "id", ["t", "seq"], ["seq", "st"], TS.hour_start("t")).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            expected[a[1]] = (b[1], b[3], True) if b else (None, None, False)
    assert got == expected
