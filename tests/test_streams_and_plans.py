"""Streaming restarts and batch cuts, the replay against sequential syncs,
model quality on held-out tickets, and the shape of the main plans."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import  normalize
from ticketlake.functions import timestamps as TS
from ticketlake.operators.merge import keyed_merge
from ticketlake.plans import models, sync, tickets
from ticketlake.schema import REPORT_NAMES
from ticketlake.sources import tables


def _scratch(spark) -> str:
    return tempfile.mkdtemp(dir=os.path.dirname(spark.conf.get("spark.checkpoint.dir")))


@pytest.fixture(scope="module")
def split_feed(spark, sf001):
    """The sample tables with ticket_versions cut into four files, oldest
    landings first, so a stream sees them as separate batches."""
    root = _scratch(spark)
    for name in ("field_catalog", "ticket_report"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    versions = spark.read.parquet(os.path.join(sf001, "ticket_versions.parquet"))
    staged = os.path.join(root, "staged")
    versions.withColumn("part", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("landed_at", "seq"))
    ).write.partitionBy("part").parquet(staged)
    return root, staged


def _land(root, staged, parts):
    target = os.path.join(root, "ticket_versions.parquet")
    os.makedirs(target, exist_ok=True)
    for p in parts:
        src = os.path.join(staged, f"part={p}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, f), os.path.join(target, f"p{p}-{f}"))


def test_one_pass_replay_equals_sequential_syncs(spark, sf001):
    log = tables.read_table(spark, sf001, tables.SYNC_RUNS)
    runs = log.orderBy("as_of", "run_id").limit(6).collect()
    versions = tickets.load_versions(spark, sf001)
    catalog = tickets.load_catalog(spark, sf001)
    report = tables.read_table(spark, sf001, tables.TICKET_REPORT).select(*REPORT_NAMES)
    expected = report
    for r in runs:
        seen = versions.where(F.col("landed_at") < F.lit(r.started_at))
        expected = keyed_merge(expected, tickets.window_batch(seen, catalog, r.as_of, r.lookback_days))
    first = spark.createDataFrame(runs, log.schema)
    got = keyed_merge(report, sync.replay_batch(versions, first, catalog).select(*REPORT_NAMES))
    assert normalize(got.collect()) == normalize(expected.collect())


def test_resolution_model_beats_team_median_on_held_out_tickets(spark, sf001):
    state = tickets.ticket_current_state_frame(spark, sf001)
    resolved = state.where(F.col("resolved_in").isNotNull() & F.col("created_date").isNotNull())
    labelled = models._clean_features(resolved).withColumn("label", TS.hours_between("created_date", "resolved_in"))
    train = labelled.where(F.col("last_update") < F.lit(models.HOLDOUT_FROM))
    held = labelled.where(F.col("last_update") >= F.lit(models.HOLDOUT_FROM))
    predict = models.fit_resolution_model(train)
    scored = predict(held).withColumn("prediction", F.greatest("prediction", F.lit(0.0)))
    medians = train.groupBy("owner_team").agg(F.median("label").alias("m"))
    overall = train.agg(F.median("label")).first()[0]
    base = held.join(medians, "owner_team", "left").withColumn("b", F.coalesce("m", F.lit(overall)))
    model_mae = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    base_mae = base.agg(F.avg(F.abs(F.col("b") - F.col("label")))).first()[0]
    assert model_mae <= base_mae * 1.001


def test_breach_model_log_loss_on_held_out_tickets(spark, sf001):
    rows = models._risk_rows(spark, sf001)
    labelled = rows.where(F.col("done_at").isNotNull()).withColumn("label", F.col("breached").cast("double"))
    train = labelled.where(F.col("last_update") < F.lit(models.HOLDOUT_FROM))
    held = labelled.where(F.col("last_update") >= F.lit(models.HOLDOUT_FROM))
    rate = train.agg(F.avg("label")).first()[0]
    scored = models.fit_breach_model(train)(held).withColumn("c", F.lit(rate))
    assert models._log_loss(scored, "risk") <= models._log_loss(scored, "c") + 0.01


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan_is_one_shuffle_with_pushdown_and_no_python(spark, sf001):
    plan = _plan(tickets.ticket_snapshot_frame(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(lastUpdate), GreaterThanOrEqual(lastUpdate" in plan
    assert "Window" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("clients", "createdBy", "satisfactionSurveyResponses", "childrenTickets"):
        assert unused not in scan
