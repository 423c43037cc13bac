"""Jobs on large tables do the costly work once per row and hold little of it in memory."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd

from ticketlake.operators.versions import without_copies
from ticketlake.plans import privacy, report_history, tickets


def plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_report_versions_are_rendered_once(spark, sf001):
    states = report_history.report_states(tickets.load_versions(spark, sf001), tickets.load_catalog(spark, sf001))
    assert "customFieldValues" not in plan(states)


class StoredState:
    """The state of one group, kept between calls as Spark does it."""

    def __init__(self):
        self.exists, self.hasTimedOut, self.get, self.watermark, self.timer = False, False, None, 0, None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, new):
        self.exists, self.get = True, new

    def setTimeoutTimestamp(self, at):
        self.timer = at


def grouped_by_text(frame) -> bool:
    return any("Aggregate" in line and "subject" in line for line in plan(frame).splitlines())


def test_copies_are_dropped_without_holding_whole_rows(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(), "rows.parquet")
    rows = [(1, "a", ["x"]), (1, "a", ["x"]), (1, "b", None), (2, None, None), (2, None, None), (2, None, None), (None, "a", []), (3, "a", [])]
    made = spark.createDataFrame(rows, "seq bigint, subject string, tags array<string>")
    made.repartition(3).write.parquet(path)
    kept = without_copies(spark.read.parquet(path))
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, made.distinct().collect()))
    assert not grouped_by_text(kept) and not grouped_by_text(privacy.pseudonymized_history(spark, sf001, b"made up"))
