"""Inputs at the edge of what the text rules and the response reader accept."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ticketlake.functions import money, timestamps
from ticketlake.plans import models


def test_a_trailing_newline_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2025-07-01",), ("2025-07-01\n",)], "t string")
    got = [r[0] for r in rows.select(F.expr(timestamps.iso_timestamp_sql("t"))).collect()]
    assert got == [datetime(2025, 7, 1), None]


def test_amounts_may_have_any_number_of_dot_groups(spark):
    long = "1" + ".234" * 30
    rows = spark.createDataFrame([(long + ",5",), (long,), ("1.234",), ("1.234,5",), (None,)], "t string")
    got = [r[0] for r in rows.select(F.expr(money.ungroup_decimal_comma_sql("t"))).collect()]
    assert got == ["1" + "234" * 30 + ".5", "1" + "234" * 30, "1.234", "1234.5", None]


def test_models_take_any_number_of_attribute_values(spark):
    rows = spark.range(1200).select(
        F.col("id"), F.expr("timestamp_ntz'2025-07-01' + make_interval(0, 0, 0, 0, CAST(id % 400 AS INT))").alias("last_update"),
        (F.col("id") % 10).cast("double").alias("label"),
        *[F.concat(F.lit("v"), F.col("id")).alias(c) for c in models.CATEGORICAL])
    predict = models.fit_resolution_model(models._clean_features(rows))
    assert predict(models._clean_features(rows)).where("prediction IS NULL").count() == 0
