"""Predictive models on the current report: hours to resolution and SLA
breach risk, trained and scored with Spark ML.

Training data is one row per ticket (the current state), never per version,
so it grows with the number of tickets only. Each job compares its model
with the simple baseline (per-team median hours; the constant breach rate)
on the most recent part of the training period and keeps whichever scores
better there, then refits on the whole training period. Rows updated on or
after ``holdout_from`` are never used for fitting, so they can serve to
evaluate the model.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.timestamps import hours_between
from ticketlake.plans.reports import sla_breach_report
from ticketlake.plans.tickets import ticket_current_state_frame
from ticketlake.session import checkpoint_root

CATEGORICAL = ["category", "urgency", "service_first_level", "owner_team", "responsible_team",
               "warranty", "relative_tickets", "tag1"]
HOLDOUT_FROM = datetime(2025, 7, 22)
VALIDATION_DAYS = 7
# A model replaces its baseline only when it scores this much better.
MARGIN = 0.97
SEED = 7


# Attribute values share this many hashed columns, however many values there are.
HASHED_COLUMNS = 1024


def _hasher(output: str) -> FeatureHasher:
    cols = [f"{c}_s" for c in CATEGORICAL]
    return FeatureHasher(inputCols=cols, outputCol=output, numFeatures=HASHED_COLUMNS, categoricalCols=cols)


# Category label for a missing or blank attribute.
MISSING = "(none)"


def _clean_features(df: DataFrame) -> DataFrame:
    def label(c):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(MISSING)).otherwise(F.col(c))
    return df.select("*", *[label(c).alias(f"{c}_s") for c in CATEGORICAL])


def resolution_hours_pipeline() -> Pipeline:
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxDepth=4,
                       maxIter=30, stepSize=0.1, seed=SEED)
    return Pipeline(stages=[_hasher("features"), gbt])


def _median(col: str = "label"):
    # Approximate, so its buffer stays small for any number of tickets.
    return F.percentile_approx(col, 0.5, 10_000)


def team_median(train: DataFrame) -> DataFrame:
    """Per-team median label."""
    return train.groupBy("owner_team").agg(_median().alias("team_median"))


def _mae(pred: DataFrame, col: str) -> float:
    row = pred.select(F.avg(F.abs(F.col(col) - F.col("label"))).alias("m")).first()
    return float(row.m) if row.m is not None else float("inf")


def _with_baseline(df: DataFrame, medians: DataFrame, overall: float) -> DataFrame:
    return df.join(F.broadcast(medians), "owner_team", "left").withColumn(
        "baseline", F.coalesce("team_median", F.lit(overall)))


def fit_resolution_model(train: DataFrame):
    """Fit the GBT model and the team-median baseline; pick by recent validation.

    Returns ``predict(df) -> df with 'prediction'``.
    """
    cutoff = train.agg(F.max("last_update")).first()[0]
    split = F.col("last_update") >= F.lit(str(cutoff)).cast("timestamp_ntz") - F.expr(f"INTERVAL {VALIDATION_DAYS} DAYS")
    fit_part, valid_part = train.where(~split | F.col("last_update").isNull()), train.where(split)
    use_gbt = False
    if fit_part.limit(20).count() >= 20 and valid_part.limit(1).count() > 0:
        overall = fit_part.agg(_median()).first()[0]
        model = resolution_hours_pipeline().fit(fit_part)
        scored = _with_baseline(model.transform(valid_part), team_median(fit_part), overall)
        # Keep the model only when it is clearly better on recent tickets.
        use_gbt = _mae(scored, "prediction") < MARGIN * _mae(scored, "baseline")
    overall = train.agg(_median()).first()[0] or 0.0
    medians = team_median(train)
    if use_gbt:
        model = resolution_hours_pipeline().fit(train)
        return lambda df: model.transform(df)
    return lambda df: _with_baseline(df, medians, overall).withColumn("prediction", F.col("baseline"))


def resolution_training_rows(state: DataFrame, holdout_from: datetime = HOLDOUT_FROM) -> DataFrame:
    """Resolved tickets updated before ``holdout_from``, with the label in hours."""
    resolved = state.where(F.col("resolved_in").isNotNull() & F.col("created_date").isNotNull())
    labelled = _clean_features(resolved).withColumn("label", hours_between("created_date", "resolved_in"))
    return labelled.where(F.col("last_update").isNull() | (F.col("last_update") < F.lit(str(holdout_from)).cast("timestamp_ntz")))


def resolution_time_model(spark: SparkSession, tables_dir: str,
                          holdout_from: datetime = HOLDOUT_FROM) -> DataFrame:
    """Predicted hours to resolution for every open ticket."""
    # Fitting runs many jobs over the same rows: materialise the state once in
    # the shared checkpoint folder instead of rebuilding it from the history.
    checkpoint_root(spark)
    state = ticket_current_state_frame(spark, tables_dir).checkpoint()
    train = resolution_training_rows(state, holdout_from)
    predict = fit_resolution_model(train)
    open_ = state.where(F.col("resolved_in").isNull() & F.col("closed_in").isNull() & F.col("canceled_in").isNull())
    scored = predict(_clean_features(open_))
    return scored.select("id", F.greatest(F.col("prediction"), F.lit(0.0)).cast("double").alias("predicted_hours"))


# -- SLA breach risk -------------------------------------------------------------------

def breach_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=["attributes", "sla_time"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0, elasticNetParam=0.0,
                            maxIter=100, standardization=True)
    return Pipeline(stages=[_hasher("attributes"), assembler, lr])


def _log_loss(df: DataFrame, col: str) -> float:
    p = F.least(F.greatest(F.col(col), F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    row = df.select(F.avg(ll).alias("m")).first()
    return float(row.m) if row.m is not None else float("inf")


def _risk_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    breaches = sla_breach_report(spark, tables_dir)
    state = ticket_current_state_frame(spark, tables_dir)
    j = breaches.join(state.select("id", "last_update", "sla_solution_time", *CATEGORICAL), "id")
    return _clean_features(j).withColumn("sla_time", F.coalesce(F.col("sla_solution_time"), F.lit(0)).cast("double"))


def fit_breach_model(train: DataFrame):
    """Fit logistic regression and the constant rate; pick by recent validation."""
    cutoff = train.agg(F.max("last_update")).first()[0]
    split = F.col("last_update") >= F.lit(str(cutoff)).cast("timestamp_ntz") - F.expr(f"INTERVAL {VALIDATION_DAYS} DAYS")
    fit_part, valid_part = train.where(~split | F.col("last_update").isNull()), train.where(split)
    use_lr = False
    if fit_part.select("label").distinct().count() == 2 and valid_part.limit(1).count() > 0:
        rate = fit_part.agg(F.avg("label")).first()[0]
        scored = breach_pipeline().fit(fit_part).transform(valid_part)
        scored = scored.withColumn("p", vector_to_array("probability")[1]).withColumn("c", F.lit(rate))
        use_lr = _log_loss(scored, "p") < MARGIN * _log_loss(scored, "c")
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    if use_lr:
        model = breach_pipeline().fit(train)
        return lambda df: model.transform(df).withColumn("risk", vector_to_array("probability")[1])
    return lambda df: df.withColumn("risk", F.lit(float(rate)))


def breach_training_rows(rows: DataFrame, holdout_from: datetime = HOLDOUT_FROM) -> DataFrame:
    """Tickets done before their SLA verdict is final, updated before ``holdout_from``."""
    done = rows.where(F.col("done_at").isNotNull()).withColumn("label", F.col("breached").cast("double"))
    return done.where(F.col("last_update").isNull() | (F.col("last_update") < F.lit(str(holdout_from)).cast("timestamp_ntz")))


def sla_breach_risk_model(spark: SparkSession, tables_dir: str,
                          holdout_from: datetime = HOLDOUT_FROM) -> DataFrame:
    """Breach probability for every ticket with a deadline that is not done yet."""
    checkpoint_root(spark)
    rows = _risk_rows(spark, tables_dir).checkpoint()
    train = breach_training_rows(rows, holdout_from)
    predict = fit_breach_model(train)
    pending = rows.where(F.col("done_at").isNull())
    return predict(pending).select("id", F.least(F.greatest("risk", F.lit(0.0)), F.lit(1.0)).alias("risk"))
