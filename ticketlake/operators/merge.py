"""Keyed merge (upsert) of a batch into a target table, and its accounting.

Semantics: a batch row replaces the target row with the same key in every
column, nulls included (never filled from the target); new keys are added;
other target rows stay. The merge is an anti-join plus a union: the target
is shuffled once by key, and AQE turns the join into a broadcast when the
batch side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"


def keyed_merge(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row."""
    cols = target.columns
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    return kept.select(*cols).unionByName(batch.select(*cols))


def guarded_merge(target: DataFrame, batch: DataFrame, key: str, newer) -> DataFrame:
    """Like ``keyed_merge``, but a batch row only replaces a target row when
    ``newer(batch_cols, target_cols)`` holds; both are dicts of Columns."""
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    j = t.join(b, F.col(f"t_{key}") == F.col(f"b_{key}"), "full_outer")
    bc = {c: F.col(f"b_{c}") for c in cols}
    tc = {c: F.col(f"t_{c}") for c in cols}
    take_batch = F.col(f"b_{key}").isNotNull() & (F.col(f"t_{key}").isNull() | newer(bc, tc))
    return j.select(*[F.when(take_batch, bc[c]).otherwise(tc[c]).alias(c) for c in cols])


def merge_actions(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Each batch row with the action the merge takes: inserted, updated or unchanged."""
    cols = [c for c in batch.columns]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_present"))
    j = batch.join(t, batch[key] == t[f"t_{key}"], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"t_{c}"))
    action = (F.when(F.col("_present").isNull(), F.lit(INSERTED))
               .when(same, F.lit(UNCHANGED)).otherwise(F.lit(UPDATED)))
    return j.select(key, action.alias("action"))


def merge_counts(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Rows inserted, updated and left unchanged: always three rows."""
    spark = batch.sparkSession
    counts = merge_actions(target, batch, key).groupBy("action").agg(F.count("*").alias("rows"))
    actions = spark.createDataFrame([(INSERTED,), (UPDATED,), (UNCHANGED,)], "action string")
    return actions.join(counts, "action", "left").select(
        "action", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
