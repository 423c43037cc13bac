"""Consecutive rows per key, without sending a whole key to one task.

``lead()`` over ``Window.partitionBy(key)`` sorts every row of a key in one
task; a single ticket can hold a large share of the history. Here each key's
rows are cut into time buckets (a clock hour by default):

1. inside a ``(key, bucket)`` group the next row comes from ``lead()``;
2. the last row of a group takes the first row of the key's next non-empty
   bucket, found on a per-``(key, bucket)`` summary (first and last row by
   partial aggregation), which is tiny next to the rows themselves.

Every step is a window or an aggregate on small groups, or an equi-join on
unique ``(key, bucket)`` keys, so no task ever holds more than one bucket of
one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def with_next(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
              bucket: Column) -> DataFrame:
    """Add ``next_<c>`` for each ``carry`` column and ``has_next``.

    ``order`` columns define the sequence within a key (ties broken by the
    last order column, which should be unique); ``bucket`` must be a
    non-decreasing function of the first order column, such as its hour.
    """
    return _with_neighbour(df, key, list(order), list(carry), bucket, "next", F.lead, F.min_by)


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                  bucket: Column) -> DataFrame:
    """Like ``with_next``, looking back: ``previous_<c>`` and ``has_previous``."""
    return _with_neighbour(df, key, list(order), list(carry), bucket, "previous", F.lag, F.max_by)


def _with_neighbour(df: DataFrame, key: str, order: list[str], carry: list[str], bucket: Column, prefix: str,
                    shift, nearest) -> DataFrame:
    """``shift`` finds the neighbour inside a bucket, ``nearest`` a bucket's row closest to its neighbour bucket."""
    b = df.withColumn(BUCKET, bucket)
    within = Window.partitionBy(key, BUCKET).orderBy(*order)
    shifted = [shift(c).over(within).alias(f"_near_{c}") for c in carry]
    b = b.select("*", *shifted, shift(F.lit(True)).over(within).alias("_in_bucket"))

    # The row of every (key, bucket) that borders on its neighbour, then the neighbour bucket's.
    edge = nearest(F.struct(*carry), F.struct(*order))
    summary = b.groupBy(key, BUCKET).agg(edge.alias("_edge"))
    per_key = Window.partitionBy(key).orderBy(BUCKET)
    beyond = summary.select(key, BUCKET, shift("_edge").over(per_key).alias("_beyond"))

    # One pass: rows are already partitioned by (key, bucket), the join key.
    j = b.join(beyond, [key, BUCKET], "left")
    inside = F.col("_in_bucket").isNotNull()
    found = [F.when(inside, F.col(f"_near_{c}")).otherwise(F.col("_beyond").getField(c)).alias(f"{prefix}_{c}")
             for c in carry]
    has = (inside | F.col("_beyond").isNotNull()).alias(f"has_{prefix}")
    return j.select(*[F.col(c) for c in df.columns], *found, has)
