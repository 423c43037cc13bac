"""Joining a large fact table to a small dimension on a low-cardinality key.

Days, run ids or statuses have few distinct values; a shuffle join on such a
key sends each value's fact rows to one task. When the dimension is known
to be small it is broadcast (no shuffle at all). Above the bound the join
is salted instead: fact rows spread over ``salt_buckets`` by a hash of a
high-cardinality column, and the dimension is repeated once per bucket, so
a single key value is split across that many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def join_dimension(fact: DataFrame, dim: DataFrame, on: list[str], spread_by: str,
                   max_broadcast_rows: int = 200_000, salt_buckets: int = 64,
                   how: str = "inner") -> DataFrame:
    """``fact`` joined to ``dim`` on ``on``: broadcast if ``dim`` has at most
    ``max_broadcast_rows`` rows (counted), otherwise a salted shuffle join
    spreading fact rows by ``spread_by``."""
    rows = dim.limit(max_broadcast_rows + 1).count()
    if rows <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    salted_fact = fact.withColumn(SALT, F.pmod(F.xxhash64(spread_by), F.lit(salt_buckets)))
    salted_dim = dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(salted_dim, on + [SALT], how).drop(SALT)
