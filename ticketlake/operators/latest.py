"""Last-write-wins selection per key, safe under heavy key skew.

A window ``row_number() over (partition by id ...)`` sends every version of a
ticket to one task; a single long-running ticket can hold a tenth of the
history. Here the choice is an aggregate instead: ``max_by(row, ordering)``
combines on the map side, so each map task ships at most one row per key and
the hot key costs no more in the shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW = "_row"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` columns compare left to right; a null sorts below every value.
    Returns the key columns followed by ``keep`` (default: all other columns).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordering).alias(ROW))
    return picked.select(*keys, *[F.col(f"{ROW}.{c}").alias(c) for c in cols])
