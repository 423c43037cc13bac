"""Flattening nested document fields into flat columns.

All of these are narrow projections: one row in, one row out, no shuffle.
The only data-dependent part is the width of a spread array, which is found
with one small aggregate (the largest list length) before the projection is
built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_struct(df: DataFrame, column: str, prefix: str | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Lift every field of struct ``column`` into ``<prefix><field>`` columns.

    A null struct gives null in every lifted column. ``keep`` columns lead.
    """
    prefix = f"{column}_" if prefix is None else prefix
    struct = df.schema[column].dataType
    if not isinstance(struct, T.StructType):
        raise TypeError(f"{column} is not a struct")
    lifted = [F.col(column).getField(f.name).alias(f"{prefix}{f.name}") for f in struct.fields]
    return df.select(*[F.col(k) for k in keep], *lifted)


def max_list_length(df: DataFrame, column: str) -> int:
    """The longest list in ``column`` over the whole frame (0 when none).

    A distributed aggregate: each task reduces to one number.
    """
    row = df.select(F.max(F.size(F.col(column))).alias("w")).first()
    return max(int(row.w or 0), 0)


def widen_array(df: DataFrame, column: str, width: int, keep: Sequence[str] = ()) -> DataFrame:
    """Spread a list into ``<column>_0 .. <column>_{width-1}``; missing slots are null."""
    slots = [F.get(F.col(column), i).alias(f"{column}_{i}") for i in range(width)]
    return df.select(*[F.col(k) for k in keep], *slots)


def slot_fields(column: str, width: int, keys: Sequence[str]) -> list[Column]:
    """Per-slot contact columns ``<column>_<i>_<key>``.

    A slot present in the list gives its fields (a null field stays null, as
    does every field of a null element); a slot beyond the end of the list, or
    of a null list, gives '' in all of its columns.
    """
    arr = F.col(column)
    n = F.coalesce(F.size(arr), F.lit(0))
    out = []
    for i in range(width):
        element = F.get(arr, i)
        for k in keys:
            value = element.getField(k).cast("string")
            out.append(F.when(n > i, value).otherwise(F.lit("")).alias(f"{column}_{i}_{k}"))
    return out


def contact_fields(df: DataFrame, column: str, width: int, keys: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Replace a list with ``width`` groups of per-slot contact columns."""
    return df.select(*[F.col(k) for k in keep], *slot_fields(column, width, keys))
