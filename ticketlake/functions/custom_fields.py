"""Reading answers out of the entity-attribute-value custom-field list.

Each ticket carries ``customFieldValues``: a list of
``{customFieldId, value, items[{customFieldItem}]}`` entries in which an id may
repeat. The lookup is a positional search on the list, so it stays inside
whole-stage code generation and needs neither ``explode`` nor a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ticketlake.functions.common import alias, as_expr, lit, name_ref, ref

# Answers that mean "not applicable" and count as missing, matched exactly.
NOT_APPLICABLE = ["n/a", "N/A"]


def first_entry_sql(values: str, field_id: int) -> str:
    """The first entry whose id equals ``field_id``; null when none (position 0
    gives index -1, and get() out of range is null)."""
    return f"get({values}, CAST(array_position({values}.customFieldId, CAST({int(field_id)} AS BIGINT)) - 1 AS INT))"


def entry_answer_sql(e: str) -> str:
    """An entry's answer: its value unless null or '', else its first item."""
    return f"coalesce(nullif({e}.value, ''), get({e}.items, 0).customFieldItem)"


def answer_or_empty_sql(a: str) -> str:
    """'' for a missing or not-applicable answer; other text unchanged."""
    marks = ", ".join(lit(s) for s in NOT_APPLICABLE)
    return f"CASE WHEN {a} IS NULL OR {a} IN ({marks}) THEN '' ELSE {a} END"


def custom_field_value_sql(values: str, field_id: int) -> str:
    """One field's answer, '' when missing or not applicable. Only the first
    entry with the id is read, even when empty. No trimming or case change."""
    return answer_or_empty_sql(entry_answer_sql(first_entry_sql(values, field_id)))


def custom_field_value(values: str, field_id: int) -> Column:
    return as_expr(custom_field_value_sql(ref(values), field_id))


def custom_field_values(df: DataFrame, field_ids: dict[str, int], values: str = "customFieldValues") -> DataFrame:
    """Add one answer column per ``name -> field id`` to ``df``.

    Three projections (entry, answer, value) so every entry is located once
    per row and each intermediate is referenced, not copied, by its readers.
    """
    keep = [name_ref(c) for c in df.columns]
    v = name_ref(values)
    staged = df.selectExpr(*keep, *[alias(first_entry_sql(v, fid), f"__e_{n}") for n, fid in field_ids.items()])
    staged = staged.selectExpr(*keep, *[alias(entry_answer_sql(name_ref(f"__e_{n}")), f"__a_{n}")
                                        for n in field_ids])
    return staged.selectExpr(*keep, *[alias(answer_or_empty_sql(name_ref(f"__a_{n}")), n) for n in field_ids])
