"""Text, status, tag and link rules."""

from __future__ import annotations

from pyspark.sql import Column

from ticketlake.functions.common import as_expr, lit, ref
from ticketlake.schema import CLOSED_STATUSES

TAG_SLOTS = 5
# Characters removed from the joined tag list: brackets, single quote, ASCII space.
TAG_NOISE = "[]' "
PARENT_LABEL = "Pai"
CHILD_LABEL = "Filho"


def text_or_empty_sql(x: str) -> str:
    return f"coalesce({x}, '')"


def normalize_status_sql(x: str) -> str:
    """Outer white space removed, lower case, null as ''."""
    return f"lower(regexp_replace(coalesce({x}, ''), {lit(r'(?U)^\s+|\s+$')}, ''))"


def is_closed_sql(x: str) -> str:
    return f"({normalize_status_sql(x)} IN ({', '.join(lit(s) for s in CLOSED_STATUSES)}))"


def is_open_sql(status: str, deleted: str) -> str:
    """Not finished and not flagged as deleted (a null flag is not deleted)."""
    return f"(NOT {is_closed_sql(status)} AND NOT coalesce({deleted}, false))"


def clean_tags_sql(x: str) -> str:
    """Join the non-null tags with ',' and delete brackets, quotes and spaces."""
    return f"translate(coalesce(array_join({x}, ','), ''), {lit(TAG_NOISE)}, '')"


def split_tags_sql(x: str, slots: int = TAG_SLOTS) -> list[str]:
    """The first ``slots`` comma-separated pieces; missing pieces are null."""
    return [f"get(split({x}, ',', -1), {i})" for i in range(slots)]


def parent_child_flag_sql(x: str) -> str:
    """'Pai' when the parent list is an empty array, 'Filho' otherwise (null too)."""
    return f"CASE WHEN size({x}) = 0 THEN {lit(PARENT_LABEL)} ELSE {lit(CHILD_LABEL)} END"


def link_ids_text_sql(x: str) -> str:
    """Ids of a link list in order, nulls skipped, joined with ', '; '' if none."""
    return f"concat_ws(', ', CAST({x}.id AS ARRAY<STRING>))"


def text_or_empty(c: str) -> Column:
    return as_expr(text_or_empty_sql(ref(c)))


def normalize_status(c: str) -> Column:
    return as_expr(normalize_status_sql(ref(c)))


def is_closed(c: str) -> Column:
    return as_expr(is_closed_sql(ref(c)))


def is_open(status: str, deleted: str) -> Column:
    return as_expr(is_open_sql(ref(status), ref(deleted)))


def clean_tags(c: str) -> Column:
    return as_expr(clean_tags_sql(ref(c)))


def split_tags(c: str, slots: int = TAG_SLOTS) -> list[Column]:
    return [as_expr(s) for s in split_tags_sql(ref(c), slots)]


def parent_child_flag(c: str) -> Column:
    return as_expr(parent_child_flag_sql(ref(c)))


def link_ids_text(c: str) -> Column:
    return as_expr(link_ids_text_sql(ref(c)))
