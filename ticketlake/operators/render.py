"""Rendering ticket documents as rows of the 51-column report.

A few projections turn a nested document into the flat report row: text
with null as '', date-times parsed, moved to local wall clock and cut to
whole seconds, counters with null as 0, the parent flag, five tag columns
and one column per reported custom field. All narrow: no shuffle, no
Python, whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketlake.functions.common import alias, ref
from ticketlake.functions.custom_fields import custom_field_values
from ticketlake.functions.money import MONEY_STEPS, blank_to_null_sql
from ticketlake.functions.text import (
    clean_tags_sql,
    parent_child_flag_sql,
    split_tags_sql,
    text_or_empty_sql,
)
from ticketlake.functions.timestamps import (
    custom_local_date_sql,
    iso_timestamp_sql,
    shift_to_local_sql,
)
from ticketlake.operators.catalog import CatalogField, report_mapping
from ticketlake.operators.stages import apply_steps
from ticketlake.schema import (
    COUNTER_FIELDS,
    CUSTOM_REPORT_COLUMNS,
    DATETIME_FIELDS,
    KIND_DATE,
    KIND_MONEY,
    REPORT_NAMES,
    REPORT_TYPES,
)

TAGS_TEXT = "_tags_text"

_TEXT_COLUMNS = {
    "subject": "subject",
    "service_first_level": "serviceFirstLevel",
    "category": "category",
    "urgency": "urgency",
    "status": "status",
    "justification": "justification",
    "owner_team": "ownerTeam",
}

# Document columns the report reads.
REPORT_INPUTS = (
    ["id", "isDeleted", "owner", "parentTickets", "tags", "customFieldValues"]
    + list(_TEXT_COLUMNS.values())
    + [src for src, _ in DATETIME_FIELDS]
    + [src for src, _ in COUNTER_FIELDS]
)


def local_report_time_sql(x: str) -> str:
    """Document date-time text -> report value: local wall clock, whole seconds."""
    return shift_to_local_sql(iso_timestamp_sql(x, keep_fraction=False))


def report_column_sql(catalog: list[CatalogField], answers: dict[str, str]) -> list[str]:
    """The 51 report columns as SQL text, in order.

    Reads document columns plus ``_tags_text`` and the cleaned custom answer
    columns named in ``answers`` (report column -> answer column).
    """
    mapping = report_mapping(catalog)
    exprs: dict[str, str] = {"id": "`id`"}
    exprs.update({out: text_or_empty_sql(ref(src)) for out, src in _TEXT_COLUMNS.items()})
    exprs["is_deleted"] = "`isDeleted`"
    exprs.update({out: local_report_time_sql(ref(src)) for src, out in DATETIME_FIELDS})
    exprs["owner_business_name"] = "`owner`.businessName"
    exprs.update({out: f"coalesce({ref(src)}, CAST(0 AS BIGINT))" for src, out in COUNTER_FIELDS})
    exprs["relative_tickets"] = parent_child_flag_sql("`parentTickets`")
    exprs.update(zip(["tag1", "tag2", "tag3", "tag4", "tag5"], split_tags_sql(ref(TAGS_TEXT))))
    for out in CUSTOM_REPORT_COLUMNS:
        if mapping.get(out) is None:
            exprs[out] = "''" if REPORT_TYPES[out] == "string" else "NULL"
        else:
            exprs[out] = ref(answers[out])
    return [alias(f"CAST({exprs[n]} AS {REPORT_TYPES[n].upper()})", n) for n in REPORT_NAMES]


def render_report(docs: DataFrame, catalog: list[CatalogField], beside: Sequence[str] = ()) -> DataFrame:
    """Documents -> the 51-column report, after the columns named ``beside``.

    Intermediate values that several columns read (the cleaned tag text, each
    custom field's answer and cleaning steps) are computed once in their own
    projection.
    """
    mapping = report_mapping(catalog)
    used = {out: f for out, f in mapping.items() if out in CUSTOM_REPORT_COLUMNS}
    answers = {out: f"__cf_{out}" for out in used}
    inputs = docs.selectExpr(*[ref(c) for c in [*beside, *REPORT_INPUTS]], alias(clean_tags_sql("`tags`"), TAGS_TEXT))
    with_answers = custom_field_values(inputs, {answers[o]: f.field_id for o, f in used.items()})
    chains = {}
    for out, f in used.items():
        if f.kind == KIND_MONEY:
            chains[answers[out]] = (answers[out], MONEY_STEPS)
        elif f.kind == KIND_DATE:
            chains[answers[out]] = (answers[out], [blank_to_null_sql, custom_local_date_sql])
    cleaned = apply_steps(with_answers, chains) if chains else with_answers
    return cleaned.selectExpr(*[ref(c) for c in beside], *report_column_sql(catalog, answers))
