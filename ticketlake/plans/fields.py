"""Field-level jobs over the version history: one row per landed version
(distinct ``seq``), or per version and custom field.

Each job is a single narrow projection over ``ticket_versions`` followed by
one de-duplication of the projected columns (re-deliveries are identical
rows); per-field results are unpivoted from one wide row, so no job joins
versions with the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import custom_fields as cf
from ticketlake.functions import money as M
from ticketlake.functions import text as X
from ticketlake.functions import timestamps as TS
from ticketlake.operators.catalog import effective_field_catalog
from ticketlake.operators.flatten import contact_fields, flatten_struct, max_list_length, widen_array
from ticketlake.operators.stages import apply_steps
from ticketlake.operators.versions import once_per_seq
from ticketlake.schema import (
    CONTACT_KEYS,
    COUNTER_FIELDS,
    DATETIME_FIELDS,
    KIND_DATE,
    KIND_MONEY,
    NESTED_FIELDS,
    TEXT_FIELDS,
    VERSION_FIELDS,
)
from ticketlake.plans.tickets import load_catalog
from ticketlake.sources import tables

# Output column stem per date-time field, in document order.
_STEMS = [out for _, out in DATETIME_FIELDS]


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS)


def _catalog(spark: SparkSession, tables_dir: str):
    return load_catalog(spark, tables_dir)


def _utc(df: DataFrame) -> DataFrame:
    return df.select("seq", *[TS.parse_iso_timestamp(src).alias(f"{out}_utc") for src, out in DATETIME_FIELDS])


def _local(df: DataFrame) -> DataFrame:
    utc = _utc(df)
    return utc.select("seq", *[TS.shift_to_local(f"{s}_utc").alias(f"{s}_local") for s in _STEMS])


def _text(df: DataFrame) -> DataFrame:
    local = _local(df)
    return local.select("seq", *[TS.format_day_first(f"{s}_local").alias(f"{s}_text") for s in _STEMS])


# -- date-times ---------------------------------------------------------------

def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven ISO date-time texts of each version parsed as UTC readings."""
    return once_per_seq(_utc(_versions(spark, tables_dir)))


def shift_to_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed date-times moved to local wall clock (UTC-3, fixed)."""
    return once_per_seq(_local(_versions(spark, tables_dir)))


def format_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date-times rendered as ``dd/MM/yyyy HH:mm:ss``."""
    return once_per_seq(_text(_versions(spark, tables_dir)))


def day_first_to_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first texts read back and rendered as ``yyyy-MM-dd HH:mm:ss``."""
    text = _text(_versions(spark, tables_dir))
    return once_per_seq(text.select("seq", *[TS.day_first_to_iso(f"{s}_text").alias(f"{s}_iso") for s in _STEMS]))


# -- custom fields ------------------------------------------------------------

def _answers(spark: SparkSession, tables_dir: str, kinds=None, by: str = "out_column"):
    """Distinct versions with one answer column per selected catalog field.

    Returns (frame, {column name: field}) where the column name is the field's
    out_column (``by='out_column'``) or its id as text (``by='field_id'``).
    """
    fields = [f for f in _catalog(spark, tables_dir) if kinds is None or f.kind in kinds]
    if by == "out_column":
        fields = [f for f in fields if f.out_column]
        named = {f.out_column: f for f in fields}
    else:
        named = {str(f.field_id): f for f in fields}
    versions = _versions(spark, tables_dir).select("seq", "customFieldValues")
    answered = cf.custom_field_values(versions, {n: f.field_id for n, f in named.items()})
    return answered.drop("customFieldValues"), named


def _unpivot(df: DataFrame, names: list[str], var: str, value: str) -> DataFrame:
    if not names:
        return df.select("seq", F.lit(None).cast("string").alias(var), F.lit(None).alias(value)).limit(0)
    return df.unpivot("seq", names, var, value)


def custom_field_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog field's answer for every version: (seq, field_id, value)."""
    answered, named = _answers(spark, tables_dir, by="field_id")
    wide = once_per_seq(answered)
    long = _unpivot(wide, list(named), "field_id", "value")
    return long.select("seq", F.col("field_id").cast("bigint").alias("field_id"), "value")


def custom_field_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One column per catalog field, named ``<field_id>_<label>``, holding each
    version's answer: the entity-attribute-value list turned into columns by a
    projection (no explode, no shuffle besides removing re-deliveries)."""
    fields = _catalog(spark, tables_dir)
    versions = _versions(spark, tables_dir).select("seq", "customFieldValues")
    wide = cf.custom_field_values(versions, {f.column_name: f.field_id for f in fields})
    return once_per_seq(wide.drop("customFieldValues"))


def custom_field_local_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custom date answers as local calendar dates: (seq, out_column, local_date)."""
    answered, named = _answers(spark, tables_dir, kinds={KIND_DATE})
    chains = {n: (n, [M.blank_to_null_sql, TS.custom_local_date_sql]) for n in named}
    wide = once_per_seq(apply_steps(answered, chains))
    return _unpivot(wide, list(named), "out_column", "local_date")


def parse_day_first_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date answers read as ``d/M/yyyy``: (seq, field_id, value, parsed)."""
    answered, named = _answers(spark, tables_dir, kinds={KIND_DATE}, by="field_id")
    long = _unpivot(once_per_seq(answered), list(named), "field_id", "value")
    return long.where(F.col("value") != "").select(
        "seq", F.col("field_id").cast("bigint").alias("field_id"), "value",
        TS.parse_day_first_date("value").alias("parsed"))


def _money(spark: SparkSession, tables_dir: str, steps, value: str) -> DataFrame:
    answered, named = _answers(spark, tables_dir, kinds={KIND_MONEY})
    chains = {n: (n, steps) for n in named}
    wide = once_per_seq(apply_steps(answered, chains))
    return _unpivot(wide, list(named), "out_column", value)


def strip_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money answers without the currency symbol and outer white space."""
    return _money(spark, tables_dir, [M.strip_currency_sql], "amount_text")


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``strip_currency``, with blank text as null."""
    return _money(spark, tables_dir, M.MONEY_TEXT_STEPS, "amount_text")


def parse_decimal_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money answers as exact ``decimal(18,4)`` amounts."""
    return _money(spark, tables_dir, M.MONEY_STEPS, "amount")


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money amounts as load-safe doubles: never NaN or infinite."""
    return _money(spark, tables_dir, M.MONEY_STEPS + [M.nan_to_null_sql], "amount_double")


def effective_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with one entry per field id, the later entry winning."""
    return effective_field_catalog(tables.read_table(spark, tables_dir, tables.FIELD_CATALOG))


# -- top-level fields ----------------------------------------------------------

def fill_nulls_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields filled by declared type: text '', counters 0, flags kept."""
    v = _versions(spark, tables_dir)
    texts = TEXT_FIELDS + [src for src, _ in DATETIME_FIELDS]
    return once_per_seq(v.select(
        "seq",
        *[X.text_or_empty(c).alias(c) for c in texts],
        F.col("isDeleted"),
        *[F.coalesce(F.col(src), F.lit(0).cast("bigint")).alias(src) for src, _ in COUNTER_FIELDS],
    ))


def parent_child_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Pai' for an empty parent list, otherwise 'Filho'."""
    v = _versions(spark, tables_dir)
    return once_per_seq(v.select("seq", X.parent_child_flag("parentTickets").alias("relative_tickets")))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row without the nested fields the report does not keep."""
    dropped = [c for c in NESTED_FIELDS if c not in ("clients", "satisfactionSurveyResponses")]
    return _versions(spark, tables_dir).drop(*dropped)


def rename_and_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row renamed to snake case, mapped fields only, in report order."""
    v = _versions(spark, tables_dir)
    return v.select(
        "id", "subject",
        F.col("serviceFirstLevel").alias("service_first_level"),
        "category", "urgency", "status", "justification",
        F.col("isDeleted").alias("is_deleted"),
        F.col("createdDate").alias("created_date"),
        F.col("lastUpdate").alias("last_update"),
        F.col("resolvedIn").alias("resolved_in"),
        F.col("canceledIn").alias("canceled_in"),
        F.col("closedIn").alias("closed_in"),
        F.col("ownerTeam").alias("owner_team"),
        F.col("owner").getField("businessName").alias("owner_business_name"),
        *[F.col(src).alias(out) for src, out in COUNTER_FIELDS],
        F.col("slaSolutionDate").alias("sla_solution_date"),
        F.col("lastActionDate").alias("last_action_date"),
    )


# -- nested fields ---------------------------------------------------------------

def flatten_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner record lifted into ``owner_<field>`` columns."""
    return once_per_seq(flatten_struct(_versions(spark, tables_dir), "owner", keep=["seq"]))


def flatten_creator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The creator record lifted into ``createdBy_<field>`` columns."""
    return once_per_seq(flatten_struct(_versions(spark, tables_dir), "createdBy", keep=["seq"]))


def clean_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag list as one cleaned comma-separated text."""
    v = _versions(spark, tables_dir)
    return once_per_seq(v.select("seq", X.clean_tags("tags").alias("tags_text")))


def split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned tag text split into ``tag1`` .. ``tag5``."""
    v = _versions(spark, tables_dir).select("seq", X.clean_tags("tags").alias("t"))
    pieces = X.split_tags("t")
    return once_per_seq(v.select("seq", *[p.alias(f"tag{i + 1}") for i, p in enumerate(pieces)]))


def widen_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client list spread into one column per position."""
    v = _versions(spark, tables_dir).select("seq", "clients")
    return once_per_seq(widen_array(v, "clients", max_list_length(v, "clients"), keep=["seq"]))


def client_contact_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client position: id, name, email and phone columns."""
    v = _versions(spark, tables_dir).select("seq", "clients")
    width = max_list_length(v, "clients")
    return once_per_seq(contact_fields(v, "clients", width, CONTACT_KEYS, keep=["seq"]))


def widen_survey_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey-response position: id, name, email and phone columns."""
    col = "satisfactionSurveyResponses"
    v = _versions(spark, tables_dir).select("seq", col)
    width = max_list_length(v, col)
    return once_per_seq(contact_fields(v, col, width, CONTACT_KEYS, keep=["seq"]))


def parent_ticket_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent ticket ids joined with ', '."""
    v = _versions(spark, tables_dir)
    return once_per_seq(v.select("seq", X.link_ids_text("parentTickets").alias("parent_ticket_ids")))


def child_ticket_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child ticket ids joined with ', '."""
    v = _versions(spark, tables_dir)
    return once_per_seq(v.select("seq", X.link_ids_text("childrenTickets").alias("children_ticket_ids")))


# Nested field -> JSON text column.
JSON_COLUMNS = [
    ("owner", "owner_json"),
    ("createdBy", "created_by_json"),
    ("tags", "tags_json"),
    ("clients", "clients_json"),
    ("satisfactionSurveyResponses", "surveys_json"),
    ("parentTickets", "parents_json"),
    ("childrenTickets", "children_json"),
    ("customFieldValues", "custom_fields_json"),
]
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def serialize_frame(df: DataFrame) -> DataFrame:
    """Nested fields as compact JSON text (null fields written as null)."""
    return df.select("seq", *[F.to_json(F.col(src), _JSON_OPTIONS).alias(out) for src, out in JSON_COLUMNS])


def parse_frame(df: DataFrame) -> DataFrame:
    """JSON text columns of ``serialize_frame`` parsed back into declared types."""
    types = dict(VERSION_FIELDS)
    return df.select("seq", *[F.from_json(F.col(out), types[src]).alias(src) for src, out in JSON_COLUMNS])


def serialize_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each nested field of each version as compact JSON text."""
    return once_per_seq(serialize_frame(_versions(spark, tables_dir)))


def parse_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON texts of ``serialize_nested`` parsed back into typed records."""
    return once_per_seq(parse_frame(serialize_frame(_versions(spark, tables_dir))))
