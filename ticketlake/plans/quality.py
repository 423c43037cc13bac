"""Data-quality jobs: unreadable dates and amounts, unknown and repeated
custom fields, and how well each catalog field is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions import custom_fields as cf
from ticketlake.functions import money as M
from ticketlake.functions import timestamps as TS
from ticketlake.operators.stages import apply_steps
from ticketlake.operators.versions import once_per_seq, with_last_update
from ticketlake.plans.tickets import latest_documents, load_catalog, load_versions
from ticketlake.schema import DATETIME_FIELDS, KIND_DATE, KIND_MONEY
from ticketlake.sources import tables


def _catalog(spark, tables_dir):
    return load_catalog(spark, tables_dir)


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date texts that are present but do not parse: the seven document
    date-times and the custom date answers."""
    fields = [f for f in _catalog(spark, tables_dir) if f.kind == KIND_DATE and f.out_column]
    v = tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select(
        "seq", *[src for src, _ in DATETIME_FIELDS], "customFieldValues")
    answered = cf.custom_field_values(v, {f.out_column: f.field_id for f in fields}).drop("customFieldValues")
    names = [src for src, _ in DATETIME_FIELDS] + [f.out_column for f in fields]
    long = once_per_seq(answered).unpivot("seq", names, "field", "text")
    bad = (F.col("text").isNotNull() & (F.col("text") != "") & TS.parse_iso_timestamp("text").isNull())
    return long.where(bad)


def money_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money answers that are present but not a readable amount."""
    fields = [f for f in _catalog(spark, tables_dir) if f.kind == KIND_MONEY and f.out_column]
    v = tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select("seq", "customFieldValues")
    answered = cf.custom_field_values(v, {f.out_column: f.field_id for f in fields}).drop("customFieldValues")
    texts = apply_steps(answered, {f.out_column: (f.out_column, M.MONEY_TEXT_STEPS) for f in fields})
    long = once_per_seq(texts).unpivot("seq", [f.out_column for f in fields], "out_column", "amount_text")
    chained = apply_steps(long, {"amount": ("amount_text", M.MONEY_STEPS[1:])})
    return chained.where(F.col("amount_text").isNotNull() & F.col("amount").isNull()).select(
        "seq", "out_column", "amount_text")


def unknown_custom_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Custom field ids used in tickets but missing from the catalog."""
    known = [f.field_id for f in _catalog(spark, tables_dir)]
    v = once_per_seq(tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select("seq", "customFieldValues"))
    e = v.select("seq", F.explode("customFieldValues").alias("e")).select(
        "seq", F.col("e.customFieldId").alias("field_id"))
    e = e.where(F.col("field_id").isNotNull() & ~F.col("field_id").isin(*known))
    return e.groupBy("field_id").agg(F.count("*").alias("entries"), F.count_distinct("seq").alias("versions"))


def duplicate_custom_field_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose custom-field list repeats a field id, with the first value."""
    v = once_per_seq(tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select("seq", "customFieldValues"))
    e = v.select("seq", F.posexplode("customFieldValues").alias("pos", "e")).where(
        F.col("e.customFieldId").isNotNull())
    g = e.groupBy("seq", F.col("e.customFieldId").alias("field_id")).agg(
        F.count("*").alias("entries"), F.min_by("e.value", "pos").alias("first_value"))
    return g.where(F.col("entries") >= 2)


def custom_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current tickets answering each catalog field."""
    fields = _catalog(spark, tables_dir)
    latest = latest_documents(with_last_update(load_versions(spark, tables_dir)), keep=["customFieldValues"])
    named = {f"f{f.field_id}": f.field_id for f in fields}
    answered = cf.custom_field_values(latest.select("id", "customFieldValues"), named)
    sums = answered.agg(F.count("*").alias("tickets"),
                        *[F.sum((F.col(n) != "").cast("long")).alias(n) for n in named])
    long = sums.unpivot("tickets", list(named), "name", "answered")
    return long.select(
        F.substring("name", 2, 30).cast("bigint").alias("field_id"), "tickets",
        F.coalesce("answered", F.lit(0).cast("long")).alias("answered"),
        F.try_divide(F.coalesce("answered", F.lit(0)), F.col("tickets")).alias("share"))
