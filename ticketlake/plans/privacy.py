"""Version histories without the people in them."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.versions import without_copies
from ticketlake.schema import CONTACT_KEYS, VERSION_FIELDS
from ticketlake.sources import tables

SECRET_VARIABLE = "TICKETLAKE_PSEUDONYM_SECRET"
_PADS = "_pads"


def hmac_pads(secret: bytes) -> tuple[bytes, bytes]:
    """The inner and the outer key of HMAC (RFC 2104) for SHA-256."""
    import hashlib

    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def _change_people(versions: DataFrame, change: Callable[[str, Column], Column], keys: list[str]) -> DataFrame:
    """Replace the fields ``keys`` of every record that has them all, nested in lists or not."""
    def changer(names: list[str]) -> Callable[[Column], Column]:
        return lambda record: F.when(record.isNotNull(), F.struct(*[
            (change(n, record[n]) if n in keys else record[n]).alias(n) for n in names]))

    columns = []
    for field in versions.schema.fields:
        kind = getattr(field.dataType, "elementType", field.dataType)
        names = kind.fieldNames() if hasattr(kind, "fieldNames") else []
        if not set(keys) <= set(names):
            columns.append(F.col(field.name))
        elif kind is field.dataType:
            columns.append(changer(names)(F.col(field.name)).alias(field.name))
        else:
            columns.append(F.transform(field.name, changer(names)).alias(field.name))
    return versions.select(*columns)


def pseudonymize(versions: DataFrame, secret: bytes) -> DataFrame:
    """``versions`` with ids, names, emails and phones of people replaced by tokens.

    A token is the HMAC-SHA-256 of field name and value. The keys derived from
    the secret come to the expressions as a one-row table, never as literals,
    so neither plans nor error messages show them.
    """
    spark = versions.sparkSession
    pads = spark.createDataFrame([hmac_pads(secret)], "inner binary, outer binary").select(F.struct("*").alias(_PADS))

    def token(field: str, value: Column) -> Column:
        inner = F.sha2(F.concat(F.col(f"{_PADS}.inner"), F.lit(f"{field}:").cast("binary"), value.cast("binary")), 256)
        return F.when(value == "", value).otherwise(F.sha2(F.concat(F.col(f"{_PADS}.outer"), F.unhex(inner)), 256))

    return _change_people(versions.withColumn(_PADS, pads.scalar()), token, CONTACT_KEYS).drop(_PADS)


def pseudonymized_history(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The version history for analysts outside the service desk.

    The secret is an argument, or the value of the environment variable
    ``TICKETLAKE_PSEUDONYM_SECRET``. Without either, a random one is drawn, and
    tokens only match within this result.
    """
    secret = secret or os.environb.get(SECRET_VARIABLE.encode()) or secrets.token_bytes(32)
    versions = tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select(*[n for n, _ in VERSION_FIELDS])
    return pseudonymize(without_copies(versions), secret)
