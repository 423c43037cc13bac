"""Loading the report into a relational table: all rows or none.

Executors write the batch in parallel into a fresh staging table with
Spark's JDBC writer; then one transaction on the driver merges staging into
the target by key and commits. A rejected row fails the staging write or
the merge, the transaction is rolled back and the target keeps its previous
contents. Identifiers are quoted, and the password is kept out of every
error message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

_QUOTES = {"standard": '"', "mysql": "`"}


def quote(name: str, dialect: str = "standard") -> str:
    q = _QUOTES[dialect]
    return q + name.replace(q, q + q) + q


def merge_statement(target: str, staging: str, columns: list[str], key: str = "id",
                    dialect: str = "standard") -> str:
    """One statement that inserts new keys and overwrites matched rows in
    every non-key column (nulls included)."""
    cols = [quote(c, dialect) for c in columns]
    others = [c for c in columns if c != key]
    t, s, k = quote(target, dialect), quote(staging, dialect), quote(key, dialect)
    if dialect == "mysql":
        updates = ", ".join(f"{quote(c, dialect)} = VALUES({quote(c, dialect)})" for c in others)
        return (f"INSERT INTO {t} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {s} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    updates = ", ".join(f"{quote(c)} = s.{quote(c)}" for c in others)
    values = ", ".join(f"s.{c}" for c in cols)
    return (f"MERGE INTO {t} t USING {s} s ON t.{k} = s.{k} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({values})")


class UpsertFailed(RuntimeError):
    """The load was rolled back; the target table is unchanged."""


def _scrub(message: str, secret: str | None) -> str:
    return message.replace(secret, "***") if secret else message


def upsert(batch: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
           key: str = "id", dialect: str = "standard", driver: str | None = None,
           write_partitions: int | None = None) -> int:
    """Load ``batch`` into ``table`` by ``key`` in one transaction; returns the
    number of rows the database reports as affected."""
    props = {k: v for k, v in {"user": user, "password": password, "driver": driver}.items() if v}
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    data = batch.repartition(write_partitions, key) if write_partitions else batch
    try:
        data.write.jdbc(url, quote(staging, dialect), mode="errorifexists", properties=props)
    except Exception as e:
        raise UpsertFailed(_scrub(f"staging write failed: {e}", password)) from None
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = None
    try:
        conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        affected = stmt.executeUpdate(merge_statement(table, staging, batch.columns, key, dialect))
        conn.commit()
        return int(affected)
    except Exception as e:
        if conn is not None:
            conn.rollback()
        raise UpsertFailed(_scrub(f"merge failed, target unchanged: {e}", password)) from None
    finally:
        if conn is not None:
            try:
                drop = conn.createStatement()
                drop.executeUpdate(f"DROP TABLE {quote(staging, dialect)}")
                conn.commit()
            finally:
                conn.close()
