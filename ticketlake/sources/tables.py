"""Reading the landed tables.

A table directory holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TICKET_VERSIONS = "ticket_versions"
TICKET_PAYLOADS = "ticket_payloads"
ID_PAGES = "id_pages"
TICKET_REPORT = "ticket_report"
FIELD_CATALOG = "field_catalog"
SYNC_RUNS = "sync_runs"
LISTING_ATTEMPTS = "listing_attempts"
DETAIL_ATTEMPTS = "detail_attempts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new table at ``path`` and return it read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_new(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the ``rows`` whose ``key`` the table at ``path`` lacks; returns the table.

    The table is created if need be. Nothing written before is touched, so
    appending the same rows again changes nothing.
    """
    table = open_table(rows.sparkSession, path, rows.schema)
    rows.join(table.select(key), key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    return open_table(rows.sparkSession, path, rows.schema)


def open_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table that earlier runs appended to at ``path``; an empty one if there were none."""
    none = spark.createDataFrame([], schema)
    none.write.mode("ignore").parquet(path)
    return spark.read.schema(none.schema).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source watches a folder (or a glob). A table that is a single
    file is given as a glob matching exactly that file name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
