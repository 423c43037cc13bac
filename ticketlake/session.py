"""Session helpers: where jobs keep their own tables and checkpoints.

Jobs that write (snapshots, streaming checkpoints, lineage cuts) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
A local session without that setting gets a fresh private folder; on a
cluster the setting is required, because a machine-local folder is not
visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for ``DataFrame.checkpoint`` too."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors "
                "(for example on HDFS or object storage)"
            )
        root = tempfile.mkdtemp(prefix="ticketlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ticketlake/{job}/{uuid.uuid4().hex}"


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps start from the written files: they do not repeat the work
    behind them, and survive the loss of any executor. The shuffle files behind
    the table are deleted as soon as it is written.
    """
    spark = df.sparkSession
    path = new_workspace(spark, job)
    setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, setting)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ticketlake`` importable in executor Python workers.

    Only the API connector runs Python on executors. The package is zipped
    once per application on the driver and handed to ``addPyFile`` (from the
    shared checkpoint storage on a cluster), which distributes it to every
    executor.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ticketlake-pkg-"), "ticketlake.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    if not _is_local(spark):
        # Hand executors a copy on the shared checkpoint storage.
        jvm = spark.sparkContext._jvm
        shared = f"{checkpoint_root(spark)}/ticketlake/pkg/{app}/ticketlake.zip"
        dst = jvm.org.apache.hadoop.fs.Path(shared)
        fs = dst.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(archive), dst)
        archive = shared
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
