"""Parent-child links between tickets: edges, families and dangling links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.graph import connected_components
from ticketlake.operators.versions import valid_id, with_last_update
from ticketlake.plans.tickets import latest_documents, load_versions
from ticketlake.session import checkpoint_root
from ticketlake.sources import tables


def link_edges(latest: DataFrame) -> DataFrame:
    """(parent_id, child_id, found_in) from both link lists of current tickets."""
    parents = latest.select(F.explode("parentTickets.id").alias("parent_id"), F.col("id").alias("child_id"),
                            F.lit(1).alias("p"), F.lit(0).alias("c"))
    children = latest.select(F.col("id").alias("parent_id"), F.explode("childrenTickets.id").alias("child_id"),
                             F.lit(0).alias("p"), F.lit(1).alias("c"))
    e = parents.unionByName(children).where(F.col("parent_id").isNotNull() & F.col("child_id").isNotNull())
    g = e.groupBy("parent_id", "child_id").agg(F.max("p").alias("p"), F.max("c").alias("c"))
    found = (F.when((F.col("p") == 1) & (F.col("c") == 1), "both")
              .when(F.col("p") == 1, "parent_list").otherwise("child_list"))
    return g.select("parent_id", "child_id", found.alias("found_in"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_documents(with_last_update(load_versions(spark, tables_dir)),
                              keep=["parentTickets", "childrenTickets"])
    return link_edges(latest)


def ticket_link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parent-child edges between current tickets."""
    return _edges(spark, tables_dir)


def ticket_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of tickets connected by links at any depth: smallest id and size."""
    checkpoint_root(spark)
    cc = connected_components(_edges(spark, tables_dir), "parent_id", "child_id")
    sizes = cc.groupBy("component").agg(F.count("*").alias("family_size"))
    return cc.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("family_id"), "family_size")


def dangling_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with an end that never occurs as a ticket id in the feed."""
    known = (tables.read_table(spark, tables_dir, tables.TICKET_VERSIONS).select("id")
             .where(valid_id()).distinct())
    e = _edges(spark, tables_dir)
    kp = known.select(F.col("id").alias("parent_id"), F.lit(True).alias("pk"))
    kc = known.select(F.col("id").alias("child_id"), F.lit(True).alias("ck"))
    j = e.join(kp, "parent_id", "left").join(kc, "child_id", "left")
    missing = (F.when(F.col("pk").isNull() & F.col("ck").isNull(), "both")
                .when(F.col("pk").isNull(), "parent").when(F.col("ck").isNull(), "child"))
    return j.select("parent_id", "child_id", missing.alias("missing")).where(F.col("missing").isNotNull())
