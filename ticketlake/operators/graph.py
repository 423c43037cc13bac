"""Connected components of a large, possibly skewed edge list.

Alternating large-star / small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every round rewires edges
towards the smallest node id in each neighbourhood, and the graph converges
to one star per component, centred on its smallest id, in O(log^2 n) rounds
whatever the diameter (a long parent-child chain does not mean many rounds).

Hubs are split. A node's edges are dealt over ``SALTS`` parts by their other
end. The minimum around a node is taken per part first, then over the parts,
and goes back only to the parts that exist, so neither the aggregates nor
the join ever bring all edges of a hub into one task. The edge set is
written to the shared checkpoint folder every round, which keeps the lineage
(and the work after a lost executor) one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.session import settle

SALTS = 64


def _edges(pairs: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Each row's ``ends`` as undirected edges (u, v): once per direction, no self-loops, no repeats."""
    both = [F.struct(F.col(x).alias("u"), F.col(y).alias("v")) for a, b in ends for x, y in ((a, b), (b, a))]
    return pairs.select(F.inline(F.array(*both))).where("u <> v").distinct()


def with_minimum(edges: DataFrame, of: str = "v") -> DataFrame:
    """``edges`` (u, v) with ``m``: the smallest of u and all ``of`` around u."""
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(SALTS)))
    parts = dealt.groupBy("u", "part").agg(F.min(of).alias("m"))
    minima = parts.groupBy("u").agg(F.least(F.min("m"), F.col("u")).alias("m"), F.collect_list("part").alias("parts"))
    return dealt.join(minima.select("u", "m", F.explode("parts").alias("part")), ["u", "part"]).drop("part")


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    return _edges(with_minimum(e).where("v > u"), ("v", "m"))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    return _edges(with_minimum(e.where("v < u")), ("v", "m"), ("u", "m"))


def _state(e: DataFrame) -> tuple[int, int | None, int | None]:
    """Number of edges and two 64-bit fingerprints of the edge set."""
    return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u", "u"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id connected to node.

    ``edges`` are taken as undirected; self-loops and cycles are fine, and
    edges with a null end are left out. Every other endpoint appears in the
    result. Runs until the edge set stops changing.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    loops = pairs.where("a = b").select(F.col("a").alias("node")).distinct()
    e = settle(_edges(pairs, ("a", "b")), "edges")
    state = _state(e)
    while state[0]:
        e = settle(_small_star(_large_star(e)), "edges")
        before, state = state, _state(e)
        if state == before:
            break
    centred = e.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return centred.unionByName(
        loops.join(centred, "node", "left_anti").select("node", F.col("node").alias("component")))
