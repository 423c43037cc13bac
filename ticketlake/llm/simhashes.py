"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint has 64 bits: one for each bit position, set if more than half of
the document's shingle hashes have it set. Equal fingerprints are found by
grouping; the others through deletion variants of their halves:

* Of two differing bits at most one lies in the first or in the second half,
  so two linked fingerprints agree in one of the halves but for one bit.
* Each half is indexed whole and, for every bit of it, with that bit taken out.
  Linked fingerprints thus share a key of 33 per half, and only groups whose
  members differ in the bit taken out are of use there: if they agree in it,
  the key of the whole half finds them too.

A group of very many fingerprints is split by indexing the rest of the bits in
the same way. After two such steps, at most eleven bits of a group are free, so
no group can hold more than 2048 fingerprints. The tasks that verify a group
return only links that join components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.columns import spaced_words
from ticketlake.operators.graph import connected_components
from ticketlake.session import settle, ship_package

BITS = 64
MAX_DIFFERING = 2
# Larger groups are split.
GROUP_SIZE = 2048
HASHES_AT_ONCE = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The fingerprint of each row's hashes; 0 for rows without any."""
    counts = np.zeros((len(bounds) - 1, BITS), np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        end = min(start + HASHES_AT_ONCE, len(hashes))
        bits = np.unpackbits(hashes[start:end].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        first = np.searchsorted(bounds, start, side="right") - 1
        last = np.searchsorted(bounds, end, side="left")
        cuts = np.clip(bounds[first:last], start, end) - start
        filled = np.flatnonzero(np.diff(np.append(cuts, end - start)))
        counts[first + filled] += np.add.reduceat(bits, cuts[filled], axis=0, dtype=np.int64)
    over_half = 2 * counts > np.diff(bounds)[:, None]
    return np.packbits(over_half, axis=1).view(">u8").astype(np.uint64).ravel()


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint (its bits as a bigint) of every row.

    Shingles are runs of ``width`` words, repeats included, joined by spaces; a
    text with fewer words has one. Hashes are XXH64 with seed 42. Texts without
    words, null ones among them, have the fingerprint 0.
    """
    ship_package(docs.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            hashes = lists.flatten().to_numpy().view(np.uint64)
            found = majority_bits(hashes, bounds - bounds[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    lower = docs.select(F.col("doc_id").cast("bigint"), F.translate(F.col("text").cast("string"), _UPPER, _LOWER).alias("text"))
    words = lower.select("doc_id", spaced_words("text").alias("words"))
    shingle = ", ".join(f"get(words, i + {k})" for k in range(width))
    hashed = words.select("doc_id", F.expr(
        f"CASE WHEN size(words) = 0 THEN array() ELSE transform(sequence(0, greatest(size(words) - {width}, 0)),"
        f" i -> xxhash64(concat_ws(' ', {shingle}))) END").alias("hashes"))
    return hashed.mapInArrow(vote, "doc_id bigint, fingerprint bigint")


def _groups(rows: DataFrame, size: int) -> DataFrame:
    """Members of the groups that ``rows`` (key, fingerprint, low) form under the variants of their next halves.

    ``low`` is the lowest of the ``size`` bits not yet part of the key. Keeps
    only groups that may hold a link which no other key finds.
    """
    half = size // 2
    part = f"(shiftrightunsigned(fingerprint, at) & {(1 << half) - 1}L)"
    variants = rows.selectExpr("key", "fingerprint", "low", f"explode(array(low, low + {half})) AS at").selectExpr(
        "*", f"explode(sequence(-1, {half - 1})) AS bit")
    keyed = variants.selectExpr(
        f"xxhash64(key, at, bit, IF(bit < 0, {part}, {part} & ~shiftleft(1L, bit))) AS key", "fingerprint",
        f"2 * low + {half} - at AS low", f"IF(bit < 0, NULL, shiftright({part}, bit) & 1L) AS taken")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members"), F.min("taken").alias("one"), F.max("taken").alias("two"))
    of_use = settle(sizes.where("members > 1 AND (one IS NULL OR one < two)").select("key", "members"), "simhash_keys")
    return settle(keyed.join(of_use, "key").select("key", "members", "fingerprint", "low"), "simhash_groups")


def joining_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Index pairs of linked fingerprints, as few as it takes to join all that are linked."""
    found, left = [], np.arange(len(prints))
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = np.bitwise_count(prints[left] ^ prints[one]) <= MAX_DIFFERING
            found += [(one, other) for other in left[near]]
            waiting += list(left[near])
            left = left[~near]
    return found


def _verified(groups: DataFrame) -> DataFrame:
    """Links (a, b) between the members of each ``group`` of fingerprints."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column(0).offsets.to_numpy()
            bounds = (offsets - offsets[0]).tolist()
            values = batch.column(0).flatten().to_numpy().view(np.uint64)
            pairs = [(start + i, start + k) for start, end in zip(bounds[:-1], bounds[1:])
                     for i, k in joining_links(values[start:end])]
            ends = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(values[ends[:, k]].view(np.int64)) for k in (0, 1)], names=["a", "b"])

    return groups.mapInArrow(verify, "a bigint, b bigint").distinct()


def linked_fingerprints(prints: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """(a, b): links that join all distinct values of ``fingerprint`` that differ in at most two bits."""
    rows = prints.select(F.lit(0).cast("bigint").alias("key"), "fingerprint", F.lit(0).alias("low"))
    links = prints.sparkSession.createDataFrame([], "a bigint, b bigint")
    for size in (BITS, BITS // 2, BITS // 4):
        groups = _groups(rows, size)
        last = size == BITS // 4
        small = groups if last else groups.where(F.col("members") <= group_size)
        links = links.unionByName(_verified(small.groupBy("key").agg(F.collect_list("fingerprint").alias("group")).select("group")))
        rows = groups.where(F.col("members") > group_size)
        if last or rows.isEmpty():
            return links


def simhash_components(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most two bits. Texts without words have the fingerprint 0 and
    link like any other. Rows that repeat a doc_id count as one document with
    several fingerprints. A null doc_id is kept, links with nothing and has a
    null component. An empty table gives no rows.
    """
    prints = settle(fingerprints(docs, width), "fingerprints")
    named = prints.where("doc_id IS NOT NULL")
    classes = settle(named.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"), F.count("*").alias("members")), "classes")
    several = named.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b")
    same = named.join(several.select("doc_id", "a"), "doc_id").select("a", F.col("fingerprint").alias("b")).where("a <> b")
    links = settle(linked_fingerprints(classes).unionByName(same), "links")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    joined = classes.join(components, "fingerprint", "left").where("members > 1 OR component IS NOT NULL").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("doc").alias("component_id"))
    found = settle(joined.join(least, "component").select("fingerprint", "component_id"), "components")
    return prints.join(found, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.expr("IF(doc_id IS NULL, NULL, coalesce(component_id, doc_id))").alias("component_id"))
