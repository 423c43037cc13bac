"""Near-duplicate documents: MinHash with tensored banding, then exact confirmation.

A document is its set of distinct ``width``-word shingles. Two collections of
``halves`` half keys are computed per set, each half key from ``per_half``
minhashes. Every pair (one half key of each collection) is a table key, so
``2 * halves * per_half`` minhashes serve ``halves ** 2`` tables instead of
one group of minhashes each. Two sets of similarity s share a table key with
probability ``(1 - (1 - s**per_half)**halves)**2``: over 0.99999 at 0.85 with
the defaults.

No step lists all pairs of a group:

1. Documents with equal sets form a class, represented by its smallest id.
2. In each table group, one document, drawn by a hash of its id, is compared with
   all others. The hash draws the same document in most groups it belongs to, so
   the tables of one large family repeat few comparisons.
3. Groups still spread over several components are searched for links between
   them. A task gets a group's shingle sets, joins components as it finds links
   and returns only those links, so their number grows with the group, not with
   its square. Groups with many shingles are dealt in blocks, and every two blocks
   meet in a task.

All links are confirmed on the full shingle sets. Most candidates are not that
similar, and full sets are large, so candidates are sifted first: a set's hashes
are counted in ``BUCKETS`` buckets, and two sets can't share more in a bucket than
the smaller count. Only documents with a partner that this allows send their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tokens import mix, shingles, slices, word_hashes
from ticketlake.operators.graph import connected_components
from ticketlake.session import settle, ship_package

SIGNATURE_DDL = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                 "left_keys array<bigint>, right_keys array<bigint>, counts binary")
BUCKETS = 256
_FULL = np.iinfo(np.uint8).max


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, one after the other, and each row's offsets."""
    hashes, bounds = shingles(*word_hashes(texts), width)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Wrapping sum of each row's values."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return running[bounds[1:]] - running[bounds[:-1]]


def half_keys(hashes: np.ndarray, bounds: np.ndarray, count: int, per_half: int) -> np.ndarray:
    """(rows, count) half keys, each mixed from ``per_half`` minhashes; 0 for empty rows."""
    out = np.zeros((len(bounds) - 1, count), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        seeds = mix(np.arange(1, 2 * count * per_half + 1, dtype=np.uint64)).reshape(count, per_half, 2)
        for c in range(count):
            for salt, factor in seeds[c]:
                least = np.minimum.reduceat((hashes ^ salt) * (factor | np.uint64(1)), bounds[filled])
                out[filled, c] = mix(out[filled, c] + least)
    return out


def bucket_counts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(rows, BUCKETS) numbers of each row's hashes by their highest bits; the largest number stands for any above."""
    rows = len(bounds) - 1
    bucket = (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    found = np.bincount(np.repeat(np.arange(rows) * BUCKETS, np.diff(bounds)) + bucket, minlength=rows * BUCKETS)
    return np.minimum(found, _FULL).astype(np.uint8).reshape(rows, BUCKETS)


def may_link(one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these bucket counts can share ``percent`` per cent of their union."""
    least = np.minimum(one, two)
    shared, total = least.sum(axis=-1, dtype=np.int64), one.sum(axis=-1, dtype=np.int64) + two.sum(axis=-1, dtype=np.int64)
    return (100 * shared >= percent * (total - shared)) | (least == _FULL).any(axis=-1)


def _counts(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(whole.to_pylist()), np.uint8).reshape(-1, BUCKETS)


def _lists(rows: np.ndarray) -> pa.Array:
    n, k = rows.shape
    return pa.ListArray.from_arrays(np.arange(0, n * k + 1, k, dtype=np.int32), rows.ravel().view(np.int64))


def signatures(docs: DataFrame, width: int, halves: int, per_half: int) -> DataFrame:
    """One row per document: set size, 128-bit set fingerprint and the two collections of half keys."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                hashes, bounds = distinct_shingles(texts, width)
                keys = half_keys(hashes, bounds, 2 * halves, per_half)
                scrambled = mix(hashes)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(np.diff(bounds)),
                    pa.array(_sums(hashes, bounds).view(np.int64)), pa.array(_sums(scrambled, bounds).view(np.int64)),
                    _lists(np.ascontiguousarray(keys[:, :halves])), _lists(np.ascontiguousarray(keys[:, halves:])),
                    pa.array([row.tobytes() for row in bucket_counts(hashes, bounds)], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "left_keys", "right_keys", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURE_DDL)


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those (a, b) whose full shingle sets share at least ``percent`` per cent of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for start, left in slices(batch.column(2)):
                one, one_at = distinct_shingles(left, width)
                for more, right in slices(batch.column(3).slice(start, len(left))):
                    two, two_at = distinct_shingles(right, width)
                    for i in range(len(right)):
                        x, y = one[one_at[more + i]:one_at[more + i + 1]], two[two_at[i]:two_at[i + 1]]
                        both = np.concatenate([x, y])
                        both.sort()
                        shared = int((both[1:] == both[:-1]).sum())
                        linked[start + more + i] = shared and 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked))

    joined = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left_text")), "a")
                   .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right_text")), "b"))
    return joined.select("a", "b", "left_text", "right_text").mapInArrow(confirm, "a bigint, b bigint")


def _groups(classes: DataFrame) -> DataFrame:
    """(key, doc, size): classes that share a table key, each set of classes once."""
    keys = (classes.select("doc", "size", "right_keys", F.xxhash64("doc", "set_a").alias("mark"),
                           F.posexplode("left_keys").alias("i", "half"))
                   .select("doc", "size", "mark", "i", "half", F.posexplode("right_keys").alias("j", "other"))
                   .select(F.xxhash64("i", "half", "j", "other").alias("key"), "doc", "size", "mark"))
    shared = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("mark").alias("marks"))
                  .where("n > 1").groupBy("n", "marks").agg(F.min("key").alias("key")))
    return keys.drop("mark").join(shared.select("key"), "key")


def _with_one(groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): every document with the one drawn from its group, unless their sizes rule the similarity out."""
    drawn = groups.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc"), "doc", "size")).alias("one"))
    return (groups.join(drawn, "key")
                  .where(f"doc <> one.doc AND 100 * least(size, one.size) >= {percent} * greatest(size, one.size)")
                  .select(F.least("doc", "one.doc").alias("a"), F.greatest("doc", "one.doc").alias("b")).distinct())


def _possible(pairs: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) whose ``counts`` (doc, counts) allow the similarity."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = may_link(_counts(batch.column(2)), _counts(batch.column(3)), percent)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(fit))

    joined = pairs.join(counts.toDF("a", "one"), "a").join(counts.toDF("b", "two"), "b")
    return joined.select("a", "b", "one", "two").mapInArrow(sift, "a bigint, b bigint")


def _split_groups(groups: DataFrame, components: DataFrame, block: int) -> DataFrame:
    """Groups of three or more that lie in several components: key, doc, component and the group's number of blocks."""
    labelled = groups.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))
    split = labelled.groupBy("key").agg(
        F.count("*").alias("n"), F.min("component").alias("first"), F.max("component").alias("last"),
        F.ceil(F.sum("size") / block).alias("blocks")).where("n > 2 AND first < last")
    return labelled.join(split, "key").select("key", "doc", "component", "blocks")


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """(doc, shingles): the full set of every text that has words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                hashes, bounds = distinct_shingles(part, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.view(np.int64))], names=["doc", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(cut, "doc bigint, shingles array<bigint>").where(
        "size(shingles) > 0")


def joining_links(docs: np.ndarray, component: np.ndarray, shingled: np.ndarray, bounds: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links between documents of different components; each one found joins two components."""
    component, found = component.copy(), []
    code = np.unique(shingled, return_inverse=True)[1]
    present = np.zeros(len(shingled), bool)
    sizes = np.diff(bounds)
    for row in range(len(docs) - 1):
        others = component[row + 1:] != component[row]
        if others.any():
            own, rest = code[bounds[row]:bounds[row + 1]], bounds[row + 1]
            present[own] = True
            shared = np.add.reduceat(present[code[rest:]], bounds[row + 1:-1] - rest, dtype=np.int64)
            present[own] = False
            alike = others & (100 * shared >= percent * (sizes[row] + sizes[row + 1:] - shared))
            for other in (np.flatnonzero(alike) + row + 1).tolist():
                if component[other] != component[row]:
                    found.append((int(docs[row]), int(docs[other])))
                    component[component == component[other]] = component[row]
    return found


def _dealt(split: DataFrame) -> DataFrame:
    """Each group's rows once per pair of its blocks, so that every two rows meet in some (key, one, two)."""
    own = split.withColumn("own", F.expr("pmod(xxhash64(doc), blocks)"))
    return own.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "key", "doc", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))


def _with_partner(split: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Rows of ``split`` whose group has a document of another component that may be similar enough."""

    def search(rows: pa.Table) -> pa.Table:
        component, own = rows["component"].to_numpy(), _counts(rows["counts"])
        found = np.zeros(len(own), bool)
        for row in range(len(own) - 1):
            others = np.flatnonzero(component[row + 1:] != component[row]) + row + 1
            fit = others[may_link(own[row], own[others], percent)]
            found[fit] = True
            found[row] |= len(fit) > 0
        return rows.select(["key", "doc"]).filter(pa.array(found))

    found = _dealt(split).join(counts, "doc").select("key", "one", "two", "doc", "component", "counts").groupBy(
        "key", "one", "two").applyInArrow(search, "key bigint, doc bigint").distinct()
    kept = settle(split.join(found, ["key", "doc"]), "groups_with_partners")
    # What is left of different groups is often the same: keep one of each.
    sets = kept.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("one"),
                                   F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("two"))
    return kept.join(sets.groupBy("n", "one", "two").agg(F.min("key").alias("key")).select("key"), "key")


def _links_within(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join components of the same group."""

    def search(rows: pa.Table) -> pa.Table:
        shingled = rows["shingles"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(shingled.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        found = joining_links(rows["doc"].to_numpy(), rows["component"].to_numpy(), shingled.flatten().to_numpy(), bounds, percent)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _dealt(split).join(sets, "doc").groupBy("key", "one", "two").applyInArrow(search, "a bigint, b bigint").distinct()


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80, halves: int = 10,
                              per_half: int = 2, block: int = 2_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between
    documents whose shingle sets share ``percent`` per cent of their union.
    Texts without words (null, empty, blank) have no shingles and link with
    nothing. Rows that repeat a doc_id count as one document with several
    texts. A null doc_id is kept, links with nothing and has a null component.
    Tasks hold about two blocks of ``block`` shingles at a time.
    """
    signed = settle(signatures(docs, width, halves, per_half), "signatures")
    equal = ["set_a", "set_b", "n_shingles"]
    classes = settle(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(equal).agg(
        F.min("doc_id").alias("doc"), F.any_value("left_keys").alias("left_keys"),
        F.any_value("right_keys").alias("right_keys"), F.any_value("counts").alias("counts")).withColumnRenamed("n_shingles", "size"), "classes")
    members = settle(signed.select("doc_id", *equal).join(
        classes.select("set_a", "set_b", F.col("size").alias("n_shingles"), "doc"), equal, "left")
        .select("doc_id", "n_shingles", "doc"), "members")
    several = members.groupBy("doc_id").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b")
    links = members.join(several.select("doc_id"), "doc_id").select(F.col("doc").alias("a"), F.col("doc_id").alias("b"))

    groups = settle(_groups(classes), "groups")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = classes.select("doc", "counts")
    pairs = settle(_possible(_with_one(groups, percent), counts, percent), "pairs")
    links = settle(links.unionByName(similar_pairs(pairs, texts, width, percent)), "links")
    components = settle(connected_components(links, "a", "b"), "components")

    split = settle(_split_groups(groups, components, block), "split_groups")
    split = settle(_with_partner(split, counts, percent), "different_groups")
    wanted = texts.join(split.select(F.col("doc").alias("doc_id")).distinct(), "doc_id")
    more = settle(_links_within(split, _sets(wanted, width), percent), "links_within")
    if not more.isEmpty():
        joined = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
        components = settle(connected_components(joined, "a", "b"), "components")
    return (members.join(components.withColumnRenamed("node", "doc"), "doc", "left")
                   .select("doc_id", "n_shingles", F.coalesce("component", "doc", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, **parameters) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group; rows without an id stay."""
    found = near_duplicate_components(docs, **parameters)
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")
