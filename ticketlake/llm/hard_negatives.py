"""Hard negatives: for an anchor and one of its nearest rows of the same label,
the best-scoring rows of other labels within a range of the positive's score.

The scores are searched dimension by dimension (BOND): a task holds a block of
rows as columns and, for each anchor, reads the columns in the order in which
the anchor's own values fall in magnitude. After every few columns, the least
and the most that the remaining ones can add, from their smallest and largest
values, tell which rows can still belong to a result; only those are read
further. What is left has exact scores.

Each anchor meets each block once for the positives and once for the
negatives. A task gets one block and one group of anchors, both of bounded
size, and returns no more rows per anchor than the result may take from it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.session import settle, ship_package

BLOCK_ROWS = 65_536
GROUP_ANCHORS = 8_192
STEP = 8
SCALE = 256
_ANY_SCORE = (np.iinfo(np.int64).min, np.iinfo(np.int64).max)


def best_rows(columns: np.ndarray, anchor: np.ndarray, allowed: np.ndarray, ranges: list[tuple[int, int]],
              count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``count`` best of a score range, with their exact scores.

    ``columns`` has one dimension per row of the array. Rows outside ``allowed``
    and rows that surely have too low or too high a score for every range are
    dropped on the way.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    least, most = columns.min(axis=1)[order] * anchor[order], columns.max(axis=1)[order] * anchor[order]
    least, most = np.minimum(least, most), np.maximum(least, most)
    least_left = np.append(np.cumsum(least[::-1])[::-1], 0)
    most_left = np.append(np.cumsum(most[::-1])[::-1], 0)
    alive = np.flatnonzero(allowed)
    score = np.zeros(len(alive), np.int64)
    for start in range(0, len(order), STEP):
        dims = order[start:start + STEP]
        read = columns[dims] if len(alive) == columns.shape[1] else columns[np.ix_(dims, alive)]
        score += anchor[dims] @ read
        done = min(start + STEP, len(order))
        low, high = score + least_left[done], score + most_left[done]
        useful = np.zeros(len(alive), bool)
        for first, last in ranges:
            sure = low[(low >= first) & (high <= last)]
            if len(sure) >= count:
                first = max(first, np.partition(sure, -count)[-count])
            useful |= (high >= first) & (low <= last)
        alive, score = alive[useful], score[useful]
    return alive, score


def _blocks(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, columns) of the rows of each vector length. Of rows with the same id the smallest counts."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    vectors = rows["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    if len(np.unique(ids)) < len(ids):
        values = vectors.to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], values[i])))
        keep = order[np.append(True, np.diff(ids[order]) != 0)]
    else:
        keep = np.arange(len(ids))
    for size in np.unique(sizes[keep]).tolist():
        chosen = keep[sizes[keep] == size]
        flat = vectors.take(pa.array(chosen)).flatten().to_numpy().astype(np.float64)
        columns = np.ascontiguousarray(np.floor(SCALE * flat).astype(np.int64).reshape(len(chosen), size).T)
        yield ids[chosen], labels[chosen], columns


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, found_in, ddl: str) -> DataFrame:
    """``found_in(ids, labels, columns, anchor row, anchor vector)`` for every anchor and block of rows."""

    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if part.num_rows and asked.num_rows:
            blocks_by_size = {len(columns): (ids, labels, columns) for ids, labels, columns in _blocks(part)}
            for anchor in asked.to_pylist():
                if len(anchor["vector"]) in blocks_by_size:
                    vector = np.floor(SCALE * np.array(anchor["vector"], np.float64)).astype(np.int64)
                    found += found_in(*blocks_by_size[len(vector)], anchor, vector)
        columns = zip(*found) if found else [[] for _ in names]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    names = [field.split()[0] for field in ddl.split(", ")]
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)),
                              "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    asked = anchors.withColumns({"group": F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"),
                                 "block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))})
    return dealt.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(search, ddl)


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, count: int) -> DataFrame:
    """The ``count`` best rows of each key with their ``rank``; ties go to smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, embedding and label. Components are compared as
    ``floor(256 * x)``, and a row's score is its inner product with the anchor.
    For each of the ``positives`` best rows with the anchor's label, the
    ``negatives`` best rows with another label are returned whose score is
    ``low`` to ``high`` per cent of the positive's. Ties go to smaller ids.

    Rows without id, label or vector, or with a null, NaN or infinite
    component, take no part. Of rows with the same id, the one with the
    smallest label, then vector, counts. Vectors are only compared with vectors of
    their own length. Scores must fit 64 bits. An empty table gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    sound = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf)))
    vectors = sound.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").alias("vector"))
    chosen = sound.where(is_anchor).select(F.col("vec_id").cast("bigint"), F.struct(
        F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector")).alias("row"))
    anchors = settle(chosen.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "anchors")
    # At least a few blocks per core, so that small tables spread too.
    blocks = max(math.ceil(rows.count() / BLOCK_ROWS), 2 * spark.sparkContext.defaultParallelism)
    groups = max(math.ceil(anchors.count() / GROUP_ANCHORS), 1)

    def find_positives(ids, labels, columns, anchor, vector):
        allowed = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        found, scores = best_rows(columns, vector, allowed, [_ANY_SCORE], positives)
        best = np.lexsort((ids[found], -scores))[:positives]
        return [(anchor["vec_id"], row, score) for row, score in zip(ids[found][best].tolist(), scores[best].tolist())]

    near = _search(vectors, anchors, blocks, groups, find_positives, "anchor_id bigint, positive_id bigint, score bigint")
    near = _first(near, ["anchor_id"], "score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("near"))
    asked = settle(anchors.join(near, "vec_id"), "anchors_with_positives")

    def find_negatives(ids, labels, columns, anchor, vector):
        ranges = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["near"]]
        found, scores = best_rows(columns, vector, labels != anchor["label"], ranges, negatives)
        rows = []
        for positive, (first, last) in zip(anchor["near"], ranges):
            fit = np.flatnonzero((scores >= first) & (scores <= last))
            best = fit[np.lexsort((ids[found[fit]], -scores[fit]))[:negatives]]
            rows += [(anchor["vec_id"], positive["positive_id"], row, positive["score"], score)
                     for row, score in zip(ids[found[best]].tolist(), scores[best].tolist())]
        return rows

    ddl = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    hard = _search(vectors, asked, blocks, groups, find_negatives, ddl)
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
