"""Document quality from random-indexing word vectors and a small numpy network.

Random indexing gives every word a fixed sparse code and sums, over the whole
corpus, the codes of the words around each occurrence: words used alike get
alike vectors without any matrix factorisation. Words share a fixed number of
hash buckets, and word endings (where much page clutter shows) have buckets of
their own, so the table has the same size for any corpus. A document is the
mean of its words' vectors; a two-layer network turns that into a probability,
calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tokens import mix, slices, word_hashes
from ticketlake.session import ship_package

SIZE = 32
WORDS, ENDINGS = 15 * 1024, 1024
REACH = 2


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's bucket, its ending's bucket, and each text's first word."""
    words, offsets = word_hashes(texts, lower=False)
    endings, _ = word_hashes(texts, lower=False, tail=2)
    return ((words % np.uint64(WORDS)).astype(np.int64), (endings % np.uint64(ENDINGS)).astype(np.int64) + WORDS, offsets)


def context_sums(texts: pa.Array, total: np.ndarray) -> None:
    """Add to ``total`` (buckets x SIZE) the codes of all words within REACH of each word.

    A word's code is +1 in one place and -1 in another, both drawn by hash.
    """
    words, endings, offsets = buckets(texts)
    if not len(words):
        return
    code = mix(words.astype(np.uint64) + np.uint64(1))
    plus, minus = (code % np.uint64(SIZE)).astype(np.int64), ((code >> np.uint64(32)) % np.uint64(SIZE)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for gap in range(1, REACH + 1):
        same = text[gap:] == text[:-gap]
        left, right = np.flatnonzero(same), np.flatnonzero(same) + gap
        for own, other in ((left, right), (right, left)):
            for kind in (words, endings):
                at = kind[own] * SIZE
                total += (np.bincount(at + plus[other], minlength=total.size)
                          - np.bincount(at + minus[other], minlength=total.size)).reshape(total.shape)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The corpus's word vectors, each of length one (or zero); sums are whole numbers, so order has no effect."""
    ship_package(docs.sparkSession)
    names = [f"v{k}" for k in range(SIZE)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORDS + ENDINGS, SIZE), np.int64)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                context_sums(texts, total)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(total[used, k]) for k in range(SIZE))], names=["bucket", *names])

    schema = ", ".join(f"{n} bigint" for n in ["bucket", *names])
    sums = docs.select(F.col("text").cast("string")).mapInArrow(add_up, schema).groupBy("bucket").agg(
        *[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((WORDS + ENDINGS, SIZE), np.float32)
    if len(sums):
        vectors[sums["bucket"].to_numpy()] = np.column_stack([sums[n].to_numpy() for n in names])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """(texts, 2 * SIZE + 1): mean vectors of words and of endings, and the logarithm of the number of words."""
    words, endings, offsets = buckets(texts)
    counts = np.diff(offsets)
    out = np.zeros((len(texts), 2 * SIZE + 1), np.float32)
    filled = np.flatnonzero(counts)
    if len(filled):
        for k, kind in enumerate((words, endings)):
            out[filled, k * SIZE:(k + 1) * SIZE] = np.add.reduceat(vectors[kind], offsets[filled], axis=0)
        out[:, :-1] /= np.maximum(counts, 1)[:, None]
    out[:, -1] = np.log1p(counts)
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60,
        batch: int = 128, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Train by Adam on four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    later = np.arange(len(labels)) % 5 == 4
    x, y = features[~later], labels[~later]
    m = QualityModel(vectors, x.mean(0) if len(x) else np.zeros(features.shape[1]),
                     (x.std(0) if len(x) else np.zeros(features.shape[1])) + 1e-4,
                     [rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)), np.zeros(hidden),
                      rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    x = (x - m.centre) / m.spread
    first, second, step = [np.zeros_like(v) for v in m.layers], [np.zeros_like(v) for v in m.layers], 0
    for _ in range(epochs if len(x) else 0):
        for some in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            w1, b1, w2, b2 = m.layers
            inner = np.tanh(x[some] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -30, 30))) - y[some]) / len(some)
            back = error[:, None] * w2 * (1 - inner * inner)
            grads = [x[some].T @ back + 1e-3 * w1, back.sum(0), inner.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
            step += 1
            for v, g, a, b in zip(m.layers, grads, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                v -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    if later.any():
        raw, truth = m.logits(features[later]), labels[later]
        choices = np.geomspace(0.25, 8, 61)
        losses = [np.logaddexp(0, raw / t).mean() - (truth * raw / t).mean() for t in choices]
        m.temperature = float(choices[int(np.argmin(losses))])
    return m


def train(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Word vectors from all of ``docs``; the network from at most ``rows`` rows of ``labels`` (doc_id, quality)."""
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
                    .where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"])
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(2)):
                found = pooled(texts, shared.value)
                rows_of = pa.ListArray.from_arrays(
                    np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(texts)).columns[:2], rows_of], names=["doc_id", "label", "features"])

    sample = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
                  .select("doc_id", "label", "text").mapInArrow(pool, "doc_id bigint, label int, features array<float>")
                  .toArrow().sort_by("doc_id"))
    features = np.array(sample["features"].combine_chunks().flatten()).reshape(-1, 2 * SIZE + 1)
    order = np.argsort(mix(sample["doc_id"].to_numpy().astype(np.uint64)), kind="stable")
    return fit(vectors, features[order], sample["label"].to_numpy()[order].astype(np.float64))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher: better) of every row of ``docs``, over whole texts.

    Null and empty texts get the score of a text without words; repeated rows
    and null doc_ids are kept.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                scores = shared.value.scores(pooled(texts, shared.value.vectors)).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, score double")
