"""Toxicity by a convolutional text classifier written in numpy.

Each word is the sum of three hashed embeddings: of the word and of its first
four and six bytes, which inflected forms share. Filters of several widths
slide over the words; a document is described by each filter's strongest
response, from which one layer gives the probability. Training uses a bounded
sample of labelled rows on the driver, to which the executors send six bytes a
word; scoring runs on the executors over
whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.samples import labelled_sample
from ticketlake.llm.tokens import slices, word_hashes
from ticketlake.session import ship_package

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(positions, 3) embedding rows and each text's first position; blank positions end every text."""
    parts = [word_hashes(texts, plain=True, head=head) for head in (0, 4, 6)]
    offsets = parts[0][1]
    pad = max(WIDTHS)
    starts = offsets + pad * np.arange(len(offsets))
    rows = np.full((int(starts[-1]), 3), 3 * BUCKETS, np.int32)
    at = np.arange(offsets[-1]) + pad * np.repeat(np.arange(len(texts)), np.diff(offsets))
    for k, (hashes, _) in enumerate(parts):
        rows[at, k] = (hashes % np.uint64(BUCKETS)).astype(np.int32) + k * BUCKETS
    return rows, starts


def packed_words(texts: pa.Array) -> list[bytes]:
    """Each text's embedding rows, blank end included, as 16-bit bucket numbers."""
    rows, starts = word_rows(texts)
    buckets = (rows % BUCKETS).astype(np.uint16)
    return [buckets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]


def unpacked(words: bytes) -> np.ndarray:
    rows = np.frombuffer(words, np.uint16).reshape(-1, 3) + np.arange(3, dtype=np.int32) * BUCKETS
    rows[-max(WIDTHS):] = 3 * BUCKETS
    return rows


@dataclass
class ToxicityModel:
    """Weights, the two calibration numbers and a threshold per language ('' for all others)."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] | None = None

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors, and every filter's response at every position."""
        words = self.words[rows[:, 0]] + self.words[rows[:, 1]] + self.words[rows[:, 2]]
        found = []
        for kernel in self.filters:
            one = words @ kernel[0]
            for k in range(1, len(kernel)):
                one[:-k] += words[k:] @ kernel[k]
            found.append(one)
        return words, np.hstack(found)

    def logits(self, texts: pa.Array) -> np.ndarray:
        return self.logits_of(*word_rows(texts)) if len(texts) else np.zeros(0)

    def logits_of(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        best = np.maximum.reduceat(self.responses(rows)[1], starts[:-1], axis=0)
        return np.maximum(best + self.bias, 0) @ self.out + self.shift

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.logits(texts) + self.scale[1], -30, 30)))


def _descend(value: np.ndarray, grad: np.ndarray, seen: np.ndarray, rate: float) -> None:
    seen += grad * grad
    value -= rate * grad / np.sqrt(seen + 1e-8)


def fit(texts: list[bytes], labels: np.ndarray, size: int = 16, filters: int = 8, epochs: int = 8, batch: int = 64,
        rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Train by AdaGrad on log loss; only a filter's strongest position passes gradients on.

    ``texts`` are packed words. Without any, all texts get the same low score.
    """
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    words = draw(3 * BUCKETS + 1, size)
    words[-1] = 0
    m = ToxicityModel(words, [draw(w, size, filters) * 3 for w in WIDTHS], np.zeros(len(WIDTHS) * filters, np.float32),
                      np.abs(draw(len(WIDTHS) * filters)) * 3, -2.0)
    seen = [np.zeros_like(x) for x in (m.words, *m.filters, m.bias, m.out)]
    seen_shift = 0.0
    if not texts:
        m.out[:] = 0
        return m
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for some in np.array_split(order, max(1, len(order) // batch)):
            rows = [unpacked(texts[i]) for i in some]
            part = np.concatenate(rows)
            ends = np.cumsum([len(x) for x in rows])
            words, found = m.responses(part)
            at = np.array([a + found[a:b].argmax(0) for a, b in zip(np.append(0, ends[:-1]), ends)])
            best = np.take_along_axis(found, at, 0) + m.bias
            active = np.maximum(best, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ m.out + m.shift, -30, 30)))
            error = ((p - labels[some]) / len(some)).astype(np.float32)
            back = error[:, None] * m.out * (best > 0)
            grads = np.zeros_like(words)
            for w, kernel in enumerate(m.filters):
                own = slice(w * filters, (w + 1) * filters)
                step = np.zeros_like(kernel)
                for k in range(len(kernel)):
                    there = np.minimum(at[:, own] + k, len(words) - 1)
                    step[k] = np.einsum("nfd,nf->df", words[there], back[:, own])
                    np.add.at(grads, there.ravel(), (back[:, own, None] * kernel[k].T).reshape(-1, size))
                _descend(kernel, step, seen[1 + w], rate)
            hit = np.flatnonzero(np.abs(grads).sum(1))
            touched, where = np.unique(part[hit], return_inverse=True)
            sums = np.zeros((len(touched), size), np.float32)
            np.add.at(sums, where.ravel(), np.repeat(grads[hit], 3, axis=0))
            seen[0][touched] += sums * sums
            m.words[touched] -= rate * sums / np.sqrt(seen[0][touched] + 1e-8)
            m.words[-1] = 0
            _descend(m.bias, back.sum(0), seen[-2], rate)
            _descend(m.out, active.T @ error, seen[-1], rate)
            seen_shift += float(error.sum()) ** 2
            m.shift -= rate * float(error.sum()) / np.sqrt(seen_shift + 1e-8)
    return m


def calibrate(m: ToxicityModel, texts: list[bytes], labels: np.ndarray, langs: list, least: int = 20) -> None:
    """Fit the probability's slope and offset, then each language's threshold, on rows not trained on.

    A threshold is the middle of the range of scores that separates the
    language's rows with fewest errors; with under ``least`` rows of either
    label, the threshold of all rows holds.
    """
    raw = np.concatenate([np.zeros(0), *(m.logits_of(unpacked(words), np.zeros(2, np.int64)) for words in texts)])
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps on log loss, held near the raw logits by a small penalty
        p = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30)))
        w = p * (1 - p)
        gradient = np.array([(raw * (p - labels)).sum() + (a - 1), (p - labels).sum() + b])
        curve = np.array([[(w * raw * raw).sum() + 1, (w * raw).sum()], [(w * raw).sum(), w.sum() + 1]])
        a, b = (a, b) - np.linalg.solve(curve, gradient)
    m.scale = (max(float(a), 0.1), float(b))
    scores = 1 / (1 + np.exp(-np.clip(m.scale[0] * raw + m.scale[1], -30, 30)))

    def threshold(mine: np.ndarray) -> float:
        order = np.argsort(scores[mine])
        s, y = scores[mine][order], labels[mine][order]
        errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
        best = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([[0.0], s, [1.0]])
        return float(np.clip((edges[best[0]] + edges[best[-1] + 1]) / 2, 0.05, 0.95))

    own = np.array([x or "" for x in langs])
    m.thresholds = {"": threshold(np.ones(len(labels), bool)) if 0 < labels.sum() < len(labels) else 0.5}
    for lang in sorted(set(own.tolist()) - {""}):
        mine = own == lang
        if min(labels[mine].sum(), (1 - labels[mine]).sum()) >= least:
            m.thresholds[lang] = threshold(mine)


def train(docs: DataFrame, labels: DataFrame, rows: int = 8000, chars: int = 40_000_000) -> ToxicityModel:
    """Train on at most ``rows`` rows of ``labels`` (doc_id, toxic); every fifth only calibrates."""
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(0)):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(packed_words(texts), pa.binary()), part.column(1), part.column(2)],
                                                 names=["words", "lang", "label"])

    sample = labelled_sample(docs, labels, "toxic", rows, chars).mapInArrow(pack, "words binary, lang string, label int").toArrow()
    texts, langs = sample["words"].to_pylist(), sample["lang"].to_pylist()
    truth = sample["label"].to_numpy().astype(np.float32)
    del sample
    later = np.arange(len(truth)) % 5 == 4
    m = fit([x for x, held in zip(texts, later) if not held], truth[~later])
    calibrate(m, [x for x, held in zip(texts, later) if held], truth[later], [x for x, held in zip(langs, later) if held])
    return m


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and ``toxic`` (over the threshold of the row's lang) of every row.

    ``lang`` only picks the threshold. Null and empty texts get the score of a
    text without words; repeated rows and null doc_ids are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(2)):
                part = batch.slice(start, len(texts))
                scores = shared.value.scores(texts)
                limits = shared.value.thresholds
                over = [s >= limits.get(x, limits[""]) for s, x in zip(scores, part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores, pa.float64()), pa.array(over, pa.bool_())],
                    names=["doc_id", "score", "toxic"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, score double, toxic boolean")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` (any columns, text and lang among them) that are not toxic, as they are; nothing is shuffled."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(text)):
                part, limits = batch.slice(start, len(texts)), shared.value.thresholds
                kept = [s < limits.get(x, limits[""])
                        for s, x in zip(shared.value.scores(texts), part.column(lang).to_pylist())]
                yield part.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
