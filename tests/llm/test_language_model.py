"""The backoff language model against a plain recursive one on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketlake.llm import katz_model

END = None


class PlainModel:
    """Katz backoff with dictionaries, one text at a time."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {k: Counter() for k in range(1, order + 1)}
        self.starts = len(texts)
        for text in texts:
            for gram in self.longest(text):
                for k in self.counts:
                    self.counts[k][gram[-k:]] += 1
        self.words = [w for w, in self.counts[1]]
        self.total = sum(self.counts[1].values())
        self.discounts = {k: katz_model.discounts(Counter(c.values())) for k, c in self.counts.items()}
        self.weights = {}

    def longest(self, text: str | None) -> list[tuple]:
        tokens = [END] * (self.order - 1) + (text or "").lower().split() + [END]
        return [tuple(tokens[i:i + self.order]) for i in range(len(tokens) - self.order + 1)]

    def seen(self, history: tuple) -> int:
        return self.starts if set(history) == {END} else self.counts[len(history)][history]

    def kept(self, gram: tuple) -> float:
        n = self.counts[len(gram)][gram]
        if n < katz_model.LEAST[len(gram)]:
            return 0.0
        return n * self.discounts[len(gram)].get(n, 1.0) / (self.seen(gram[:-1]) + 1)

    def weight(self, history: tuple) -> float:
        if history not in self.weights:
            after = [w for w in self.words if self.kept(history + (w,))]
            self.weights[history] = (1 - sum(self.kept(history + (w,)) for w in after)) / (
                1 - sum(self.probability(history[1:] + (w,)) for w in after))
        return self.weights[history]

    def probability(self, gram: tuple) -> float:
        if len(gram) == 1:
            return (self.counts[1][gram] + 1) / (self.total + len(self.words) + 1)
        return self.kept(gram) or self.weight(gram[:-1]) * self.probability(gram[1:])

    def score(self, text: str | None, order: int) -> float:
        return sum(math.log10(self.probability(gram[-order:])) for gram in self.longest(text))


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["the", "The", "a", "é", "日本", *"bcdefghij"]
    texts = [" ".join(rng.choices(words, weights=[30] * 3 + [3] * (len(words) - 3), k=rng.randint(0, 40))) for _ in range(150)]
    return texts + texts[:20] + [None, "", " \n", "a", "a a", "the " * 500]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_model_over_many_blocks_and_ranges(spark, monkeypatch, order):
    monkeypatch.setattr(katz_model, "BLOCK_BYTES", 300)
    monkeypatch.setattr(katz_model, "RANGE_GRAMS", 1000)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    plain = PlainModel([t for i, t in enumerate(texts) if i % 5], order)
    found = katz_model.score(docs, F.col("doc_id") % 5 != 0, order).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for row in found:
        tokens = [(w,) for w in [*(texts[row.doc_id] or "").lower().split(), END]]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), plain.total)
        assert row.n_known == sum(t in plain.counts[1] for t in tokens)
        assert math.isclose(row.base_score, plain.score(texts[row.doc_id], 1), rel_tol=1e-9)
        assert math.isclose(row.score, plain.score(texts[row.doc_id], order), rel_tol=1e-9)
    for history in list(plain.weights):
        everything = sum(plain.probability(history + (w,)) for w in [*plain.words, "never seen"])
        assert math.isclose(everything, 1, rel_tol=1e-9)


def test_odd_rows_are_scored_one_by_one(spark):
    rows = [(1, "a b", 0), (1, "a b", 0), (None, "a", 1), (None, None, 2), (2, "w" * 100_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block int").withColumn("part", F.lit("clashing"))
    found = katz_model.score(docs, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 2), (1, 3), (1, 3), (2, 2)]
    assert all(r.score < 0 for r in found)
    assert {r.score for r in katz_model.score(docs, F.lit(False)).collect()} == {0.0}
    assert katz_model.score(docs.limit(0), F.lit(True)).collect() == []
