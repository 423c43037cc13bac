"""Katz backoff language model over words.

A document is its lower-cased words and one end token, and end tokens also
stand before its first word. The probability of a token after the two before
it comes from discounted counts of that trigram; where the trigram is not in
the model, from the bigram, and last from the single word. Good-Turing
discounts take probability from rare n-grams, and each history hands what is
left to the tokens never seen after it, in proportion to their shorter-history
probability, so every history's probabilities sum to one. Trigrams seen once
are counted but left to the backoff, as is usual for this model.

Documents are written once as blocks of a few megabytes. A block sends each of
its distinct n-grams once, whatever their number, to the hash range that
counts it, and gets the total count back in the order sent. The backoff weights
of histories come the same way, one order after the other; histories that
only one block has are weighed there. So common words form no large groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tokens import mix, slices, word_hashes
from ticketlake.session import settle, ship_package

END = np.uint64(2)
LEAST = {1: 1, 2: 1, 3: 2}  # how often an n-gram of each order must occur to be in the model
EXACT_ABOVE = 5
BLOCK_BYTES = 2 << 20
RANGE_GRAMS = 1_500_000
_ORDER_BITS = np.uint64(3)
_ANSWERS = "block bigint, step int, part bigint, found binary, stats array<bigint>"


class Model(NamedTuple):
    """What every block needs to know: training tokens, distinct ones, and the discount of each order and count."""

    total: int
    distinct: int
    discount: dict[int, np.ndarray]


class Block(NamedTuple):
    """Documents of one block. ``at`` and ``before`` have, for each order, every token's n-gram and history in ``grams``."""

    sizes: np.ndarray
    train: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    at: dict[int, np.ndarray]
    before: dict[int, np.ndarray]


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, after their size. Bytes of equal weight lie side by side in integers: most of them are small."""
    raw = values.view(np.uint8).reshape(len(values), values.itemsize)
    data = (raw if values.dtype.kind == "f" else raw.T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    if np.dtype(kind).kind == "f":
        return raw.view(kind)
    return np.ascontiguousarray(raw.reshape(width, size // width).T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def blocks(docs: DataFrame, train: Column) -> DataFrame:
    """Blocks of documents: ids, whether to learn from each, its number of tokens, distinct words and tokens as their numbers."""
    ship_package(docs.sparkSession)
    most = BLOCK_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(3), most):
                words, offsets = word_hashes(texts)
                sizes = np.diff(offsets) + 1
                tokens = np.full(len(words) + len(texts), END)
                inner = np.ones(len(tokens), bool)
                inner[np.cumsum(sizes) - 1] = False
                tokens[inner] = words
                distinct, numbers = np.unique(tokens, return_inverse=True)
                ids, marks = (batch.column(k).slice(start, len(texts)).to_pylist() for k in (1, 2))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, 1), pa.array([ids], pa.list_(pa.int64())), pa.array([marks]),
                     pa.array([sizes.tolist()]), pa.array([len(tokens)]), pa.array([_pack_sorted(distinct)]),
                     pa.array([_pack(numbers.astype(np.uint32))])],
                    names=["block", "ids", "train", "sizes", "n_tokens", "words", "tokens"])

    rows = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(train, F.lit(False)).alias("train"), F.col("text").cast("string").alias("text"))
    return settle(rows.mapInArrow(cut, "block bigint, ids array<bigint>, train array<boolean>, sizes array<bigint>, "
                                       "n_tokens bigint, words binary, tokens binary"), "language_blocks")


def _read(row: dict, order: int) -> Block:
    """A block's n-grams of all orders up to ``order`` in one sorted list; their lowest bits tell the order."""
    tokens = _unpack_sorted(row["words"])[_unpack(row["tokens"], np.uint32)]
    sizes = np.array(row["sizes"])
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys, chain = [], mix(tokens)
    for k in range(1, order + 1):
        keys.append((chain & ~_ORDER_BITS) | np.uint64(k))
        earlier = np.concatenate([np.full(min(k, len(tokens)), END), tokens[:-k]])
        chain = mix(chain + mix(np.where(place >= k - 1, earlier, END) + np.uint64(k)))
    grams, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    at = dict(enumerate(at.reshape(order, len(tokens)), 1))
    # All histories of a first word are the start of a text, which stands under the end token.
    start = at[1][-1]
    before = {k: np.where(place > 0, np.roll(at[k - 1], 1), start) for k in range(2, order + 1)}
    return Block(sizes, np.repeat(np.array(row["train"]), sizes), grams, first % len(tokens), at, before)


def _send(block: int, step: int, keys: np.ndarray, parts: int, *values: np.ndarray) -> pa.RecordBatch:
    """Sorted ``keys`` and their ``values``, one row for each hash range that has some."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    bounds = np.append(np.flatnonzero(np.diff(part, prepend=np.uint64(parts))), len(keys))
    spans = list(zip(bounds[:-1], bounds[1:]))
    columns = [pa.array([_pack_sorted(keys[a:b]) for a, b in spans], pa.binary())]
    columns += [pa.array([_pack(v[a:b]) for a, b in spans], pa.binary()) for v in values]
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(spans), pa.int64()), pa.array([step] * len(spans), pa.int32()),
         pa.array(part[bounds[:-1]].astype(np.int64)), *columns],
        names=["block", "step", "part", "keys", *"abc"[:len(values)]])


def _answer(rows: pa.Table, found: np.ndarray, sizes: np.ndarray, stats: list[int] | None = None) -> pa.Table:
    """``found`` in the order in which the blocks sent their keys."""
    cuts = np.split(found, np.cumsum(sizes)[:-1])
    return pa.table({"block": rows["block"], "step": rows["step"], "part": rows["part"],
                     "found": pa.array([_pack(c) for c in cuts], pa.binary()),
                     "stats": pa.array([stats] + [None] * (len(cuts) - 1), pa.list_(pa.int64()))})


def _count(rows: pa.Table) -> pa.Table:
    """Total count of every n-gram in one hash range, times four.

    The first block that has the n-gram gets one more, and the only one that has it three more.
    """
    keys = [_unpack_sorted(k) for k in rows["keys"].to_pylist()]
    grams, first, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    n = np.concatenate([_unpack(a, np.int64) for a in rows["a"].to_pylist()])
    counts = np.bincount(same, n, len(grams)).astype(np.int64)
    found = 4 * counts[same]
    found[first] += np.where(np.bincount(same) == 1, 3, 1)
    order = (grams & _ORDER_BITS).astype(np.int64)
    table = np.bincount(order * 8 + np.minimum(counts, 7), minlength=32)
    return _answer(rows, found, np.array([len(k) for k in keys]), [int(counts[order == 1].sum()), *table.tolist()])


def _weigh(rows: pa.Table) -> pa.Table:
    """Backoff weight of every history in one hash range."""
    keys = [_unpack_sorted(k) for k in rows["keys"].to_pylist()]
    histories, same = np.unique(np.concatenate(keys), return_inverse=True)
    kept, lower = (np.bincount(same, np.concatenate([_unpack(v, np.float64) for v in rows[c].to_pylist()]), len(histories))
                   for c in "ab")
    return _answer(rows, ((1 - kept) / (1 - lower))[same], np.array([len(k) for k in keys]))


def discounts(count_of_counts: dict[int, int]) -> dict[int, float]:
    """Katz's discount for n-grams seen up to EXACT_ABOVE times.

    Small or odd corpora can give ratios outside 0 to 1; half a count is taken off then.
    """
    n = [count_of_counts.get(r, 0) for r in range(EXACT_ABOVE + 2)]
    rest = (EXACT_ABOVE + 1) * n[EXACT_ABOVE + 1] / n[1] if n[1] else 1.0
    out = {}
    for r in range(1, EXACT_ABOVE + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        d = (ratio - rest) / (1 - rest) if rest < 1 else 0.0
        out[r] = d if 0 < d < 1 else (r - 0.5) / r
    return out


def _model(counts: DataFrame, order: int) -> Model:
    sums = {r.pos: r.n for r in counts.select(F.posexplode("stats").alias("pos", "n")).groupBy("pos").agg(
        F.sum("n").alias("n")).collect()}
    of = {k: {r: sums.get(1 + 8 * k + r, 0) for r in range(8)} for k in range(1, order + 1)}
    factors = {k: np.ones(EXACT_ABOVE + 2) for k in of}
    for k, factor in factors.items():
        factor[1:-1] = list(discounts(of[k]).values())
    return Model(sums.get(0, 0), sum(of[1][r] for r in range(1, 8)), factors)


class Known:
    """A block with the counts of its n-grams and the backoff weights known so far."""

    def __init__(self, row: dict, order: int, model: Model):
        self.block, self.model = _read(row, order), model
        steps = {a["step"]: [] for a in row["found"]}
        for a in row["found"]:
            steps[a["step"]].append(_unpack(a["found"], np.float64 if a["step"] > 1 else np.int64))
        self.answers = {step: np.concatenate(cuts) for step, cuts in steps.items()}
        found = self.answers[1]
        self.counts, self.first_here, self.only_here = found >> 2, found & 1 > 0, found & 2 > 0

    def asked(self, k: int) -> np.ndarray:
        """Histories of order ``k`` that may have n-grams of the model in several blocks."""
        is_history = np.zeros(len(self.counts), bool)
        is_history[self.block.before[k]] = True
        return np.flatnonzero(is_history & (self.counts >= LEAST[k]) & ~self.only_here)

    def kept(self, k: int) -> np.ndarray:
        """Discounted share of every token's n-gram; one more count per history leaves something to back off with."""
        n = self.counts[self.block.at[k]]
        discount = self.model.discount[k][np.minimum(n, EXACT_ABOVE + 1)]
        return n * discount / (self.counts[self.block.before[k]] + 1)

    def sums(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For every history: what its n-grams keep, and their shorter-history probability.

        Every n-gram of the model counts once, in the first block that has it.
        """
        grams = self.block.grams
        places = self.block.first[self.first_here & ((grams & _ORDER_BITS) == k) & (self.counts >= LEAST[k])]
        histories = self.block.before[k][places]
        kept, lower = (np.bincount(histories, p[places], len(grams)) for p in (self.kept(k), self.probability(k - 1)))
        return kept, lower

    def weights(self, k: int) -> np.ndarray:
        """Backoff weight of every history; one for those whose answer has not come yet."""
        kept, lower = self.sums(k)
        weights, asked = (1 - kept) / (1 - lower), self.asked(k)
        weights[asked] = self.answers.get(k, np.ones(len(asked)))
        return weights

    def probability(self, k: int) -> np.ndarray:
        """Every token's probability after the ``k`` - 1 tokens before it, by way of the shorter histories."""
        n = self.counts[self.block.at[k]]
        if k == 1:
            return (n + 1) / (self.model.total + self.model.distinct + 1)
        backed = self.weights(k)[self.block.before[k]] * self.probability(k - 1)
        return np.where(n >= LEAST[k], self.kept(k), backed)


_TOTALS = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
_ASKED = "block bigint, step int, part bigint, keys binary, a binary, b binary"


def _totals(row: dict, known: Known, order: int) -> pa.RecordBatch:
    """Every document's sums, and how often each still needs the weight of an asked history (a row without ``part``)."""
    block, asked = known.block, known.asked(order)
    starts = np.cumsum(block.sizes) - block.sizes
    n_known = np.add.reduceat((known.counts[block.at[1]] > 0).astype(np.int64), starts)
    base, full = (np.add.reduceat(np.log10(known.probability(k)), starts) for k in (1, order))
    number = np.full(len(block.grams), -1)
    number[asked] = np.arange(len(asked))
    open_at = number[block.before[order]]
    open_at[known.counts[block.at[order]] >= LEAST[order]] = -1
    tokens = np.flatnonzero(open_at >= 0)
    document = np.repeat(np.arange(len(starts)), block.sizes)
    uses = np.stack([document[tokens], open_at[tokens]]).astype(np.uint32)
    docs = [dict(doc_id=i, n_tokens=n, n_known=m, base_score=b, score=f) for i, n, m, b, f in zip(
        row["ids"], block.sizes.tolist(), n_known.tolist(), base.tolist(), full.tolist())]
    return pa.RecordBatch.from_pylist(
        [dict(block=row["block"], a=_pack(uses[0]), b=_pack(uses[1]), docs=docs)], _TOTALS_SCHEMA)


_TOTALS_SCHEMA = pa.schema([
    ("block", pa.int64()), ("step", pa.int32()), ("part", pa.int64()), ("keys", pa.binary()), ("a", pa.binary()),
    ("b", pa.binary()), ("docs", pa.list_(pa.struct([
        ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
        ("score", pa.float64())])))])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the weights that have come to the documents' sums."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            document, number = (_unpack(row[c], np.uint32) for c in "ab")
            weights = np.concatenate([np.ones(0), *(_unpack(a["found"], np.float64) for a in row["found"] or ())])
            more = np.bincount(document, np.log10(weights[number]), len(row["docs"]))
            for doc, add in zip(row["docs"], more.tolist()):
                doc["score"] += add
            yield pa.RecordBatch.from_pylist(row["docs"], pa.schema(list(_TOTALS_SCHEMA.field("docs").type.value_type)))


def _by_block(answers: list[DataFrame]) -> DataFrame:
    """All answers to a block in one row, in the order in which it asked."""
    found = answers[0]
    for more in answers[1:]:
        found = found.union(more)
    return found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("step", "part", "found"))).alias("found"))


def score(docs: DataFrame, train: Column, order: int = 3) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities of the whole text).

    ``train`` marks the rows to learn from; ``order`` is 2 or 3. ``base_score``
    uses single words only. Null and empty texts consist of the end token.
    Every row is scored by itself, also those that repeat a doc_id or have none.
    With no training rows every token is unknown and has probability one. A very
    long text is a block of its own. Other columns are ignored.
    """
    rows = blocks(docs, train)
    parts = 1 + (rows.agg(F.sum("n_tokens")).first()[0] or 0) * order // RANGE_GRAMS

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _read(row, order)
                n = sum(np.bincount(at[block.train], minlength=len(block.grams)) for at in block.at.values())
                yield _send(row["block"], 1, block.grams, parts, n.astype(np.int64))

    asked = rows.mapInArrow(ask_counts, "block bigint, step int, part bigint, keys binary, a binary")
    answers = [settle(asked.groupBy("part").applyInArrow(_count, _ANSWERS), "ngram_counts")]
    model = _model(answers[0], order)

    for k in range(2, order + 1):
        def ask_weights(batches: Iterator[pa.RecordBatch], k=k) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    known = Known(row, order, model)
                    histories = known.asked(k)
                    sent = _send(row["block"], k, known.block.grams[histories], parts, *(s[histories] for s in known.sums(k)))
                    docs = pa.nulls(len(sent), _TOTALS_SCHEMA.field("docs").type)
                    yield pa.RecordBatch.from_arrays([*sent.columns, docs], schema=_TOTALS_SCHEMA)
                    if k == order:
                        yield _totals(row, known, order)

        asked = settle(rows.join(_by_block(answers), "block").mapInArrow(
            ask_weights, f"{_ASKED}, docs array<struct<{_TOTALS.replace(' ', ':').replace(',:', ',')}>>"), "histories")
        answers.append(settle(asked.where("part IS NOT NULL").drop("docs").groupBy("part").applyInArrow(_weigh, _ANSWERS),
                              "backoff_weights"))

    totals = asked.where("part IS NULL").select("block", "a", "b", "docs")
    return totals.join(_by_block(answers[-1:]), "block", "left").mapInArrow(_finish, _TOTALS).select(
        "doc_id", "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")
