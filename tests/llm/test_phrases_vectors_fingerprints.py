"""Phrases, hard negatives and fingerprints against brute force, through the corpus
jobs and on small made-up rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from ticketlake.llm import collocations, hard_negatives, queries, simhashes

TEXTS = "doc_id bigint, lang string, text string, phrase string, fingerprint string, component string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def texts(spark, rows):
    """Made-up documents with columns named like the operators' own."""
    return spark.createDataFrame([(i, lang, text, "x", "y", "z") for i, lang, text in rows], TEXTS)


ODD = [(1, "en", None), (2, "en", ""), (3, None, " \t\n"), (4, "e n", "One, two; ONE two!"), (5, "", "é ß 日本 one"),
       (None, "en", "one two three four five six"), (7, "en", "one two three four five six"),
       (7, "en", "one two three four five six"), (7, "en", "six five four"), (8, None, "w " * 30000), (9, "en", "x" * 70000)]


# -- phrases ------------------------------------------------------------------------------

def brute_phrases(rows, least, percent=100, top=2000):
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= percent * frequent[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_of_the_corpus(spark, sf001):
    got = queries.cohesive_phrases(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("lang", "text").collect()
    assert sorted(map(tuple, got.collect())) == brute_phrases(docs, 100)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@pytest.mark.parametrize("percent", [100, 60])
def test_phrases_of_odd_rows(spark, percent):
    rows = [(i, lang, text) for i, lang, text in ODD]
    got = collocations.collocations(texts(spark, rows), least=2, percent=percent, top=7)
    assert sorted(map(tuple, got.collect())) == brute_phrases([r[1:] for r in rows], 2, percent, 7)
    assert collocations.collocations(texts(spark, [])).collect() == []


# -- hard negatives --------------------------------------------------------------------------

def brute_negatives(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    sound, found = {}, []
    for i, label, vector in sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])),
                                   reverse=True):
        sound[i] = (label, [math.floor(256 * x) for x in vector])
    for a, (label, anchor) in sound.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, own) for i, (own, v) in sound.items()
                        if i != a and len(v) == len(anchor))
        for p_score, p, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and low * -p_score <= 100 * -s[0] <= high * -p_score][:negatives]
            found += [(a, p, rank, n, -p_score, -score) for rank, (score, n, _) in enumerate(fit, 1)]
    return sorted(found)


def test_hard_negatives_of_the_table(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select("vec_id", "label", "embedding").collect()
    shifted = [(i, (label + 1) % 10 if i % 7 == 0 else label, v) for i, label, v in rows]
    got = sorted(map(tuple, queries.hard_negative_rows(spark, sf001).collect()))
    assert got and got == brute_negatives(shifted, lambda i: i % 100 == 0)


def test_hard_negatives_of_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), rng.integers(-2, 3, 12).astype(float).tolist()) for i in range(200)]
    rows += rows[:9] + [(3, 0, [0.5] * 12), (300, None, [1.0] * 12), (301, 1, None), (302, 1, [1.0] * 11 + [math.nan]),
                        (303, 1, [None] + [1.0] * 11), (304, 1, [math.inf] * 12), (None, 1, [1.0] * 12), (305, 1, [1.0, 2.0]),
                        (306, 2, [1.0, 2.0]), (310, 2, []), (320, 1, [3.0, 1.0]), (330, 1, [2.0, 1.0])]
    made = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, label int, embedding array<double>, block int")
    got = hard_negatives.hard_negatives(made, made["vec_id"] % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(made.limit(0), made["vec_id"] % 10 == 0).collect() == []


# -- fingerprints ------------------------------------------------------------------------------

def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1)) if words]
    bits = np.array([[h >> b & 1 for b in range(64)] for h in hashes]).reshape(-1, 64).sum(axis=0)
    return sum(1 << b for b in range(64) if 2 * int(bits[b]) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def brute_links(prints):
    nodes, values = zip(*prints)
    values = np.array(values, np.uint64)
    return [(nodes[i], nodes[k]) for i in range(len(nodes)) for k in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2)]


def test_fingerprints_of_the_corpus(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    prints = [(i, brute_fingerprint(text)) for i, text in docs]
    expected = components(dict(prints), brute_links(prints))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_duplicates(spark, sf001).collect()}
    assert got == {i: (f"{p:016x}", expected[i]) for i, p in prints}


def test_fingerprints_of_odd_rows(spark):
    got = simhashes.simhash_components(texts(spark, ODD)).collect()
    assert sorted(r.fingerprint % 2**64 for r in got) == sorted(brute_fingerprint(text) for _, _, text in ODD)
    prints = [(i, brute_fingerprint(text)) for i, _, text in ODD if i is not None]
    expected = components({i for i, _ in prints}, brute_links(prints))
    assert all(r.component_id == expected.get(r.doc_id) for r in got)
    assert simhashes.simhash_components(texts(spark, [])).collect() == []


def test_large_groups_are_split_without_losing_links(spark):
    rng = np.random.default_rng(1)
    one, two, far = (rng.integers(0, n, 600).tolist() for n in (64, 64, 4))
    prints = sorted({(1 << a) ^ (1 << b) ^ (0x5A5A << 4 * c) for a, b, c in zip(one, two, far)})
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint bigint")
    found = [(a % 2**64, b % 2**64) for a, b in simhashes.linked_fingerprints(rows, group_size=20).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert components(prints, found) == components(prints, brute_links([(p, p) for p in prints]))
