"""Words of Arrow text columns as flat numpy arrays of 64-bit hashes.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Hashes come straight from the UTF-8 buffer, so no Python string
is made per word, and equal words get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_PLAIN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))
_TABLES: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1; tables up to two slices long are kept between calls."""
    if n > len(_TABLES.get(base, ())):
        table = np.full(max(n, SLICE_BYTES + 1024), base)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n > 2 * SLICE_BYTES:
            return table
        _TABLES[base] = table
    return _TABLES[base][:n]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) pieces of up to ``most`` bytes of text; a longer text is a piece of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield start, texts.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield start, texts.slice(start)


def word_hashes(texts: pa.Array, lower: bool = True, plain: bool = False, head: int = 0,
                tail: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each row's words start (rows + 1 offsets).

    ``lower`` treats A-Z as a-z; ``plain`` ends words at any ASCII character
    that is no letter or digit; ``head`` or ``tail`` hash only so many bytes
    from a word's start or end. Null and blank texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    first, last = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    bounds = bounds - first
    inside = ~(_NOT_PLAIN if plain else _SPACE)[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(raw)]
    begins[cuts] = inside[cuts]  # a text never continues the word before it
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    anchors = starts
    if head or tail:
        ends = np.append(starts[1:], len(raw))
        gaps = np.concatenate([[0], np.cumsum(~inside)])
        ends = ends - (gaps[ends] - gaps[starts])
        if tail:
            anchors = np.maximum(starts, ends - tail)
        else:
            ends = np.minimum(ends, starts + head)
        edges = np.zeros(len(raw) + 1, np.int8)
        edges[anchors] += 1
        edges[ends] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    codes = _CODES[lower][raw]
    codes *= _powers(_RADIX, len(raw))
    codes[~inside] = 0
    # A word further on carries higher powers of the radix: divide them out.
    return mix(np.add.reduceat(codes, starts) * _powers(_INVERSE, len(raw))[anchors]), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and each row's offsets.

    A row with fewer words has its whole sequence as one run; a row without
    words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], runs)
    ends = np.repeat(offsets[1:], runs)
    out = np.full(len(at), np.uint64(width))
    for k in range(width):
        there = at + k
        word = hashes[np.minimum(there, max(len(hashes) - 1, 0))]
        out = np.where(there < ends, mix(out * _RADIX + word), out)
    return out, bounds
