"""Hashing words and word shingles of whole Arrow batches with numpy.

Words are runs of characters other than space and the control characters 9 to 13;
A to Z count as a to z.  A polynomial over random byte values gives every word of a
batch a 64-bit hash from one running sum, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(5)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word, in text order.

    Works on segments cut at the end of a word, so that memory follows the
    segment and not the text.
    """
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= space[:-1]
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _SEGMENT, "right")))
        low, high = starts[at], ends[to - 1]
        powers, inverse = _tables(max(_SEGMENT, int(high - low)))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_VALUES[data[low:high]] * powers[:high - low], out=total[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = mix((total[e] - total[s]) * inverse[s])
        at = to
    return np.searchsorted(offsets, starts, "right") - 1, hashes


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct five-word shingles, sorted by row, then hash.

    A text of one to four words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    rows, words = hash_words(*text_bytes(texts))
    last = len(words) - SHINGLE_WORDS + 1
    if last > 0:
        full = rows[:last] == rows[SHINGLE_WORDS - 1:]
        shingles = np.zeros(last, np.uint64)
        for k in range(SHINGLE_WORDS):
            shingles += words[k:k + last] * _STEP[k]
        shingles, owners = shingles[full], rows[:last][full]
    else:
        shingles, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counts = np.bincount(rows, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(rows, short)
        whole = counts[short].astype(np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            has = counts[short] > k
            whole[has] += words[first[has] + k] * _STEP[k]
        shingles, owners = np.append(shingles, whole), np.append(owners, short)
    shingles = mix(shingles)
    order = np.argsort(shingles)
    order = order[np.argsort(owners[order].astype(np.uint16 if len(texts) < 65536 else np.int64), kind="stable")]
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], shingles[new]


def slices(texts: pa.Array, most: int = 8 << 20) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``most`` bytes."""
    for at, rows in _cuts(texts, most):
        yield texts.slice(at, rows)


def batch_slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most`` bytes of text each."""
    for at, rows in _cuts(batch.column(column), most):
        yield batch.slice(at, rows)


def _cuts(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1), at + 60000, len(texts))
        yield at, to - at
        at = to
