"""Simple-8b coding of token ids, vectorised over blocks.

A 64-bit word holds a 4-bit selector and 60 bits of ids, from sixty ids of one bit to
four of 15.  An id of 32,767 or more is written as 32,767 in a 15-bit slot, and its
value goes to a separate list of escapes.  Every block of 512 ids starts a new word,
and the number of its first word and first escape is stored, so blocks can be coded
and decoded side by side or alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 512
WIDTHS = np.array([15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8)
COUNTS = 60 // WIDTHS.astype(np.int64)
ESCAPE = (1 << 15) - 1


class PackedIds(NamedTuple):
    n_ids: int
    words: np.ndarray        #: uint64
    block_words: np.ndarray  #: uint32, first word of each block
    escapes: np.ndarray      #: uint32
    block_escapes: np.ndarray  #: uint32, first escape of each block


def _widths(values: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(values, 1).astype(np.float32))[1].astype(np.uint8)


def pack_ids(ids: np.ndarray) -> PackedIds:
    """Code ids (0 to 2**32 - 1); any number of them, none included."""
    n, n_blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return PackedIds(0, np.zeros(0, np.uint64), *(np.zeros(0, np.uint32) for _ in range(3)))
    escaped = ids >= ESCAPE
    blocks = np.zeros((n_blocks, BLOCK + 60), np.uint64)
    flat = np.zeros(n_blocks * BLOCK, np.uint64)
    flat[:n] = np.where(escaped, ESCAPE, ids)
    blocks[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)

    # Widest id among the next COUNTS[k], for every position, by joining shorter runs.
    widest, length = {1: _widths(blocks)}, 1
    for count in COUNTS:
        while 2 * length <= count:
            run = widest[length].copy()
            run[:, :-length] = np.maximum(run[:, :-length], widest[length][:, length:])
            length *= 2
            widest[length] = run
    choice = np.zeros((n_blocks, BLOCK), np.uint8)
    for k in range(1, len(COUNTS)):
        count, length = int(COUNTS[k]), max(x for x in widest if x <= COUNTS[k])
        run = np.maximum(widest[length][:, :BLOCK], widest[length][:, count - length:count - length + BLOCK])
        choice[run <= WIDTHS[k]] = k

    # All blocks step from word to word together.
    at, rows, steps = np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    sizes = np.minimum(BLOCK, n - rows * BLOCK)
    while (at < sizes).any():
        steps.append(np.where(at < sizes, at, -1))
        at = at + COUNTS[choice[rows, np.minimum(at, BLOCK - 1)]]
    begins = np.array(steps, np.int64).reshape(-1, n_blocks).T
    used = begins >= 0
    row, begin = np.nonzero(used)[0], begins[used]
    selector = choice[row, begin]
    words = selector.astype(np.uint64) << np.uint64(60)
    for k, (width, count) in enumerate(zip(WIDTHS, COUNTS)):
        mine = np.flatnonzero(selector == k)
        for j in range(count if len(mine) else 0):
            words[mine] |= blocks[row[mine], begin[mine] + j] << np.uint64(j * int(width))
    before = lambda counts: (np.cumsum(counts) - counts).astype(np.uint32)
    per_block = np.add.reduceat(escaped, np.arange(0, n, BLOCK), dtype=np.int64)
    return PackedIds(n, words, before(used.sum(axis=1)), ids[escaped].astype(np.uint32), before(per_block))


def unpack_ids(packed: PackedIds) -> np.ndarray:
    """All ids, as uint32."""
    n, words, block_words, escapes, _ = packed
    if not n:
        return np.zeros(0, np.uint32)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    slot = np.arange(counts.sum())
    width = WIDTHS.astype(np.uint64)[selector]
    place = (slot - np.repeat(first, counts)).astype(np.uint64)
    ids = (np.repeat(words, counts) >> (place * np.repeat(width, counts))) & np.repeat((np.uint64(1) << width) - np.uint64(1), counts)
    starts = first[block_words]
    within = slot - np.repeat(starts, np.diff(np.append(starts, len(slot))))
    size = np.full(len(starts), BLOCK)
    size[-1] = n - BLOCK * (len(starts) - 1)
    ids = ids[within < np.repeat(size, np.diff(np.append(starts, len(slot))))].astype(np.uint32)
    ids[ids == ESCAPE] = escapes
    return ids


def unpack_block(packed: PackedIds, block: int) -> np.ndarray:
    """The ids of one block, without reading the others."""
    end = lambda starts, whole: int(starts[block + 1]) if block + 1 < len(starts) else len(whole)
    return unpack_ids(PackedIds(
        min(BLOCK, packed.n_ids - block * BLOCK),
        packed.words[int(packed.block_words[block]):end(packed.block_words, packed.words)], np.zeros(1, np.uint32),
        packed.escapes[int(packed.block_escapes[block]):end(packed.block_escapes, packed.escapes)], np.zeros(1, np.uint32)))
