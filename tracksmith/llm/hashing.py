"""Hashes of words and of runs of words, for Arrow columns of whole texts.

Words are runs of characters other than the ASCII white space characters. All
hashes are 64-bit functions of a word's UTF-8 bytes alone, so tasks on
different machines agree. Work is done on whole blocks of texts with numpy;
a block holds at most ``BLOCK_BYTES`` of text unless one text alone is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to n - 1 and their inverses, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of a block of texts: text ``i`` of the block has words ``first[i]`` to ``first[i + 1]``."""

    texts: slice  # which rows of the column the block holds
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte offsets in the block
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of every text, block by block; a null text has no words. ``lower`` folds A-Z only."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    fold = _LOWER if lower else _AS_IS
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + BLOCK_BYTES, "right")) - 1)
        yield _words(slice(a, b), data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], fold)
        a = b


def _words(texts: slice, raw: np.ndarray, bounds: np.ndarray, fold: np.ndarray) -> Words:
    inside = ~_SPACE[raw]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(raw))]
    begin[cuts] = inside[cuts]
    end[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    up, down = _powers_to(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[fold[raw]] * up, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(texts, hashes, np.searchsorted(starts, bounds), starts, ends, raw)


def runs(words: Words, k: int, gaps: tuple[int, ...] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``k`` words in a row, and where each text's hashes begin.

    ``gaps`` gives the words' distances from the first one instead of
    0, 1, ... k - 1. A text too short for one run has none.
    """
    at = gaps or tuple(range(k))
    width = at[-1] + 1
    counts = np.maximum(words.counts() - (width - 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    value = np.full(len(start), len(at) * 1000 + sum(3**i * g for i, g in enumerate(at)), np.uint64)
    for d in at:
        value = value * np.uint64(_BASE) + words.hashes[start + d]
    return mix(value), first
