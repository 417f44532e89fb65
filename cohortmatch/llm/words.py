"""Hashes of the words and word windows of many texts at once.

Words are runs of anything but the ASCII white space characters.  Hashes have 64
bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = b" \t\n\v\f\r"
IS_SPACE = bytes(b in SPACE for b in range(256))
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: An odd base, so that its powers have inverses, and a random number for each byte.
BASE = 0x9E3779B97F4A7C15
BYTE = np.random.default_rng(7).integers(0, 2 ** 64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2 ** 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return [p[:n] for p in _POWERS]


@dataclass
class Words:
    """``hashes`` of all words; text ``i`` has those from ``bound[i]`` to before ``bound[i + 1]``."""

    hashes: np.ndarray
    bound: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bound)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, position of the first word) of every window of ``size`` words in a text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        joined = np.zeros(n, np.uint64)
        for i in range(size):
            joined = joined * np.uint64(BASE) + self.hashes[i:n + i]
        room = np.repeat(self.bound[1:], self.counts)[:n] - np.arange(n)
        at = np.flatnonzero(room >= size)
        return mix(joined[at]), at


def word_hashes(texts: list[bytes], lower: bool = False) -> Words:
    """The words of ``texts``; ``lower`` takes A-Z as a-z."""
    joined = b" ".join(texts) + b" "
    space = np.frombuffer(joined.translate(IS_SPACE), np.bool_)
    raw = np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8)
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, stop = edge[::2], edge[1::2]
    power, inverse = powers(len(raw))
    total = np.cumsum(BYTE[raw] * power, dtype=np.uint64)
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    hashes = mix((total[stop - 1] - before) * inverse[start])
    text_at = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(hashes, np.searchsorted(start, text_at))


def slices(batch: pa.RecordBatch, text: int | str, at_once: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``at_once`` bytes of text each."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    share = np.cumsum(size, dtype=np.int64) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8, a null one as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
