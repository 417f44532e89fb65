"""Canonical Huffman codes of limited length for whole arrays of ids."""

from __future__ import annotations

import numpy as np

#: Ids between two bit offsets that are kept, so that a reader can start there.
STRIDE = 128


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code lengths of at most ``limit`` bits with the least total for positive ``counts``.

    Package-merge: in every round the lightest items pair up and join the single
    ids again.  How many single ids lie among the items taken, round by round,
    gives how many of the rarest ids are one bit longer.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids don't fit into codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.int64)
    items, rounds = single, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        by_weight = np.argsort(both, kind="stable")
        items = both[by_weight]
        rounds.append(by_weight < n)
    longer, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(rounds):
        singles = int(is_single[:take].sum())
        longer[:singles] += 1
        take = 2 * (take - singles)
    lengths = np.empty(n, np.int64)
    lengths[order] = longer
    return lengths


class HuffmanCode:
    """Writes and reads ids; ``ids`` and their code ``lengths`` define the code."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order], np.asarray(lengths)[order].astype(np.int64)
        self.bits = int(lengths.max(initial=1))
        width = 1 << (self.bits - lengths)
        size = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids] = ((np.cumsum(width) - width) // width).astype(np.uint64)
        self.length[ids] = lengths
        self.id_at, self.length_at = np.repeat(ids, width), np.repeat(lengths, width)
        if len(self.id_at) < 1 << self.bits:  # a single id leaves half of its table free
            spare = (1 << self.bits) - len(self.id_at)
            self.id_at = np.pad(self.id_at, (0, spare))
            self.length_at = np.pad(self.length_at, (0, spare), constant_values=1)

    def write(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` one after the other, and the bit offset of every 128th."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        length = self.length[ids]
        end = np.cumsum(length)
        begin = end - length
        room = (64 - (begin & 31) - length).astype(np.uint64)
        shifted = self.code[ids] << room
        word = begin >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros((int(end[-1]) >> 5) + 2, np.uint64)
        words[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes()[:(int(end[-1]) + 7) // 8], begin[::STRIDE]

    def read(self, data: bytes, marks: np.ndarray) -> np.ndarray:
        """The 128 ids from each marked bit offset, one row per mark, all read side by side.

        A row is padded with meaningless ids where fewer than 128 were written.
        """
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at, out = np.array(marks, np.int64), np.zeros((len(marks), STRIDE), np.uint32)
        last = len(window) - 1
        for i in range(STRIDE):
            ahead = window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)
            entry = ahead >> np.uint32(32 - self.bits)
            out[:, i] = self.id_at[entry]
            at += self.length_at[entry]
        return out
