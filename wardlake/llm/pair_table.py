"""Counts of number pairs under a minimal perfect hash, built and summed bucket by bucket.

The hash of a bucket is a list of bit levels: a key that is alone at its place of a level keeps it, the
others try the next level. A key's index is the number of bits set before its own, so ``n`` keys get the
indexes below ``n`` for about three bits each. Since any number has some index, the keys are stored in
index order and compared.
"""

from __future__ import annotations

import numpy as np

from wardlake.llm.words import mix

SPARSE = 1.5
_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, sizes: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level * _STEP % (1 << 64))) % sizes.astype(np.uint64)).astype(np.int64)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level sizes and packed bits (whole 64-bit words) of the hash of different keys."""
    sizes, levels = [], []
    while len(keys):
        size = int(SPARSE * len(keys)) + 1
        at = _places(keys, len(sizes), np.full(len(keys), size))
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[at]]
    bits = np.concatenate([*levels, np.zeros(-sum(sizes) % 64, dtype=bool)])
    return np.array(sizes, dtype=np.int64), np.packbits(bits, bitorder="little").view(np.uint64)


class PairTable:
    """Looks up keys in the hashes of one or more buckets; ``keys`` and ``values`` are in index order."""

    def __init__(self, hashes: dict[int, tuple[np.ndarray, np.ndarray]], buckets: int, keys: np.ndarray | None = None,
                 values: np.ndarray | None = None):
        depth = max([1, *(len(sizes) for sizes, _ in hashes.values())])
        self._sizes = np.zeros((depth, buckets), dtype=np.int64)
        self._starts = np.zeros((depth, buckets), dtype=np.int64)
        start = 0
        for bucket, (sizes, bits) in hashes.items():
            self._sizes[: len(sizes), bucket] = sizes
            self._starts[: len(sizes), bucket] = 64 * start + np.cumsum(sizes) - sizes
            start += len(bits)
        self._bits = np.concatenate([np.zeros(0, dtype=np.uint64), *(bits for _, bits in hashes.values())])
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._bits), dtype=np.int64)])
        self.keys, self.values = keys, values

    def index(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Indexes of keys; a key that is not in the table gets -1 or another key's."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level in range(len(self._sizes)):
            sizes = self._sizes[level, buckets[left]]
            left, sizes = left[sizes > 0], sizes[sizes > 0]
            if not len(left):
                break
            at = self._starts[level, buckets[left]] + _places(keys[left], level, sizes)
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            hit = (self._bits[word] >> bit) & np.uint64(1) == 1
            below = self._bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self._before[word[hit]] + np.bitwise_count(below)
            left = left[~hit]
        return found

    def look_up(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Values of keys, 0 for those that are not in the table."""
        at = self.index(keys, buckets)
        known = at >= 0
        known[known] = self.keys[at[known]] == keys[known]
        found = np.zeros(len(keys), dtype=np.int64)
        found[known] = self.values[at[known]]
        return found
