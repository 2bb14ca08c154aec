"""A minimal perfect hash function, built as a cascade of bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tripflow.llm.batches import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


@dataclass(frozen=True, eq=False)
class PerfectHash:
    """Maps ``n`` known keys one-to-one onto slots 0 to ``n - 1``, using about 3.3 bits per key.

    A key is a row of unsigned 64-bit words. It hashes to one bit per level and is assigned to the
    first level where it has no collision. Its slot is that bit's rank: the number of set bits
    before it.
    """

    level_bits: list[int]
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls(
            list(map(len, levels)), np.packbits(bits, bitorder="little").view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key.

        An unknown key maps to -1 or an arbitrary slot, so callers must verify the slot's contents.
        """
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (size, start) in enumerate(
            zip(self.level_bits, lengths_to_offsets(self.level_bits))
        ):
            word_index, bit_index = np.divmod(
                start + _bit_positions(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = self.words[word_index] & mask != 0
            ranks = word_ranks[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1, np.uint64))
    for column in keys.T:
        hashes = mix64(hashes + column)
    return (hashes % size).astype(np.int64)
