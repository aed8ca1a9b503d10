"""A minimal perfect hash function in about four bits per key (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pushback.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_UNPLACED_KEY = 2
# Each level places most of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 64


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys[:, 0] ^ mix64(keys[:, 1], level)) % np.uint64(size)).view(
        np.int64
    )


@dataclass(frozen=True)
class PerfectHash:
    """Maps `n` known keys one-to-one onto `0 .. n - 1` without storing them. A key is a row of two `uint64` values.

    Each level is a bit array. A key is placed at the first level where it collides with no other remaining key, and
    its bit is set there. Its slot is the rank of that bit: the number of set bits before it.
    """

    level_sizes: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        level_sizes, levels = [], [np.zeros(0, bool)]
        while len(keys):
            if len(level_sizes) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            size = 64 * (_BITS_PER_UNPLACED_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(level_sizes), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            keys = keys[~is_singleton[positions]]
            level_sizes.append(size)
            levels.append(is_singleton)
        return cls(
            level_sizes,
            np.packbits(np.concatenate(levels), bitorder="little").view("<u8"),
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to the slot of an arbitrary known key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (size, start) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            word, bit = np.divmod(
                start + _bit_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots
