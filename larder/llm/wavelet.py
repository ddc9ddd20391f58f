"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed sequence of integer IDs.

Bit plane 0 stores the most significant bit of every ID. The IDs are then stably sorted by that bit, the next
plane stores their next bit, and so on. The planes use the same space as the bit-packed IDs, and counting
their set bits answers access, rank and select queries in one step per plane.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass
class WaveletMatrix:
    """``length`` IDs stored as one row of little-endian 64-bit words per bit plane. Queries are vectorized."""

    planes: np.ndarray
    length: int

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from ``ids``, with one plane per bit of the largest ID."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros((max_id.bit_length(), 8 * (len(ids) // 64 + 1)), np.uint8)
        for plane, bit in zip(planes, reversed(range(len(planes)))):
            is_set = ids & 1 << bit != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(is_set, bitorder="little")
            ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
        return cls(planes.view("<u8"), len(ids))

    @classmethod
    def from_bytes(cls, data: bytes, length: int) -> "WaveletMatrix":
        """Load a matrix from its serialized ``planes``."""
        return cls(np.frombuffer(data, "<u8").reshape(-1, length // 64 + 1), length)

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts, from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for bit, plane in enumerate(self.planes[::-1]):
            is_set = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            zero_positions = np.flatnonzero(~is_set)
            sorted_ids = ids
            ids = np.empty_like(ids)
            ids[zero_positions] = sorted_ids[: len(zero_positions)]
            ids[np.flatnonzero(is_set)] = sorted_ids[len(zero_positions) :] | 1 << bit
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            bits = self._ones_before(level, positions + 1) - self._ones_before(
                level, positions
            )
            ids = ids << 1 | bits
            positions = self._descend(level, positions, bits)
        return ids

    def rank(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each ID before the corresponding position."""
        counts = self._bottom(ids, positions) - self._bottom(
            ids, np.zeros_like(positions)
        )
        return np.where(ids >> len(self.planes) == 0, counts, 0)

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of ``token_id`` at the given zero-based ranks. Each must be less than its count."""
        positions = self._bottom(np.array([token_id]), np.array([0])) + ranks
        for bit, level in enumerate(reversed(range(len(self.planes)))):
            ones_before = self._directory[level]
            words = self.planes[level]
            if token_id >> bit & 1:
                positions = _select_set_bit(
                    words, ones_before, positions - (self.length - ones_before[-1])
                )
            else:
                positions = _select_set_bit(
                    ~words, 64 * np.arange(len(ones_before)) - ones_before, positions
                )
        return positions

    @cached_property
    def _directory(self) -> np.ndarray:
        """Rank directory: the set-bit count before each word of each plane. Faster to recompute than to load."""
        return np.pad(
            np.bitwise_count(self.planes).cumsum(axis=1, dtype=np.int64),
            ((0, 0), (1, 0)),
        )

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        return self._directory[level][positions >> 6] + _popcount_low_bits(
            self.planes[level][positions >> 6], positions & 63
        )

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones_before = self._ones_before(level, positions)
        return np.where(
            bits,
            self.length - self._directory[level][-1] + ones_before,
            positions - ones_before,
        )

    def _bottom(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(reversed(range(len(self.planes)))):
            positions = self._descend(level, positions, ids >> bit & 1)
        return positions


def _popcount_low_bits(words: np.ndarray, num_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & (np.uint64(1) << num_bits.astype(np.uint64)) - 1)


def _select_set_bit(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Run select on one plane: find the word in the rank directory, then binary search for the bit."""
    word_index = ones_before.searchsorted(ranks, "right") - 1
    word = words[word_index]
    rank_in_word = ranks - ones_before[word_index]
    bit = np.zeros_like(word_index)
    for step in (32, 16, 8, 4, 2, 1):
        bit += step * (_popcount_low_bits(word, bit + step) <= rank_in_word)
    return 64 * word_index + bit
