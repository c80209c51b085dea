"""A wavelet matrix supporting access, count and occurrence queries over a sequence (Claude et al., 2015).

Bit plane 0 holds the most significant bit of each symbol's code. Each later plane holds the next bit, after a stable
partition of the symbols by the previous bit, zeros first. `rank` maps a position down a level and `select` maps it up.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from talentlake.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class BitPlane:
    """A vector of `size` bits packed into 64-bit `words`, least significant first, with at least one padding bit."""

    words: np.ndarray
    size: int

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, (len(bits) // 64 + 1) * 8 - len(packed))).view("<u8"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """The rank directory. Rebuilding it in one pass over the words is faster than reading it from storage."""
        return lengths_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words) + 1) - self._ones_before
        )
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        word_bits = self.words[word_idx] if bit else ~self.words[word_idx]
        local_ranks = ranks - prefix_counts[word_idx]
        positions = word_idx * 64
        for width in (32, 16, 8, 4, 2, 1):
            low_counts = np.bitwise_count(word_bits & np.uint64(2**width - 1))
            in_upper_half = local_ranks >= low_counts
            local_ranks = local_ranks - low_counts * in_upper_half
            positions = positions + width * in_upper_half
            word_bits = np.where(in_upper_half, word_bits >> width, word_bits)
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, into the zero or one partition according to `bits`."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids. A token's code is its index in `alphabet`, which is sorted by descending frequency.

    The top planes are therefore mostly zeros, and compress well.
    """

    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            codes = (
                np.concatenate((codes.compress(~bits), codes.compress(bits)))
                if level
                else codes
            )
        return cls(alphabet.astype(np.uint32), tuple(planes))

    @classmethod
    def from_bytes(
        cls, alphabet: np.ndarray, planes: list[bytes], size: int
    ) -> "WaveletMatrix":
        return cls(
            alphabet.astype(np.uint32),
            tuple(BitPlane(np.frombuffer(data, "<u8"), size) for data in planes),
        )

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def _code_bits(self, token: int) -> list[int] | None:
        """Return the token's bit in each plane, or None if it is not in the alphabet."""
        codes = np.flatnonzero(self.alphabet == token)
        return (
            [int(codes[0]) >> level & 1 for level in reversed(range(len(self.planes)))]
            if len(codes)
            else None
        )

    def _below_last_plane(self, positions: np.ndarray, bits: list[int]) -> np.ndarray:
        for plane, bit in zip(self.planes, bits):
            positions = plane.descend(positions, bit)
        return positions

    def count(self, token: int, bounds: np.ndarray) -> np.ndarray:
        """Count the token's occurrences between each pair of consecutive `bounds`."""
        bits = self._code_bits(token)
        return (
            np.diff(self._below_last_plane(bounds, bits))
            if bits
            else np.zeros(len(bounds) - 1, np.int64)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the token's positions in ascending order."""
        bits = self._code_bits(token)
        if not bits:
            return np.empty(0, np.int64)
        positions = np.arange(*self._below_last_plane(np.array([0, len(self)]), bits))
        for plane, bit in zip(self.planes[::-1], bits[::-1]):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partition in bulk, which is much faster than `access`."""
        codes = self.planes[-1].bits().astype(np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(self.planes[-2::-1], start=1):
            bits, merged = plane.bits(), np.empty_like(codes)
            zero_positions = np.flatnonzero(~bits)
            merged[zero_positions] = codes[: len(zero_positions)]
            merged[np.flatnonzero(bits)] = codes[len(zero_positions) :] | (1 << level)
            codes = merged
        return self.alphabet[codes]
