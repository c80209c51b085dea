"""Hash the words of a batch of texts into one 64-bit array, and compute n-grams and minimisers over it."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from talentlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
ASCII_NON_WORD = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts, where `hashes[offsets[i]:offsets[i + 1]]` belongs to text `i`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(self, window_size: int) -> np.ndarray:
        """Return the start of every sliding window of `window_size` words that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def minimisers(
        self, ngram_size: int, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start of each window of `window_size` words, and the position and hash of its minimum n-gram.

        Ties resolve to the leftmost n-gram. Selection depends only on the window's words, so identical windows have
        the same minimiser.
        """
        hashes = hash_ngrams(self.hashes, ngram_size)
        rolling_min = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window_size - ngram_size + 1):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_starts = self.windows(window_size)
        minimiser_positions = (rolling_min[window_starts] & _LOW_32_MASK).astype(
            np.int64
        )
        return window_starts, minimiser_positions, hashes[minimiser_positions]


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to `width` by repeatedly merging it with a shifted copy."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of `ngram_size` consecutive values."""
    for step in _doubling_steps(ngram_size):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that belong to `byte_set`."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def word_bounds(
    data: bytes, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    boundaries = np.flatnonzero(
        np.diff(byte_mask(data, separators), prepend=True, append=True)
    )
    return boundaries[::2], boundaries[1::2]


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in a single chunk."""
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        ^ (lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_chunks) + offsets.astype(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, fold: bool = False
) -> HashedWords:
    """Split UTF-8 texts into hashed words. `fold` lowercases ASCII letters. `separators` must include the space."""
    data = b" ".join(texts)
    starts, ends = word_bounds(data, separators)
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return HashedWords(
        _hash_spans(data.lower() if fold else data, starts, ends), offsets
    )
