"""Shingle sets and segment signatures for the partition-based Jaccard similarity join."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from talentlake.llm.arrays import (
    GOLDEN_RATIO_64,
    list_column,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    find_runs,
)
from talentlake.llm.words import hash_ngrams, split_words

ALL_BANDS = range(64)


@dataclass(frozen=True)
class Segments:
    """Segments for a batch of shingle sets. Every array except `shingles` has one entry per (set, band, segment)."""

    text: np.ndarray
    size: np.ndarray
    band: np.ndarray
    signature: np.ndarray
    length: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Match texts whose sets of `shingle_words`-word shingles have Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a shingle is a single
    shingle, and a text with no words matches nothing. Band `b` holds the sets whose size has bit length `b`.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that all bounds use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's shingles as unhashed word tuples."""
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of the given sizes."""
        numerator, denominator = self.ratio
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of `size` shingles."""
        numerator, denominator = self.ratio
        return size * denominator // numerator

    def segment_count(self, band: np.ndarray) -> np.ndarray:
        """Return the number of segments per set in a band.

        This is about an eighth more than the band's maximum symmetric difference, giving each set a choice of probes.
        """
        max_size = 2**band - 1
        return self.most_differences(max_size, max_size) * 9 // 8 + 3

    def hashed_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes concatenated into one array, and the size of each set."""
        words = split_words(texts, fold=True)
        ngrams = hash_ngrams(words.hashes, self.shingle_words)
        sets = []
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start >= self.shingle_words:
                sets.append(np.sort(ngrams[start : end - self.shingle_words + 1]))
            else:
                sets.append(hash_ngrams(words.hashes[start:end], max(end - start, 1)))
        shingles = np.concatenate(sets)
        text_idx = parent_indices([len(hashes) for hashes in sets])
        is_first = run_starts(text_idx, shingles)
        return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))

    def segments(self, texts: Sequence[bytes], bands: range = ALL_BANDS) -> Segments:
        """Segment each set for its own band and every higher band that could contain a match, limited to `bands`.

        A segment covers a range of hash values. Its signature is the XOR of its shingles and a salt derived from its
        band and index, so a shingle can be removed from the signature with one more XOR.
        """
        shingles, sizes = self.hashed_sets(texts)
        band_counts = np.where(
            sizes > 0, band_of(self.largest_partner(sizes)) - band_of(sizes) + 1, 0
        )
        text_idx, band = parent_indices(band_counts), concat_ranges(
            band_of(sizes), band_counts
        )
        text_idx, band = text_idx[np.isin(band, bands)], band[np.isin(band, bands)]
        size, counts = sizes[text_idx], self.segment_count(band)
        shingles = shingles[concat_ranges(lengths_to_offsets(sizes)[text_idx], size)]
        segment_idx = (shingles >> 33).astype(np.int64) * np.repeat(counts, size) >> 31
        length = np.bincount(
            np.repeat(lengths_to_offsets(counts)[:-1], size) + segment_idx,
            minlength=counts.sum(),
        )
        prefix_xor = np.bitwise_xor.accumulate(
            np.concatenate(([np.uint64(0)], shingles))
        )[lengths_to_offsets(length)]
        text_idx, size, band = (
            np.repeat(values, counts) for values in (text_idx, size, band)
        )
        salt = mix64(
            (concat_ranges(0, counts) << 8 | band).astype(np.uint64) * GOLDEN_RATIO_64
        )
        return Segments(
            text_idx,
            size,
            band,
            (prefix_xor[1:] ^ prefix_xor[:-1] ^ salt).view(np.int64),
            length,
            shingles,
        )

    def shingle_rows(self, texts: Sequence[bytes]) -> tuple:
        """Return the text index and hash of every shingle in each set."""
        shingles, sizes = self.hashed_sets(texts)
        return parent_indices(sizes), shingles.view(np.int64)

    def sieve_rows(self, bands: range, texts: Sequence[bytes]) -> tuple:
        """Return each non-empty segment's text index, signature, minimum overlap, probe flag and redundancy flag.

        The minimum overlap is the number of segments a matching set must share. A set probes in its own band and is
        only indexed in higher bands. Exact duplicate texts are segmented once. Two probe rows or two index-only rows
        are enough to show that a signature is shared, so further rows in the same role are redundant.
        """
        index_by_text = {text: i for i, text in enumerate(texts)}
        segments = self.segments(list(index_by_text), bands)
        non_empty = np.flatnonzero(segments.length)
        text_idx, size, band, signature = (
            col[non_empty]
            for col in (segments.text, segments.size, segments.band, segments.signature)
        )
        _, counts = find_runs(text_idx, band)
        max_match_size = np.minimum(self.largest_partner(size), (1 << band) - 1)
        min_overlap = np.repeat(counts, counts) - self.most_differences(
            size, max_match_size
        )
        is_probe = band == band_of(size)
        is_redundant = np.zeros(len(signature), bool)
        for indices in (np.flatnonzero(is_probe), np.flatnonzero(~is_probe)):
            order = indices[np.argsort(signature[indices])]
            is_redundant[order[2:]] = signature[order[2:]] == signature[order[:-2]]
        return (
            np.array(list(index_by_text.values()))[text_idx],
            signature,
            min_overlap,
            is_probe,
            is_redundant,
        )

    def index_rows(self, texts: Sequence[bytes]) -> tuple:
        """Return each segment's text index, band, signature and shingles, and the number of probes its set can skip.

        A set has two probes per segment in its own band, and needs one more probe than its maximum symmetric
        difference with a set no larger than itself. In higher bands it is only indexed, which is indicated by -1.
        """
        segments = self.segments(texts)
        n_skippable = (
            2 * self.segment_count(segments.band)
            - self.most_differences(segments.size, segments.size)
            - 1
        )
        shingles = list_column(
            lengths_to_offsets(segments.length), segments.shingles.view(np.int64)
        )
        return (
            segments.text,
            segments.band,
            segments.signature,
            shingles,
            np.where(segments.band == band_of(segments.size), n_skippable, -1),
        )


def band_of(size: np.ndarray) -> np.ndarray:
    """Return the band (bit length) of each set size."""
    return np.frexp(size)[1].astype(np.int64)
