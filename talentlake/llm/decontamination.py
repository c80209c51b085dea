"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum n-gram hash of each sliding window. Identical
windows have the same fingerprint, so a join on fingerprints finds every shared window. Each hit is then extended
word by word in both directions, and counts as a match if it covers a full window.

A benchmark within the size limit is broadcast, so the corpus is scanned once without a shuffle. Larger benchmarks
use a Spark join on fingerprints, which pairs each document with only its candidate items.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from talentlake.llm import corpus
from talentlake.llm.arrays import (
    spans_to_mask,
    batch_slices,
    concat_ranges,
    run_starts,
    mask_to_spans,
)
from talentlake.llm.words import ASCII_NON_WORD, HashedWords, split_words
from talentlake.operators.joins import lookup

_MATCH_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: bigint, end: bigint>>"
_HIT_BATCH_SIZE = 500_000
_ITEM_OVERHEAD_BYTES = 64


def _words(texts: Sequence[bytes]) -> HashedWords:
    return split_words(texts, ASCII_NON_WORD, fold=True)


def _guarantee_thresholds(word_counts: np.ndarray, window: int) -> np.ndarray:
    """Return each item's minimum match length that is guaranteed to be detected, or 0 if it has no words.

    For items shorter than a window, the length is rounded down to a power of two to limit the distinct thresholds.
    """
    return np.where(
        word_counts >= window,
        window,
        (1 << np.frexp(word_counts)[1].astype(np.int64)) >> 1,
    )


def _winnow(words: HashedWords, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, with at least one in every span of `threshold` words."""
    _, positions, hashes = words.minimisers((3 * threshold + 4) // 5, threshold)
    unique_idx = np.flatnonzero(run_starts(positions))
    return positions[unique_idx], hashes[unique_idx].view(np.int64)


def _concat_fingerprints(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    positions, hashes = zip((np.empty(0, np.int64),) * 2, *parts)
    return np.concatenate(positions), np.concatenate(hashes)


def _document_fingerprints(
    words: HashedWords, thresholds: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    return _concat_fingerprints(_winnow(words, threshold) for threshold in thresholds)


@dataclass(frozen=True)
class _Items:
    """A fingerprint index over benchmark items, sorted by hash."""

    window: int
    ids: list[str | None]
    words: HashedWords
    guarantees: list[int]
    positions: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ) -> "_Items":
        words = _words(texts)
        item_thresholds = _guarantee_thresholds(words.counts, window)
        thresholds = sorted(set(item_thresholds.tolist()) - {0})

        def compute_fingerprints(threshold: int) -> tuple[np.ndarray, np.ndarray]:
            positions, hashes = _winnow(words, threshold)
            uses_threshold = item_thresholds[words.text_at(positions)] == threshold
            return positions[uses_threshold], hashes[uses_threshold]

        positions, hashes = _concat_fingerprints(map(compute_fingerprints, thresholds))
        order = np.argsort(hashes)
        return cls(
            window, list(ids), words, thresholds, positions[order], hashes[order]
        )

    def _extend(
        self,
        words: HashedWords,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        step: int,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive matching words from each pair of positions in direction `step`, up to `limits`."""
        lengths = np.zeros(len(doc_pos), np.int64)
        active = np.arange(len(doc_pos))
        for distance in range(self.window):
            active = active[limits[active] > distance]
            shift = step * distance
            active = active[
                words.hashes[doc_pos[active] + shift]
                == self.words.hashes[item_pos[active] + shift]
            ]
            lengths[active] += 1
        return lengths

    def _matches(
        self, words: HashedWords, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend fingerprint hits and return the document, item, start and end of those covering a full item window."""
        doc_idx = words.text_at(doc_pos)
        item_idx = self.words.text_at(item_pos)
        max_left = np.minimum(
            doc_pos - words.offsets[doc_idx], item_pos - self.words.offsets[item_idx]
        )
        max_right = np.minimum(
            words.offsets[doc_idx + 1] - doc_pos,
            self.words.offsets[item_idx + 1] - item_pos,
        )
        start = doc_pos - self._extend(words, doc_pos - 1, item_pos - 1, -1, max_left)
        end = doc_pos + self._extend(words, doc_pos, item_pos, 1, max_right)
        is_match = end - start >= np.minimum(self.words.counts[item_idx], self.window)
        return doc_idx[is_match], item_idx[is_match], start[is_match], end[is_match]

    def search(self, texts: Sequence[bytes]) -> dict:
        """Return each text's word count, matched word count, matching item ids and matched spans."""
        words = _words(texts)
        positions, hashes = _document_fingerprints(words, self.guarantees)
        first_idx = np.searchsorted(self.hashes, hashes)
        hit_idx = np.flatnonzero(self.hashes.take(first_idx, mode="clip") == hashes)
        positions = positions[hit_idx]
        first_idx = first_idx[hit_idx]
        counts = np.searchsorted(self.hashes, hashes[hit_idx], "right") - first_idx

        hit_mask, matched_ids = np.zeros(len(words.hashes), bool), [
            set() for _ in texts
        ]
        for batch in batch_slices(counts, _HIT_BATCH_SIZE):
            doc_pos = np.repeat(positions[batch], counts[batch])
            item_pos = self.positions[concat_ranges(first_idx[batch], counts[batch])]
            doc_indices, item_indices, start, end = self._matches(
                words, doc_pos, item_pos
            )
            hit_mask |= spans_to_mask(start, end, len(hit_mask))
            for doc_idx, item_idx in set(
                zip(doc_indices.tolist(), item_indices.tolist())
            ):
                matched_ids[doc_idx].add(self.ids[item_idx])

        bounds = zip(words.offsets[:-1], words.offsets[1:], matched_ids)
        spans = [
            list(map(tuple, mask_to_spans(hit_mask[start:end]).tolist())) if ids else []
            for start, end, ids in bounds
        ]
        return {
            "n_words": words.counts,
            "n_hit": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
            "spans": spans,
        }


def _search_broadcast(
    documents: DataFrame, items: DataFrame, window: int, into: str
) -> DataFrame:
    spark = documents.sparkSession
    table = items.toArrow()
    index = spark.sparkContext.broadcast(
        _Items.of(table["item_id"].to_pylist(), table["text"].to_pylist(), window)
    )
    return documents.withColumn(
        into,
        corpus.map_texts(spark, lambda texts: index.value.search(texts), _MATCH_SCHEMA),
    )


def _find_candidate_items(
    documents: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return the `items` that share a fingerprint with each document, grouped by `text_key`."""

    def fingerprint_items(texts: list[bytes]) -> tuple:
        index = _Items.of([], texts, window)
        item_idx = index.words.text_at(index.positions)
        return (
            item_idx,
            index.hashes,
            _guarantee_thresholds(index.words.counts, window)[item_idx],
        )

    items = items.distinct().withColumn("item_key", F.xxhash64("text"))
    item_hashes = corpus.flat_map_texts(
        items.select("item_key", "text"),
        fingerprint_items,
        "hash bigint, guarantee bigint",
    )
    thresholds = [
        row.guarantee for row in item_hashes.select("guarantee").distinct().collect()
    ]

    def fingerprint_documents(texts: list[bytes]) -> tuple:
        words = _words(texts)
        positions, hashes = _document_fingerprints(words, thresholds)
        return words.text_at(positions), hashes

    doc_hashes = corpus.flat_map_texts(
        documents.select(corpus.text_key(), corpus.text_bytes()),
        fingerprint_documents,
        "hash bigint",
    )
    hits = lookup(
        doc_hashes, item_hashes.select("hash", "item_key").distinct(), ["hash"], "inner"
    )
    pairs = lookup(
        hits.select("text_key", "item_key").distinct(), items, ["item_key"], "inner"
    )
    return pairs.groupBy("text_key").agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )


def _search_with_join(
    documents: DataFrame, items: DataFrame, window: int, into: str
) -> DataFrame:
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def search_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        chunks = []
        for batch in corpus.text_batch_slices(texts):
            batch_items = (
                pa.Table.from_struct_array(candidates[batch].flatten())
                .group_by(["item_id", "text"])
                .aggregate([])
            )
            index = _Items.of(
                batch_items["item_id"].to_pylist(),
                batch_items["text"].to_pylist(),
                window,
            )
            chunks.append(
                corpus.struct_array(index.search(texts[batch].to_pylist()), arrow_type)
            )
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    joined = corpus.join_results(
        documents,
        _find_candidate_items(documents, items, window),
        into,
        text_key=corpus.text_key(),
    )
    return joined.withColumn(
        into,
        F.arrow_udf(search_candidates, schema)(
            corpus.text_bytes(), F.col(into)["items"]
        ),
    )


def _is_contaminated(matches: Column, min_share: float) -> Column:
    threshold = F.lit(str(min_share)).cast("decimal(10, 9)")
    return (matches["n_hit"] > 0) & (matches["n_hit"] >= threshold * matches["n_words"])


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    max_broadcast_bytes: int = 16 * 2**20,
    into: str = "contamination",
) -> DataFrame:
    """Find occurrences of `benchmark` items (`item_id`, `text`) in the documents.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased, compared by 64-bit hash.
    An item's windows are its spans of `window` words; a shorter item is a single window, and an item without
    words has none. A document word is matched if it falls inside an occurrence of any window.

    Adds a struct column `into` with `n_words`, `n_hit`, `spans` (matched word ranges), `item_ids` (sorted distinct
    strings) and `contaminated` (true if the fraction of matched words is nonzero and at least `min_share`).
    Results depend only on the text, so duplicate rows get the same result. Null text has no words. Items with a
    null id still match but are omitted from `item_ids`.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(F.col("item_id").cast("string"), corpus.text_bytes())
    item_bytes = (
        F.octet_length("text")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + _ITEM_OVERHEAD_BYTES
    )
    search = (
        _search_broadcast
        if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= max_broadcast_bytes
        else _search_with_join
    )
    temp_col = corpus.temp_column_name()
    result = F.col(temp_col).withField(
        "contaminated", _is_contaminated(F.col(temp_col), min_share)
    )
    return (
        search(documents, items, window, temp_col)
        .withColumn(into, result)
        .drop(temp_col)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated with the given options."""
    temp_col = corpus.temp_column_name()
    annotated = find_contamination(documents, benchmark, into=temp_col, **options)
    return annotated.where(~F.col(temp_col)["contaminated"]).drop(temp_col)
