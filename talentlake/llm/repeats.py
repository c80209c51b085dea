"""Exact substring deduplication using a sparse suffix array.

Each window of `min_words` words is anchored at its minimiser, the smallest n-gram of half that length. Identical
windows select the same anchor, so only suffixes at anchors are kept (about one in thirteen). These are sorted in
two steps. Spark groups them by their leading n-gram (the head) and drops the many with a unique head. The rest are
sorted word by word and compared with their neighbours to extend each match to the right; sorting the reversed left
context extends it to the left. A window is repeated if and only if a match at its anchor covers the whole window.

A very frequent head is a hot key: a single task would have to sort all of its suffixes. To avoid this skew, those
suffixes are expanded into their windows, which Spark then groups directly. Both paths give the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from talentlake.llm import corpus
from talentlake.llm.arrays import (
    binary_column,
    spans_to_mask,
    concat_ranges,
    run_starts,
    find_runs,
    mask_to_spans,
)
from talentlake.llm.words import hash_ngrams, split_words, word_bounds
from talentlake.operators.joins import lookup
from talentlake.sources.parquet import Workspace

# Window states: the only occurrence, the first of several occurrences, or a later occurrence.
_UNIQUE, _FIRST, _LATER = 0, 1, 2

_DOCUMENT_KEY = ["doc_id", "text_key"]
_SUFFIXES_PER_SORT = 30_000
_SUFFIXES_SCHEMA = "doc_id bigint, text_key bigint, head bigint, position int, start int, windows int, context binary"
_MARKS_SCHEMA = "doc_id bigint, text_key bigint, state int, start int, windows int"
_RESULT_SCHEMA = (
    "n_words bigint, n_repeated_words bigint, n_removed_words bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>, text string"
)


def _common_prefix_lengths(
    heads: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by head, then by `words`, and find each one's longest common prefix (LCP) with its predecessor.

    Returns each suffix's rank and the LCP array in sorted order, measured in words, with -1 where the heads differ.
    """
    order = np.lexsort((*words.T[::-1], heads))
    prefix_matches = np.logical_and.accumulate(
        words[order] == words[np.roll(order, 1)], axis=1
    )
    return np.argsort(order), np.where(
        run_starts(heads[order]), -1, prefix_matches.sum(axis=1)
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps of the search for repeated passages."""

    min_words: int

    @property
    def head_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its anchor's head."""
        return self.min_words - self.head_words

    def anchors(self, texts: Sequence[bytes]) -> tuple:
        """Return each anchor's text index, head and position, and the start and count of the windows anchored there."""
        words = split_words(texts)
        windows, minimisers, heads = words.minimisers(self.head_words, self.min_words)
        starts, counts = find_runs(minimisers)
        text_idx = words.text_at(minimisers[starts])
        offset = words.offsets[text_idx]
        return (
            text_idx,
            heads[starts].view(np.int64),
            minimisers[starts] - offset,
            windows[starts] - offset,
            counts,
        )

    def suffixes(self, batches):
        """Add left and right context to shared anchors, and expand hot-key anchors into one row per window."""
        for batch in batches:
            for chunk in corpus.text_batch_slices(batch["text"]):
                yield from self._suffixes(batch[chunk])

    def _suffixes(self, batch: pa.RecordBatch):
        words = split_words(batch["text"].to_pylist())
        text_idx = pc.list_parent_indices(batch["anchors"]).to_numpy()
        anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
        head, position, start, n_windows, is_hot = (
            column.to_numpy(zero_copy_only=False) for column in anchors
        )

        def build_batch(
            row_idx: np.ndarray, heads: np.ndarray, *columns
        ) -> pa.RecordBatch:
            *int_cols, context = columns
            arrays = [
                *batch.select(_DOCUMENT_KEY).take(row_idx),
                heads,
                *[c.astype(np.int32) for c in int_cols],
                context,
            ]
            return pa.record_batch(
                arrays,
                names=[
                    *_DOCUMENT_KEY,
                    "head",
                    "position",
                    "start",
                    "windows",
                    "context",
                ],
            )

        cold = np.flatnonzero(~is_hot)
        steps = np.arange(self.reach)
        word_idx = position[cold, None] + np.concatenate(
            (-1 - steps, self.head_words + steps)
        )
        in_window = (word_idx >= start[cold, None]) & (
            word_idx < (start + n_windows)[cold, None] + self.min_words - 1
        )
        context = (
            words.hashes.take(
                word_idx + words.offsets[text_idx[cold], None], mode="clip"
            ).astype(np.uint32)
            * in_window
        )
        contexts = binary_column(
            np.arange(len(cold) + 1) * 2 * self.reach, context.ravel()
        )
        yield build_batch(
            text_idx[cold],
            head[cold],
            position[cold],
            start[cold],
            n_windows[cold],
            contexts,
        )

        if is_hot.any():
            row_idx = np.repeat(text_idx[is_hot], n_windows[is_hot])
            starts = concat_ranges(start[is_hot], n_windows[is_hot])
            hashes = hash_ngrams(words.hashes, self.min_words)[
                words.offsets[row_idx] + starts
            ].view(np.int64)
            yield build_batch(
                row_idx,
                hashes,
                starts,
                starts,
                np.ones_like(starts),
                pa.nulls(len(starts), pa.binary()),
            )

    def compare(self, suffixes: pa.Table) -> pa.Table:
        """Mark the repeated windows in `suffixes`, which must include every suffix for each head it contains."""
        suffixes = suffixes.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "position")]
        )
        heads, position, start, n_windows = map(
            np.asarray, suffixes.select(["head", "position", "start", "windows"])
        )
        context = np.frombuffer(
            b"".join(suffixes["context"].to_pylist()), np.uint32
        ).reshape(len(heads), 2, self.reach)
        (left_rank, left_lcp), (right_rank, right_lcp) = (
            _common_prefix_lengths(heads, context[:, side]) for side in (0, 1)
        )

        states = np.full((len(heads), self.reach + 1), _UNIQUE, np.int32)
        for n_after in range(self.reach + 1):
            n_before = self.reach - n_after
            candidates = np.flatnonzero(
                (position - n_before >= start)
                & (position - n_before < start + n_windows)
            )
            left_group = np.cumsum(left_lcp < n_before)[left_rank[candidates]]
            right_group = np.cumsum(right_lcp < n_after)[right_rank[candidates]]
            _, first_idx, counts = np.unique(
                left_group << 32 | right_group, return_index=True, return_counts=True
            )
            states[candidates, n_after] = _LATER
            states[candidates[first_idx], n_after] = np.where(
                counts > 1, _FIRST, _UNIQUE
            )

        suffix, n_after = np.nonzero(states)
        state = states[suffix, n_after]
        first_idx, lengths = find_runs(suffix, state, n_after - np.arange(len(n_after)))
        columns = {
            "state": state[first_idx],
            "start": (position[suffix] - self.reach + n_after)[first_idx],
            "windows": lengths,
        }
        marks = suffixes.select(_DOCUMENT_KEY).take(suffix[first_idx])
        for name, values in columns.items():
            marks = marks.append_column(name, pa.array(values, pa.int32()))
        return marks

    def cut(self, text: bytes, marks: np.ndarray) -> dict:
        """Return repeat statistics and the deduplicated text, given `marks` as rows of (state, start, windows)."""
        starts, ends = word_bounds(text)
        state = marks[:, 0]
        start = marks[:, 1]
        stop = marks[:, 1] + marks[:, 2]
        is_unique, is_first, is_later = (
            spans_to_mask(start[state == s], stop[state == s], len(starts))
            for s in range(3)
        )
        is_later &= ~(is_unique | is_first)

        def to_word_mask(window_mask: np.ndarray) -> np.ndarray:
            return spans_to_mask(
                np.flatnonzero(window_mask),
                np.flatnonzero(window_mask) + self.min_words,
                len(starts),
            )

        is_removed = to_word_mask(is_later)
        spans = mask_to_spans(is_removed)
        bounds = [0, *np.append(starts, len(text))[spans].ravel().tolist(), len(text)]
        return {
            "n_words": len(starts),
            "n_repeated_words": int(to_word_mask(is_first | is_later).sum()),
            "n_removed_words": int(is_removed.sum()),
            "removed_spans": [tuple(span) for span in spans.tolist()],
            "text": b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
            ).decode(errors="replace"),
        }


def _shared_anchors(anchors: DataFrame, crowd: int) -> DataFrame:
    """Collect each document's anchors whose head occurs more than once, flagging counts above `crowd` as hot keys."""
    head_counts = anchors.groupBy("head").count().where(F.col("count") > 1)
    shared = lookup(
        anchors,
        head_counts.select("head", (F.col("count") > crowd).alias("crowded")),
        ["head"],
        "inner",
    )
    anchor = F.struct("head", "position", "start", "windows", "crowded")
    return shared.groupBy(*_DOCUMENT_KEY).agg(F.collect_list(anchor).alias("anchors"))


def _mark_by_suffix_sort(suffixes: DataFrame, finder: _RepeatFinder) -> DataFrame:
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(suffixes.count() // _SUFFIXES_PER_SORT, 4 * num_partitions)
    return suffixes.groupBy(F.pmod("head", F.lit(num_buckets))).applyInArrow(
        lambda table: finder.compare(table), _MARKS_SCHEMA
    )


def _mark_hot_key_windows(windows: DataFrame) -> DataFrame:
    """Mark every window `_LATER`, and add an overriding `_FIRST` or `_UNIQUE` mark for each first occurrence."""
    sort_key = F.struct(F.col("doc_id").isNull(), *_DOCUMENT_KEY, "start", "windows")
    groups = windows.groupBy("head").agg(
        F.min(sort_key).alias("place"), F.count("*").alias("occurrences")
    )
    state = F.when(F.col("occurrences") > 1, _FIRST).otherwise(_UNIQUE).alias("state")
    first_occurrences = groups.select(
        "place.doc_id", "place.text_key", state, "place.start", "place.windows"
    )
    return first_occurrences.union(
        windows.select(*_DOCUMENT_KEY, F.lit(_LATER), "start", "windows")
    )


def _remove_marked_spans(finder: _RepeatFinder, marks: Column) -> Column:
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def dedup_text(text: bytes, text_marks: pa.ListScalar) -> dict:
        if text_marks.is_valid:
            return finder.cut(text, text_marks.values.to_numpy().reshape(-1, 3))
        empty_stats = {"n_repeated_words": 0, "n_removed_words": 0, "removed_spans": []}
        return {
            "n_words": len(text.split()),
            **empty_stats,
            "text": text.decode(errors="replace"),
        }

    def dedup_batch(texts: pa.Array, batch_marks: pa.Array) -> pa.Array:
        chunks = corpus.text_batch_slices(texts)
        results = [
            pa.array(
                map(dedup_text, texts[chunk].to_pylist(), batch_marks[chunk]),
                arrow_type,
            )
            for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(dedup_batch, schema)(corpus.text_bytes(), marks)


def remove_repeats(
    documents: DataFrame,
    min_words: int = 50,
    crowd: int = 20_000,
    output_col: str = "repeats",
) -> DataFrame:
    """Deduplicate passages of at least `min_words` words, keeping only the first occurrence.

    Words are split on ASCII whitespace and compared by case-sensitive hash. Occurrences may overlap and may be in
    the same document. They are ordered by `doc_id` (nulls last), then by text hash and position. `crowd` is the
    hot-key threshold: the maximum number of suffixes a task sorts for one head. It does not affect the result.

    Adds a struct column `output_col` with `n_words`, `n_repeated_words` (in any occurrence), `n_removed_words` (in a
    later occurrence), `removed_spans` (half-open word ranges), and `text` with those spans and their trailing
    whitespace removed. Null text is treated as empty. Rows with the same id and text count as one document: each
    gets the same result, and they are not considered repeats of each other.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    finder = _RepeatFinder(min_words)
    texts = corpus.distinct_texts(
        documents.select(corpus.doc_id(), corpus.text_key(), corpus.text_bytes())
    )
    with Workspace(documents.sparkSession) as workspace:
        fields = "head bigint, position int, start int, windows int"
        anchors = workspace.store(corpus.flat_map_texts(texts, finder.anchors, fields))
        shared = workspace.store(_shared_anchors(anchors, crowd))
        workspace.free(anchors)
        suffixes = workspace.store(
            lookup(texts, shared, _DOCUMENT_KEY, "inner").mapInArrow(
                finder.suffixes, _SUFFIXES_SCHEMA
            )
        )
        is_window = F.col("context").isNull()
        marks = _mark_by_suffix_sort(suffixes.where(~is_window), finder).union(
            _mark_hot_key_windows(suffixes.where(is_window))
        )
        flat_marks = F.flatten(
            F.collect_list(F.array("state", "start", "windows"))
        ).alias("marks")
        doc_marks = workspace.keep(marks.groupBy(*_DOCUMENT_KEY).agg(flat_marks))
    temp_col = corpus.temp_column_name()
    marked = corpus.join_results(
        documents,
        doc_marks,
        temp_col,
        doc_id=corpus.doc_id(),
        text_key=corpus.text_key(),
    )
    return marked.withColumn(
        output_col, _remove_marked_spans(finder, F.col(temp_col)["marks"])
    ).drop(temp_col)
