"""Data selection by cross-entropy difference between two n-gram models (Moore and Lewis, 2010).

One model is trained on the target corpus and the other on the background corpus. To make them comparable, they share
the same order, smoothing and vocabulary, and the larger model's counts are scaled to the size of the smaller.
The vocabulary contains every word found in at least two documents of each corpus; all others map to one unknown token.
Neither the vocabulary nor the counts have a size limit, and neither is collected or broadcast.

Scoring is leave-one-out: a document's own counts are excluded, so being in the training data does not bias its score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm import corpus, tallies
from talentlake.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from talentlake.llm.words import split_words
from talentlake.operators.joins import lookup
from talentlake.operators.shaping import union_with_labels, union_all
from talentlake.sources.parquet import Workspace

# Sentinel hashes for the unknown token, the document boundary token and the empty n-gram.
_UNKNOWN, _BOUNDARY, _EMPTY = mix64(np.array([1, 2, 3], np.uint64))

# N-gram counts take more space than the text. Aggregate a subset of the buckets per round to limit disk usage.
_NUM_ROUNDS = 2

_MIN_DOCUMENTS = 2
_ROW_BYTES = 32
_SCORES_SCHEMA = "doc_id bigint, text_key bigint, n_tokens bigint, target_entropy double, background_entropy double"


class _Shard:
    """A shard of documents, sorted so that every pass sees their words in the same order.

    `facts` holds the results of earlier stages for the shard's `documents`, `words` and `grams`.
    """

    def __init__(self, table: pa.Table, facts: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        texts = table["text"].combine_chunks()
        batches = [
            split_words(texts[batch_slice].to_pylist(), fold=True)
            for batch_slice in corpus.text_batch_slices(texts)
        ]
        self.number = table["shard"][0].as_py()
        self.names = table.select(["doc_id", "text_key"])
        self._facts = facts
        self.sides = np.array(
            [flatten_lists(self.about("documents")[name]) for name in tallies.SIDES],
            bool,
        )
        self.lengths = np.concatenate([batch.counts for batch in batches])
        self.words, self.word = factorize(
            np.concatenate([batch.hashes for batch in batches])
        )

    def about(self, subject: str) -> pa.Table:
        return self._facts.filter(pc.equal(self._facts["subject"], subject))

    def tally(self, key: np.ndarray, doc_idx: np.ndarray, num_keys: int) -> np.ndarray:
        """Count the occurrences of each of `num_keys` keys, separately for target and background documents."""
        return np.array(
            [
                np.bincount(key[in_corpus[doc_idx]], minlength=num_keys)
                for in_corpus in self.sides
            ],
            np.int32,
        )


def _in_document_counts(key: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's key within its own document."""
    packed_keys = np.sort(key.astype(np.int64) << 32 | np.arange(len(key)))
    token_idx = packed_keys.astype(np.int32)
    _, run_lengths = find_runs(packed_keys >> 32, doc_idx[token_idx])
    counts = np.empty(len(key), np.int32)
    counts[token_idx] = np.repeat(run_lengths, run_lengths)
    return counts


class _ShardTokens:
    """A shard's documents mapped to the shared vocabulary, each padded with boundary tokens and treated as circular.

    Wrapping around means every n-gram is followed by a token, so its count also serves as its context count.
    """

    def __init__(self, shard: _Shard, in_vocab: np.ndarray, order: int):
        padded_lengths = shard.lengths + max(order - 1, 1)
        offsets = lengths_to_offsets(padded_lengths)
        self.order = order
        self.document = parent_indices(padded_lengths).astype(np.int32)
        self.hashes = np.full(offsets[-1], _BOUNDARY)
        self.hashes[concat_ranges(offsets[:-1], shard.lengths)] = np.where(
            in_vocab, shard.words, _UNKNOWN
        )[shard.word]
        self.previous = np.arange(-1, offsets[-1] - 1, dtype=np.int32)
        self.previous[offsets[:-1]] = offsets[1:] - 1
        self.scored = concat_ranges(0, padded_lengths) <= shard.lengths[self.document]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 0 to `order`, yield the distinct n-grams and the index of the one ending at each token."""
        yield np.array([_EMPTY]), np.zeros(len(self.hashes), np.int32)
        hashes = self.hashes
        yield factorize(hashes)
        for _ in range(1, self.order):
            hashes = mix64(hashes[self.previous] * GOLDEN_RATIO_64 + self.hashes)
            yield factorize(hashes)


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard processing for each pass over the corpus."""

    order: int
    smoothing: float
    buckets: int

    def count_words(self, shard: _Shard) -> pa.Table:
        """Compute each word's document frequency, capped at `_MIN_DOCUMENTS`."""
        word_doc_pairs = np.sort(
            shard.word.astype(np.int64) << 32 | parent_indices(shard.lengths)
        )
        word_doc_pairs = word_doc_pairs[find_runs(word_doc_pairs)[0]]
        counts = shard.tally(
            word_doc_pairs >> 32, word_doc_pairs.astype(np.int32), len(shard.words)
        )
        return tallies.build_counts_table(
            shard.number, shard.words, np.minimum(counts, _MIN_DOCUMENTS), self.buckets
        )

    def _tokens(self, shard: _Shard) -> _ShardTokens:
        in_vocab = tallies.read_totals(
            shard.about("words"), shard.words, self.buckets
        ).all(axis=0)
        return _ShardTokens(shard, in_vocab, self.order)

    def count_grams(self, shard: _Shard) -> pa.Table:
        """Count the occurrences of each n-gram."""
        tokens = self._tokens(shard)
        keys, counts = zip(
            *[
                (keys, shard.tally(ids, tokens.document, len(keys)))
                for keys, ids in tokens.grams()
            ]
        )
        return tallies.build_counts_table(
            shard.number, np.concatenate(keys), np.hstack(counts), self.buckets
        )

    def score(self, shard: _Shard) -> pa.Table:
        """Compute each document's cross-entropy under both models, in bits per token."""
        tokens = self._tokens(shard)
        keys, ngram_ids = zip(*tokens.grams())
        starts = lengths_to_offsets(list(map(len, keys)))
        totals = tallies.read_totals(
            shard.about("grams"), np.concatenate(keys), self.buckets
        )
        in_doc_counts = [_in_document_counts(ids, tokens.document) for ids in ngram_ids]

        sizes = totals[:, :1] - shard.sides * np.bincount(tokens.document)
        result = shard.names.append_column("n_tokens", pa.array(shard.lengths + 1))
        for name, total, in_corpus, size in zip(
            ("target_entropy", "background_entropy"), totals, shard.sides, sizes
        ):
            is_counted = in_corpus[tokens.document]
            leave_one_out_counts = (
                total[start:][ids] - counts * is_counted
                for start, ids, counts in zip(starts, ngram_ids, in_doc_counts)
            )
            losses = self._bits(
                tokens,
                leave_one_out_counts,
                (sizes.min(axis=0) / np.maximum(size, 1))[tokens.document],
            )
            entropy = np.bincount(tokens.document, losses * tokens.scored) / (
                shard.lengths + 1
            )
            result = result.append_column(name, pa.array(entropy))
        return result

    def _bits(
        self, tokens: _ShardTokens, counts: Iterator[np.ndarray], scale: np.ndarray
    ) -> np.ndarray:
        """Compute each token's log loss in bits from the `counts` of the n-grams ending at it, lowest order first.

        The unknown and boundary tokens get a pseudocount of one. In-vocabulary words already have a nonzero count.
        """
        corpus_size = next(counts)
        context_count = next(counts)
        prob = (context_count + np.isin(tokens.hashes, (_UNKNOWN, _BOUNDARY))) / (
            corpus_size + 2
        )
        for count in counts:
            prob = (scale * count + self.smoothing * prob) / (
                scale * context_count[tokens.previous] + self.smoothing
            )
            context_count = count
        return -np.log2(prob)


def _build_membership(
    df: DataFrame, ids_by_corpus: dict[str, DataFrame | None]
) -> DataFrame:
    """Return each distinct document's `size` and a 0/1 membership flag per corpus. Text is dropped before joining."""
    membership_df = df.select(
        "doc_id", "text_key", (F.octet_length("text") + _ROW_BYTES).alias("size")
    ).distinct()
    for name, ids_df in ids_by_corpus.items():
        if ids_df is None:
            membership_df = membership_df.withColumn(name, F.lit(1))
        else:
            membership_df = lookup(
                membership_df,
                ids_df.select(corpus.doc_id(), F.lit(1).alias(name)).distinct(),
                ["doc_id"],
            )
    return membership_df.fillna(0, list(ids_by_corpus))


def score_cross_entropy(
    documents: DataFrame,
    target: DataFrame,
    background: DataFrame | None = None,
    order: int = 2,
    smoothing: float = 1000.0,
    shard_bytes: int = 6 * 2**20,
    into: str = "cross_entropy",
) -> DataFrame:
    """Score each document by its cross-entropy difference between the `target` and `background` models.

    Both are DataFrames of `doc_id`, where null is a valid id. The background defaults to all documents. Words are
    split on ASCII whitespace, lowercased (A to Z only) and compared by 64-bit hash. Each n-gram estimate is
    interpolated with the next lower-order estimate, which is weighted as `smoothing` observations of the context.
    `shard_bytes` is the approximate amount of text a task processes at once and does not affect the result.

    Adds `n_tokens` (word count plus the end token), `target_entropy` and `background_entropy` in bits per token,
    and their difference as `score`: lower is closer to the target. Null text is treated as empty and has one token.
    Rows with the same id and text count as one document. If either corpus has no documents, the vocabulary is empty
    and that corpus's model assigns equal probability to the unknown and end tokens.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    spark = documents.sparkSession
    corpus.prepare_workers(spark)
    texts_df = documents.select(corpus.doc_id(), corpus.text_key(), corpus.text_bytes())
    with Workspace(spark) as workspace:
        membership_df = workspace.store(
            _build_membership(texts_df, {"target": target, "background": background})
        )
        total_bytes = membership_df.agg(F.sum("size")).first()[0] or 0
        num_shards = max(
            total_bytes // shard_bytes,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        processor = _ShardProcessor(order, smoothing, num_shards)
        shard_id = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(num_shards))
        texts_by_shard = (
            corpus.distinct_texts(texts_df)
            .withColumn("shard", shard_id)
            .groupBy("shard")
        )

        membership_struct = F.struct(
            F.col("doc_id").isNull(), "doc_id", "text_key", *tallies.SIDES
        )
        shard_membership_df = membership_df.groupBy(shard_id.alias("shard")).agg(
            F.sort_array(F.collect_list(membership_struct)).alias("own")
        )
        facts = {
            "documents": shard_membership_df.select(
                "shard", "own.target", "own.background"
            )
        }

        def map_shards(func: Callable[[_Shard], pa.Table], schema: str) -> DataFrame:
            facts_by_shard = union_with_labels(facts, "subject").groupBy("shard")
            return texts_by_shard.cogroup(facts_by_shard).applyInArrow(
                lambda texts, shard_facts: func(_Shard(texts, shard_facts)), schema
            )

        doc_freqs_df = map_shards(processor.count_words, tallies.COUNTS_SCHEMA)
        facts["words"] = workspace.store(
            tallies.aggregate_counts(
                doc_freqs_df, lambda total: total >= _MIN_DOCUMENTS
            )
        )
        ngram_counts_df = map_shards(processor.count_grams, tallies.COUNTS_SCHEMA)
        round_id = F.col("bucket") % _NUM_ROUNDS
        facts["grams"] = union_all(
            workspace.store(
                tallies.aggregate_counts(ngram_counts_df.filter(round_id == n))
            )
            for n in range(_NUM_ROUNDS)
        )
        scores_df = workspace.keep(map_shards(processor.score, _SCORES_SCHEMA))
    scores_df = scores_df.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )
    return corpus.join_results(
        documents, scores_df, into, doc_id=corpus.doc_id(), text_key=corpus.text_key()
    )
