"""A similarity-weighted k-nearest neighbours (k-NN) quality classifier using latent semantic analysis (LSA).

Features are a text's lowercased words and word shapes, hashed into a fixed number of buckets. The latent space is
spanned by the leading singular vectors of the training TF-IDF matrix. The training vectors are broadcast, and
each block of documents is compared with every training example by brute force.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm import corpus
from talentlake.llm.arrays import (
    spans_to_mask,
    factorize,
    flatten_lists,
    list_column,
    mix64,
    parent_indices,
    run_starts,
)
from talentlake.llm.words import hash_ngrams, split_words, word_bounds
from talentlake.operators.joins import lookup
from talentlake.sources.parquet import Workspace

_WORD_SLOTS, _SHAPE_SLOTS = 640, 384
_NUM_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS

# Weight votes by cosine similarity to this power, so a few close examples of a rare type outweigh many distant ones.
_SIMILARITY_EXPONENT = 4

# Maximum number of similarity matrix cells that a task holds in memory at once.
_BLOCK_CELLS = 2**20

# Word shape character classes: `a` for lowercase and non-ASCII, `A` for uppercase, `0` for digits, others unchanged.
_LETTER_LIKE = ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPES = bytes.maketrans(
    _LETTER_LIKE + (ascii_uppercase + digits).encode(),
    b"a" * len(_LETTER_LIKE) + b"A" * 26 + b"0" * 10,
)


def term_frequencies(texts: Sequence[bytes]) -> np.ndarray:
    """Return the square roots of the hashed feature counts, with one row per text.

    A word's shape encodes the class of its first and last character, whether it repeats the previous word, and
    whether it is part of a trigram that is repeated in the text.
    """
    words = split_words(texts, fold=True)
    joined_text = b" ".join(texts)
    text_idx = parent_indices(words.counts)
    trigram_starts = words.windows(3)
    _, trigram_ids = factorize(
        hash_ngrams(words.hashes, 3)[trigram_starts]
        + text_idx[trigram_starts].astype(np.uint64)
    )
    repeat_starts = trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    starts, ends = word_bounds(joined_text)
    char_classes = np.frombuffer(joined_text.translate(_SHAPES), np.uint8)
    first = char_classes[starts].astype(np.uint64)
    last = char_classes[ends - 1].astype(np.uint64)
    repeats_previous = ~run_starts(text_idx, words.hashes)
    shapes = mix64(
        (first << 9 | last << 1 | repeats_previous) << 1
        | spans_to_mask(repeat_starts, repeat_starts + 3, len(text_idx))
    )
    feature_idx = np.concatenate(
        (words.hashes % _WORD_SLOTS, shapes % _SHAPE_SLOTS + _WORD_SLOTS)
    ).astype(np.int64)
    counts = np.bincount(
        np.tile(text_idx, 2) * _NUM_FEATURES + feature_idx,
        minlength=len(texts) * _NUM_FEATURES,
    )
    return np.sqrt(counts, dtype=np.float32).reshape(len(texts), _NUM_FEATURES)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding the LSA `projection` of term frequencies and the training unit `vectors` and `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, frequencies: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> "NeighbourModel":
        idf = (
            np.log((1 + len(labels)) / (1 + np.count_nonzero(frequencies, axis=0))) + 1
        ).astype(np.float32)
        tfidf = _l2_normalize_rows(frequencies * idf)
        eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        projection = (
            idf[:, None] * eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:]
        ).astype(np.float32)
        return cls(projection, _l2_normalize_rows(frequencies @ projection), labels)

    def embed(self, texts: Sequence[bytes]) -> np.ndarray:
        """Embed texts as unit vectors in the latent space. A text without words maps to the zero vector."""
        return _l2_normalize_rows(term_frequencies(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours, or 0 if none is similar."""
        scores = np.zeros(len(vectors))
        num_examples = len(self.labels)
        if not num_examples:
            return scores
        block_size = max(1, _BLOCK_CELLS // num_examples)
        kth = max(num_examples - neighbours, 0)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.vectors.T
            thresholds = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth, None], np.float32(1e-6)
            )
            row_idx, example_idx = np.divmod(
                np.flatnonzero(similarities >= thresholds), num_examples
            )
            weights = (
                similarities[row_idx, example_idx].astype(np.float64)
                ** _SIMILARITY_EXPONENT
            )
            votes, total_weight = (
                np.bincount(row_idx, w, len(similarities))
                for w in (weights * self.labels[example_idx], weights)
            )
            scores[start : start + block_size] = votes / np.where(
                total_weight > 0, total_weight, 1
            )
        return np.clip(scores, 0, 1)


def fit_neighbours(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 12_000,
    dimensions: int = 64,
) -> NeighbourModel:
    """Fit a k-NN model on the documents that have a 0 or 1 label in `labels`, joined on `doc_id`.

    At most `max_examples` are sampled by id hash. This bounds the data collected to the driver (4 KB per example)
    and broadcast (4 bytes per example per dimension). Null ids and labels are ignored, multiple labels for an id
    are averaged, and examples are deduplicated by id and text.
    """
    valid_labels_df = labels.select(
        corpus.doc_id(), F.col(label).cast("double").alias("label")
    ).dropna()
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg("label").alias("label")
    )
    matched_df = lookup(
        documents.select(corpus.doc_id()).distinct(),
        mean_labels_df,
        ["doc_id"],
        "inner",
    )

    def extract_features(texts: list[bytes]) -> tuple:
        indices = np.arange(len(texts) + 1)
        return indices[:-1], list_column(
            indices * _NUM_FEATURES, term_frequencies(texts).ravel()
        )

    with Workspace(documents.sparkSession) as workspace:
        sample_df = workspace.store(
            matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        texts_df = documents.select(corpus.doc_id(), corpus.text_bytes()).join(
            F.broadcast(sample_df), "doc_id"
        )
        texts_df = texts_df.withColumn("text_key", corpus.text_key())
        examples_df = corpus.flat_map_texts(
            texts_df, extract_features, "terms array<float>"
        ).dropDuplicates(["doc_id", "text_key"])
        examples_df = workspace.store(examples_df)
        keys_df = (
            examples_df.select("doc_id", "text_key")
            .orderBy(F.xxhash64("doc_id", "text_key"))
            .limit(max_examples)
        )
        table = examples_df.join(F.broadcast(keys_df), ["doc_id", "text_key"]).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
    return NeighbourModel.of(
        flatten_lists(table["terms"]).reshape(-1, _NUM_FEATURES),
        table["label"].to_numpy(),
        dimensions,
    )


def score_quality(
    documents: DataFrame,
    model: NeighbourModel,
    neighbours: int = 25,
    into: str = "quality",
) -> DataFrame:
    """Add a `score` from 0 to 1: the similarity-weighted mean label of the `neighbours` nearest training examples.

    Examples tied with the k-th neighbour are included. Null text and text without words match no examples and
    score 0, as does every text if the model has no examples. Each row is scored on its text alone.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: Sequence[bytes]) -> dict:
        return {
            "score": broadcast_model.value.vote(
                broadcast_model.value.embed(texts), neighbours
            )
        }

    return documents.withColumn(
        into, corpus.map_texts(documents.sparkSession, score_batch, "score double")
    )
