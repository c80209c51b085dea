"""Tests for cross-entropy scoring against pure-Python leave-one-out target and background n-gram models."""

import math
from collections import Counter

import pytest

from talentlake.inputs import read_input
from talentlake.llm import queries
from talentlake.llm.cross_entropy import score_cross_entropy
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, good boolean, usual boolean"
UNKNOWN, END = "unknown", "end"


def grams(words: list, order: int) -> list[tuple]:
    """Return the n-gram ending at each word and each trailing end marker."""
    padded = [END] * (order - 1) + words + [END] * max(order - 1, 1)
    return [tuple(padded[end - order : end]) for end in range(order, len(padded) + 1)]


def compute_cross_entropy(
    words: list, counts: Counter, scale: float, order: int, smoothing: float
) -> float:
    bits = 0
    for ngram in grams(words, order)[: len(words) + 1]:
        prob = (counts[ngram[-1:]] + (ngram[-1] in (UNKNOWN, END))) / (counts[()] + 2)
        for n in range(2, order + 1):
            prob = (scale * counts[ngram[-n:]] + smoothing * prob) / (
                scale * counts[ngram[-n:-1]] + smoothing
            )
        bits -= math.log2(prob)
    return bits / (len(words) + 1)


def brute_force(rows: list[tuple], order: int, smoothing: float) -> list[tuple]:
    words = {row: (row[1] or "").encode().lower().split() for row in rows}
    corpora = [[row for row in words if row[column]] for column in (2, 3)]
    doc_freqs = [
        Counter(word for row in corpus for word in set(words[row]))
        for corpus in corpora
    ]
    words = {
        row: [
            w if min(freq[w] for freq in doc_freqs) >= 2 else UNKNOWN for w in doc_words
        ]
        for row, doc_words in words.items()
    }
    ngram_counts = {
        row: Counter(
            ngram[n:] for ngram in grams(words[row], order) for n in range(order + 1)
        )
        for row in words
    }
    totals = [
        sum((ngram_counts[row] for row in corpus), Counter()) for corpus in corpora
    ]
    result = []
    for row in rows:
        models = [
            total - ngram_counts[row] if row in corpus else total
            for total, corpus in zip(totals, corpora)
        ]
        min_size = min(model[()] for model in models)
        target, background = (
            compute_cross_entropy(
                words[row], m, min_size / max(m[()], 1), order, smoothing
            )
            for m in models
        )
        result.append(
            (row[0], len(words[row]) + 1, target, background, target - background)
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], order: int = 2, **options
) -> None:
    documents_df = make_corpus_df(spark, rows, LABELLED_SCHEMA)
    scored_df = score_cross_entropy(
        documents_df,
        documents_df.filter("good"),
        documents_df.filter("usual"),
        order,
        3.0,
        **options,
    )
    assert_preserves_columns(scored_df, documents_df, "cross_entropy")
    assert_rows(
        scored_df.select("doc_id", "cross_entropy.*"), brute_force(rows, order, 3.0)
    )


@pytest.mark.usefixtures("in_tiny_batches")
@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 2**20), (2, 500), (3, 2**20)])
def test_cross_entropy_matches_leave_one_out_models(spark, order, shard_bytes):
    rows = [
        (
            n,
            text_of(generate_words(n, 3 * n, "aa" if n % 3 else "bb")),
            n % 4 == 1,
            n % 5 > 0,
        )
        for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, order, shard_bytes=shard_bytes)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_edge_case_rows(spark):
    rows = [
        (n, text, None if n % 2 else True, True)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "Ka lo ka", True, True)] * 3 + [
        (None, "ka LO", True, True),
        (9, "ka", False, None),
    ]
    assert_matches_brute_force(
        spark, [*rows, (10, text_of(generate_words(1, 40_000)), True, False)]
    )


def test_handles_empty_target_corpus_and_empty_input(spark):
    assert_matches_brute_force(
        spark, [(1, "a b", False, True), (2, "a b c", False, True)]
    )
    assert_matches_brute_force(spark, [])


def test_high_quality_sample_documents_score_lower(spark, sample_dir):
    scored_df = queries.cross_entropy_scores(spark, sample_dir).join(
        read_input(spark, sample_dir, "labels"), "doc_id"
    )
    rows = collect_rows(scored_df.select("quality", "score"))
    correctly_ranked = [
        good_score < bad_score
        for label, good_score in rows
        if label == 1
        for other_label, bad_score in rows
        if other_label == 0
    ]
    assert sum(correctly_ranked) / len(correctly_ranked) > 0.8
