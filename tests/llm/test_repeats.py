"""Test sparse suffix array deduplication against a brute-force n-gram count."""

import random
from collections import Counter

import pytest

from talentlake.inputs import read_input
from talentlake.llm import queries
from talentlake.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, collect_rows


def brute_force(rows: list[tuple], window_size: int) -> dict[int, tuple]:
    """Map each document ID to its total, repeated and removed word counts and its remaining words."""
    words = {doc_id: (text or "").encode().split() for doc_id, text in sorted(rows)}
    windows = {
        doc_id: list(zip(*[doc[offset:] for offset in range(window_size)]))
        for doc_id, doc in words.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen = set()
    result = {}
    for doc_id, doc_windows in windows.items():
        repeated, removed = set(), set()
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeated.update(range(start, start + window_size))
                removed.update(
                    range(start, start + window_size) if window in seen else ()
                )
                seen.add(window)
        remaining_words = [
            word
            for position, word in enumerate(words[doc_id])
            if position not in removed
        ]
        result[doc_id] = (
            len(words[doc_id]),
            len(repeated),
            len(removed),
            remaining_words,
        )
    return result


def summary(repeats_df) -> dict[int, tuple]:
    rows = repeats_df.collect()
    assert all(
        sum(span.end - span.start for span in row.removed_spans) == row.n_removed_words
        for row in rows
    )
    return {
        r.doc_id: (
            r.n_words,
            r.n_repeated_words,
            r.n_removed_words,
            r.text.encode().split(),
        )
        for r in rows
    }


@pytest.mark.parametrize(
    ("min_words", "crowd"), [(12, 10_000), (11, 40), (12, 1), (2, 10_000)]
)
def test_matches_brute_force_with_many_partial_matches(spark, min_words, crowd):
    rng = random.Random(min_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 70))))
        for doc_id in range(80)
    ]
    result_df = remove_repeats(make_corpus_df(spark, rows), min_words, crowd).select(
        "doc_id", "repeats.*"
    )
    assert summary(result_df) == brute_force(rows, min_words)


@pytest.mark.usefixtures("as_on_a_cluster", "in_tiny_batches")
def test_default_minimum_repeat_length_is_fifty_words(spark):
    passage = generate_words(1, 50)
    short = generate_words(2, 49)
    common = generate_words(3, 80)
    rows = [
        (n, text_of([f"before{n}"], passage if n < 2 else short, [f"after{n}"]))
        for n in range(4)
    ]
    rows += [
        (
            n,
            text_of(
                generate_words(n, n % 30),
                [f"u{n}"],
                common,
                [f"v{n}"],
                generate_words(-n - 999, 9),
            ),
        )
        for n in range(4, 90)
    ]
    actual = summary(
        remove_repeats(make_corpus_df(spark, rows), crowd=20).select(
            "doc_id", "repeats.*"
        )
    )
    assert actual == brute_force(rows, 50)
    assert [actual[n][1:3] for n in range(6)] == [
        (50, 0),
        (50, 50),
        (0, 0),
        (0, 0),
        (80, 0),
        (80, 80),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "p\nq  r s"),
        (20, "p\nq  r s"),
        (21, "k\tp q r\n\nl"),
        (None, "m p q r"),
    ]
    documents_df = make_corpus_df(spark, rows)
    result_df = remove_repeats(documents_df, min_words=3)
    assert_preserves_columns(result_df, documents_df, "repeats")
    expected = [(doc_id, 0, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    expected += [
        (20, 0, "p\nq  r s"),
        (20, 0, "p\nq  r s"),
        (21, 3, "k\tl"),
        (None, 3, "m "),
    ]
    assert_rows(
        result_df.select("doc_id", "repeats.n_removed_words", "repeats.text"), expected
    )


def test_long_run_of_one_word_is_deduplicated_to_one_occurrence(spark):
    result_df = remove_repeats(make_corpus_df(spark, [(1, "ha " * 200_000)]))
    assert_rows(
        result_df.select("repeats.n_repeated_words", "repeats.text"), [(200_000, "ha ")]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_rows(
        read_input(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert summary(queries.repeated_passages(spark, small_dir)) == brute_force(rows, 50)
