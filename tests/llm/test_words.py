"""Test the array kernels against pure Python reference implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from talentlake.llm.arrays import batch_slices
from talentlake.llm.words import ASCII_NON_WORD, hash_ngrams, split_words

thorough_settings = settings(max_examples=200, deadline=None, database=None)
texts = st.lists(
    st.text("abAB é\x00.\n\x0b", max_size=40).map(str.encode), min_size=1, max_size=5
)


def assert_hashes_one_to_one(hashes: np.ndarray, values: list) -> None:
    assert len(hashes) == len(values)
    assert (
        len(set(hashes.tolist()))
        == len(set(values))
        == len(set(zip(hashes.tolist(), values)))
    )


@thorough_settings
@given(texts)
def test_word_hashes_are_one_to_one(batch):
    words = split_words(batch)
    assert words.counts.tolist() == [len(text.split()) for text in batch]
    assert_hashes_one_to_one(
        words.hashes, [word for text in batch for word in text.split()]
    )


@thorough_settings
@given(texts)
def test_case_folding_and_custom_separators(batch):
    expected = [
        word
        for text in batch
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())
    ]
    assert_hashes_one_to_one(
        split_words(batch, ASCII_NON_WORD, fold=True).hashes, expected
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)] + [
        b"a" * size for size in range(1, 42)
    ]
    assert_hashes_one_to_one(split_words(words).hashes, words)


@thorough_settings
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60), st.integers(1, 14))
def test_ngram_hashes_are_one_to_one(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    assert_hashes_one_to_one(
        hash_ngrams(split_words([b" ".join(words)]).hashes, ngram_size), ngrams
    )


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b"]), max_size=30), min_size=1, max_size=4
    ),
    st.integers(1, 6),
)
def test_equal_windows_have_the_same_minimiser(batch, ngram_size):
    words = [word for text in batch for word in text]
    offset_by_window = {}
    window_starts, minimiser_starts, _ = split_words(
        [b" ".join(text) for text in batch]
    ).minimisers(ngram_size, 6)
    assert len(window_starts) == sum(max(len(text) - 5, 0) for text in batch)
    for start, offset in zip(window_starts, minimiser_starts - window_starts):
        assert (
            0
            <= offset_by_window.setdefault(tuple(words[start : start + 6]), offset)
            == offset
            <= 6 - ngram_size
        )


def test_batch_slices_respect_size_limit_without_skipping_oversized_elements():
    assert [
        (batch.start, batch.stop)
        for batch in batch_slices(np.array([2, 2, 9, 1, 3, 1]), 4)
    ] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
