"""Test the wavelet matrix against NumPy operations on the original sequence."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talentlake.llm.wavelet import WaveletMatrix


def assert_matches_numpy(ids: np.ndarray, tokens: list[int]) -> None:
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_bytes(
        original.alphabet,
        [plane.words.tobytes() for plane in original.planes],
        len(ids),
    )
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(len(ids))), ids)
    midpoint = len(ids) // 2
    for token in tokens:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        expected_counts = [
            np.sum(ids[:midpoint] == token),
            np.sum(ids[midpoint:] == token),
        ]
        assert (
            matrix.count(token, np.array([0, midpoint, len(ids)])).tolist()
            == expected_counts
        )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 7, 300, 70_000]), min_size=1, max_size=200))
def test_matches_numpy_on_short_sequences(ids):
    assert_matches_numpy(np.array(ids, np.uint32), [0, 2, 5, 70_000])


@pytest.mark.parametrize("symbols", [1, 2, 64, 255, 256, 257, 65_536, 65_537])
def test_alphabet_sizes_and_lengths_at_machine_word_boundaries(symbols):
    ids = np.random.default_rng(symbols).permutation(
        np.arange(2 * symbols, dtype=np.uint32) // 2
    )
    assert_matches_numpy(ids, [0, symbols - 1, symbols])
