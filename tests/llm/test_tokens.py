"""Test encoding and the token store round trip against a reference tokenizer run on each full text."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentlake.inputs import read_input
from talentlake.llm import queries, tokenizer
from talentlake.llm.token_store import TokenStore
from talentlake.llm.tokenizer import Encoder, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, make_corpus_df, text_of
from tests.support import assert_rows, collect_rows

# Normalization, pre-tokenization and special tokens interact at the boundaries of these fragments.
TEXT_FRAGMENTS = (
    *"aJsÉßµªé'.,#1 \t\n\x0b\x1c\x85 ́̌Σİ😀<",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)


@pytest.fixture(scope="module")
def plain():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(queries.VOCABULARY))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, vocabulary_path(queries.VOCABULARY), 2, by_word=True)


def build_expected_index(rows: list[tuple], tokenize) -> list[tuple]:
    """Return each row's ID, start offset, token count and checksum, assuming rows are stored in the given order."""
    result, start = [], 0
    for doc_id, text in rows:
        ids = np.array(tokenize(text), "<u4")
        result.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return result


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain, texts):
    ids, lengths = encoder.encode([text.encode() for text in texts])
    assert ids.tolist() == [token for text in texts for token in plain(text)]
    assert lengths.tolist() == [len(plain(text)) for text in texts]


def test_word_cache_handles_slot_collisions_and_long_shared_prefixes(
    encoder, plain, monkeypatch
):
    monkeypatch.setattr(tokenizer._WordCache, "SLOTS", 7)
    for seed in (1, 2, 1):
        text = text_of(
            generate_words(seed, 100),
            ["international" * 2 + "x" * seed, "a" + "\x00" * seed, "e" * (22 + seed)],
        )
        assert encoder.encode([text.encode()])[0].tolist() == plain(text)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  words,\n\nor three."
    with pytest.raises(ValueError, match="more than single words"):
        Encoder.load(spark, path, 50256, by_word=True)
    ids, _ = Encoder.load(spark, path, 50256).encode([text.encode()])
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50256]


@pytest.mark.usefixtures("as_on_a_cluster", "in_tiny_batches")
def test_sharded_store_queries_match_reference_sequence(
    spark, encoder, plain, tmp_path
):
    rows = [
        (3 * n - 50, text_of(generate_words(n, n % 30), ["#"] * (n % 2)))
        for n in range(90)
    ]
    store = TokenStore.write(
        make_corpus_df(spark, rows[::-1]),
        encoder,
        str(tmp_path / "store"),
        shard_tokens=100,
    )
    tokens = [
        (doc_id, offset, token)
        for doc_id, text in rows
        for offset, token in enumerate(plain(text))
    ]
    assert (
        len(list(Path(store.path, "shards").glob("*.zstd.parquet")))
        == store.index().count()
        > 16
    )

    positions_df = (
        spark.range(-2, len(tokens) + 2).union(spark.range(5)).toDF("position")
    )
    assert_rows(
        store.access(positions_df),
        [(position, *entry) for position, entry in enumerate(tokens)],
    )
    assert_rows(
        store.occurrences(2),
        [
            (*entry[:2], position)
            for position, entry in enumerate(tokens)
            if entry[2] == 2
        ],
    )
    counts = Counter(token for *_, token in tokens)
    assert_rows(
        store.count([2, 49_000, tokens[9][2]]),
        {(token, counts[token]) for token in (2, tokens[9][2])},
    )
    with pytest.raises(Exception, match="already exists"):
        TokenStore.write(make_corpus_df(spark, rows), encoder, store.path)


def test_handles_edge_case_rows(spark, plain):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "a # b"),
        (9, "a # b"),
        (10, text_of(generate_words(1, 400_000))),
        (None, "last"),
    ]
    assert_rows(
        queries.store_tokens(make_corpus_df(spark, rows)),
        build_expected_index(rows, plain),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert queries.store_tokens(make_corpus_df(spark, [])).isEmpty()


def test_index_matches_reference_on_sample_data(spark, plain, small_dir):
    rows = sorted(
        collect_rows(read_input(spark, small_dir, "documents").select("doc_id", "text"))
    )
    assert_rows(
        queries.stored_tokens(spark, small_dir), build_expected_index(rows, plain)
    )
