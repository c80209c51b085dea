"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from talentlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, get_final_plan

ITEM_SCHEMA = "item_id bigint, text string"

parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [2**20, -1], ids=["broadcast", "shuffled"]
)


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if words[start:end] in ngram_index:
                    matched_positions.update(range(start, end))
                    matched_ids |= ngram_index[words[start:end]]
        item_ids = sorted(map(str, matched_ids - {None}))
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                item_ids,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], items: list[tuple], limit: int
) -> None:
    documents_df = make_corpus_df(spark, rows)
    result_df = find_contamination(
        documents_df,
        make_corpus_df(spark, items, ITEM_SCHEMA),
        max_broadcast_bytes=limit,
    )
    assert_preserves_columns(result_df, documents_df, "contamination")
    assert_rows(
        result_df.select("doc_id", "contamination.*").drop("spans"),
        brute_force(rows, items),
    )


@parametrize_join_strategies
def test_handles_partial_matches_with_two_word_vocabulary(spark, limit):
    rng = random.Random(2)
    items = [
        (item_id, text_of(rng.choices("ab", k=size)))
        for item_id, size in enumerate([*range(7, 20), 40, 40])
    ]
    rows = [
        (doc_id, text_of(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, items, limit)


@parametrize_join_strategies
def test_handles_edge_case_rows_and_varying_item_lengths(spark, limit):
    passages = {
        size: [f"s{size}w{pos}" for pos in range(size)] for size in range(1, 16)
    }
    items = [(size, text_of(words)) for size, words in passages.items()]
    items += [
        (3, "s1w0"),
        (3, "s1w0"),
        (100, "S1W0!"),
        (None, "nameless"),
        (101, None),
        (102, "?!"),
        (103, "É"),
    ]
    rows = [
        (size, "-".join(["x", *words, "y"]).upper()) for size, words in passages.items()
    ]
    rows += [(size, text_of(words[1:])) for size, words in passages.items()]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "nameless"),
        (None, "nameless"),
        (50, "é"),
    ]
    rows += [
        (60 + extra, text_of(passages[13], generate_words(1, 247 + extra)))
        for extra in (0, 1)
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (70, text_of(generate_words(2, 30_000), passages[14]))],
        items,
        limit,
    )


@parametrize_join_strategies
def test_handles_empty_input(spark, limit):
    assert_matches_brute_force(spark, [(1, "some words")], [], limit)
    assert_matches_brute_force(spark, [], [(1, "some words")], limit)


def test_reports_word_spans_and_drops_contaminated_rows(spark):
    documents_df = make_corpus_df(spark, [(1, "a b c a b d a b"), (2, "b a")])
    benchmark_df = make_corpus_df(spark, [(1, "a b"), (2, "d")], ITEM_SCHEMA)
    spans = (
        find_contamination(documents_df, benchmark_df)
        .filter("doc_id = 1")
        .first()
        .contamination.spans
    )
    assert list(map(tuple, spans)) == [(0, 2), (3, 8)]
    assert_rows(drop_contaminated(documents_df, benchmark_df).select("doc_id"), [(2,)])


def test_small_benchmark_avoids_corpus_shuffle(spark, small_dir):
    documents_df, benchmark_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_final_plan(drop_contaminated(documents_df, benchmark_df))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("measure_texts(") == 1
