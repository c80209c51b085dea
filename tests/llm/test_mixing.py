"""Tests that the source schedule matches a reference sequence and that the data mix meets its targets."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from talentlake.llm import queries
from talentlake.llm.mixing import (
    capped_targets,
    mixed_documents,
    plan_mix,
    source_schedule,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, collect_rows

DOCUMENT_SOURCE_SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    (
        n,
        text_of(generate_words(n, 5 + n % 40)),
        ("big", "big", "big", "small", None)[n % 5],
    )
    for n in range(200)
]
WEIGHTS = {"big": 1, "small": 5, None: 2}


def test_capped_targets_redistributes_excess_iteratively():
    assert capped_targets(
        [10, 40, 1000, 1000, 0], [4, 2, 1, 1, 9], Fraction(400), Fraction(2)
    ) == [20, 80, 150, 150, 0]
    assert capped_targets([10, 20, 5], [1, 1, 0], Fraction(1000), Fraction(2)) == [
        20,
        40,
        0,
    ]


@pytest.mark.parametrize("blocks", [[300, 0, 7, 120, 1], [64], [1], [0], []])
def test_schedule_maps_van_der_corput_sequence_through_cumulative_weights(
    spark, blocks
):
    bits = sum(blocks).bit_length()
    scheduled_counts = Counter()
    expected = []
    for index in range(2**bits):
        reversed_index = int(f"{index:0{bits}b}"[::-1], 2)
        source = next(
            (n for n, bound in enumerate(accumulate(blocks)) if reversed_index < bound),
            None,
        )
        if source is not None:
            expected.append((len(expected), source, scheduled_counts[source]))
            scheduled_counts[source] += 1
            assert all(
                abs(scheduled_counts[n] - len(expected) * size / sum(blocks)) < 3
                for n, size in enumerate(blocks)
            )
    assert_rows(source_schedule(spark, blocks), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_slots_are_full_single_source_blocks_and_meet_targets(spark):
    mix = plan_mix(
        make_corpus_df(spark, ROWS, DOCUMENT_SOURCE_SCHEMA),
        WEIGHTS,
        total_epochs=0.9,
        block_words=16,
    )
    usage = mix.usage.collect()
    pieces_by_slot = defaultdict(list)
    for piece in mix.pieces.collect():
        pieces_by_slot[piece.slot].append(piece)
    assert sorted(pieces_by_slot) == list(range(len(pieces_by_slot)))
    for pieces in pieces_by_slot.values():
        assert len({piece.source for piece in pieces}) == 1
        offsets = sorted(p.slot_offset + n for p in pieces for n in range(p.n_words))
        assert offsets == list(range(len(offsets)))
    assert sum(
        sum(piece.n_words for piece in pieces) != 16
        for pieces in pieces_by_slot.values()
    ) <= len(WEIGHTS)

    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(0.9 * sum(row.size for row in usage))
    assert targets[None] == pytest.approx(2 * targets["big"])
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == int(target)
        epochs = target / source_rows[0].source_size
        assert all(
            int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 2) * row.size
            for row in source_rows
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_pieces(n_partitions: int, seed: int) -> set:
        return set(
            collect_rows(
                plan_mix(
                    make_corpus_df(
                        spark, ROWS + ROWS[:9], DOCUMENT_SOURCE_SCHEMA, n_partitions
                    ),
                    WEIGHTS,
                    seed=seed,
                ).pieces
            )
        )

    assert collect_pieces(1, 0) == collect_pieces(7, 0) != collect_pieces(7, 1)


def test_edge_case_rows_are_repeated_as_often_as_sampled(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b  c d", None)
    ] * 3
    rows += [(20, None, "wordless"), (21, "unused", "unweighted")]
    documents_df = make_corpus_df(spark, rows, DOCUMENT_SOURCE_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    mix = plan_mix(
        documents_df, {"odd": 100, None: 1, "wordless": 1}, total_epochs=1.55
    )
    assert mix.usage.count() == len(rows)
    mixed_df = mixed_documents(documents_df, mix)
    assert_preserves_columns(mixed_df, documents_df)
    upsampled_rows = [
        (n, text, len(text)) for n, text in enumerate(EDGE_CASE_TEXTS) if n > 2
    ] * 2
    assert_rows(
        mixed_df.select("doc_id", "text", "n_chars"),
        [*upsampled_rows, *[(None, "a b  c d", 8)] * 3, (None, "a b  c", 6)],
    )


def test_rows_differing_only_in_non_key_columns_yield_identical_copies(spark):
    rows = [(1, "a b", "web", "aa"), (1, "a b", "web", "bb")]
    documents_df = make_corpus_df(spark, rows, f"{DOCUMENT_SOURCE_SCHEMA}, lang string")
    mixed_df = mixed_documents(documents_df, plan_mix(documents_df, {"web": 1}))
    assert collect_rows(mixed_df.select("doc_id", "text", "source", "lang")) in (
        [row] * 2 for row in rows
    )


def test_handles_empty_input_and_enforces_max_sources(spark):
    empty_df = make_corpus_df(spark, [], DOCUMENT_SOURCE_SCHEMA)
    assert mixed_documents(empty_df, plan_mix(empty_df, WEIGHTS)).isEmpty()
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(
            make_corpus_df(spark, ROWS, DOCUMENT_SOURCE_SCHEMA), WEIGHTS, max_sources=2
        )


def test_default_mix_meets_targets_on_sample_data(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights, capped = {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))
    }, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[n] for n in sizes if n not in capped
        )
        newly_capped = {
            n: 2 * sizes[n]
            for n in sizes
            if n not in capped and words_per_weight * weights[n] > 2 * sizes[n]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(
            capped.get(row.source, words_per_weight * weights[row.source])
        )
        assert 0 <= row.target - sampled_sizes[row.source] < 1
        assert row.taken <= 2 * row.size
