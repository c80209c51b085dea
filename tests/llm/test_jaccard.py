"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from talentlake.inputs import read_input
from talentlake.llm import corpus, jaccard, queries
from talentlake.llm.segments import ALL_BANDS, Similarity
from talentlake.sources.parquet import Workspace, materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, collect_rows, get_shuffle_row_counts


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {b""}


def brute_force(
    rows: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return words


@pytest.mark.parametrize(
    ("width", "percent", "crowd"), [(1, 80, 1000), (5, 80, 2), (2, 40, 0)]
)
def test_groups_match_brute_force_near_threshold(
    spark, monkeypatch, width, percent, crowd
):
    monkeypatch.setattr(jaccard, "_CROWD", crowd)
    rng, texts = random.Random(width), []
    for group_id in range(70):
        base_words = [
            f"w{group_id}-{pos}"
            for pos in range(rng.choice([2, 5, 8, 15, 17, 30, 33, 64, 70, 130]))
        ]
        max_edits = 1 + len(base_words) * (100 - percent) // (60 * width)
        texts += [
            apply_random_edits(base_words, rng.randint(0, max_edits), rng)
            for _ in range(rng.randint(1, 9))
        ]
    rng.shuffle(texts)
    rows = list(enumerate(map(text_of, texts)))
    result_df = jaccard.near_duplicate_groups(
        make_corpus_df(spark, rows), Similarity(width, percent / 100)
    )
    expected = brute_force(rows, width, percent)
    assert 80 < len({row[2] for row in expected}) < len(rows) - 80
    assert_rows(result_df.select("doc_id", "duplicates.*"), expected)


@pytest.mark.parametrize("crowd", [8, 1000])
def test_deletion_neighbourhoods_find_matches_in_small_vocabulary(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(jaccard, "_CROWD", crowd)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(22)]
    rows = [
        (doc_id, text_of(rng.sample(vocabulary, rng.randint(7, 15))))
        for doc_id in range(500)
    ]
    expected = brute_force(rows, width=1)
    assert 100 < len({row[2] for row in expected}) < 490
    result_df = jaccard.near_duplicate_groups(
        make_corpus_df(spark, rows), Similarity(shingle_words=1)
    )
    assert_rows(result_df.select("doc_id", "duplicates.*"), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts, original_verify = [], jaccard._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    rng = random.Random(1)
    base_words = generate_words(1, 150)
    rows = [
        (0, text_of(base_words)),
        *[
            (n, text_of(apply_random_edits(base_words, 2, rng), [f"end{n}"]))
            for n in range(1, 600)
        ],
    ]
    # Replacing four words puts these texts just below the threshold, so they match neither the group nor each other.
    edit_positions = [
        {start + rng.randrange(25) for start in (5, 40, 75, 110)} for _ in range(300)
    ]
    for outlier_id, positions in enumerate(edit_positions, 600):
        rows.append(
            (
                outlier_id,
                text_of(
                    f"o{outlier_id}" if pos in positions else word
                    for pos, word in enumerate(base_words)
                ),
            )
        )
    result = jaccard.find_similar_texts(make_corpus_df(spark, rows))
    expected = [(0, True, 1), (0, False, 599), *[(n, True, 1) for n in range(600, 900)]]
    assert_rows(result.texts.groupBy("component_id", "leads").count(), expected)
    assert sum(pair_counts) < 10 * len(rows)
    shingles = {doc_id: shingle_set(text, 5) for doc_id, text in rows}
    for a, b, intersection, union in collect_rows(result.links):
        assert (intersection, union) == (
            len(shingles[a] & shingles[b]),
            len(shingles[a] | shingles[b]),
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pruned_texts_and_exact_duplicates_are_not_shuffled(spark, monkeypatch):
    shuffle_row_counts = []
    original_store = Workspace.store

    def store_spy(workspace, df):
        if "text" in df.columns:
            shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", store_spy)
    texts = [text_of(generate_words(seed, 60)) for seed in range(1000)]
    rows = list(
        enumerate([*texts, *[f"{text} more" for text in texts[:10]], *[texts[0]] * 300])
    )
    result_df = jaccard.near_duplicate_groups(materialize(make_corpus_df(spark, rows)))
    assert_rows(
        result_df.select("doc_id", "duplicates.component_id"),
        enumerate([*range(1000), *range(10), *[0] * 300]),
    )
    assert 20 <= sum(shuffle_row_counts) < 200


def get_candidate_ids(documents_df) -> list[int]:
    with Workspace(documents_df.sparkSession) as workspace:
        candidates_df = jaccard._find_candidate_texts(
            documents_df,
            jaccard._summarize_distinct_texts(documents_df, Similarity()),
            Similarity(),
            workspace,
        )
        return sorted(row.first_id for row in candidates_df.collect())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_prefilter_does_not_shuffle_counts_for_non_overlapping_texts(spark, written):
    texts = [text_of(generate_words(seed, 150)) for seed in range(300)]
    documents_df = materialize(
        make_corpus_df(
            spark,
            enumerate([*texts, f"{texts[0]} more", texts[1], texts[1], None, " "]),
        )
    )
    assert get_candidate_ids(documents_df) == [0, 300]
    candidate_key_dfs = [df for df in written if df.columns == ["text_key"]]
    assert (
        0
        < sum(
            row_count
            for keys_df in candidate_key_dfs
            for row_count in get_shuffle_row_counts(keys_df)[:1]
        )
        < len(texts) / 10
    )


def test_prefilter_emits_at_most_two_non_surplus_rows_per_signature_per_batch(spark):
    texts = [text_of(generate_words(1, 150), [f"end{i % 100}"]) for i in range(300)]
    text_indices, signatures, _, _, is_surplus = Similarity().sieve_rows(
        ALL_BANDS, [text.encode() for text in texts]
    )
    assert len(set(text_indices)) == len({texts[i] for i in text_indices}) == 100
    assert max(Counter(signatures[~is_surplus]).values()) == 2
    assert get_candidate_ids(make_corpus_df(spark, enumerate(texts))) == list(
        range(100)
    )


def test_texts_with_colliding_keys_are_not_pruned(spark, monkeypatch):
    monkeypatch.setattr(
        corpus,
        "text_key",
        lambda: F.length(corpus.text_bytes()).cast("bigint").alias("text_key"),
    )
    texts = [text_of(generate_words(1, 150), [suffix]) for suffix in ("one", "two")]
    assert get_candidate_ids(
        make_corpus_df(spark, enumerate([*texts, text_of(generate_words(2, 90))]))
    ) == [0, 1]


def test_duplicates_within_band_are_not_indexed_in_next_band(
    spark, monkeypatch, written
):
    monkeypatch.setattr(Workspace, "free", lambda *_: None)
    texts = [
        text_of([f"w{seed}-{pos}" for pos in range(120)], [suffix])
        for seed in range(20)
        for suffix in "ab"
    ]
    result_df = jaccard.near_duplicate_groups(make_corpus_df(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "duplicates.component_id"),
        [(n, n - n % 2) for n in range(40)],
    )
    (subsets_df,) = [df for df in written if "asked" in df.columns]
    assert subsets_df.agg(F.sum("holders")).first()[0] == len(
        texts
    ) * Similarity().segment_count(7)


def test_longer_text_matches_group_of_shorter_texts_in_lower_band(spark):
    words = [f"w{pos}" for pos in range(140)]
    rows = [(i, text_of(words[:125], [f"end{i}"])) for i in range(1, 6)]
    rows += [(0, text_of(words)), rows[0], (None, rows[1][1]), (7, None)]
    result_df = jaccard.near_duplicate_groups(make_corpus_df(spark, rows).coalesce(1))
    expected = [(doc_id, 0 if text else doc_id) for doc_id, text in rows]
    assert_rows(result_df.select("doc_id", "duplicates.component_id"), expected)


@pytest.fixture
def odd_documents(spark):
    words = generate_words(7, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, None),
        (11, "X"),
        (12, "1\n2  3"),
        (12, "1\n2  3"),
        (None, "x"),
        (None, "y"),
    ]
    rows += [
        (20, "É"),
        (21, "é"),
        (22, text_of(words)),
        (23, text_of(words[:50_000])),
        (24, text_of(words[:30_000])),
    ]
    return make_corpus_df(
        spark, [*rows, (30, "twice over"), (30, "twice over"), (10, None)]
    )


def test_handles_edge_case_rows(odd_documents):
    result_df = jaccard.near_duplicate_groups(odd_documents)
    assert_preserves_columns(result_df, odd_documents, "duplicates")
    expected = [
        (doc_id, doc_id) for doc_id in (*range(7), 10, 10, 20, 21, 22, 24, 30, 30)
    ]
    expected += [(11, 3), (12, 4), (12, 4), (None, 3), (None, None), (23, 22)]
    assert_rows(result_df.select("doc_id", "duplicates.component_id"), expected)


def test_deduplication_keeps_one_row_per_group(odd_documents):
    deduplicated_df = jaccard.drop_near_duplicates(odd_documents)
    assert_preserves_columns(deduplicated_df, odd_documents)
    assert_rows(
        deduplicated_df.select("doc_id"),
        zip([*range(7), 10, 10, 20, 21, 22, 24, 30, None]),
    )


def test_handles_empty_input(spark):
    assert jaccard.near_duplicate_groups(make_corpus_df(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)


def test_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_rows(
        read_input(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_rows(queries.near_duplicates(spark, small_dir), brute_force(rows))
