"""Tests for the k-NN quality classifier against a full sort and on held-out data. Low-quality texts are synthetic."""

import numpy as np
import pytest

from talentlake.inputs import read_input
from talentlake.llm import classifier, queries
from talentlake.llm.classifier import NeighbourModel, fit_neighbours, score_quality
from tests.llm.corpora import (
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
ROWS = [
    (n, text_of(generate_words(n, 80)) if n % 2 else "$$$ ".join(generate_words(n, 80)))
    for n in range(40)
]
LABEL_ROWS = [(n, n % 2) for n in range(40)]


@pytest.mark.parametrize("neighbours", [1, 7, 500])
def test_blockwise_voting_matches_full_sort(monkeypatch, neighbours):
    monkeypatch.setattr(classifier, "_BLOCK_CELLS", 1000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(350, 6)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = NeighbourModel(np.eye(6), vectors[:300], rng.integers(0, 2, 300))
    expected = []
    for similarities in vectors[300:] @ model.vectors.T:
        nearest = [
            n for n in np.argsort(-similarities)[:neighbours] if similarities[n] > 0
        ]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest] ** 4)
        )
    assert model.vote(vectors[300:], neighbours) == pytest.approx(expected, abs=1e-5)


def test_vote_includes_all_tied_neighbours():
    vectors = np.array([[1, 0], [1, 0], [1, 0], [1, 0], [0, 1]], np.float32)
    assert NeighbourModel(np.eye(2), vectors, np.array([1, 0, 0, 0, 1])).vote(
        vectors[:1], 1
    ).tolist() == [0.25]


def test_handles_edge_case_rows(spark):
    labels_df = make_corpus_df(
        spark,
        [*LABEL_ROWS, *LABEL_ROWS[:5], (None, 1), (1, None), (777, 0), (50, 0)],
        LABEL_SCHEMA,
    )
    model = fit_neighbours(
        make_corpus_df(spark, [*ROWS, *ROWS[:5], (None, "x"), (50, None)]), labels_df
    )
    assert len(model.labels) == 41
    low_quality_text = "$$$ ".join(generate_words(98, 50))
    documents_df = make_corpus_df(
        spark,
        [
            (1, None),
            (2, " "),
            (None, low_quality_text),
            (None, low_quality_text),
            (3, text_of(generate_words(99, 100_000))),
        ],
    )
    scored_df = score_quality(documents_df, model, neighbours=5)
    assert_preserves_columns(scored_df, documents_df, "quality")
    assert_rows(
        scored_df.select("doc_id", "quality.score"),
        [(1, 0.0), (2, 0.0), (None, 0.0), (None, 0.0), (3, 1.0)],
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    rows = [*ROWS, *[(0, f"another text under one id {n}") for n in range(30)]]
    labels_df = make_corpus_df(spark, LABEL_ROWS, LABEL_SCHEMA)
    first_model, second_model = (
        fit_neighbours(
            make_corpus_df(spark, rows, tasks=n_partitions), labels_df, max_examples=39
        )
        for n_partitions in (1, 5)
    )
    assert len(first_model.labels) == 39
    assert np.array_equal(first_model.vectors, second_model.vectors)


def test_handles_empty_input(spark):
    model = fit_neighbours(
        make_corpus_df(spark, ROWS), make_corpus_df(spark, [], LABEL_SCHEMA)
    )
    assert_rows(
        score_quality(make_corpus_df(spark, ROWS), model)
        .select("quality.score")
        .distinct(),
        [(0.0,)],
    )
    assert score_quality(make_corpus_df(spark, []), model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = queries.quality_scores(spark, sample_dir)
    labelled_df = scored_df.join(read_input(spark, sample_dir, "labels"), "doc_id")
    positive_rates_df = (
        labelled_df.filter("held_out").groupBy("quality").agg({"predicted": "avg"})
    )
    assert dict(collect_rows(positive_rates_df)) == pytest.approx(
        {0: 0, 1: 1}, abs=0.15
    )
    read_input(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)),
        collect_rows(scored_df),
        tolerance=1e-4,
    )
