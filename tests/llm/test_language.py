"""Tests for language identification against pure-Python n-gram profiles and on held-out documents."""

from collections import Counter

import pytest

from talentlake.inputs import read_input
from talentlake.llm import queries
from talentlake.llm.language import identify_languages, keep_languages, learn_profiles
from tests.llm.corpora import (
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
EXAMPLES = [
    (n, text_of(generate_words(n, 60, lang)).title(), lang)
    for n, lang in enumerate(("aa", "bb", "cc") * 4)
]


def build_ngram_profile(text: str, size: int) -> dict[str, int]:
    padded = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(ngram_counts, key=lambda g: (-ngram_counts[g], len(g), g))[:size]
        )
    }


def test_profile_distances_match_reference_implementation(spark):
    profiles = {
        lang: build_ngram_profile(
            text_of(row[1] for row in EXAMPLES if row[2] == lang), 40
        )
        for *_, lang in EXAMPLES
    }
    rows = [
        (
            n,
            text_of(
                generate_words(n, 9, "aa"),
                ["4,"],
                generate_words(n, n, "bb"),
                generate_words(n, n % 7, "cc"),
            ),
        )
        for n in range(20)
    ]
    expected = []
    for doc_id, text in rows:
        doc_profile = build_ngram_profile(text, 25)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 40
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        expected.append((doc_id, lang, 1 - distance / (40 * len(doc_profile))))
    result_df = identify_languages(
        make_corpus_df(spark, rows),
        learn_profiles(make_corpus_df(spark, EXAMPLES, LABELLED_SCHEMA), 40),
        25,
    )
    assert_rows(result_df.select("doc_id", "language.*"), expected)


def test_handles_edge_case_rows(spark):
    profiles = learn_profiles(
        make_corpus_df(
            spark, [*EXAMPLES, (None, None, "dd"), (50, "qqq", None)], LABELLED_SCHEMA
        )
    )
    mixed_language_text = text_of(
        generate_words(1, 20_000, "aa"), generate_words(1, 90_000, "bb")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "Kalo"),
        (None, "Kalo"),
        (4, mixed_language_text),
        (5, "漢字"),
    ]
    documents_df = make_corpus_df(spark, rows)
    result_df = identify_languages(documents_df, profiles, size=60)
    assert_preserves_columns(result_df, documents_df, "language")
    expected = [
        (1, "und", False),
        (2, "und", False),
        (3, "und", False),
        (4, "bb", True),
        (5, "aa", False),
    ]
    expected += [(None, "aa", True)] * 2
    assert_rows(
        result_df.selectExpr("doc_id", "language.lang", "language.score > 0"), expected
    )
    assert_rows(
        keep_languages(documents_df, profiles).select("doc_id"),
        [(None,), (None,), (4,)],
    )
    assert keep_languages(documents_df, profiles, ["cc"]).isEmpty()


def test_handles_empty_input_and_enforces_max_profile_rows(spark):
    empty_df = make_corpus_df(spark, [], LABELLED_SCHEMA)
    examples_df = make_corpus_df(spark, EXAMPLES, LABELLED_SCHEMA)
    assert identify_languages(empty_df, learn_profiles(examples_df)).isEmpty()
    assert_rows(
        identify_languages(examples_df, learn_profiles(empty_df))
        .select("language.*")
        .distinct(),
        [("und", 0.0)],
    )
    with pytest.raises(ValueError, match="more than 10 rows"):
        identify_languages(
            examples_df, learn_profiles(examples_df), max_profile_rows=10
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = queries.document_languages(spark, sample_dir)
    labelled_df = read_input(spark, sample_dir, "documents").join(
        predictions_df, "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
    mislabelled_df = labelled_df.selectExpr(
        "doc_id", "text", "if(held_out, 'wrong', lang) AS lang"
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        queries.document_languages(spark, str(tmp_path)), collect_rows(predictions_df)
    )
