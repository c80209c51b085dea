"""Tests that each corpus pipeline stage takes effect and preserves clean documents."""

from itertools import accumulate

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_preserves_columns,
    generate_words,
    make_corpus_df,
    text_of,
)
from tests.support import assert_rows, collect_rows

LEAKED_WORDS = generate_words(500, 30)


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    make_corpus_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = make_corpus_df(
        spark, [(1, text_of(LEAKED_WORDS))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [
        (n, text_of(generate_words(n, 100, lang)), lang, "web")
        for n, lang in enumerate(("aa", "bb") * 5)
    ]
    clean += [
        (10, text_of(generate_words(10, 100)), None, None),
        (None, text_of(generate_words(11, 100)), "aa", None),
    ]
    unknown_language = [
        (20, None, "aa", "web"),
        (21, "12 34", "aa", "web"),
        (22, "漢字 " * 60, None, "web"),
    ]
    duplicates = [
        clean[0],
        (30, clean[1][1], "bb", "web"),
        (31, clean[2][1] + " more", "aa", "web"),
    ]
    contaminated = [(40, text_of(generate_words(40, 100), LEAKED_WORDS), "aa", "web")]
    data_dir = write_tables(
        spark, tmp_path, clean + unknown_language + duplicates + contaminated
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    documents_df, *filtered_dfs, mixed_df, tokens_df = stage_dfs
    for filtered_df, expected in zip(
        filtered_dfs,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert_preserves_columns(filtered_df, documents_df)
        assert_rows(filtered_df.select("doc_id", "text", "lang", "source"), expected)

    assert_preserves_columns(mixed_df, documents_df)
    assert_rows(mixed_df.groupBy("source").count(), [("web", 14), (None, 4)])
    assert_rows(tokens_df.select("doc_id"), collect_rows(mixed_df.select("doc_id")))
    starts, lengths = zip(*sorted(collect_rows(tokens_df.select("start", "n_tokens"))))
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert_rows(corpus_pipeline.run(spark, data_dir), collect_rows(tokens_df))


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
