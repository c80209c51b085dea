"""Tests for the corpus operator CLI."""

import numpy as np

from talentlake.llm import cli, queries
from tests.support import assert_rows, collect_rows


def run(spark, output_path, *cli_args: str):
    cli.execute(
        spark, cli.build_parser().parse_args([*cli_args, "--output", str(output_path)])
    )
    return spark.read.parquet(str(output_path))


def test_writes_query_result_as_parquet(spark, small_dir, tmp_path):
    output_df = run(
        spark, tmp_path / "out", "benchmark-contamination", "--data", small_dir
    )
    assert_rows(
        output_df, collect_rows(queries.benchmark_contamination(spark, small_dir))
    )


def test_counts_tokens_in_binary_files(spark, tmp_path):
    np.array([7, 7, 0, 0], "<u4").tofile(tmp_path / "a.bin")
    options = ("--files", f"{tmp_path}/*.bin", "--end-id", "0", "--dtype", "<u4")
    assert_rows(
        run(spark, tmp_path / "out", "token-counts", *options).select(
            "start", "n_tokens"
        ),
        [(0, 3), (3, 1)],
    )
