"""Tests that multi-step operators recover from executor loss."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from talentlake.llm import queries
from tests.support import assert_rows, collect_rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, since local mode has no separate executor to kill."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(java_context.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicates,
        queries.cross_entropy_scores,
        queries.source_mix,
        queries.stored_tokens,
    ],
)
def test_results_are_unchanged_by_executor_loss_after_each_write(
    spark, small_dir, monkeypatch, query
):
    expected = collect_rows(query(spark, small_dir))
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer: DataFrameWriter, *args, **options) -> None:
        original_write(writer, *args, **options)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert_rows(query(spark, small_dir), expected)
