"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from talentlake.plans.silver import CLEANERS
from talentlake.session import map_concurrently
from talentlake.sources.parquet import read_table

# Maps each bronze table to its source input table.
BRONZE_INPUTS = {
    "jobs": "job_adverts",
    "repositories": "repo_snapshots",
    "survey": "survey_responses",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name`."""
    return read_table(spark, input_path(data_dir, name))


def read_bronze_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three bronze inputs, keyed by bronze table name."""
    return map_concurrently(
        spark,
        BRONZE_INPUTS,
        lambda name: read_input(spark, data_dir, BRONZE_INPUTS[name]),
    )


def read_cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `jobs`, `repositories` or `survey` input and apply its silver-layer cleaning."""
    return CLEANERS[name](read_input(spark, data_dir, BRONZE_INPUTS[name]))


def read_star_schema(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the fact table and dimension members of the existing warehouse."""
    return read_input(spark, data_dir, "warehouse_jobs"), read_input(
        spark, data_dir, "warehouse_members"
    )
