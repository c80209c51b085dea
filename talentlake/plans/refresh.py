"""Refresh every layer of a lake in one run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.shaping import prepend_literal_columns, union_all
from talentlake.plans import advert_pages, repository_pages, survey_snapshots
from talentlake.plans.gold import silver_to_gold
from talentlake.plans.lake import Lake
from talentlake.plans.silver import bronze_to_silver
from talentlake.plans.warehouse import load_warehouse
from talentlake.session import run_concurrently
from talentlake.sources import files
from talentlake.sources.csv import write_csv
from talentlake.sources.parquet import Workspace


def _ingest_sources(
    adverts: DataFrame,
    repositories: DataFrame,
    survey_path: str,
    lake: Lake,
    survey_date: str | None,
) -> None:
    """Land all three sources in the raw zone, and write bronze only after all of them succeed."""
    spark = adverts.sparkSession
    with Workspace(spark) as workspace:
        bronze_jobs, *_ = run_concurrently(
            spark,
            lambda: advert_pages.land_pages(adverts, lake.raw, workspace),
            lambda: repository_pages.land_raw(repositories, lake.raw),
            lambda: survey_snapshots.land_delivery(
                spark, survey_path, lake.raw, survey_date
            ),
        )
        run_concurrently(
            spark,
            lambda: write_csv(bronze_jobs, f"{lake.bronze}/jobs"),
            lambda: repository_pages.write_bronze(
                repository_pages.decode(repositories), lake.bronze
            ),
            lambda: survey_snapshots.write_bronze(spark, lake.raw, lake.bronze),
        )


def refresh_lake(
    adverts: DataFrame,
    repositories: DataFrame,
    survey_path: str,
    lake: Lake,
    survey_date: str | None = None,
) -> DataFrame:
    """Write raw, bronze, silver, gold and the warehouse, and report each table's `row_count` by `layer`.

    Each stage reads the previous stage's stored output, and a failure stops all downstream stages. Every stage
    overwrites its output, so a failed run can safely be rerun.
    """
    spark = adverts.sparkSession
    files.require_path(spark, survey_path, "Survey delivery")
    _ingest_sources(adverts, repositories, survey_path, lake, survey_date)
    cleaning_report = bronze_to_silver(spark, lake.bronze, lake.silver)
    gold_counts = silver_to_gold(spark, lake.silver, lake.gold)
    warehouse_counts = load_warehouse(spark, lake.silver, lake.gold, lake.warehouse)

    count_columns = [
        F.col("bronze_rows").alias("bronze"),
        F.col("silver_rows").alias("silver"),
    ]
    bronze_silver_counts = cleaning_report.unpivot(
        "table_name", count_columns, "layer", "row_count"
    )
    report = union_all(
        [
            bronze_silver_counts,
            prepend_literal_columns(gold_counts, layer="gold"),
            prepend_literal_columns(warehouse_counts, layer="warehouse"),
        ]
    )
    return report.select("layer", "table_name", "row_count")
