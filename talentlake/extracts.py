"""Extract a lake's history to a directory of input tables for reports and models.

Bronze holds only the latest run, as CSV. Historical reports need every collection but read only a few
columns, so adverts and repositories are rebuilt from the raw zone and stored as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from talentlake import schemas
from talentlake.functions.numbers import to_long
from talentlake.inputs import input_path, read_input
from talentlake.operators.shaping import replace_empty_with_null, row_counts
from talentlake.plans import advert_pages, repository_pages
from talentlake.plans.lake import Lake
from talentlake.plans.warehouse import Warehouse
from talentlake.session import map_concurrently
from talentlake.sources.csv import read_csv
from talentlake.streaming.fanout import EventPipeline


def extract_inputs(
    spark: SparkSession,
    lake: Lake,
    data_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Write the input tables to `data_dir` and return each table's `row_count`. They must not already exist there.

    The date range filters adverts and repositories by collection date. Other tables are extracted in full.
    """
    adverts = advert_pages.bronze_rows(
        advert_pages.read_raw(spark, lake.raw, first_date, last_date)
    )
    snapshots = repository_pages.explode_repositories(
        repository_pages.read_raw(spark, lake.raw, first_date, last_date)
    )
    warehouse = Warehouse(spark, lake.warehouse)
    tables = {
        "job_adverts": replace_empty_with_null(adverts).withColumn("id", to_long("id")),
        "repo_snapshots": replace_empty_with_null(snapshots),
        "survey_responses": read_csv(
            spark, f"{lake.bronze}/survey", schemas.BRONZE["survey"]
        ),
        "warehouse_jobs": warehouse.facts_as_written(),
        "warehouse_members": warehouse.members(),
        "event_log": EventPipeline(spark, lake).archive(),
    }

    def write_input(name: str) -> DataFrame:
        tables[name].write.parquet(input_path(data_dir, name))
        return read_input(spark, data_dir, name)

    return row_counts(map_concurrently(spark, tables, write_input))
