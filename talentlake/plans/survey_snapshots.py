"""Store each developer survey delivery as a dated snapshot, and publish the latest to bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.functions.times import resolve_collection_date
from talentlake.sources import files
from talentlake.sources.csv import read_csv, write_csv

_SCHEMA = schemas.BRONZE["survey"]


def land_delivery(
    spark: SparkSession,
    delivery_path: str,
    raw_dir: str,
    collection_date: str | None = None,
) -> None:
    """Overwrite the raw partition for `collection_date` (today by default) with a delivered CSV file."""
    date = resolve_collection_date(collection_date)
    files.require_path(spark, delivery_path, "Survey delivery")
    write_csv(
        read_csv(spark, delivery_path, _SCHEMA, as_text=True),
        f"{raw_dir}/survey/collection_date={date}",
    )


def write_bronze(spark: SparkSession, raw_dir: str, bronze_dir: str) -> None:
    """Overwrite the bronze survey table with the delivery that has the latest collection date."""
    latest_date = files.list_completed_partitions(
        spark, f"{raw_dir}/survey", "collection_date"
    )[-1]
    responses = read_csv(
        spark, f"{raw_dir}/survey/collection_date={latest_date}", _SCHEMA, as_text=True
    )
    write_csv(
        responses.withColumn("collection_date", F.lit(latest_date)),
        f"{bronze_dir}/survey",
    )


def ingest_delivery(
    spark: SparkSession,
    delivery_path: str,
    raw_dir: str,
    bronze_dir: str,
    collection_date: str | None = None,
) -> DataFrame:
    """Land a delivery and return the bronze survey table. Backfills of earlier dates are not promoted to bronze."""
    land_delivery(spark, delivery_path, raw_dir, collection_date)
    write_bronze(spark, raw_dir, bronze_dir)
    return read_csv(spark, f"{bronze_dir}/survey", _SCHEMA)
