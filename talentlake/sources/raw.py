"""Read and write the raw zone, which stores JSON documents partitioned by collection date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.times import resolve_collection_date
from talentlake.sources import files

# Delimit documents with a blank line, so a file can hold many, even pretty-printed, and remain splittable.
DOCUMENT_SEPARATOR = "\n\n"


def land_documents(
    documents: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the JSON text in `value`, partitioned by `collection_date` and the `partition_by` columns.

    Uses dynamic partition overwrite, so only partitions that receive rows are replaced.
    """
    partition_columns = ["collection_date", *partition_by]
    rebalanced_df = documents.select("value", *partition_columns).hint(
        "rebalance", *partition_columns
    )
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_columns).text(root, lineSep=DOCUMENT_SEPARATOR)


def read_documents(
    spark: SparkSession,
    root: str,
    schema: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Read one row per document, scanning only the partitions from `start_date` to `end_date` inclusive.

    A malformed document fails the read, since skipping it would silently lose records. An empty date range
    also raises an error, because it is far more likely to be a mistake than intentional.
    """
    files.require_path(spark, root, "Raw zone")
    reader = spark.read.schema(f"{schema}, collection_date string")
    documents = reader.json(root, lineSep=DOCUMENT_SEPARATOR, mode="FAILFAST")
    if start_date is not None:
        documents = documents.filter(
            F.col("collection_date") >= resolve_collection_date(start_date)
        )
    if end_date is not None:
        documents = documents.filter(
            F.col("collection_date") <= resolve_collection_date(end_date)
        )
    if (start_date or end_date) and documents.isEmpty():
        raise ValueError(
            f"{root} holds nothing from {start_date or 'its start'} to {end_date or 'its end'}"
        )
    return documents
