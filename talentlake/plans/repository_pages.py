"""Ingest repository search responses into raw JSON and bronze, and rebuild bronze from raw."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.functions.json import to_json_record
from talentlake.plans.timeline import get_collection_dates
from talentlake.searches import REPOSITORY_SOURCE
from talentlake.sources import files, raw
from talentlake.sources.csv import write_csv

SEARCH_TAGS = ("search_language", "collection_date")


def decode(pages: DataFrame) -> DataFrame:
    """Return each page's ID, search tags, `failed` flag, non-null `items` and `record_count`."""
    is_failed = ~F.col("http_status").eqNullSafe(200) | F.col("body").isNull()
    items = F.coalesce(F.when(~is_failed, F.array_compact("body.items")), F.array())
    decoded_pages = pages.select(
        "page_id", *SEARCH_TAGS, is_failed.alias("failed"), items.alias("items")
    )
    return decoded_pages.withColumn("record_count", F.size("items"))


def explode_repositories(decoded_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per repository. `page_id` and `list_position` record the arrival order."""
    exploded_df = decoded_pages.select(
        *SEARCH_TAGS, "page_id", F.posexplode("items").alias("list_position", "item")
    )
    return exploded_df.select("item.*", *SEARCH_TAGS, "page_id", "list_position")


def land_raw(pages: DataFrame, raw_dir: str) -> None:
    """Overwrite the pages' dates in raw with one indented JSON document per page, partitioned by date and language."""
    spark = pages.sparkSession
    root = f"{raw_dir}/repositories"
    metadata = F.struct(
        F.lit(REPOSITORY_SOURCE).alias("source"),
        F.col("search_language").alias("language"),
        "collection_date",
        "page_id",
        F.col("record_count").alias("total_items_collected"),
    )
    document = to_json_record(
        F.struct(metadata.alias("metadata"), "items"), pretty="true"
    )
    documents = decode(pages).select(*SEARCH_TAGS, document.alias("value"))
    if files.exists(spark, root):
        # Empty any language partition that an earlier run wrote for the same date but this run does not include.
        existing = spark.read.schema(
            "value string, collection_date string, search_language string"
        ).text(root)
        partitions = (
            existing.filter(F.col("collection_date").isin(get_collection_dates(pages)))
            .drop("value")
            .distinct()
        )
        documents = documents.unionByName(partitions.withColumn("value", F.lit("")))
    raw.land_documents(documents, root, ["search_language"])


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Read raw documents as decoded pages, optionally limited to a date range."""
    root = f"{raw_dir}/repositories"
    return raw.read_documents(
        spark, root, schemas.REPOSITORY_DOCUMENT, first_date, last_date
    ).select(
        "metadata.page_id",
        F.col("metadata.language").alias("search_language"),
        "metadata.collection_date",
        F.col("metadata.total_items_collected").alias("record_count"),
        "items",
    )


def write_bronze(decoded_pages: DataFrame, bronze_dir: str) -> None:
    """Overwrite the bronze `repositories` table. An existing table is left unchanged if the run has no results."""
    path = f"{bronze_dir}/repositories"
    repositories = explode_repositories(decoded_pages)
    if not files.exists(decoded_pages.sparkSession, path) or not repositories.isEmpty():
        write_csv(repositories, path)


def collect_repositories(pages: DataFrame, raw_dir: str, bronze_dir: str) -> None:
    """Land the pages in the raw zone and, once that succeeds, write their repositories to bronze."""
    land_raw(pages, raw_dir)
    write_bronze(decode(pages), bronze_dir)


def replay_raw(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Rebuild bronze from the raw zone alone, and report declared versus actual record counts per search."""
    documents = read_raw(spark, raw_dir, first_date, last_date)
    write_bronze(documents, bronze_dir)
    items = documents.select(
        *SEARCH_TAGS, "record_count", F.posexplode_outer("items").alias("place", "item")
    )
    count_on_first_row = F.when(
        F.coalesce("place", F.lit(0)) == 0, F.col("record_count")
    )
    return items.groupBy("collection_date", "search_language").agg(
        F.sum(count_on_first_row).alias("declared_items"),
        F.count("place").alias("found_items"),
        F.count_distinct("item.id").alias("distinct_ids"),
        F.coalesce(F.sum("item.stargazers_count"), F.lit(0)).alias("total_stars"),
    )
