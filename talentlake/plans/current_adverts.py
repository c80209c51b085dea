"""Maintain one current row per advert, deduplicated across searches and collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.numbers import to_long
from talentlake.operators.ranking import asc_nulls_last, first_per_key
from talentlake.operators.shaping import filter_not_null
from talentlake.plans import advert_pages
from talentlake.plans.silver import convert_jobs
from talentlake.sources.parquet import materialize
from talentlake.sources.tables import VersionedTable

COLUMNS = {
    "advert_id": "bigint",
    "job_title": "string",
    "company": "string",
    "location": "string",
    "category": "string",
    "salary_min": "double",
    "salary_max": "double",
    "contract_type": "string",
    "contract_time": "string",
    "created_at": "timestamp",
    "description": "string",
    "search_country": "string",
    "collection_date": "string",
}


def _clean_adverts(bronze: DataFrame, *keep: str) -> DataFrame:
    adverts_with_id = filter_not_null(
        bronze.withColumn("advert_id", to_long("id")), "advert_id"
    )
    return convert_jobs(
        adverts_with_id, ["advert_id", "description", *advert_pages.SEARCH_TAGS, *keep]
    )


def latest_adverts(bronze: DataFrame) -> DataFrame:
    """Return the latest cleaned row per advert, breaking ties by `search_query`, then the other values, ascending."""
    value_columns = [
        name for name in COLUMNS if name not in ("advert_id", "collection_date")
    ]
    sort_order = [
        F.desc("collection_date"),
        *asc_nulls_last("search_query", *value_columns),
    ]
    return first_per_key(_clean_adverts(bronze), ["advert_id"], sort_order).select(
        *COLUMNS
    )


def get_latest_fetched_adverts(pages: DataFrame) -> DataFrame:
    """Return the latest cleaned row per advert from newly fetched pages."""
    arrival_columns = ["page_id", "list_position"]
    flattened = advert_pages.flatten_adverts(
        advert_pages.explode_adverts(advert_pages.decode(pages)), keep=arrival_columns
    )
    sort_order = [F.desc(name) for name in ("collection_date", *arrival_columns)]
    return first_per_key(
        _clean_adverts(flattened, *arrival_columns), ["advert_id"], sort_order
    ).select(*COLUMNS)


def open_advert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table of current adverts."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())
    return VersionedTable(spark, path, schema, key=["advert_id"])


def merge_adverts(table: VersionedTable, adverts: DataFrame) -> DataFrame:
    """Upsert one row per advert into the table and return each advert's `outcome`.

    The outcome is `inserted`, `updated` or `stale` (older than the stored row). Only inserts and updates are written.
    """
    stored_dates = table.read().select(
        "advert_id", F.col("collection_date").alias("stored_date")
    )
    outcome = (
        F.when(F.col("stored_date").isNull(), "inserted")
        .when(F.col("collection_date") >= F.col("stored_date"), "updated")
        .otherwise("stale")
    )
    classified = materialize(
        adverts.join(stored_dates, "advert_id", "left").withColumn("outcome", outcome)
    )
    table.upsert(classified.filter(F.col("outcome") != "stale"), table.next_version())
    return classified.select("advert_id", "outcome")
