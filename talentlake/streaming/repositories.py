"""Streaming upserts from API result pages into the repository table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.operators.ranking import first_per_key
from talentlake.operators.shaping import apply_conversions, filter_not_null
from talentlake.plans import repository_pages
from talentlake.plans.silver import REPOSITORY_COLUMNS, get_latest_captures
from talentlake.sources.parquet import read_stream
from talentlake.sources.tables import VersionedTable
from talentlake.streaming.outputs import StreamOutput, for_each_batch

_TRACKED_COLUMNS = {
    name: REPOSITORY_COLUMNS[name]
    for name in ("repository_id", "full_name", "language", "stars", "forks")
}
_RECENCY_COLUMNS = ("collection_date", "page_id", "list_position")


def open_repository_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the repository table, which keeps the most recently collected row per key regardless of write order."""
    schema = """
        repository_id bigint, full_name string, language string, stars int, forks int,
        collection_date string, page_id bigint, list_position int
    """
    return VersionedTable(
        spark,
        path,
        schema,
        ["repository_id"],
        [F.desc_nulls_last(name) for name in _RECENCY_COLUMNS],
    )


def seed_repositories(table: VersionedTable, bronze_df: DataFrame) -> None:
    """Seed the table with each repository's latest bronze snapshot, unless it has already been written to."""
    if table.next_version() == 0:
        latest_snapshots = apply_conversions(
            get_latest_captures(filter_not_null(bronze_df, "id")),
            _TRACKED_COLUMNS,
            ["collection_date"],
        )
        table.replace(
            latest_snapshots.withColumns(
                {"page_id": F.lit(None), "list_position": F.lit(None)}
            ),
            0,
        )


def upsert_page_stream(
    table: VersionedTable, pages_path: str, every: str | None = None, **options: str
) -> StreamOutput:
    """Stream page files from `pages_path` and upsert their repositories into the table."""
    pages = read_stream(table.spark, pages_path, schemas.REPOSITORY_PAGES, **options)
    updates = apply_conversions(
        filter_not_null(
            repository_pages.explode_repositories(repository_pages.decode(pages)), "id"
        ),
        _TRACKED_COLUMNS,
        _RECENCY_COLUMNS,
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        table.upsert(first_per_key(batch_df, table.key, table.prefer), version)

    return StreamOutput(
        for_each_batch(updates, upsert_batch, table.path, every), table.read
    )
