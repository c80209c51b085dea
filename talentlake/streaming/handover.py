"""All-time event counts, bootstrapped from an archive and updated from a topic whose first messages overlap it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.joins import lookup
from talentlake.operators.shaping import union_with_labels
from talentlake.session import run_concurrently, map_concurrently
from talentlake.sources.parquet import cached, read_table, replace_table
from talentlake.sources.tables import BatchedTable, VersionedTable
from talentlake.streaming.messages import parse_events
from talentlake.streaming.outputs import StreamOutput, for_each_batch

# Maps each published table to its grouping column.
RANKINGS = {"event_types": "event_type", "repositories": "repo_name"}

_COUNT_COLUMNS = ("archived_count", "overlap_count", "event_count")
_SCHEMA = "ranking string, group_name string, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


def _expand_by_ranking(events: DataFrame, *increments) -> DataFrame:
    """Unpivot to one row per event and ranking, with an increment for each of the `_COUNT_COLUMNS`."""
    increments_df = events.withColumns(
        {
            name: F.lit(value).cast("bigint")
            for name, value in zip(_COUNT_COLUMNS, increments)
        }
    )
    group_columns = [F.col(field).alias(name) for name, field in RANKINGS.items()]
    return increments_df.unpivot(
        list(_COUNT_COLUMNS), group_columns, "ranking", "group_name"
    )


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("ranking", "group_name").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Return the union of both published tables, with the table name in `ranking`."""
    return union_with_labels(
        {name: read_table(spark, f"{path}/{name}") for name in RANKINGS}, "ranking"
    )


def continue_counts(
    archive: DataFrame, messages: DataFrame, path: str, every: str | None = None
) -> StreamOutput:
    """Maintain `event_types` and `repositories` under `path` as plain Parquet tables with one row per group.

    The first run counts the archive and stores its event IDs; the archive is never read again. A message with a
    non-empty ID found in the archive increments `overlap_count`. Any other increments `event_count`, which starts
    at the group's `archived_count`. The published tables are copies of the versioned running totals, so an
    interrupted publish loses no data.
    """
    spark = messages.sparkSession
    event_id = F.col("event_id")
    totals_table = VersionedTable(spark, f"{path}/state/totals", _SCHEMA)
    archived_ids_table = BatchedTable(
        spark, f"{path}/state/archived_ids", "event_id string"
    )

    def publish_totals(totals_df: DataFrame) -> None:
        def write_ranking(name: str) -> None:
            replace_table(
                totals_df.filter(F.col("ranking") == name).drop("ranking"),
                f"{path}/{name}",
            )

        map_concurrently(spark, RANKINGS, write_ranking)

    def bootstrap_totals() -> None:
        if totals_table.next_version() == 0:
            totals_table.replace(_sum_counts(_expand_by_ranking(archive, 1, 0, 1)), 0)
        publish_totals(totals_table.read())

    def write_batch(batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            # Archived IDs are sorted, so this range filter skips all their files once the topic has moved past them.
            in_range = event_id.between(
                *batch_df.filter(event_id != "")
                .agg(F.min(event_id), F.max(event_id))
                .first()
            )
            flagged_df = lookup(
                batch_df,
                archived_ids_table.read()
                .filter(in_range)
                .withColumn("known", F.lit(True)),
                ["event_id"],
            )
            increments = _expand_by_ranking(
                flagged_df, 0, F.col("known").isNotNull(), F.col("known").isNull()
            )
            publish_totals(
                totals_table.replace(
                    _sum_counts(
                        increments.unionByName(totals_table.read(before=version))
                    ),
                    version,
                )
            )

    archived_ids = (
        archive.select(event_id).filter(event_id != "").distinct().orderBy(event_id)
    )
    run_concurrently(
        spark, bootstrap_totals, lambda: archived_ids_table.add(archived_ids, "start")
    )
    events = parse_events(messages).select(event_id, *RANKINGS.values())
    return StreamOutput(
        for_each_batch(events, write_batch, path, every),
        lambda: read_published(spark, path),
    )
