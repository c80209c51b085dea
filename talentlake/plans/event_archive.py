"""Merge the event topic into the long-term archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions.times import to_instant, utc_date
from talentlake.session import run_concurrently
from talentlake.sources.parquet import materialize, replace_table
from talentlake.streaming.messages import parse_events

# Among duplicates of an event, the row that sorts first by these columns is kept.
_TIE_BREAK_COLUMNS = ("created_at", "event_type", "repo_name", "actor_login", "source")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per `event_id` with its number of `copies`, preferring archived rows to `from_topic` rows."""
    nulls_last_keys = [
        key
        for name in _TIE_BREAK_COLUMNS
        for key in (F.col(name).isNull(), F.col(name))
    ]
    deduplicated = events.groupBy("event_id").agg(
        F.min(F.struct("from_topic", *nulls_last_keys)).alias("kept"),
        F.count("*").alias("copies"),
    )
    created_at = to_instant("kept.created_at")
    return deduplicated.select(
        "event_id",
        "kept.event_type",
        "kept.repo_name",
        "kept.actor_login",
        created_at.alias("created_at"),
        utc_date(created_at).alias("event_date"),
        "copies",
        "kept.source",
    )


def rewrite_archive(
    archived_events: DataFrame, messages: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Write deduplicated events partitioned by event date and return the new archive.

    Events with an empty ID cannot be deduplicated and are quarantined. Each partition is written to as few files
    as its size allows. `path` must differ from the location `archived_events` is read from.
    """
    topic_events = materialize(parse_events(messages)).withColumn(
        "from_topic", F.lit(True)
    )
    all_events = archived_events.withColumn("from_topic", F.lit(False)).unionByName(
        topic_events
    )
    has_id = F.col("event_id") != ""
    deduplicated = deduplicate_events(all_events.filter(has_id)).hint(
        "rebalance", "event_date"
    )
    new_archive, _ = run_concurrently(
        archived_events.sparkSession,
        lambda: replace_table(deduplicated, path, ["event_date"]),
        lambda: replace_table(all_events.filter(~has_id), quarantine_path),
    )
    return new_archive.select(*deduplicated.columns)
