"""Streaming jobs that process all available messages in a directory of input tables.

Each job takes `(spark, data_dir)`, writes to a new directory under the session's shared directory, and
returns the final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from talentlake.inputs import input_path, read_cleaned, read_input
from talentlake.plans.lake import Lake
from talentlake.sources.files import new_folder_path
from talentlake.streaming import counts, repositories
from talentlake.streaming.handover import continue_counts
from talentlake.streaming.live import start_live_table
from talentlake.streaming.messages import parse_events, decode_published_events
from talentlake.streaming.outputs import await_all
from talentlake.streaming.topics import FolderTopic


def _open_input_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(input_path(data_dir, "event_messages"))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(_open_input_topic(data_dir).read(spark))


def _run_live_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return start_live_table(
        spark, Lake.fresh(spark), name, _open_input_topic(data_dir)
    ).result()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to the dead-letter table with their rejection reason."""
    return _run_live_table(spark, data_dir, "dead_letters").drop("value")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first delivery of each."""
    return _run_live_table(spark, data_dir, "first_deliveries")


def stream_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time event counts per event type."""
    path = new_folder_path(spark, "event_type_counts")
    return counts.count_events(
        _read_events(spark, data_dir), "event_type", path, few_keys=True
    ).result()


def stream_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time event counts per repository."""
    return counts.count_events(
        _read_events(spark, data_dir),
        "repo_name",
        new_folder_path(spark, "repository_activity"),
    ).result()


def stream_archive_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all-time counts from the event log, then update them from the topic without double counting."""
    archive = read_input(spark, data_dir, "event_log")
    messages = _open_input_topic(data_dir).read(spark)
    return continue_counts(
        archive, messages, Lake.fresh(spark).all_time_counts
    ).result()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per event type, along with the number of late events."""
    return _run_live_table(spark, data_dir, "hourly_counts")


def stream_language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event counts per event type and repository language."""
    repository_lookup = read_cleaned(spark, data_dir, "repositories")
    path = new_folder_path(spark, "language_activity")
    return counts.count_by_language(
        _read_events(spark, data_dir), repository_lookup, path
    ).result()


def stream_busiest_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most active repositories (heavy hitters) with a fixed number of counters."""
    return _run_live_table(spark, data_dir, "busiest_repositories")


def stream_repo_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for repositories with a burst of events in a one-hour sliding window."""
    return _run_live_table(spark, data_dir, "bursts")


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by actor."""
    return _run_live_table(spark, data_dir, "sessions")


def stream_fork_to_pull_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forks followed by a pull request from the same actor within a week."""
    return _run_live_table(spark, data_dir, "answered_forks")


def stream_repository_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the newest captures, and merge in the fetched repository pages."""
    table = repositories.open_repository_table(
        spark, new_folder_path(spark, "current_repositories")
    )
    repositories.seed_repositories(table, read_input(spark, data_dir, "repo_snapshots"))
    return (
        repositories.upsert_page_stream(table, input_path(data_dir, "repo_pages"))
        .result()
        .drop("list_position")
    )
