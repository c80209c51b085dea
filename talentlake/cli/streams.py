"""Streaming commands that read from a topic or directory. Each resumes from its last checkpoint."""

from argparse import Namespace

from pyspark.sql import SparkSession

from talentlake import schemas
from talentlake.cli.options import CommandRegistry
from talentlake.sources import files
from talentlake.sources.csv import read_csv
from talentlake.sources.database import Database
from talentlake.sources.parquet import read_table
from talentlake.streaming import repositories
from talentlake.streaming.events import poll_to_archive, publish
from talentlake.streaming.fanout import EventPipeline
from talentlake.streaming.handover import continue_counts
from talentlake.streaming.live import start_live_table
from talentlake.streaming.outputs import await_all
from talentlake.streaming.topics import Topic, open_topic

commands = CommandRegistry()


def _topic(args: Namespace) -> Topic:
    return open_topic(
        args.topic, dict(args.topic_option), getattr(args, "partitions", 1)
    )


@commands.add(
    "--polled", "--topic", "--topic-option", "--partitions", "--progress", "--every"
)
def publish_events(spark: SparkSession, args: Namespace) -> None:
    """Publish polled events to the topic, one flat JSON message each."""
    await_all(publish(spark, args.polled, _topic(args), args.progress, args.every))


@commands.add(
    "--polled", "--topic", "--topic-option", "--partitions", "--archive", "--every"
)
def relay_events(spark: SparkSession, args: Namespace) -> None:
    """Publish polled events, and archive the topic with each event's partition and offset."""
    poll_to_archive(spark, args.polled, _topic(args), args.archive, args.every)


@commands.add("--event-log", "--topic", "--topic-option", "--lake", "--every")
def count_all_time(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap event counts from a historical log, update them from the topic, and publish them as plain Parquet.

    Events present in both the log and the topic are counted once.
    """
    archive = read_table(spark, args.event_log)
    messages = _topic(args).read(spark)
    await_all(
        continue_counts(archive, messages, args.lake.all_time_counts, args.every).query
    )


@commands.add("--topic", "--topic-option", "--lake", "--every")
def stream_events(spark: SparkSession, args: Namespace) -> None:
    """Stream events to the archive, the event table and the running counts.

    If spark.talentlake.jdbc.url is set, the last two are also written to that database. Any failure stops all sinks.
    """
    EventPipeline(spark, args.lake).run(
        _topic(args), Database.from_settings(spark), args.every
    )


@commands.add("table", "--topic", "--topic-option", "--lake", "--every")
def follow_events(spark: SparkSession, args: Namespace) -> None:
    """Update a live table, such as sessions or bursts, from the topic.

    The table can be read through the view of the same name, even while this command is running.
    """
    await_all(
        start_live_table(spark, args.lake, args.table, _topic(args), args.every).query
    )


@commands.add("--repository-pages", "--lake", "--every")
def follow_repositories(spark: SparkSession, args: Namespace) -> None:
    """Upsert into the current repositories table as page files arrive.

    A new table is seeded from the lake's bronze repositories, if any exist.
    """
    table = repositories.open_repository_table(spark, args.lake.current_repositories)
    bronze_path = f"{args.lake.bronze}/repositories"
    if files.exists(spark, bronze_path):
        repositories.seed_repositories(
            table, read_csv(spark, bronze_path, schemas.BRONZE["repositories"])
        )
    await_all(
        repositories.upsert_page_stream(table, args.repository_pages, args.every).query
    )
