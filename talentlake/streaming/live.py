"""Registry of live tables. Each is maintained by its own streaming query and can be read while the query runs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from talentlake import schemas
from talentlake.plans.lake import Lake
from talentlake.sources.parquet import read_table
from talentlake.sources.tables import VersionedTable
from talentlake.streaming import counts, events, patterns
from talentlake.streaming.messages import parse_events
from talentlake.streaming.outputs import StreamOutput, read_appended
from talentlake.streaming.topics import Topic

# Starts a stream, given the messages, the lake, the table path and the trigger interval.
_StartStreamFn = Callable[[DataFrame, Lake, str, str | None], StreamOutput]
_ReadTableFn = Callable[[SparkSession, str], DataFrame]


class LiveTable(NamedTuple):
    """The functions that start a live table's stream and read the table from its path."""

    start: _StartStreamFn
    read: _ReadTableFn


def _make_stream_starter(
    job: Callable[[DataFrame, str, str | None], StreamOutput],
) -> _StartStreamFn:
    return lambda messages, _, path, every: job(messages, path, every)


def _make_table_reader(
    table: Callable[[SparkSession, str], VersionedTable | events.FirstDeliveries],
) -> _ReadTableFn:
    return lambda spark, path: table(spark, path).read()


def _read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return read_appended(spark, path, schemas.DEAD_LETTERS)


def _track_heavy_hitters(
    messages: DataFrame, _: Lake, path: str, every: str | None
) -> StreamOutput:
    return counts.track_heavy_hitters(parse_events(messages), path, every)


def _count_by_language(
    messages: DataFrame, lake: Lake, path: str, every: str | None
) -> StreamOutput:
    repositories = read_table(messages.sparkSession, f"{lake.silver}/repositories")
    return counts.count_by_language(parse_events(messages), repositories, path, every)


LIVE_TABLES = {
    "dead_letters": LiveTable(
        _make_stream_starter(events.quarantine_messages), _read_dead_letters
    ),
    "first_deliveries": LiveTable(
        _make_stream_starter(events.keep_first_deliveries),
        _make_table_reader(events.FirstDeliveries),
    ),
    "hourly_counts": LiveTable(
        _make_stream_starter(counts.count_hourly),
        _make_table_reader(counts.hourly_table),
    ),
    "language_activity": LiveTable(
        _count_by_language, _make_table_reader(counts.language_table)
    ),
    "busiest_repositories": LiveTable(_track_heavy_hitters, counts.read_busiest),
    "bursts": LiveTable(
        _make_stream_starter(patterns.track_bursts),
        _make_table_reader(patterns.alert_table),
    ),
    "sessions": LiveTable(
        _make_stream_starter(patterns.track_sessions),
        _make_table_reader(patterns.session_table),
    ),
    "answered_forks": LiveTable(
        _make_stream_starter(patterns.track_answered_forks),
        _make_table_reader(patterns.answer_table),
    ),
}


def start_live_table(
    spark: SparkSession, lake: Lake, name: str, topic: Topic, every: str | None = None
) -> StreamOutput:
    """Start or resume the streaming query for one of the `LIVE_TABLES`."""
    return LIVE_TABLES[name].start(
        topic.read(spark), lake, f"{lake.live}/{name}", every
    )


def read_live(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Read one of the `LIVE_TABLES` as of its last committed micro-batch."""
    return LIVE_TABLES[name].read(spark, f"{lake.live}/{name}")
