"""Helpers for starting streaming writes and awaiting their termination.

Each sink stores its checkpoint inside its output directory, so data and checkpoint are moved or deleted together.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from talentlake.session import TIMESTAMP_PUSHDOWN_SETTINGS, configured
from talentlake.sources import files
from talentlake.sources.parquet import create_empty_df

# Use RocksDB to keep state that grows with key cardinality on executor disks instead of the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.25

# Pass instead of a trigger interval to run one batch, up to the source's rate limits, without draining the backlog.
TRIGGER_ONCE = "once"
_SINGLE_BATCH_INTERVAL = "3650000 days"

# A query copies the session config at startup, so queries with different settings must start one at a time.
_START_LOCK = Lock()

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamOutput:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        await_all(self.query)
        return self.read()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging progress. If one fails, stop the others and raise its error."""
    last_logged_batch_ids: dict[str, int] = {}
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if _log.isEnabledFor(logging.INFO):
                for query in queries:
                    _log_new_batch(query, last_logged_batch_ids)
    finally:
        for query in queries:
            query.stop()


def _log_new_batch(
    query: StreamingQuery, last_logged_batch_ids: dict[str, int]
) -> None:
    """Log the query's latest micro-batch unless it is empty or already logged."""
    progress = query.lastProgress
    if (
        progress is not None
        and progress.numInputRows
        and last_logged_batch_ids.get(query.name) != progress.batchId
    ):
        last_logged_batch_ids[query.name] = progress.batchId
        seconds = progress.batchDuration / 1000
        _log.info(
            "%s: batch %d took %d rows in %.1f s",
            query.name,
            progress.batchId,
            progress.numInputRows,
            seconds,
        )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    base_dir: str,
    every: str | None,
    state_on_disk: bool = True,
) -> StreamingQuery:
    """Start a streaming query named after `base_dir` and checkpointed under it.

    `every` is a processing-time interval, `TRIGGER_ONCE`, or None to process all available data and stop.
    Disable `state_on_disk` only if the state stays small.
    """
    interval = _SINGLE_BATCH_INTERVAL if every == TRIGGER_ONCE else every
    trigger = {"availableNow": True} if every is None else {"processingTime": interval}
    defaults = TIMESTAMP_PUSHDOWN_SETTINGS | (
        _ROCKSDB_STATE_SETTINGS if state_on_disk else {}
    )
    if spark.sparkContext.master.startswith("local"):
        # Spark's default of 200 state store partitions would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK, configured(spark, defaults):
        query = writer.trigger(**trigger).start(
            queryName=base_dir, checkpointLocation=f"{base_dir}/_progress"
        )
    if every == TRIGGER_ONCE:
        _stop_when_idle(query)
    return query


def _stop_when_idle(query: StreamingQuery) -> None:
    try:
        while not query.awaitTermination(_POLL_SECONDS / 10) and not query.status[
            "message"
        ].startswith("Waiting for"):
            pass
    finally:
        query.stop()


def append_rows(stream_df: DataFrame, path: str, every: str | None) -> StreamOutput:
    """Append a stream to a Parquet table with exactly-once semantics."""
    spark = stream_df.sparkSession
    query = start(
        spark, stream_df.writeStream.format("parquet").option("path", path), path, every
    )
    return StreamOutput(query, lambda: read_appended(spark, path, stream_df.schema))


def read_appended(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `append_rows`, or return an empty DataFrame if `path` does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    base_dir: str,
    every: str | None,
    output_mode: str = "append",
    state_on_disk: bool = True,
) -> StreamingQuery:
    """Call `write_batch(batch_df, version)` for each micro-batch. The last batch may be replayed after a crash.

    Versions start at 1; version 0 is reserved for a table's initial load.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1)
    )
    return start(stream_df.sparkSession, writer, base_dir, every, state_on_disk)


def get_stream_id(query: StreamingQuery) -> int:
    """Return the query's persistent ID as an integer that any database can index."""
    return uuid.UUID(query.id).int % 2**62


def for_each_batch_with_stream_id(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int, int], object],
    base_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Call `write_batch(batch_df, stream_id, version)` for each micro-batch, for sinks shared by multiple streams.

    Each stream's versions start at 1. Its ID is stored in the checkpoint, so both have the same lifetime.
    """

    def write_with_stream_id(batch_df: DataFrame, version: int) -> None:
        (query,) = [
            active
            for active in stream_df.sparkSession.streams.active
            if active.name == base_dir
        ]
        write_batch(batch_df, get_stream_id(query), version)

    return for_each_batch(stream_df, write_with_stream_id, base_dir, every)
