"""Event pipeline that fans out one topic to an archive, the warehouse event table and two running counts."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentlake import schemas
from talentlake.operators.shaping import union_with_labels
from talentlake.plans.lake import Lake
from talentlake.sources.database import Database
from talentlake.sources.parquet import read_stream
from talentlake.streaming.counts import count_events, open_count_table
from talentlake.streaming.events import append_to_database, archive_events
from talentlake.streaming.outputs import (
    TRIGGER_ONCE,
    append_rows,
    await_all,
    read_appended,
)
from talentlake.streaming.topics import Topic

EVENT_TABLE = "events"

# Maps each count table to its grouping column.
COUNT_TABLES = {"event_type_counts": "event_type", "repository_activity": "repo_name"}


class EventPipeline:
    """A lake's event tables and the streaming queries that populate them.

    Only the archive query reads and parses the topic. The other sinks stream from the archive independently,
    each reading only the columns it needs.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake = spark, lake
        self._archive_path = f"{lake.silver}/events"

    def run(
        self, topic: Topic, database: Database | None = None, every: str | None = None
    ) -> None:
        """Stream to all sinks, and export to `database` if given. If any query fails, all are stopped.

        With `TRIGGER_ONCE`, a single batch is read from the topic and propagated to every sink.
        """
        with ExitStack() as stack:
            queries = []

            def register_query(query: StreamingQuery) -> None:
                queries.append(query)
                stack.callback(query.stop)

            register_query(
                archive_events(topic.read(self.spark), self._archive_path, every).query
            )
            if every in (None, TRIGGER_ONCE):
                await_all(*queries)
                every = None
            events = read_stream(self.spark, self._archive_path, schemas.EVENTS)
            register_query(append_rows(events, self._path(EVENT_TABLE), every).query)
            for name, key in COUNT_TABLES.items():
                export_counts = (
                    partial(database.upsert, table=name, key=key) if database else None
                )
                is_low_cardinality = key == "event_type"
                register_query(
                    count_events(
                        events,
                        key,
                        self._path(name),
                        every,
                        is_low_cardinality,
                        after_batch=export_counts,
                    ).query
                )
            if database:
                register_query(
                    append_to_database(
                        events,
                        database,
                        EVENT_TABLE,
                        self._path("_event_export"),
                        every,
                    )
                )
            await_all(*queries)

    def archive(self) -> DataFrame:
        """Read the silver event archive."""
        return read_appended(self.spark, self._archive_path, schemas.EVENTS)

    def events(self) -> DataFrame:
        """Read the warehouse event table."""
        return read_appended(self.spark, self._path(EVENT_TABLE), schemas.EVENTS)

    def counts(self, name: str) -> DataFrame:
        """Read one of the `COUNT_TABLES` by name."""
        return open_count_table(self.spark, self._path(name), COUNT_TABLES[name]).read()

    def tables(self) -> dict[str, DataFrame]:
        """Return the event table and the count tables, keyed by name."""
        return {
            EVENT_TABLE: self.events(),
            **{name: self.counts(name) for name in COUNT_TABLES},
        }

    def summary(self) -> DataFrame:
        """Return event counts per `sink`, and per `group_name` for count tables. Totals match once sinks catch up."""
        sink_counts = {
            "archive": self.archive().agg(F.count("*").alias("event_count")),
            "event_table": self.events().agg(F.count("*").alias("event_count")),
            "event_types": self.counts("event_type_counts").toDF(
                "group_name", "event_count"
            ),
            "repositories": self.counts("repository_activity").toDF(
                "group_name", "event_count"
            ),
        }
        return union_with_labels(sink_counts, "sink").select(
            "sink", "group_name", "event_count"
        )

    def _path(self, name: str) -> str:
        return f"{self.lake.warehouse}/{name}"
