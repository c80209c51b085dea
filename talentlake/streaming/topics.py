"""File-backed and Kafka topics used as message sources and sinks. Both are read as `schemas.MESSAGES`."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from talentlake import schemas
from talentlake.operators.sequences import number_rows_by_file
from talentlake.session import run_concurrently
from talentlake.sources import files
from talentlake.sources.parquet import create_empty_df, read_stream, create_small_df
from talentlake.streaming.outputs import for_each_batch_with_stream_id, start

# Cap the micro-batch size so that a backlog is processed and checkpointed incrementally.
_MAX_BATCH_MESSAGES = 500_000_000

_END_OFFSETS_SCHEMA = "topic_partition int, next_offset bigint"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. `options`, such as `maxBytesPerTrigger`, are passed to Spark's file source.

    Published messages are hash-partitioned by value into `partitions`, each with contiguous offsets starting at 0.
    The topic supports one publisher at a time and requires a file system with atomic directory renames.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1

    def __post_init__(self):
        if self.partitions < 1:
            raise ValueError("A topic needs at least one partition")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return read_stream(
            spark,
            self.path,
            schemas.MESSAGES,
            recursiveFileLookup="true",
            **self.options,
        )

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        if not files.exists(spark, self.path):
            return create_empty_df(spark, schemas.MESSAGES)
        return spark.read.schema(schemas.MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(
        self, messages: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that writes each `value` exactly once."""
        files.make_folder(messages.sparkSession, self.path)
        return for_each_batch_with_stream_id(
            messages.select("value"), self._append, checkpoint_dir, every
        )

    def _append(self, batch_df: DataFrame, stream_id: int, version: int) -> None:
        """Atomically commit a batch as one directory that also records each partition's next offset."""
        spark = batch_df.sparkSession
        batch_key = f"{stream_id:x}-{version}"
        if files.glob_paths(spark, f"{self.path}/batch=*-{batch_key}"):
            return
        committed_paths = files.glob_paths(spark, f"{self.path}/batch=*")
        start_offsets = (
            dict(
                spark.read.schema(_END_OFFSETS_SCHEMA)
                .parquet(f"{committed_paths[-1]}/_ends/*.parquet")
                .collect()
            )
            if committed_paths
            else {}
        )

        temp_dir = files.OwnedFolder(spark, files.new_folder_path(spark, "scratch"))
        temp_dir.remove_at_exit()
        partitioned_df = batch_df.withColumn(
            "topic_partition",
            F.pmod(F.xxhash64("value"), F.lit(self.partitions)).cast("int"),
        )
        partitioned_df.write.mode("append").partitionBy("topic_partition").parquet(
            temp_dir.path
        )
        partitioned_df = spark.read.schema(partitioned_df.schema).parquet(temp_dir.path)
        with_offsets, end_offsets = number_rows_by_file(
            partitioned_df, "message_offset", F.col("topic_partition"), start_offsets
        )

        staging_dir = files.OwnedFolder(
            spark, f"{self.path}/_unfinished-{uuid.uuid4().hex}"
        )
        staging_dir.remove_at_exit()
        run_concurrently(
            spark,
            lambda: with_offsets.withColumn("sent_at", F.current_timestamp())
            .write.mode("append")
            .parquet(staging_dir.path),
            lambda: create_small_df(
                spark, list(end_offsets.items()), _END_OFFSETS_SCHEMA
            )
            .coalesce(1)
            .write.parquet(f"{staging_dir.path}/_ends"),
        )
        staging_dir.publish_as(f"batch={len(committed_paths):012d}-{batch_key}")
        temp_dir.remove()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with per-partition offsets. Requires the `spark-sql-kafka` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(_MAX_BATCH_MESSAGES),
        }
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name, **defaults
        )
        records = reader.options(**self._connection()).load()
        select_exprs = (
            "partition AS topic_partition",
            "offset AS message_offset",
            "timestamp AS sent_at",
            "value",
        )
        return records.selectExpr(*select_exprs)

    def publish(
        self, messages: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that publishes messages using `writer`."""
        return start(
            messages.sparkSession, self.writer(messages), checkpoint_dir, every
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that sends each `value` without a key, with at-least-once delivery."""
        return (
            messages.select("value")
            .writeStream.format("kafka")
            .options(**self._connection(), topic=self.name)
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(
    address: str, options: Mapping[str, str] | None = None, num_partitions: int = 1
) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, else a `FolderTopic` with `num_partitions`."""
    if not address.startswith("kafka://"):
        return FolderTopic(address, options or {}, num_partitions)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(
            f"A Kafka topic is written kafka://host:port/name, not {address!r}"
        )
    return KafkaTopic(servers, name, options or {})
