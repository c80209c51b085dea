"""Event log retention: roll up old partitions into totals while preserving all-time counts."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.functions.times import to_instant, utc_date
from talentlake.operators.shaping import union_all
from talentlake.sources import files
from talentlake.sources.parquet import create_empty_df
from talentlake.sources.tables import VersionedTable, get_batch_path

_GROUP_KEYS = ("event_date", "event_type", "repo_name")
_STORED_EVENTS_SCHEMA = f"{schemas.EVENTS}, batch string, event_date date"
_TOTALS_SCHEMA = "batch string, event_date date, event_type string, repo_name string, event_count bigint"
_DAY_PARTITION_PATTERN = re.compile(r"/batch=([^/]+)/event_date=([^/]+)$")


class EventLog:
    """A log of event deliveries partitioned by batch and UTC date, with totals for expired partitions.

    Totals record the batch and date they cover. Writing them is the commit point for expiring a partition: it is
    never read or counted again, even if its files still exist. Late events arrive in a new batch and therefore
    expire independently. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, archive_path: str, totals_path: str):
        self.spark, self.path = spark, archive_path
        self._totals = VersionedTable(spark, totals_path, _TOTALS_SCHEMA)
        self._made: dict[str, files.OwnedFolder] = {}

    def add(self, events: DataFrame, batch: str) -> None:
        """Write events unchanged under `batch`, skipping the write if that batch is already complete."""
        batch_path = get_batch_path(self.path, batch)
        if files.exists(self.spark, f"{batch_path}/_SUCCESS"):
            return
        if not files.exists(self.spark, batch_path):
            self._made[batch] = files.OwnedFolder(self.spark, batch_path)
        dated_events = events.select(
            *schemas.EVENT_FIELDS,
            utc_date(to_instant("created_at")).alias("event_date"),
        )
        writer = (
            dated_events.hint("rebalance", "event_date")
            .write.mode("overwrite")
            .partitionBy("event_date")
        )
        writer.options(
            **files.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        ).parquet(batch_path)

    def kept(self) -> DataFrame:
        """Return the unexpired events with their `batch` and `event_date`."""
        partition_paths = self._folders()
        return self._read(
            [partition_paths[key] for key in partition_paths.keys() - self._expired()]
        )

    def expire(self, cutoff: date) -> list[str]:
        """Replace events dated before `cutoff` with totals. Events with an unparseable timestamp never expire.

        Expired partitions are deleted only if this instance created them. The paths of any others are returned
        for the storage retention job to delete.
        """
        partition_paths = self._folders()
        expired = self._expired()
        # The partition for unparseable timestamps has a name that sorts after every date.
        to_expire = [
            (batch, day)
            for batch, day in partition_paths.keys() - expired
            if "0" <= day < cutoff.isoformat()
        ]
        if to_expire:
            grouped = self._read([partition_paths[key] for key in to_expire]).groupBy(
                "batch", *_GROUP_KEYS
            )
            self._totals.upsert(
                grouped.agg(F.count("*").alias("event_count")),
                self._totals.next_version(),
            )
        unowned_paths = []
        for batch, day in sorted(partition_paths.keys() & expired.union(to_expire)):
            if batch in self._made:
                self._made[batch].remove_part(f"event_date={day}")
            else:
                unowned_paths.append(partition_paths[batch, day])
        return unowned_paths

    def counts(self) -> DataFrame:
        """Return the `expired_events` and `kept_events` counts per date, event type and repository."""
        expired = self._totals.read().select(
            *_GROUP_KEYS, F.col("event_count").alias("expired_events")
        )
        retained = self.kept().select(*_GROUP_KEYS, F.lit(1).alias("kept_events"))
        sums = [F.sum(name).alias(name) for name in ("expired_events", "kept_events")]
        return union_all([expired, retained]).groupBy(*_GROUP_KEYS).agg(*sums).fillna(0)

    def _folders(self) -> dict[tuple[str, str], str]:
        """Return the partition paths of all completed batches, keyed by batch and date."""
        completed_batches = set(
            files.list_completed_partitions(self.spark, self.path, "batch")
        )
        paths = files.glob_paths(self.spark, f"{self.path}/batch=*/event_date=*")
        partition_paths = {
            _DAY_PARTITION_PATTERN.search(path).groups(): path for path in paths
        }
        return {
            (batch, day): path
            for (batch, day), path in partition_paths.items()
            if batch in completed_batches
        }

    def _expired(self) -> set[tuple[str, str]]:
        """Return the batch and date of every partition covered by the totals."""
        partitions = (
            self._totals.read()
            .select("batch", F.col("event_date").cast("string"))
            .distinct()
        )
        return set(map(tuple, partitions.collect()))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, _STORED_EVENTS_SCHEMA)
        return (
            self.spark.read.schema(_STORED_EVENTS_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
        )
