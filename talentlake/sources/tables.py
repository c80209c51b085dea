"""Parquet tables that are updated incrementally, one batch at a time.

Each batch is written to its own directory and is committed only once Spark writes its `_SUCCESS` marker. An
interrupted job therefore leaves the previous table state readable, and replaying a batch is idempotent. Each
table supports one writer at a time.
"""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlake.operators.ranking import first_per_key
from talentlake.sources import files
from talentlake.sources.parquet import create_empty_df, replace_table

_PARTITION_COLUMN = "_part"


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match `schema`. Fails on a missing column or a string-to-numeric cast."""
    target_schema = StructType.fromDDL(schema)
    return df.select(*target_schema.names).to(target_schema)


def _write_folder(
    df: DataFrame, path: str, schema: str, part: Column | None = None
) -> None:
    """Overwrite the directory at `path` with `df`, partitioned by the `part` expression if given."""
    df = _conform_to_schema(df, schema)
    partition_by = None
    if part is not None:
        df = df.withColumn("part", part).hint("rebalance", "part")
        partition_by = "part"
    df.write.mode("overwrite").options(
        **files.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    ).parquet(path, partitionBy=partition_by)


def _read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else create_empty_df(spark, schema)
    )


def get_batch_path(path: str, batch: str) -> str:
    """Validate the batch name and return its directory within the table at `path`."""
    if not re.fullmatch(r"[\w-]+", batch):
        raise ValueError(
            f"A batch is named with letters, digits, '_' and '-', not {batch!r}"
        )
    return f"{path}/batch={batch}"


class BatchedTable:
    """An append-only table of named batches. Any Parquet reader sees it as partitioned by `batch`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return files.list_completed_partitions(self.spark, self.path, "batch")

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_names = self.batches() if batches is None else batches
        return _read_folders(
            self.spark, [self._folder(name) for name in batch_names], self.schema
        )

    def add(self, df: DataFrame, batch: str) -> DataFrame:
        """Write `df` as `batch` unless that batch is already committed, and return the stored batch."""
        if not files.exists(self.spark, f"{self._folder(batch)}/_SUCCESS"):
            _write_folder(df, self._folder(batch), self.schema)
        return self.read([batch])

    def reset(self) -> None:
        """Truncate the table if it exists."""
        if files.exists(self.spark, self.path):
            replace_table(
                create_empty_df(self.spark, f"{self.schema}, batch string"),
                self.path,
                ["batch"],
            )

    def _folder(self, batch: str) -> str:
        return get_batch_path(self.path, batch)


class _VersionRange(NamedTuple):
    """The inclusive range of versions merged into one directory. A range starting at 0 is a full snapshot."""

    first: int
    last: int


class VersionedTable:
    """A merge-on-read table with one row per key, maintained by versioned upserts.

    An upsert writes only the changed rows. Reads deduplicate by key, ordering by `prefer` and then by latest
    version; a table without a key keeps every row. Filters on key columns are pushed down to the file scan.
    Rewriting a version overwrites it, so replaying a micro-batch is idempotent.

    A read merges at most `compact_after` directories. Beyond that, the newer directories are compacted into one.

    `part` is an integer partition expression, such as a day, that enables partition pruning. A read that
    includes one version of a key must also include the partitions containing its later versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        prefer: Sequence[Column] = (),
        compact_after: int = 32,
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.prefer = prefer
        self.compact_after = compact_after
        self.part = part
        self._stored_schema = (
            f"{schema}, _version bigint, _removed boolean"
            + f", {_PARTITION_COLUMN} bigint" * (part is not None)
        )
        self._made: dict[_VersionRange, files.OwnedFolder] = {}

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has never been written."""
        return max((span.last for span in self._stored()), default=-1) + 1

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding version `before`, optionally only for partitions `parts`."""
        return _drop_tombstones(self._merged(self._in_use(before), parts))

    def replace(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` as a full snapshot of the table and return the written rows."""
        written_df = self._write(self._stamped(df, version), _VersionRange(0, version))
        self._remove_own_unused()
        return written_df

    def upsert(
        self, df: DataFrame, version: int, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, delete the keys in `removed`, and return the written rows. Keys in `df` must be unique."""
        changes = self._stamped(df, version)
        if removed is not None:
            tombstones = self._stamped(removed, version, removed=True).drop(
                *set(removed.columns) - set(self.key)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written_df = self._write(changes, _VersionRange(version, version))
        self._compact()
        return written_df

    def unused_folders(self) -> list[str]:
        """Return the directories not needed by the current or previous version, for a retention job to expire.

        A writer deletes only the versions it created, so every restart leaves a few stale directories behind.
        """
        return [self._folder(span) for span in self._unused()]

    def _compact(self) -> None:
        """Compact once there are too many directories, skipping old ones larger than all newer ones combined.

        A directory is rewritten only once an equal volume of newer data has arrived, limiting write amplification.
        """
        spans = self._in_use()
        if len(spans) <= self.compact_after:
            return
        sizes = [files.size(self.spark, self._folder(span)) for span in spans]
        start_index = 0
        while start_index < len(spans) - 2 and sizes[start_index] > sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        merged_df = self._merged(spans[start_index:])
        if start_index:
            self._write(
                merged_df, _VersionRange(spans[start_index].first, spans[-1].last)
            )
        else:
            self._write(
                merged_df.filter(~F.col("_removed")), _VersionRange(0, spans[-1].last)
            )
        self._remove_own_unused()

    def _stored(self) -> list[_VersionRange]:
        """Return all committed version ranges, oldest first. A compacted range sorts after those it covers."""
        partition_values = files.list_completed_partitions(
            self.spark, self.path, "version"
        )
        spans = [
            _VersionRange(*map(int, value.split("-"))) for value in partition_values
        ]
        return sorted(spans, key=lambda span: (span.last, -span.first))

    def _in_use(self, before: int | None = None) -> list[_VersionRange]:
        """Return the version ranges that are not superseded by a later one."""
        active_spans: list[_VersionRange] = []
        for span in self._stored():
            if before is None or span.last < before:
                active_spans = [
                    *(earlier for earlier in active_spans if earlier.last < span.first),
                    span,
                ]
        return active_spans

    def _unused(self) -> list[_VersionRange]:
        # Retain the previous version's directories for in-flight reads and batch replay.
        latest_version = self.next_version() - 1
        retained_spans = self._in_use(before=latest_version)
        return [
            span
            for span in self._stored()
            if span.last < latest_version and span not in retained_spans
        ]

    def _remove_own_unused(self) -> None:
        for span in self._made.keys() & self._unused():
            self._made.pop(span).remove()

    def _stamped(self, df: DataFrame, version: int, removed: bool = False) -> DataFrame:
        versioned_df = df.withColumns(
            {"_version": F.lit(version), "_removed": F.lit(removed)}
        )
        return (
            versioned_df
            if self.part is None
            else versioned_df.withColumn(_PARTITION_COLUMN, self.part)
        )

    def _merged(
        self, spans: Sequence[_VersionRange], parts: Collection[int] | None = None
    ) -> DataFrame:
        paths = [self._folder(span) for span in spans]
        if parts is not None:
            partition_values = ",".join(map(str, parts))
            paths = [
                part_path
                for path in paths
                for part_path in files.glob_paths(
                    self.spark, f"{path}/part={{{partition_values}}}"
                )
            ]
        df = _read_folders(self.spark, paths, self._stored_schema)
        if self.key and len(spans) > 1:
            return first_per_key(df, self.key, [*self.prefer, F.desc("_version")])
        return df

    def _write(self, df: DataFrame, span: _VersionRange) -> DataFrame:
        folder = self._folder(span)
        if not files.exists(self.spark, folder):
            self._made[span] = files.OwnedFolder(self.spark, folder)
        _write_folder(
            df,
            folder,
            self._stored_schema,
            None if self.part is None else F.col(_PARTITION_COLUMN),
        )
        return _drop_tombstones(self._merged([span]))

    def _folder(self, span: _VersionRange) -> str:
        return f"{self.path}/version={span.first:012d}-{span.last:012d}"


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_removed")).drop("_version", "_removed", _PARTITION_COLUMN)
