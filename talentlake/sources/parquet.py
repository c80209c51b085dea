"""Helpers for reading Parquet inputs, overwriting outputs and materializing intermediate results."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from talentlake.session import configured
from talentlake.sources import files

# Process a backlog in micro-batches of roughly this size, so that a failure reprocesses only one batch.
_MAX_BATCH_BYTES = 100 * 2**30

# By default, Spark's file source silently skips files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "365000d"

# The minimum input size that justifies a separate task, and Spark's default input size per task.
_MIN_TASK_BYTES = 128 * 2**10
_FULL_TASK_BYTES = 128 * 2**20

# By default, Spark keeps a completed job's shuffle files until its plan is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising `FileNotFoundError` if it does not exist."""
    files.require_path(spark, path, "Table")
    return spark.read.parquet(path)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input that is expensive to process but too small for Spark to split across cores.

    A few compressed megabytes of fetched pages can take minutes to parse. Large inputs are returned unchanged.
    """
    spark = rows.sparkSession
    paths = rows.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(paths) >= parallelism:
        return rows
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    num_partitions = min(parallelism, total_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if len(paths) < num_partitions and total_bytes < parallelism * _FULL_TASK_BYTES
        else rows
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream, including files of any age."""
    files.require_path(spark, path, "Stream input")
    source_path = files.to_glob_pattern(path) if files.is_file(spark, path) else path
    if not {"maxfilespertrigger", "maxbytespertrigger"} & {
        key.lower() for key in options
    }:
        options["maxBytesPerTrigger"] = str(_MAX_BATCH_BYTES)
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .options(**options)
        .parquet(source_path)
    )


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at `path` with `rows` and return the written table."""
    written_df = _write_and_read_back(rows, path, partition_by)
    _log.info("Replaced %s", path)
    return written_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory, where they are kept until the application exits.

    The result survives executor loss, has no upstream lineage, and gives Spark size statistics for join planning.
    """
    return _write_and_read_back(rows, files.create_scratch_folder(rows.sparkSession))


class Workspace:
    """Context manager that stores a job's intermediate tables in the shared directory and deletes them on exit.

    This limits a multi-step job's peak disk usage to that of its largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, files.OwnedFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in the workspace and clean up their shuffle files as soon as the write completes."""
        folder = files.OwnedFolder(
            self._spark, files.new_folder_path(self._spark, "scratch")
        )
        folder.remove_at_exit()
        with configured(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.mode("append").parquet(folder.path, compression="zstd")
        materialized_df = self._spark.read.schema(rows.schema).parquet(folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain `table` beyond the `with` block until the application exits, materializing it first if needed."""
        materialized_df = table if table in self._folders else self.store(table)
        del self._folders[materialized_df]
        return materialized_df

    def free(self, *tables: DataFrame) -> None:
        """Delete any of `tables` that this workspace manages. They must not be read afterwards."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).select().to(struct_type.toNullable()).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of tuples without starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pyarrow.table(dict(zip(struct_type.names, map(list, zip(*rows))))), struct_type
    )
