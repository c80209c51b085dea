"""Row numbers and running aggregates over groups too large for one task.

A plain window sorts a whole group in one task. These operators split each group into ordered slices: windows run
within each slice, and only one summary row per slice is carried forward to later slices.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.operators.joins import lookup
from talentlake.operators.ranking import asc_nulls_last
from talentlake.sources.files import create_scratch_folder
from talentlake.sources.parquet import materialize, read_table, create_small_df

SLICE_COLUMN = "_slice"

# This many file paths take about 100 MB; broadcasting them is far cheaper than shuffling the files' rows.
_MAX_BROADCAST_FILES = 500_000


def _materialize_with_positions(df: DataFrame) -> DataFrame:
    """Materialize the rows with their partition ID and position, so that both are stable across retries."""
    return materialize(
        df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def add_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `SLICE_COLUMN` by range-partitioning the rows on `order_by` into slices of roughly equal size."""
    return _materialize_with_positions(
        df.repartitionByRange(*asc_nulls_last(*order_by))
    ).drop("_place")


def number_rows_by_file(
    table: DataFrame, name: str, group: Column, start_offsets: Mapping[int, int]
) -> tuple[DataFrame, dict]:
    """Number a stored table's rows consecutively per `group`, from its entry in `start_offsets` (default 0).

    Each file must contain a single group. Row numbers are derived from the file and row index, so they need no
    shuffle and are stable across retries. One count per file is collected, less than the metadata Spark holds
    to plan the scan. Returns the numbered rows and the next unused number for each group.
    """
    indexed = table.withColumns(
        {"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")}
    )
    next_offsets = Counter(start_offsets)
    file_offsets = []
    for file_path, key, row_count in sorted(
        indexed.groupBy("_file", group.alias("_group")).count().collect()
    ):
        file_offsets.append((file_path, next_offsets[key]))
        next_offsets[key] += row_count
    offsets_df = create_small_df(
        table.sparkSession, file_offsets, "_file string, _start bigint"
    )
    joined = indexed.join(
        (
            F.broadcast(offsets_df)
            if len(file_offsets) <= _MAX_BROADCAST_FILES
            else offsets_df
        ),
        "_file",
    )
    return joined.select(
        (F.col("_start") + F.col("_place")).alias(name), *table.columns
    ), dict(next_offsets)


def read_with_row_numbers(
    spark: SparkSession, path: str, name: str, start: int = 1
) -> DataFrame:
    """Read a stored table and number its rows consecutively from `start`."""
    return number_rows_by_file(read_table(spark, path), name, F.lit(0), {0: start})[0]


def number_rows(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Write the rows to shared scratch storage and number them consecutively from `start`, in storage order."""
    path = create_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(path)
    return read_with_row_numbers(df.sparkSession, path, name, start)


def number_rows_per_key(
    df: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number each key's rows from 1, ascending on `order_by`. Tied rows get consecutive numbers."""
    # Break ties by source partition, so that even a large run of equal rows is split across several slices.
    sort_keys = asc_nulls_last(*keys, *order_by, "_source")
    partitioned = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    indexed = _materialize_with_positions(partitioned.sortWithinPartitions(*sort_keys))
    slices = indexed.groupBy(*keys, SLICE_COLUMN).agg(
        F.max("_place").alias("_last"), F.count("*").alias("_size")
    )
    last_row_number = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    )
    offsets = slices.select(
        *keys, SLICE_COLUMN, (last_row_number - F.col("_last")).alias("_shift")
    )
    joined = lookup(indexed, offsets, [*keys, SLICE_COLUMN])
    return joined.select((F.col("_place") + F.col("_shift")).alias(name), *df.columns)


def add_preceding_sum(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add the sum of `value` over the key's preceding rows, or 0 if none. `SLICE_COLUMN` must increase with `order_by`."""
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*asc_nulls_last(*order_by))
        .rowsBetween(*preceding_frame)
    )
    cross_slice_window = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
    )
    slice_totals = df.groupBy(*keys, SLICE_COLUMN).agg(F.sum(value).alias("_carried"))
    joined = lookup(
        df,
        slice_totals.withColumn("_carried", F.sum("_carried").over(cross_slice_window)),
        [*keys, SLICE_COLUMN],
    )
    running_total = F.coalesce(F.sum(value).over(slice_window), F.lit(0)) + F.coalesce(
        "_carried", F.lit(0)
    )
    return joined.withColumn(name, running_total).drop("_carried")


def add_preceding_max(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add the maximum `value` over the key's preceding rows. `SLICE_COLUMN` must increase with `order_by`.

    If `value` also increases with `order_by`, the result is the last non-null value before the current row.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*asc_nulls_last(*order_by))
        .rowsBetween(*preceding_frame)
    )
    cross_slice_window = (
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
    )
    slice_maxima = df.groupBy(*keys, SLICE_COLUMN).agg(F.max(value).alias("_carried"))
    preceding_maxima = slice_maxima.withColumn(
        "_carried", F.max("_carried").over(cross_slice_window)
    )
    joined = lookup(
        df,
        preceding_maxima.filter(F.col("_carried").isNotNull()),
        [*keys, SLICE_COLUMN],
    )
    return joined.withColumn(
        name, F.greatest(F.max(value).over(slice_window), "_carried")
    ).drop("_carried")
