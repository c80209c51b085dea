"""Exact percentiles without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.numbers import is_valid_amount
from talentlake.operators.joins import lookup
from talentlake.sources.parquet import materialize

# Amounts are first counted in log-scale buckets about 0.1% wide; a 100x pay range spans 4,700 buckets.
_BUCKETS_PER_LOG_UNIT = 1024


def amount_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute the `count`, `mean` and named percentiles of `amount_col` per key. Amounts must be finite and positive.

    Percentile p of n sorted amounts is at position p * (n - 1), interpolated linearly. Equal amounts are
    aggregated before the shuffle, bucket counts identify the buckets containing the target positions, and only
    those buckets are sorted.
    """
    value = F.col(amount_col)
    weight = F.col("_weight")
    value_counts = df.groupBy(*keys, amount_col).agg(F.count("*").alias("_weight"))
    value_counts = value_counts.withColumn(
        "_band", F.floor(F.log(value) * _BUCKETS_PER_LOG_UNIT)
    )

    key_window = Window.partitionBy(*keys)
    bucket_totals = value_counts.groupBy(*keys, "_band").agg(
        F.sum(weight).alias("_size"), F.sum(value * weight).alias("_sum")
    )
    buckets = bucket_totals.withColumns(
        {
            "_start": F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size"),
            "count": F.sum("_size").over(key_window),
            "mean": F.sum("_sum").over(key_window) / F.sum("_size").over(key_window),
        }
    )

    positions = {
        name: (F.col("count") - 1) * quantile for name, quantile in percentiles.items()
    }

    def contains_position(position: Column, size_col: str) -> Column:
        return (position >= F.col("_start")) & (
            position < F.col("_start") + F.col(size_col)
        )

    bucket_filters = [
        contains_position(round_fn(position), "_size")
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    candidates = lookup(
        value_counts,
        buckets.filter(reduce(Column.__or__, bucket_filters)),
        [*keys, "_band"],
        "inner",
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(amount_col)
    ranked = candidates.withColumn(
        "_start", F.col("_start") + F.sum(weight).over(bucket_window) - weight
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_position(round_fn(position), "_weight"), value))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *[interpolate(position).alias(name) for name, position in positions.items()],
        F.max("count").alias("count"),
        F.max("mean").alias("mean"),
    )


def with_median(
    df: DataFrame, keys: Sequence[str], amount_col: str, name: str
) -> DataFrame:
    """Add column `name` with the exact median of each key's finite, positive amounts, or null if there are none.

    The medians are materialized first so that Spark knows their size and can broadcast them instead of shuffling `df`.
    """
    medians = amount_percentiles(
        df.filter(is_valid_amount(amount_col)), keys, amount_col, {name: 0.5}
    )
    return lookup(df, materialize(medians.select(*keys, name)), keys)
