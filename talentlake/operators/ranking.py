"""Top-k selection per key and ranking by count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.operators.joins import lookup

_LARGE_K = 100
_PRESELECT_PARTITIONS = 64


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the named columns. Strings sort by code point."""
    return [F.asc_nulls_last(name) for name in names]


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key, numbered from 1 in `rank_col`.

    Spark limits each key to `k` rows per task before the shuffle, so a hot key shuffles little data. With a large
    `k` and many tasks that is still too much, so a salted top-k pass runs first.
    """

    def select_top_k(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > _LARGE_K:
        salted = df.withColumn("_salt", F.spark_partition_id() % _PRESELECT_PARTITIONS)
        df = select_top_k(salted, [*keys, "_salt"]).drop("_salt", rank_col)
    return select_top_k(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Null keys are treated as equal."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def rank_by_count(
    df: DataFrame, count_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `count_rank`: 1 plus the number of rows with equal `partition_cols` and a larger `count_col`. Ties share a rank.

    Only distinct counts are ranked; counts that sum to n have at most sqrt(2n) distinct values. The window is
    partitioned by number of digits, with a leading null row in each partition representing all longer counts.
    """
    num_digits = F.length(F.col(count_col).cast("string"))
    exploded = df.select(
        *partition_cols,
        count_col,
        F.explode(F.sequence(F.lit(1), num_digits)).alias("_digits")
    )
    count_or_null = F.when(num_digits == F.col("_digits"), F.col(count_col)).alias(
        count_col
    )
    frequencies = exploded.groupBy(*partition_cols, "_digits", count_or_null).agg(
        F.count("*").alias("_rows")
    )
    running_total = F.sum("_rows").over(
        Window.partitionBy(*partition_cols, "_digits").orderBy(
            F.desc_nulls_first(count_col)
        )
    )
    ranks = frequencies.select(
        *partition_cols,
        count_col,
        (running_total - F.col("_rows") + 1).alias("count_rank")
    )
    return lookup(
        df, ranks.filter(F.col(count_col).isNotNull()), [*partition_cols, count_col]
    )
