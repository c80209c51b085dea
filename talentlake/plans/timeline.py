"""Helpers for building time series over a table's collection dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.shaping import collect_distinct_values
from talentlake.sources.parquet import create_small_df

# More than two centuries of daily collections.
MAX_COLLECTIONS = 100_000


def get_collection_dates(df: DataFrame) -> list[str]:
    """Collect the distinct collection dates, oldest first. The list grows with time, not with data volume."""
    return collect_distinct_values(df, "collection_date", MAX_COLLECTIONS)


def number_collections(spark: SparkSession, dates: list[str]) -> DataFrame:
    """Build a broadcast lookup of the dates from `get_collection_dates` with a 1-based `collection_no`."""
    return F.broadcast(
        create_small_df(
            spark,
            list(enumerate(dates, 1)),
            "collection_no int, collection_date string",
        )
    )


def expand_by_date(df: DataFrame, dates: list[str]) -> DataFrame:
    """Repeat each row for every date from `get_collection_dates`, so that a time series can be zero-filled."""
    return df.select(
        F.explode(F.lit(dates).cast("array<string>")).alias("collection_date"), "*"
    )
