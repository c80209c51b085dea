"""Linear trend forecast of advert counts per search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.plans.timeline import get_collection_dates, number_collections

_SEARCH_KEY = ("search_country", "search_query")


def forecast_adverts(adverts: DataFrame, horizons: int = 4) -> DataFrame:
    """Fit a least-squares trend to each search's advert counts and extrapolate it `horizons` collections ahead.

    A collection with no results for a search counts as zero. It does not affect the sums, so needs no gap filling.
    """
    dates = get_collection_dates(adverts)
    n = max(len(dates), 1)
    x_mean = (n + 1) / 2
    x_sum_squares = n * (n * n - 1) / 12

    advert_count = F.col("found")
    x = F.col("collection_no")
    counts = adverts.groupBy(*_SEARCH_KEY, "collection_date").agg(
        F.count_distinct("id").alias("found")
    )
    series = counts.join(
        number_collections(adverts.sparkSession, dates), "collection_date"
    ).groupBy(*_SEARCH_KEY)
    trends = series.agg(
        (F.sum(advert_count) / n).alias("level"),
        F.coalesce(
            F.try_divide(F.sum(advert_count * (x - x_mean)), F.lit(x_sum_squares)),
            F.lit(0.0),
        ).alias("slope"),
        F.sum(F.when(x == n, advert_count).otherwise(0)).alias("last_adverts"),
    )
    with_horizons = trends.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons)))
    )
    forecast = F.col("level") + F.col("slope") * (F.col("horizon") + (n - x_mean))
    return with_horizons.select(
        *_SEARCH_KEY,
        "horizon",
        "last_adverts",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_adverts")
    )
