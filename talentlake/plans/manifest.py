"""Build a manifest of search results to detect searches that failed or never ran."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake import searches
from talentlake.operators.shaping import union_with_labels
from talentlake.plans import advert_pages, repository_pages
from talentlake.sources.parquet import replace_table

_SEARCH_KEYS = ("collection_date", "search_country", "search_term")
_COUNT_COLUMNS = ("page_count", "failed_pages", "record_count")


def _build_source_manifest(
    decoded_pages: DataFrame, countries: Sequence[str | None], terms: Sequence[str]
) -> DataFrame:
    """Return one source's counts, expecting every combination of `countries` and `terms` on each of its dates."""
    actual_counts = decoded_pages.groupBy(*_SEARCH_KEYS).agg(
        F.count("*").alias("page_count"),
        F.count_if("failed").alias("failed_pages"),
        F.sum("record_count").alias("record_count"),
    )
    expected_searches = (
        actual_counts.select("collection_date")
        .distinct()
        .withColumn(
            "search_country", F.explode(F.lit(list(countries)).cast("array<string>"))
        )
        .withColumn("search_term", F.explode(F.lit(list(terms))))
    )
    combined = actual_counts.unionByName(expected_searches, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    return combined.groupBy(*_SEARCH_KEYS).agg(*totals)


def build_search_manifest(
    advert_responses: DataFrame, repository_responses: DataFrame
) -> DataFrame:
    """Count pages, failed pages and records per source, date and search. Expected searches without pages get zeros."""
    adverts = advert_pages.decode(
        advert_responses, keep_adverts=False
    ).withColumnRenamed("search_query", "search_term")
    repositories = repository_pages.decode(repository_responses).withColumns(
        {
            "search_country": F.lit(None).cast("string"),
            "search_term": F.col("search_language"),
        }
    )
    source_manifests = {
        searches.ADVERT_SOURCE: _build_source_manifest(
            adverts, searches.COUNTRIES, searches.PHRASES
        ),
        searches.REPOSITORY_SOURCE: _build_source_manifest(
            repositories, [None], searches.LANGUAGES
        ),
    }
    return union_with_labels(source_manifests, "source")


def write_manifest(
    advert_responses: DataFrame, repository_responses: DataFrame, gold_dir: str
) -> DataFrame:
    """Overwrite the manifest table with the result of `build_search_manifest` and return the stored table."""
    return replace_table(
        build_search_manifest(advert_responses, repository_responses),
        f"{gold_dir}/collection_manifest",
    )
