"""Entry points for the lake's batch jobs, each run on a directory of input tables.

Every job takes `(spark, data_dir)`. Jobs that write output do so in a new lake in the session's
shared directory and return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.functions.numbers import to_double, to_long
from talentlake.functions.text import named
from talentlake.inputs import (
    BRONZE_INPUTS,
    read_bronze_inputs,
    read_cleaned,
    read_input,
    read_star_schema,
)
from talentlake.operators.ranking import asc_nulls_last, rank_by_count
from talentlake.operators.shaping import union_with_labels, union_all
from talentlake.plans import (
    advert_pages,
    current_adverts,
    quality,
    repository_pages,
    silver,
)
from talentlake.plans.event_archive import rewrite_archive
from talentlake.plans.lake import Lake
from talentlake.plans.manifest import write_manifest
from talentlake.plans.repair import init_repaired_warehouse
from talentlake.session import run_concurrently
from talentlake.sources.csv import read_csv
from talentlake.sources.parquet import replace_table

# Maps each measure in the union of the gold tables to its source columns.
_STACKED_MEASURES = {
    "avg_value": ("avg_salary_min", "avg_stars", "avg_salary_yearly"),
    "avg_upper": ("avg_salary_max",),
    "min_value": ("min_salary",),
    "max_value": ("max_salary", "max_stars"),
}

_NEW_BATCH = "adverts"


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bronze = read_input(spark, data_dir, BRONZE_INPUTS[name])
    return silver.write_silver(spark, {name: bronze}, Lake.fresh(spark).silver)[name]


def _select_fact_columns(facts: DataFrame, *extra_id_columns: str) -> DataFrame:
    dimension_keys = [f"{dimension}_id" for dimension in schemas.DIMENSIONS]
    detail_columns = [
        "salary_min",
        "salary_max",
        "contract_type",
        "contract_time",
        "created_at",
    ]
    return facts.select(
        "job_id",
        *dimension_keys,
        *extra_id_columns,
        "job_title",
        *schemas.DIMENSIONS,
        *detail_columns,
    )


def collect_adverts_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetched advert pages and return the main columns of the bronze table."""
    lake = Lake.fresh(spark)
    advert_pages.collect_adverts(
        read_input(spark, data_dir, "advert_pages"), lake.raw, lake.bronze
    )
    return read_csv(spark, f"{lake.bronze}/jobs", schemas.BRONZE["jobs"]).select(
        to_long("id").alias("id"),
        "title",
        "description",
        named("company.display_name").alias("company"),
        named("location.display_name").alias("location"),
        named("category.label").alias("category"),
        to_double("salary_min").alias("salary_min"),
        to_double("salary_max").alias("salary_max"),
        "contract_type",
        "contract_time",
        "created",
        *advert_pages.SEARCH_TAGS,
    )


def collect_repositories_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetched repository pages, and return the main columns of the bronze table."""
    lake = Lake.fresh(spark)
    repository_pages.collect_repositories(
        read_input(spark, data_dir, "repo_pages"), lake.raw, lake.bronze
    )
    return read_csv(
        spark, f"{lake.bronze}/repositories", schemas.BRONZE["repositories"]
    ).select(
        "id",
        "name",
        "full_name",
        named("owner.login").alias("owner_login"),
        "language",
        *[
            to_long(name).alias(name)
            for name in ("stargazers_count", "forks_count", "open_issues_count")
        ],
        "created_at",
        "updated_at",
        "pushed_at",
        "html_url",
        F.json_array_length("topics").alias("topic_count"),
        *repository_pages.SEARCH_TAGS,
    )


def collection_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page and record counts for every requested search on each collection date."""
    adverts = read_input(spark, data_dir, "advert_pages")
    repositories = read_input(spark, data_dir, "repo_pages")
    return write_manifest(adverts, repositories, Lake.fresh(spark).gold)


def advert_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fetched adverts to one flat table and return field coverage per collection date."""
    adverts = advert_pages.explode_adverts(
        advert_pages.decode(read_input(spark, data_dir, "advert_pages"))
    )
    field_usage = advert_pages.summarize_field_usage(adverts)
    flattened = advert_pages.flatten_with_observed_fields(
        adverts, field_usage, filled_only=True
    )
    replace_table(flattened, f"{Lake.fresh(spark).bronze}/advert_fields")
    return advert_pages.compute_field_coverage(field_usage)


def silver_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver jobs table."""
    return _build_silver_table(spark, data_dir, "jobs")


def silver_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver repositories table."""
    return _build_silver_table(spark, data_dir, "repositories")


def silver_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table of survey responses."""
    return _build_silver_table(spark, data_dir, "survey")


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows excluded from silver and count all rows by outcome."""
    outcomes = quality.quarantine_rejects(
        spark, read_bronze_inputs(spark, data_dir), Lake.fresh(spark).quarantine
    )
    return union_with_labels(
        {BRONZE_INPUTS[name]: counts for name, counts in outcomes.items()}, "table_name"
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the three bronze tables."""
    bronze = read_bronze_inputs(spark, data_dir)
    return union_with_labels(
        {
            BRONZE_INPUTS[name]: quality.profile_text_columns(bronze[name])
            for name in bronze
        },
        "table_name",
    )


def ranked_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types and repositories by their all-time event count."""
    ranking_names = {"event_type": "event_types", "repo_name": "repositories"}
    events = read_input(spark, data_dir, "event_log").withColumnsRenamed(ranking_names)
    unpivoted = events.unpivot(
        [], list(ranking_names.values()), "ranking", "group_name"
    )
    counts = unpivoted.groupBy("ranking", "group_name").agg(
        F.count("*").alias("event_count")
    )
    return rank_by_count(counts, "event_count", ["ranking"]).orderBy(
        *asc_nulls_last("ranking", "count_rank", "group_name")
    )


def latest_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned row per advert."""
    return current_adverts.latest_adverts(read_input(spark, data_dir, "job_adverts"))


def advert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current adverts, upsert the newly fetched ones and return each advert with its outcome."""
    table = current_adverts.open_advert_table(spark, Lake.fresh(spark).current_adverts)
    _, fetched_adverts = run_concurrently(
        spark,
        lambda: table.replace(latest_adverts(spark, data_dir), table.next_version()),
        lambda: current_adverts.get_latest_fetched_adverts(
            read_input(spark, data_dir, "advert_pages")
        ),
    )
    outcomes = current_adverts.merge_adverts(table, fetched_adverts)
    output_columns = [
        "advert_id",
        "job_title",
        "company",
        "location",
        "salary_min",
        "salary_max",
        "collection_date",
    ]
    return (
        table.read()
        .select(*output_columns)
        .join(outcomes, "advert_id", "left")
        .fillna({"outcome": "untouched"})
    )


def event_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the event archive, deduplicated and partitioned by date."""
    lake = Lake.fresh(spark)
    archived_events = read_input(spark, data_dir, "event_log")
    messages = read_input(spark, data_dir, "event_messages")
    new_archive = rewrite_archive(
        archived_events,
        messages,
        lake.event_days,
        f"{lake.quarantine}/events_without_id",
    )
    return new_archive.drop("source")
