"""Clean bronze data into typed silver tables.

Bronze may be nested or flattened with dotted column names. Null checks run before trimming, so
whitespace-only values are kept as empty strings. Unparseable values become null and never fail the run.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas, searches
from talentlake.functions.numbers import to_double, to_int, to_long
from talentlake.functions.text import as_column, folded, named
from talentlake.functions.times import to_instant
from talentlake.operators.ranking import first_per_key
from talentlake.operators.shaping import (
    COPY_COUNT_COLUMN,
    Conversions,
    apply_conversions,
    deduplicate_with_counts,
    filter_not_null,
    union_with_labels,
)
from talentlake.session import map_concurrently
from talentlake.sources.csv import read_csv
from talentlake.sources.parquet import replace_table, create_small_df

# Silver column: (bronze path, conversion).
JOB_COLUMNS: Conversions = {
    "job_title": ("title", folded),
    "company": ("company.display_name", F.trim),
    "location": ("location.display_name", F.trim),
    "salary_min": ("salary_min", to_double),
    "salary_max": ("salary_max", to_double),
    "category": ("category.label", F.trim),
    "contract_type": ("contract_type", F.trim),
    "contract_time": ("contract_time", F.trim),
    "created_at": ("created", to_instant),
}
REPOSITORY_COLUMNS: Conversions = {
    "repository_id": ("id", to_long),
    "repository_name": ("name", F.trim),
    "full_name": ("full_name", F.trim),
    "language": ("language", folded),
    "stars": ("stargazers_count", to_int),
    "forks": ("forks_count", to_int),
    "open_issues": ("open_issues_count", to_int),
    "created_at": ("created_at", to_instant),
    "updated_at": ("updated_at", to_instant),
    "pushed_at": ("pushed_at", to_instant),
    "html_url": ("html_url", as_column),
    "owner": ("owner.login", F.trim),
}
SURVEY_COLUMNS: Conversions = {
    "developer_id": ("responseid", to_long),
    "country": ("country", F.trim),
    "employment": ("employment", F.trim),
    "remote_work": ("remotework", F.trim),
    "dev_type": ("devtype", F.trim),
    "years_code_pro": ("yearscodepro", F.trim),
    "salary_yearly": ("convertedcompyearly", to_double),
    "languages_used": ("languagehaveworkedwith", as_column),
    "languages_wanted": ("languagewanttoworkwith", as_column),
    "industry": ("industry", F.trim),
}


def convert_jobs(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert adverts with a non-null title and company to the silver schema, passing through the `keep` columns."""
    valid_df = filter_not_null(bronze, "title", "company.display_name")
    return apply_conversions(valid_df, JOB_COLUMNS, keep).withColumn(
        "source", F.lit(searches.ADVERT_SOURCE)
    )


def _observe_bronze_count(
    df: DataFrame, copy_count: Column, read: Observation | None
) -> DataFrame:
    """Attach the `read` observation, if given, to count the bronze rows that `df` represents.

    Apply this after the last shuffle, where Spark counts each task's metrics once even if the task is retried.
    """
    return (
        df
        if read is None
        else df.observe(read, F.coalesce(F.sum(copy_count), F.lit(0)).alias("rows"))
    )


def clean_jobs(
    bronze: DataFrame, keep: Sequence[str] = (), read: Observation | None = None
) -> DataFrame:
    """Drop exact duplicates from bronze and apply `convert_jobs`.

    Search tags are part of a bronze row, so an advert returned by two searches produces two jobs.
    """
    paths = [path for path, _ in JOB_COLUMNS.values()]
    return convert_jobs(
        _observe_bronze_count(
            deduplicate_with_counts(bronze, [*paths, *keep]),
            F.col(COPY_COUNT_COLUMN),
            read,
        ),
        keep,
    )


def get_load_order_columns(bronze: DataFrame) -> list[str]:
    """Return the columns that define the load order of a bronze repository table."""
    return [
        name
        for name in ("capture_id", "page_id", "list_position")
        if name in bronze.columns
    ]


def get_latest_captures(bronze: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest capture per key by collection date. Ties use load order or, if absent, column values."""
    load_order = [to_long(name).desc() for name in get_load_order_columns(bronze)]
    tiebreakers = load_order or [
        named(name).asc_nulls_last() for name in bronze.columns
    ]
    return first_per_key(bronze, keys, [F.desc("collection_date"), *tiebreakers])


def clean_repositories(bronze: DataFrame, read: Observation | None = None) -> DataFrame:
    """Convert each repository's latest capture if it has a name and language, with no fallback to older captures."""
    load_order = list(map(to_long, get_load_order_columns(bronze)))
    columns = list(map(named, bronze.columns))
    entry = F.struct(
        "collection_date", *load_order, F.struct(*columns).alias("capture")
    )
    if load_order:
        captures = bronze.select(
            "id", entry.alias("entry"), F.lit(1).alias(COPY_COUNT_COLUMN)
        )
    else:
        min_entry = F.min_by(
            entry,
            F.struct(
                *[expr for column in columns for expr in (column.isNull(), column)]
            ),
        )
        captures = bronze.groupBy("id", "collection_date").agg(
            min_entry.alias("entry"), F.count("*").alias(COPY_COUNT_COLUMN)
        )
    latest_df = captures.groupBy("id").agg(
        F.max("entry").alias("newest"),
        F.sum(COPY_COUNT_COLUMN).alias(COPY_COUNT_COLUMN),
    )
    valid_df = filter_not_null(
        _observe_bronze_count(latest_df, F.col(COPY_COUNT_COLUMN), read).select(
            "newest.capture.*"
        ),
        "name",
        "language",
    )
    return apply_conversions(valid_df, REPOSITORY_COLUMNS).withColumn(
        "source", F.lit(searches.REPOSITORY_SOURCE)
    )


def clean_survey(bronze: DataFrame, read: Observation | None = None) -> DataFrame:
    """Convert responses with a non-null ID. Duplicates and literal `NA` values in text columns are preserved."""
    valid_df = filter_not_null(
        _observe_bronze_count(bronze, F.lit(1), read), "responseid"
    )
    return apply_conversions(valid_df, SURVEY_COLUMNS).withColumn(
        "source", F.lit(searches.SURVEY_SOURCE)
    )


CLEANERS = {
    "jobs": clean_jobs,
    "repositories": clean_repositories,
    "survey": clean_survey,
}


def read_bronze(spark: SparkSession, bronze_dir: str) -> dict[str, DataFrame]:
    """Read the three bronze tables, keyed by name. A missing table or column fails here, before any write."""
    return map_concurrently(
        spark,
        CLEANERS,
        lambda name: read_csv(spark, f"{bronze_dir}/{name}", schemas.BRONZE[name]),
    )


def write_silver(
    spark: SparkSession, bronze: Mapping[str, DataFrame], silver_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the silver table for each given bronze table, and return the stored tables."""

    def write_table(name: str) -> DataFrame:
        return replace_table(CLEANERS[name](bronze[name]), f"{silver_dir}/{name}")

    return map_concurrently(spark, bronze, write_table)


def bronze_to_silver(
    spark: SparkSession, bronze_dir: str, silver_dir: str
) -> DataFrame:
    """Run the cleaning job, and report `bronze_rows` and `silver_rows` for each table.

    Both counts are observed during the write, so bronze is parsed once and silver is not read back.
    """
    bronze = read_bronze(spark, bronze_dir)

    def process_table(name: str) -> DataFrame:
        bronze_obs = Observation()
        silver_obs = Observation()
        cleaned_df = CLEANERS[name](bronze[name], read=bronze_obs).observe(
            silver_obs, F.count("*").alias("rows")
        )
        replace_table(cleaned_df, f"{silver_dir}/{name}")
        return create_small_df(
            spark,
            [(bronze_obs.get["rows"], silver_obs.get["rows"])],
            "bronze_rows bigint, silver_rows bigint",
        )

    return union_with_labels(
        map_concurrently(spark, bronze, process_table), "table_name"
    )
