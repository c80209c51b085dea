"""Ingest job-board responses, whose schema is not known in advance, into raw JSON and bronze.

The raw zone retains every collection date, so bronze can be rebuilt from it.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.functions import json
from talentlake.functions.numbers import to_long
from talentlake.operators.joins import lookup
from talentlake.operators.shaping import (
    prepend_literal_columns,
    with_column_evaluated_once,
)
from talentlake.plans.timeline import get_collection_dates, expand_by_date
from talentlake.searches import ADVERT_SOURCE
from talentlake.session import run_concurrently, configured
from talentlake.sources import raw
from talentlake.sources.csv import read_csv, write_csv
from talentlake.sources.parquet import Workspace, materialize, repartition_small_input

SEARCH_TAGS = ("search_country", "search_query", "collection_date")

# Bronze always has these columns, even when no advert in a run populates them.
KNOWN_FIELDS = (
    "id",
    "title",
    "description",
    "company.display_name",
    "location.display_name",
    "location.area",
    "category.label",
    "salary_min",
    "salary_max",
    "contract_type",
    "contract_time",
    "created",
)

# The most frequent fields get their own column, up to this limit. The rest share a JSON column, so none is lost.
MAX_COLUMNS = 1_000
OTHER_FIELDS = "other_fields"


def decode(
    pages: DataFrame,
    keep_adverts: bool = True,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Parse each page once, adding a `failed` flag, a `record_count` and an `adverts` array of variants.

    A failed request, or a body that is not a JSON object, yields a page with no adverts.
    """
    response = json.parse_value(F.when(F.col("http_status") == 200, F.col("body")))
    results = F.try_variant_get("reply", "$.results", "array<variant>")
    with configured(pages.sparkSession, json.ALLOW_DUPLICATE_KEYS_CONF):
        decoded_pages = (
            with_column_evaluated_once(
                repartition_small_input(pages), "reply", response
            )
            .withColumn(
                "adverts", F.coalesce(F.filter(results, json.is_object), F.array())
            )
            .withColumns(
                {
                    "failed": ~json.is_object(F.col("reply")),
                    "record_count": F.size("adverts"),
                }
            )
            .drop("body", "reply")
        )
        return store(decoded_pages if keep_adverts else decoded_pages.drop("adverts"))


def explode_adverts(decoded_pages: DataFrame) -> DataFrame:
    """Return one row per `advert`, with its `page_id`, search tags and `list_position` on the page."""
    return decoded_pages.select(
        "page_id",
        *SEARCH_TAGS,
        F.posexplode("adverts").alias("list_position", "advert"),
    )


def summarize_field_usage(adverts: DataFrame) -> DataFrame:
    """Return `record_count`, field `paths` and non-null (`filled`) paths per collection date and advert schema."""
    schema_groups = adverts.groupBy(
        "collection_date", F.schema_of_variant("advert")
    ).agg(F.any_value("advert").alias("example"), F.count("*").alias("record_count"))
    with_leaves = schema_groups.withColumn(
        "leaves", json.extract_leaf_fields(F.col("example"))
    )
    non_null_paths = F.filter("leaves", lambda leaf: ~F.is_variant_null(leaf["value"]))[
        "path"
    ].alias("filled")
    return materialize(
        with_leaves.select(
            "collection_date",
            "record_count",
            F.col("leaves.path").alias("paths"),
            non_null_paths,
        )
    )


def _resolve_column_names(
    paths: Iterable[str], reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map each path to a unique column name, appending `#` until it has no case-insensitive collision."""
    used_names = {"", *reserved_names}
    column_names = {}
    for path in paths:
        name = path
        while name.lower() in used_names:
            name += "#"
        used_names.add(name.lower())
        column_names[path] = name
    return column_names


def _other_fields_to_json(excluded_fields: Sequence[str]) -> Column:
    """Serialize non-empty fields outside `excluded_fields` as a JSON array of `field`/`value` pairs; null if none."""

    def to_entry(leaf: Column) -> Column:
        return F.struct(
            F.array_join(leaf["path"], ".").alias("field"),
            leaf["value"].cast("string").alias("value"),
        )

    entries = F.transform(json.extract_leaf_fields(F.col("advert")), to_entry)
    other_entries = F.filter(
        entries,
        lambda entry: (entry["value"] != "") & ~entry["field"].isin(*excluded_fields),
    )
    return F.nullif(F.to_json(other_entries), F.lit("[]")).alias(OTHER_FIELDS)


def flatten_adverts(
    adverts: DataFrame,
    extra_paths: Sequence[tuple[str, ...]] = (),
    keep: Sequence[str] = (),
    with_others: bool = False,
) -> DataFrame:
    """Select `KNOWN_FIELDS` and `extra_paths` as string columns with dotted names, plus the search tags."""
    paths = [*(tuple(name.split(".")) for name in KNOWN_FIELDS), *extra_paths]
    # A field whose name contains a dot shares a column with the nested field that has the same dotted path.
    values_by_path = defaultdict(list)
    for path in dict.fromkeys(paths):
        values_by_path[".".join(path)].append(json.text_at(F.col("advert"), path))
    reserved_names = [*SEARCH_TAGS, *keep, *[OTHER_FIELDS] * with_others]
    column_names = _resolve_column_names(
        [name for name in values_by_path if name not in SEARCH_TAGS], reserved_names
    )
    columns = [
        F.coalesce(*values_by_path[dotted_path]).alias(name)
        for dotted_path, name in column_names.items()
    ]
    if with_others:
        columns.append(_other_fields_to_json([*column_names, *SEARCH_TAGS]))
    return adverts.select(*columns, *SEARCH_TAGS, *keep)


def flatten_with_observed_fields(
    adverts: DataFrame, field_usage: DataFrame, filled_only: bool = False
) -> DataFrame:
    """Flatten adverts using the fields from `summarize_field_usage`. `filled_only` skips always-null extra fields."""
    paths = field_usage.select(
        F.explode("filled" if filled_only else "paths").alias("path"), "record_count"
    )
    path_counts = (
        paths.groupBy("path")
        .agg(F.sum("record_count").alias("uses"))
        .orderBy(F.desc("uses"), "path")
    )
    top_paths = [tuple(row.path) for row in path_counts.take(MAX_COLUMNS + 1)]
    return flatten_adverts(
        adverts,
        sorted(top_paths[:MAX_COLUMNS]),
        with_others=len(top_paths) > MAX_COLUMNS,
    )


def bronze_rows(decoded_pages: DataFrame) -> DataFrame:
    """Return one flat row per advert, with every field observed across the pages."""
    adverts = explode_adverts(decoded_pages)
    return flatten_with_observed_fields(adverts, summarize_field_usage(adverts))


def compute_field_coverage(field_usage: DataFrame) -> DataFrame:
    """Return each field's non-null count per collection date, including zeros, and the date it was first populated."""
    dotted_paths = F.array_distinct(
        F.transform("filled", lambda path: F.array_join(path, "."))
    )
    exploded = field_usage.withColumn("field_path", F.explode(dotted_paths))
    keys = ["collection_date", "field_path"]
    non_null_counts = exploded.groupBy(*keys).agg(
        F.sum("record_count").alias("filled_count")
    )
    fields = exploded.groupBy("field_path").agg(
        F.min("collection_date").alias("first_seen")
    )
    record_counts = field_usage.groupBy("collection_date").agg(
        F.sum("record_count").alias("record_count")
    )
    field_dates = lookup(
        expand_by_date(fields, get_collection_dates(field_usage)),
        record_counts,
        ["collection_date"],
    )
    return (
        field_dates.join(non_null_counts, keys, "left")
        .fillna(0)
        .select(*keys, "record_count", "filled_count", "first_seen")
    )


def land_raw(decoded_pages: DataFrame, raw_dir: str) -> None:
    """Overwrite the pages' raw date partitions with one document per page and a daily search summary."""
    with_source = prepend_literal_columns(decoded_pages, source=ADVERT_SOURCE)
    page_document = F.struct(
        F.struct("source", *SEARCH_TAGS, "page_id", "page_no", "http_status").alias(
            "metadata"
        ),
        F.col("record_count").alias("total_results"),
        F.transform(
            "adverts", lambda advert: json.with_fields(advert, SEARCH_TAGS)
        ).alias("results"),
    )
    daily_stats = with_source.groupBy("source", "collection_date").agg(
        F.sort_array(F.collect_set("search_country")).alias("countries"),
        F.sort_array(F.collect_set("search_query")).alias("queries"),
        F.count("*").alias("pages_requested"),
        F.sum("record_count").alias("total_results"),
    )
    pages = with_source.select(
        "collection_date", json.to_json_record(page_document).alias("value")
    )
    summaries = daily_stats.select(
        "collection_date", json.to_json_record(F.struct("*"))
    )
    raw.land_documents(
        prepend_literal_columns(pages, content="pages").union(
            prepend_literal_columns(summaries, content="summary")
        ),
        f"{raw_dir}/jobs",
        ["content"],
    )


def land_pages(pages: DataFrame, raw_dir: str, workspace: Workspace) -> DataFrame:
    """Overwrite the pages' raw date partitions and return their bronze rows, readable while `workspace` is open."""
    decoded_pages = decode(pages, store=workspace.store)
    return run_concurrently(
        pages.sparkSession,
        lambda: land_raw(decoded_pages, raw_dir),
        lambda: bronze_rows(decoded_pages),
    )[1]


def collect_adverts(pages: DataFrame, raw_dir: str, bronze_dir: str) -> None:
    """Overwrite the pages' raw date partitions and, once that succeeds, the bronze `jobs` table."""
    with Workspace(pages.sparkSession) as workspace:
        write_csv(land_pages(pages, raw_dir, workspace), f"{bronze_dir}/jobs")


def _read_raw_documents(
    spark: SparkSession,
    raw_dir: str,
    content: str,
    first_date: str | None,
    last_date: str | None,
) -> DataFrame:
    schema = f"{schemas.ADVERT_DOCUMENT}, content string"
    documents = raw.read_documents(
        spark, f"{raw_dir}/jobs", schema, first_date, last_date
    )
    return documents.filter(F.col("content") == content)


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Read the raw zone as decoded pages, optionally limited to a date range."""
    pages = _read_raw_documents(spark, raw_dir, "pages", first_date, last_date)
    return pages.select("metadata.*", F.col("results").alias("adverts"))


def replay_raw(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Rebuild bronze from the raw zone alone and reconcile each day's advert count with its summary."""
    write_csv(
        bronze_rows(read_raw(spark, raw_dir, first_date, last_date)),
        f"{bronze_dir}/jobs",
    )
    bronze_by_date = read_csv(
        spark, f"{bronze_dir}/jobs", schemas.BRONZE["jobs"]
    ).groupBy("collection_date")
    actual_counts = bronze_by_date.agg(
        F.count("*").alias("found_adverts"),
        F.count_distinct(to_long("id")).alias("distinct_ids"),
    )
    summaries = _read_raw_documents(spark, raw_dir, "summary", first_date, last_date)
    expected_counts = summaries.select(
        "collection_date", F.col("total_results").alias("declared_adverts")
    )
    return expected_counts.join(actual_counts, "collection_date", "full").fillna(0)
