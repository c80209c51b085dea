"""Bronze data quality: profile columns and quarantine rejected rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.text import fingerprint, named
from talentlake.operators.joins import lookup
from talentlake.operators.shaping import (
    resolve_field,
    flatten,
    repeat_rows,
    prepend_literal_columns,
    union_all,
)
from talentlake.plans.silver import get_load_order_columns, get_latest_captures
from talentlake.session import map_concurrently
from talentlake.sources.parquet import replace_table

_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"^[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"

# Reasons a row is excluded from silver, in order of precedence.
REJECT_REASONS = {
    "jobs": ("duplicate", "missing_title", "missing_company"),
    "repositories": ("superseded", "missing_name", "missing_language"),
    "survey": ("missing_id",),
}


def profile_text_columns(table: DataFrame) -> DataFrame:
    """Return null, distinct, blank, integer and numeric counts and the inferred type for each string column."""
    flattened = flatten(table)
    string_columns = [name for name, dtype in flattened.dtypes if dtype == "string"]
    unpivoted = flattened.select(
        F.posexplode(F.array(*map(named, string_columns))).alias("place", "value")
    )
    trimmed = F.trim("value")
    value_type = (
        F.when(trimmed.isNull(), "null")
        .when(trimmed == "", "blank")
        .when(~F.substring(trimmed, 1, 1).isin(*"+-0123456789"), "text")
        .when(trimmed.rlike(_INTEGER_PATTERN), "integer")
        .when(trimmed.rlike(_NUMBER_PATTERN), "number")
        .otherwise("text")
    )
    value_counts = unpivoted.groupBy(
        "place", fingerprint("value").alias("value"), value_type.alias("kind")
    ).count()

    def count_rows(*value_types: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("kind").isin(*value_types), F.col("count"))), F.lit(0)
        )

    inferred_type = (
        F.when((count_rows("blank", "text") > 0) | (F.count("value") == 0), "string")
        .when(count_rows("number") > 0, "double")
        .otherwise("bigint")
    )
    column_positions = table.sparkSession.range(len(string_columns)).toDF("place")
    by_column = value_counts.unionByName(
        column_positions, allowMissingColumns=True
    ).groupBy("place")
    return by_column.agg(
        F.lit(string_columns)[F.col("place")].alias("column_name"),
        count_rows("null").alias("null_count"),
        F.count("value").alias("distinct_count"),
        count_rows("blank").alias("blank_count"),
        count_rows("integer").alias("integer_count"),
        count_rows("integer", "number").alias("number_count"),
        inferred_type.alias("inferred_type"),
    ).drop("place")


def rejected_jobs(bronze: DataFrame) -> DataFrame:
    """Return the bronze adverts excluded from silver, with the reason in `outcome`.

    Duplicates are counted rather than row-numbered, so partial aggregation collapses them before the shuffle.
    """
    missing_company = resolve_field(bronze, "company.display_name").isNull()
    reject_reason = F.when(F.col("title").isNull(), "missing_title").when(
        missing_company, "missing_company"
    )
    first_copy = F.struct(
        reject_reason.alias("outcome"), F.lit(1).cast("bigint").alias("_rows")
    )
    duplicates = F.struct(
        F.lit("duplicate").alias("outcome"), (F.col("_copies") - 1).alias("_rows")
    )
    copy_counts = bronze.groupBy(*map(named, bronze.columns)).agg(
        F.count("*").alias("_copies")
    )
    outcomes = copy_counts.select("*", F.inline(F.array(first_copy, duplicates))).drop(
        "_copies"
    )
    return repeat_rows(outcomes.filter(F.col("outcome").isNotNull()), "_rows")


def rejected_repositories(bronze: DataFrame) -> DataFrame:
    """Return the bronze repository captures excluded from silver, with the reason in `outcome`."""
    capture_keys = get_load_order_columns(bronze)
    if not capture_keys:
        raise ValueError(
            "Captures cannot be told apart without capture_id, or page_id and list_position"
        )
    latest_captures = get_latest_captures(bronze).select(
        *capture_keys, F.lit(True).alias("_newest")
    )
    outcome = (
        F.when(F.col("_newest").isNull(), "superseded")
        .when(F.col("name").isNull(), "missing_name")
        .when(F.col("language").isNull(), "missing_language")
    )
    classified = lookup(bronze, latest_captures, capture_keys).withColumn(
        "outcome", outcome
    )
    return classified.filter(F.col("outcome").isNotNull()).drop("_newest")


def rejected_responses(bronze: DataFrame) -> DataFrame:
    """Return the survey responses excluded from silver, with the reason in `outcome`."""
    return bronze.filter(F.col("responseid").isNull()).withColumn(
        "outcome", F.lit("missing_id")
    )


_REJECT_SELECTORS = {
    "jobs": rejected_jobs,
    "repositories": rejected_repositories,
    "survey": rejected_responses,
}


def quarantine_rejects(
    spark: SparkSession, bronze: Mapping[str, DataFrame], quarantine_dir: str
) -> dict[str, DataFrame]:
    """Write each table's rejected rows and return its `row_count` per `outcome`, including `kept` and zero counts."""

    def quarantine_and_count(name: str) -> DataFrame:
        rejects = replace_table(
            _REJECT_SELECTORS[name](bronze[name]), f"{quarantine_dir}/{name}"
        )
        outcomes = union_all(
            [
                rejects.select("outcome"),
                prepend_literal_columns(bronze[name].select(), outcome="read"),
            ]
        )
        counts = {
            outcome: F.count_if(F.col("outcome") == outcome)
            for outcome in ("read", *REJECT_REASONS[name])
        }
        counts["kept"] = counts.pop("read") - sum(counts.values())
        totals = outcomes.agg(
            *[count.alias(outcome) for outcome, count in counts.items()]
        )
        return totals.unpivot([], None, "outcome", "row_count")

    return map_concurrently(spark, bronze, quarantine_and_count)
