"""DataFrame reshaping helpers: literal columns, nested fields, null filters, duplicates and unions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from talentlake.functions.text import fingerprint, named

Conversions = Mapping[str, tuple[str, Callable[[Column], Column]]]

COPY_COUNT_COLUMN = "_copies"

_COPIES_PER_CHUNK = 100_000


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend constant columns, such as a source or a collection date."""
    return df.drop(*literals).select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns with dotted names. Arrays are left unchanged."""

    def iter_leaf_columns(
        column: Column, path: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaf_columns(
                    column[child.name], f"{path}.{child.name}", child.dataType
                )
        else:
            yield column.alias(path)

    return df.select(
        *[
            leaf
            for field in df.schema
            for leaf in iter_leaf_columns(named(field.name), field.name, field.dataType)
        ]
    )


def resolve_field(df: DataFrame, path: str) -> Column:
    """Return the column at a dotted path, whether `df` is nested or already flattened."""
    return named(path) if path in df.columns else F.col(path)


def apply_conversions(
    df: DataFrame, conversions: Conversions, keep: Sequence[str] = ()
) -> DataFrame:
    """Select one column for each `name: (path, conversion)`, followed by the columns in `keep`."""
    converted = [
        convert(resolve_field(df, path)).alias(name)
        for name, (path, convert) in conversions.items()
    ]
    return df.select(*converted, *keep)


def filter_not_null(df: DataFrame, *paths: str) -> DataFrame:
    """Keep rows that are non-null at every path. Blank strings and NaN count as non-null."""
    return df.filter(
        reduce(Column.__and__, (resolve_field(df, path).isNotNull() for path in paths))
    )


def replace_empty_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching a CSV round trip."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(named(name), F.lit("")) for name in string_columns}
    )


def deduplicate_with_counts(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns and return the `keep` paths as flat columns, plus `COPY_COUNT_COLUMN`.

    String columns outside `keep` are compared by fingerprint to avoid shuffling long descriptions.
    """
    comparison_columns = [
        (
            fingerprint(named(field.name)).alias(field.name)
            if isinstance(field.dataType, StringType) and field.name not in keep
            else named(field.name)
        )
        for field in df.schema
    ]
    deduplicated = (
        df.select(*comparison_columns)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias(COPY_COUNT_COLUMN))
    )
    return deduplicated.select(
        *[resolve_field(df, path).alias(path) for path in keep], COPY_COUNT_COLUMN
    )


def repartition_for_expansion(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by `keys` if given, before a step that multiplies rows.

    Spark sizes tasks by their input, so a small input with a large fan-out would otherwise run in a single task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times. Large counts are split across tasks."""
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"),
        F.col(count_column),
        F.lit(_COPIES_PER_CHUNK).cast("bigint"),
    )
    chunks = repartition_for_expansion(
        df.filter(F.col(count_column) > 0).withColumn("_start", F.explode(chunk_starts))
    )
    chunk_end = F.least(F.col("_start") + (_COPIES_PER_CHUNK - 1), F.col(count_column))
    return chunks.withColumn("_copy", F.explode(F.sequence("_start", chunk_end))).drop(
        "_start", "_copy", count_column
    )


def symmetrize_pairs(
    pairs: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Emit each row twice in a single pass: once unchanged and once with the two columns swapped."""
    swapped = F.struct(
        F.col(right_column).alias(left_column), F.col(left_column).alias(right_column)
    )
    other_columns = [
        name for name in pairs.columns if name not in (left_column, right_column)
    ]
    return pairs.select(
        F.inline(F.array(F.struct(left_column, right_column), swapped)), *other_columns
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    With a plain projection, Spark inlines the expression into every downstream filter on the column.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the tables, prepending a `label_column` that holds each row's table name."""
    return union_all(
        prepend_literal_columns(df, **{label_column: name})
        for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_with_labels(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )


def collect_distinct_values(df: DataFrame, column: Column | str, limit: int) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as dates or field names.

    Raises `ValueError` if there are more than `limit` values, to protect driver memory.
    """
    values = [row[0] for row in df.select(column).distinct().take(limit + 1)]
    if len(values) > limit:
        raise ValueError(f"Expected at most {limit} different values of {column}")
    return sorted(values)
