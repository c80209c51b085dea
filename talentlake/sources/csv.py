"""Read and write UTF-8 CSV with a header row, quotes escaped by doubling, and multiline fields."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from talentlake.functions.text import named
from talentlake.operators.shaping import flatten
from talentlake.sources import files

# Multiline CSV is not splittable (one task reads each file), so limit the size of output files.
ROWS_PER_FILE = 250_000

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

_log = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, as_text: bool = False
) -> DataFrame:
    """Read a CSV file or directory. Empty fields become null.

    `schema` declares the required columns, ignoring order and case. Values that cannot be cast become
    null, and extra columns are kept as strings. Without a schema, types are inferred in an extra pass. With
    `as_text`, required columns are still validated, but names and values are left unchanged.
    """
    files.require_path(spark, path, "CSV input")
    reader = spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False)
    df = reader.csv(path, inferSchema=schema is None and not as_text)
    if schema is None:
        return df

    required_fields = {
        field.name.lower(): field for field in StructType.fromDDL(schema)
    }
    missing_columns = sorted(
        required_fields.keys() - {name.lower() for name in df.columns}
    )
    if missing_columns:
        raise ValueError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )
    if as_text:
        return df

    def cast_column(name: str) -> Column:
        field = required_fields.get(name.lower())
        return (
            named(name)
            if field is None
            else named(name).try_cast(field.dataType).alias(field.name)
        )

    return df.select(*map(cast_column, df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV table, flattening structs to dotted column names and serializing arrays and maps as JSON."""
    flat_df = flatten(df)
    columns = [
        (
            F.to_json(named(field.name)).alias(field.name)
            if isinstance(field.dataType, (ArrayType, MapType))
            else named(field.name)
        )
        for field in flat_df.schema
    ]
    writer = flat_df.select(*columns).write.mode("overwrite")
    writer.options(
        **_DIALECT, **files.SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
    )
    _log.info("Replaced %s", path)
