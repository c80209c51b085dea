"""Shared helpers for reading document columns, applying Python functions to texts, and joining the results back."""

import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from talentlake.llm.arrays import batch_slices
from talentlake.operators.joins import lookup
from talentlake.operators.ranking import first_per_key

# Approximate size of the text batches passed to Python functions, and the per-row overhead counted towards it.
TEXT_BATCH_BYTES = 2**20
_ROW_BYTES = 512

# Lowered from Spark's 64 MiB default because the JVM and each Python worker hold several off-heap copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

_WORKER_SETUP_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them.

    Also lowers the Arrow batch size for Python workers, unless it is already configured in the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-code.zip"
    )
    with _WORKER_SETUP_LOCK:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def text_key() -> Column:
    """Hash the text. With `doc_id`, this forms a composite document key even when ids are duplicated or null."""
    return F.xxhash64(text_bytes()).alias("text_key")


def tiebreak_order(documents: DataFrame) -> list[Column]:
    """Return deterministic sort keys for rows with equal text: id (nulls last), then a hash of the non-text columns."""
    non_text_cols = F.struct("*").dropFields("text")
    return [doc_id().asc_nulls_last(), F.xxhash64(non_text_cols.cast("string"))]


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with existing columns."""
    return f"_{uuid.uuid4().hex}"


def distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and `text_key`. Avoids shuffling the texts when ids are already unique."""
    if df.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return df
    return first_per_key(df, ["doc_id", "text_key"], [F.col("text_key")])


def join_results(
    documents: DataFrame, results: DataFrame, into: str, **keys: Column
) -> DataFrame:
    """Left join the non-key columns of `results` to `documents` as a struct, which is null for unmatched documents.

    `keys` maps each join key column in `results` to the corresponding expression on `documents`.
    """
    key_aliases = {key: temp_column_name() for key in keys}
    result_alias = temp_column_name()
    result_struct = F.struct(*[name for name in results.columns if name not in keys])
    lookup_df = results.select(
        *[F.col(key).alias(name) for key, name in key_aliases.items()],
        result_struct.alias(result_alias),
    )
    keyed_df = documents.withColumns(
        {name: keys[key] for key, name in key_aliases.items()}
    )
    return (
        lookup(keyed_df, lookup_df, list(key_aliases.values()))
        .withColumn(into, F.col(result_alias))
        .drop(result_alias, *key_aliases.values())
    )


def text_batch_slices(
    texts: pa.Array, limit: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Split a text array into slices of about `limit` bytes. An oversized text gets its own slice."""
    return batch_slices(
        pc.binary_length(texts).to_numpy().astype("int64") + _ROW_BYTES, limit
    )


def struct_array(fields: dict, kind: pa.StructType) -> pa.StructArray:
    """Build an Arrow struct array from one sequence per field."""
    return pa.StructArray.from_arrays(
        [pa.array(fields[field.name], field.type) for field in kind], fields=list(kind)
    )


def map_texts(
    spark: SparkSession, measure: Callable[[list[bytes]], dict], fields: str
) -> Column:
    """Build a struct column by running `measure` as an Arrow UDF that returns one value per text for each of `fields`.

    Only the text column is sent to Python, and no shuffle is required.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def measure_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            struct_array(measure(texts[batch_slice].to_pylist()), arrow_type)
            for batch_slice in text_batch_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(measure_texts, schema)(text_bytes())


def flat_map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], tuple],
    fields: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Map each row to zero or more rows, keeping all columns except the binary `text` and appending `fields`.

    `func` returns the source text index of each output row, followed by one array per field.
    """
    prepare_workers(df.sparkSession)
    added_schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(added_schema))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"], batch_bytes):
                source_indices, *columns = func(batch["text"][batch_slice].to_pylist())
                result = batch[batch_slice].drop_columns("text").take(source_indices)
                for field, column in zip(arrow_fields, columns, strict=True):
                    result = result.append_column(field, pa.array(column, field.type))
                yield result

    return df.mapInArrow(
        flat_map_batches, StructType([*df.drop("text").schema, *added_schema])
    )
