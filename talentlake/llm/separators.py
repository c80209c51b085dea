"""Per-document token counts for flat token files, which have no index and terminate each document with an end id.

Files are split into blocks regardless of document boundaries. Each task reads only its blocks' byte ranges and scans
them for the end id. Only a block's first document depends on other blocks: it starts after the last end id in the
preceding blocks. A prefix scan over one summary row per block finds that offset, however many blocks a document spans.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import corpus
from talentlake.operators.joins import lookup
from talentlake.operators.sequences import (
    SLICE_COLUMN,
    add_preceding_max,
    add_preceding_sum,
)
from talentlake.sources.parquet import Workspace

_BLOCKS_PER_TASK = 16
_SLICE_BITS = 12
_BOUNDARIES_SCHEMA = "path string, block bigint, number bigint, start bigint, end bigint, terminated boolean"


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `length` in bytes of each file in a directory or matching a glob pattern."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), ":/@")
    )


def _split_into_blocks(files: DataFrame, width: int, block_tokens: int) -> DataFrame:
    """Return one row per block, repartitioned evenly so one large file gets the same parallelism as many small ones."""
    is_aligned = F.assert_true(
        F.col("length") % width == 0, F.concat("path", F.lit(" ends inside a token"))
    ).isNull()
    file_sizes = (
        files.select("path", "length")
        .dropna()
        .filter(F.col("length") > 0)
        .distinct()
        .filter(is_aligned)
    )
    file_sizes = file_sizes.select(
        "path", F.expr(f"length DIV {width}").alias("tokens")
    )
    block_ids = F.expr(f"sequence(0, (tokens - 1) DIV {block_tokens})")
    blocks = file_sizes.withColumn("block", F.explode(block_ids))
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return blocks.repartition(num_partitions, "path", "block")


def _find_document_ends(
    blocks: DataFrame, end_id: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per document ending in each block. `start` is null for the first document of a block."""

    def scan_block(path: str, tokens: int, block: int) -> pa.RecordBatch:
        offset = block * block_tokens
        count = min(block_tokens, tokens - offset)
        fs, fs_path = resolve_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            ids = np.frombuffer(
                file.read_at(count * dtype.itemsize, offset * dtype.itemsize),
                dtype,
                count,
            )
        is_end = ids == end_id
        is_end[-1] |= offset + count == tokens
        last_idx = np.flatnonzero(is_end)
        ends = offset + last_idx + 1
        doc_idx = np.arange(len(last_idx))
        starts = pa.array(np.roll(ends, 1), mask=doc_idx == 0)
        columns = [
            pa.repeat(path, len(last_idx)),
            np.full(len(last_idx), block),
            doc_idx,
            starts,
            ends,
            ids[last_idx] == end_id,
        ]
        return pa.record_batch(
            columns, names=["path", "block", "number", "start", "end", "terminated"]
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (scan_block(**row) for batch in batches for row in batch.to_pylist())

    return blocks.mapInArrow(scan_partition, _BOUNDARIES_SCHEMA)


def count_tokens(
    files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Count tokens per document in `files`, which lists the `path` and `length` of files holding `dtype` token ids.

    Returns one row per document with the file `path`, its `doc_index` and `start` in that file, `n_tokens` (including
    the end id) and a `terminated` flag. Tokens after a file's last end id form an unterminated document. Consecutive
    end ids produce an empty document. Documents do not span files. Empty files and rows with nulls are skipped, a
    file listed twice is read once, and a file truncated mid-token fails the job.
    """
    id_dtype = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(id_dtype).min <= end_id <= np.iinfo(id_dtype).max
    ):
        raise ValueError("block_tokens must be positive, and end_id must fit dtype")
    corpus.prepare_workers(files.sparkSession)
    with Workspace(files.sparkSession) as workspace:
        ends = workspace.keep(
            _find_document_ends(
                _split_into_blocks(files, id_dtype.itemsize, block_tokens),
                end_id,
                id_dtype,
                block_tokens,
            )
        )
        summaries = ends.groupBy("path", "block").agg(
            F.count("*").alias("documents"), F.max("end").alias("last_end")
        )
        summaries = workspace.store(
            summaries.withColumn(SLICE_COLUMN, F.shiftright("block", _SLICE_BITS))
        )
        summaries = add_preceding_sum(
            summaries, "earlier_documents", ["path"], ["block"], F.col("documents")
        )
        summaries = workspace.keep(
            add_preceding_max(
                summaries, "earlier_end", ["path"], ["block"], F.col("last_end")
            )
        )
    start = F.coalesce("start", "earlier_end", F.lit(0))
    return lookup(ends, summaries, ["path", "block"]).select(
        "path",
        (F.col("earlier_documents") + F.col("number")).alias("doc_index"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        "terminated",
    )
