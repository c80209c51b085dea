"""Storage for a tokenized corpus as one wavelet matrix per shard, searchable without decoding.

Each shard is a Zstandard-compressed Parquet file under `shards` containing its document ids and lengths, alphabet
and bit planes. The `index` table records each shard's global start position and is written last. Both go through
Spark's commit protocol, so failed or duplicate task attempts leave no output behind on any filesystem.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import corpus
from talentlake.llm.arrays import binary_column, lengths_to_offsets
from talentlake.llm.tokenizer import Encoder
from talentlake.llm.wavelet import WaveletMatrix
from talentlake.operators.joins import lookup
from talentlake.operators.sequences import SLICE_COLUMN, add_preceding_sum
from talentlake.sources.parquet import read_table

_SHARD_SCHEMA = "n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, alphabet array<bigint>, planes array<binary>"
_FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": "false",
}

# Join positions to shards on bins of 2**20 tokens to turn the range join into an equi-join.
_BIN_BITS = 20


@dataclass(frozen=True)
class _Shard:
    """A shard loaded on an executor. Document `i` spans the tokens from `offsets[i]` to `offsets[i + 1]`."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row_idx: int) -> "_Shard":
        shard_id, n_tokens, planes = (
            batch[name][row_idx].as_py() for name in ("shard", "n_tokens", "planes")
        )
        doc_ids, lengths, alphabet = (
            batch[name][row_idx].values for name in ("doc_ids", "lengths", "alphabet")
        )
        matrix = WaveletMatrix.from_bytes(alphabet.to_numpy(), planes, n_tokens)
        return cls(shard_id, doc_ids, lengths_to_offsets(lengths.to_numpy()), matrix)

    def documents_at(self, offsets: np.ndarray) -> dict:
        """Map each shard offset to a `doc_id` and an offset within that document."""
        doc_idx = np.searchsorted(self.offsets, offsets, "right") - 1
        return {
            "doc_id": self.doc_ids.take(doc_idx),
            "doc_offset": offsets - self.offsets[doc_idx],
        }


def _build_shard_row(
    chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, token_ids, lengths = zip(*chunks)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    arrays = {
        "doc_ids": pa.concat_arrays(doc_ids),
        "lengths": pa.array(np.concatenate(lengths)),
        "alphabet": pa.array(matrix.alphabet, pa.int64()),
        "planes": pa.array([plane.words.tobytes() for plane in matrix.planes]),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.record_batch({"n_tokens": [len(matrix)], **row})


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in batches:
        for chunk in corpus.text_batch_slices(
            batch["text"], min(shard_tokens, 2 * corpus.TEXT_BATCH_BYTES)
        ):
            token_ids, lengths = encoder.encode(batch["text"][chunk].to_pylist())
            buffer.append(
                (
                    pa.array(batch["doc_id"][chunk].to_pylist(), pa.int64()),
                    token_ids,
                    lengths,
                )
            )
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                yield _build_shard_row(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield _build_shard_row(buffer)


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored under `path`. A `position` is a zero-based token offset into the whole corpus."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: Encoder,
        path: str,
        shard_tokens: int = 2**21,
    ) -> "TokenStore":
        """Tokenize the documents and write them to a new directory, sorted by `doc_id` (nulls last), then text hash.

        Every row is a document, including duplicates. Null text is treated as empty and encodes to just the end id.
        A shard holds whole documents and is flushed once it reaches `shard_tokens`. Empty input produces no shards.
        """
        store = cls(documents.sparkSession, path)
        corpus.prepare_workers(store.spark)
        # Break ties by source partition id so that heavily duplicated rows are still spread across tasks.
        texts = documents.select(
            corpus.doc_id(), corpus.text_key(), corpus.text_bytes()
        )
        sort_keys = [F.asc_nulls_last("doc_id"), "text_key", "origin"]
        ordered = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
            *sort_keys
        )
        ordered = ordered.sortWithinPartitions(*sort_keys).select("doc_id", "text")
        shards = ordered.mapInArrow(
            lambda batches: _build_shards(batches, encoder, shard_tokens), _SHARD_SCHEMA
        )
        with_ids = shards.withColumns(
            {"shard": F.monotonically_increasing_id(), "part": F.spark_partition_id()}
        )
        with_ids.write.options(**_FILE_OPTIONS).parquet(f"{path}/shards")

        sizes = store._shards().select(
            "shard", "n_tokens", F.col("part").alias(SLICE_COLUMN)
        )
        add_preceding_sum(sizes, "start", [], ["shard"], F.col("n_tokens")).drop(
            SLICE_COLUMN
        ).write.parquet(f"{path}/index")
        return store

    def _shards(self) -> DataFrame:
        corpus.prepare_workers(self.spark)
        return read_table(self.spark, f"{self.path}/shards")

    def index(self) -> DataFrame:
        """Return each `shard` with its `n_tokens` and global `start` position."""
        return read_table(self.spark, f"{self.path}/index")

    def _per_shard(self, func: Callable[[_Shard], dict], fields: str) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    shard = _Shard.read(batch, row_idx)
                    result = pa.record_batch(func(shard))
                    yield result.append_column(
                        "shard", pa.repeat(shard.number, len(result))
                    )

        return self._shards().mapInArrow(map_shards, f"{fields}, shard bigint")

    def positioned(self, df: DataFrame, name: str = "position") -> DataFrame:
        """Replace the `shard` and `offset` columns with a global position column called `name`."""
        starts = self.index().select("shard", F.col("start").alias("shard_start"))
        joined = lookup(df, starts, ["shard"], "inner").withColumn(
            name, F.col("shard_start") + F.col("offset")
        )
        return joined.drop("shard", "shard_start", "offset")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `n_tokens`, `ids` (little-endian uint32), `shard` and `offset` in the shard.

        This needs no shuffle. Reduce or drop `ids` before calling `positioned`, which performs a join.
        """

        def decode_shard(shard: _Shard) -> dict:
            token_ids = binary_column(
                shard.offsets, shard.matrix.decode().astype("<u4", copy=False)
            )
            starts = shard.offsets[:-1]
            lengths = np.diff(shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "n_tokens": lengths,
                "ids": token_ids,
                "offset": starts,
            }

        return self._per_shard(
            decode_shard, "doc_id bigint, n_tokens bigint, ids binary, offset bigint"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count each token using two rank queries per bit plane and shard. Tokens that never occur are omitted."""
        distinct_tokens = sorted(set(tokens))

        def count_in_shard(shard: _Shard) -> dict:
            counts = [
                shard.matrix.count(token, shard.offsets[[0, -1]])[0]
                for token in distinct_tokens
            ]
            return {
                "token": pa.array(distinct_tokens, pa.int64()),
                "count": pa.array(counts, pa.int64()),
            }

        counts = self._per_shard(count_in_shard, "token bigint, count bigint").filter(
            F.col("count") > 0
        )
        return counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the `doc_id`, `doc_offset` and `position` of every occurrence of `token`."""

        def find_in_shard(shard: _Shard) -> dict:
            offsets = shard.matrix.occurrences(token)
            return {**shard.documents_at(offsets), "offset": offsets}

        return self.positioned(
            self._per_shard(
                find_in_shard, "doc_id bigint, doc_offset bigint, offset bigint"
            )
        )

    def access(self, positions: DataFrame) -> DataFrame:
        """Look up the `token`, `doc_id` and `doc_offset` at each distinct `position`, dropping any out of range."""
        end = F.col("start") + F.col("n_tokens")
        bins = F.sequence(
            F.shiftright("start", _BIN_BITS), F.shiftright(end - 1, _BIN_BITS)
        )
        requested = positions.select(F.col("position").cast("bigint")).distinct()
        requested = requested.withColumn("bin", F.shiftright("position", _BIN_BITS))
        in_range = (F.col("position") >= F.col("start")) & (F.col("position") < end)
        matched = lookup(
            requested,
            self.index().withColumn("bin", F.explode(bins)),
            ["bin"],
            "inner",
            in_range,
        )
        shard_offsets = F.collect_list(F.col("position") - F.col("start")).alias(
            "asked"
        )
        shard_requests = matched.groupBy("shard", "start").agg(shard_offsets)

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    shard = _Shard.read(batch, row_idx)
                    offsets = batch["asked"][row_idx].values.to_numpy()
                    columns = {
                        "position": offsets + batch["start"][row_idx].as_py(),
                        **shard.documents_at(offsets),
                    }
                    yield pa.record_batch(
                        {
                            **columns,
                            "token": shard.matrix.access(offsets).astype(np.int64),
                        }
                    )

        requested_shards = lookup(self._shards(), shard_requests, ["shard"], "inner")
        return requested_shards.mapInArrow(
            read_tokens,
            "position bigint, doc_id bigint, doc_offset bigint, token bigint",
        )
