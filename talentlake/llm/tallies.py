"""Aggregate counts of hashed keys across the corpus and return the totals to the shards containing those keys.

Each shard pre-aggregates its counts and emits each key once, so frequent words cause no skew. Keys are shuffled as
arrays, one row per (shard, bucket). Each bucket sums the counts and returns every row's totals in the original key
order, so the output omits the keys and is small enough to materialize.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from talentlake.llm.arrays import (
    factorize,
    flatten_lists,
    list_column,
    lengths_to_offsets,
    find_runs,
)

COUNTS_SCHEMA = "shard bigint, bucket bigint, keys array<bigint>, target array<int>, background array<int>"
_TOTALS_SCHEMA = (
    "shard bigint, bucket bigint, target array<bigint>, background array<bigint>"
)
SIDES = ("target", "background")


def _sort_by_bucket(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `keys` by bucket, and the bucket ids in that order."""
    packed = np.sort(
        (keys % np.uint64(num_buckets)).astype(np.int64) << 32 | np.arange(len(keys))
    )
    return packed & (2**32 - 1), packed >> 32


def build_counts_table(
    shard: int, keys: np.ndarray, counts: np.ndarray, num_buckets: int
) -> pa.Table:
    """Build a `COUNTS_SCHEMA` table from a shard's distinct `keys` and the target and background rows of `counts`."""
    order, bucket_ids = _sort_by_bucket(keys, num_buckets)
    starts, lengths = find_runs(bucket_ids)
    offsets = lengths_to_offsets(lengths)
    count_cols = {
        side: list_column(offsets, values.astype(np.int32)[order])
        for side, values in zip(SIDES, counts)
    }
    key_col = list_column(offsets, keys[order].view(np.int64))
    return pa.table(
        {
            "shard": np.full(len(starts), shard),
            "bucket": bucket_ids[starts],
            "keys": key_col,
            **count_cols,
        }
    )


def aggregate_counts(
    counts: DataFrame, transform: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> DataFrame:
    """Return the cross-shard totals for the keys of each `COUNTS_SCHEMA` row, with `transform` applied to them."""

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        _, key_idx = factorize(flatten_lists(table["keys"]))
        offsets = lengths_to_offsets(pc.list_value_length(table["keys"]).to_numpy())
        totals = {
            side: transform(np.bincount(key_idx, flatten_lists(table[side]))).astype(
                np.int64
            )
            for side in SIDES
        }
        total_cols = {
            side: list_column(offsets, total[key_idx]) for side, total in totals.items()
        }
        return pa.table(
            {"shard": table["shard"], "bucket": table["bucket"], **total_cols}
        )

    return counts.groupBy("bucket").applyInArrow(aggregate_bucket, _TOTALS_SCHEMA)


def read_totals(
    bucket_totals: pa.Table, keys: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return target and background totals as two rows aligned with a shard's `keys`, given all its `bucket_totals`."""
    order, _ = _sort_by_bucket(keys, num_buckets)
    bucket_totals = bucket_totals.sort_by("bucket")
    totals = np.empty((len(SIDES), len(keys)), np.int64)
    for row, side in zip(totals, SIDES):
        row[order] = flatten_lists(bucket_totals[side])
    return totals
