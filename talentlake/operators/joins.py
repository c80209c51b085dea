"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A Bloom filter of this size has a false positive rate of about 1%.
_FILTER_BITS_PER_KEY = 10


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows` to a `table` that has few rows per key, using null-safe equality.

    No join hint is set. Spark broadcasts `table` if it is small enough, and otherwise splits a hot key of
    `rows` across many tasks. Skew splitting requires both sides to be shuffled for that join alone, which
    the null-safe condition guarantees: the join never shares a shuffle with an adjacent aggregation.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), reduce(Column.__and__, conditions), how
    )
    return joined.drop(*key_aliases.values())


def anti_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is not in `table`, which should have few rows per key.

    Spark may push an anti join below the aggregation that produced `rows`, sending every row of a hot
    key to one task. An outer join is used instead because it is not pushed down.
    """
    joined = lookup(rows, table.select(*on, F.lit(True).alias("_found")), on)
    return joined.filter(F.col("_found").isNull()).drop("_found")


def bloom_filter_settings(num_keys: int) -> dict[str, str]:
    """Return Spark settings for a runtime Bloom filter of `num_keys` keys that prunes one join side before its shuffle.

    The filter's creation side must be a stored table with a predicate on it. Spark caps the filter at 8 MiB, so the
    false positive rate grows beyond about ten million keys. This never affects the join result.
    """
    options = {
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1g",
        "expectedNumItems": str(max(num_keys, 1)),
        "numBits": str(_FILTER_BITS_PER_KEY * max(num_keys, 1)),
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": value
        for name, value in options.items()
    }
