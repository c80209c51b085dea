"""Test the generic operators against Python reference results on multi-partition data."""

import random
from collections import Counter, defaultdict

import numpy
import pytest
from pyspark.sql import functions as F

from talentlake.operators import shaping
from talentlake.operators.components import connected_components
from talentlake.operators.joins import lookup, anti_join
from talentlake.operators.percentiles import amount_percentiles
from talentlake.operators.ranking import first_per_key, rank_by_count, top_k_per_key
from talentlake.operators.sequences import (
    SLICE_COLUMN,
    add_preceding_max,
    number_rows_per_key,
    read_with_row_numbers,
    add_range_slices,
    add_preceding_sum,
)
from talentlake.sources.parquet import create_small_df
from tests.support import assert_rows, get_final_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a 3,000-row DataFrame in which a third of the keys are null."""
    return spark.range(3000, numPartitions=6).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 50)
    )


def test_flatten_uses_dotted_names_for_nested_fields(spark):
    nested_df = spark.sql(
        "SELECT 1 AS a, named_struct('c', named_struct('d', 2), 'e', array(3)) AS b"
    )
    assert shaping.flatten(nested_df).first().asDict() == {
        "a": 1,
        "b.c.d": 2,
        "b.e": [3],
    }


def test_union_all_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    first_df = spark.sql("SELECT 1 AS a")
    second_df = spark.sql("SELECT 'x' AS b, 2 AS a")
    assert_rows(
        shaping.union_all([first_df, first_df, second_df]),
        [(1, None), (1, None), (2, "x")],
    )


def test_filter_not_null_keeps_empty_strings_and_nan(spark):
    df = create_small_df(
        spark,
        [("", float("nan")), (None, 1.0), ("a", None)],
        "text string, number double",
    )
    assert_rows(shaping.filter_not_null(df, "text", "number"), [("", float("nan"))])


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = shaping.repeat_rows(
        create_small_df(
            spark, [("a", 450_001), ("b", 1), ("c", 0)], "k string, n bigint"
        ),
        "n",
    )
    assert_rows(repeated_df.groupBy("k").count(), [("a", 450_001), ("b", 1)])
    assert (
        repeated_df.filter("k = 'a'").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_collect_distinct_values_raises_above_limit(skewed):
    with pytest.raises(ValueError, match="at most 10"):
        shaping.collect_distinct_values(skewed, "id", 10)


def test_lookup_is_null_safe_and_supports_aqe_skew_join(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    grouped_join = lookup(skewed, skewed.groupBy("key").count(), ["key"]).groupBy("key")
    result_df = grouped_join.agg(
        F.count("id").alias("rows"), F.max("count").alias("count"), F.max("id")
    )
    assert "skew=true" in get_final_plan(result_df)
    assert all(row["rows"] == row["count"] for row in result_df.collect())


def test_deduplication_runs_before_anti_join(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    unmatched_df = anti_join(
        skewed.select("key").distinct(), spark.range(48).toDF("key"), ["key"]
    )
    plan = get_final_plan(unmatched_df)
    assert plan.index("Join") < plan.index("HashAggregate")
    assert_rows(unmatched_df, [(48,), (49,), (None,)])


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    result_df = first_per_key(skewed, ["key"], [F.desc("id")])
    assert "row_number(), 1, Partial" in get_final_plan(result_df)
    assert_rows(
        result_df,
        collect_rows(
            skewed.groupBy("key").agg(F.max("id").alias("id")).select("id", "key")
        ),
    )


@pytest.mark.parametrize("k", [3, 150])
def test_top_k_per_key(skewed, k):
    groups = defaultdict(list)
    for row_id, key in sorted(collect_rows(skewed)):
        groups[key].append(row_id)
    expected = [
        (row_id, key, rank)
        for key, ids in groups.items()
        for rank, row_id in enumerate(ids[:k], 1)
    ]
    assert_rows(top_k_per_key(skewed, ["key"], [F.asc("id")], k, "rank"), expected)


def test_rank_by_count_handles_mixed_magnitudes_and_ties(spark):
    counts = [1, 1, 9, 10, 10, 11, 99, 100_000, 100_000, 5_000_000_000]
    ranked_df = rank_by_count(
        create_small_df(spark, list(zip(counts)), "n bigint"), "n"
    )
    assert_rows(
        ranked_df,
        [(count, 1 + sum(other > count for other in counts)) for count in counts],
    )


def test_rank_by_count_ranks_within_groups_including_null(spark):
    expected = [
        ("a", 10, 1),
        ("a", 9, 2),
        ("b", 200, 1),
        ("b", 200, 1),
        ("b", 10, 3),
        (None, 9, 1),
    ]
    counts_df = create_small_df(
        spark, [row[:2] for row in expected], "kind string, n bigint"
    )
    assert_rows(rank_by_count(counts_df, "n", ["kind"]), expected)


def test_row_numbers_are_contiguous_for_duplicate_rows_across_file_splits(
    spark, skewed, settings, lake
):
    skewed.select("key").write.option("parquet.block.size", 256).parquet(lake.root)
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    numbered_rows = collect_rows(
        read_with_row_numbers(spark, lake.root, "number", start=10)
    )
    assert sorted(row_number for row_number, _ in numbered_rows) == list(
        range(10, 3010)
    )
    assert Counter(key for _, key in numbered_rows) == Counter(
        key for _, key in collect_rows(skewed)
    )


def test_row_numbers_per_key_continue_across_slices(skewed):
    df = skewed.select("key", (F.col("id") % 7).alias("value"))
    groups = defaultdict(list)
    for key, value in collect_rows(df):
        groups[key].append(value)
    expected = [
        (row_number, key, value)
        for key, values in groups.items()
        for row_number, value in enumerate(sorted(values), 1)
    ]
    assert_rows(number_rows_per_key(df, "place", ["key"], ["value"]), expected)


def test_preceding_max_propagates_across_slices(skewed):
    sliced_df = add_range_slices(skewed, ["key", "id"])
    assert sliced_df.filter("key IS NULL").select(SLICE_COLUMN).distinct().count() > 2
    expected, max_by_key = [], {}
    for row_id, key in sorted(collect_rows(skewed)):
        expected.append((row_id, max_by_key.get(key)))
        if row_id % 1401 == 0:
            max_by_key[key] = row_id
    result_df = add_preceding_max(
        sliced_df, "mark", ["key"], ["id"], F.when(F.col("id") % 1401 == 0, F.col("id"))
    )
    assert_rows(result_df.select("id", "mark"), expected)


def test_preceding_sum_accumulates_across_slices(spark):
    sliced_df = add_range_slices(
        spark.range(3000).selectExpr("id", "nullif(id % 2, 0) AS key"), ["id"]
    )
    result_df = add_preceding_sum(sliced_df, "total", ["key"], ["id"], F.col("id"))
    assert_rows(
        result_df.select("id", "total"),
        [(row_id, sum(range(row_id % 2, row_id, 2))) for row_id in range(3000)],
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.lognormvariate(10, 2) for _ in range(999)],
        "narrow": [1000 + rng.random() for _ in range(400)],
        "repeats": [5.0] * 300 + [7.0] * 300,
        "extremes": [1e-300, 1e300],
        "single": [3.0],
    }
    df = create_small_df(
        spark,
        [(key, amount) for key, amounts in groups.items() for amount in amounts],
        "key string, pay double",
    )
    quantiles = {"lowest": 0.0, "p25": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}
    expected = [
        (
            key,
            *numpy.quantile(amounts, list(quantiles.values())).tolist(),
            len(amounts),
            float(numpy.mean(amounts)),
        )
        for key, amounts in groups.items()
    ]
    assert_rows(amount_percentiles(df, ["key"], "pay", quantiles), expected)


def test_connected_components_on_chain_star_and_pair(spark):
    components = [range(400), range(1000, 1100), range(2000, 2002)]
    edges = [
        *zip(components[0], components[0][1:]),
        *[(1050, leaf) for leaf in components[1]],
        (2001, 2000),
        (2000, 2001),
    ]
    nodes_by_component = defaultdict(set)
    for node, component_id in collect_rows(
        connected_components(create_small_df(spark, edges, "a int, b int"))
    ):
        nodes_by_component[component_id].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(component) for component in components
    ]
