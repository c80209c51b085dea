"""Exact top-k repository similarity by participant overlap, without a full self-join on high-degree actors.

Low-degree actors generate candidate pairs through a self-join. For a high-degree (`busy`) actor the number of
pairs would be quadratic in their degree, so candidates are generated from subsets of high-degree actors:

* Among the repositories that share a subset of high-degree actors, only the smallest k + 1 can reach a top k
  based on that subset alone. Each repository looks these up for every subset of two or more of its high-degree
  actors, at a cost independent of the number of other repositories.
* The few `wide` repositories, whose subsets outnumber their pairs, are joined directly to the smallest k + 1 of each
  class with identical high-degree actors. Their highest-degree actor is skipped, since two must be shared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.network.links import compute_degrees
from talentlake.operators.joins import lookup
from talentlake.operators.ranking import asc_nulls_last, top_k_per_key
from talentlake.operators.shaping import symmetrize_pairs, repartition_for_expansion
from talentlake.sources.parquet import materialize

MIN_SHARED_ACTORS = 2

_PAIR_KEY = ["repo", "other"]

# With more high-degree actors than this, the subset bitmasks would not fit in one row.
_MAX_SET_BITS = 20


def _pairs_via_low_degree_actors(low_degree_links: DataFrame) -> DataFrame:
    """Return one row per repository pair and shared low-degree actor, with `repo` < `other`."""
    partitioned = repartition_for_expansion(
        low_degree_links.select("actor", "repo"), "actor"
    )
    pairs = partitioned.join(partitioned.withColumnRenamed("repo", "other"), "actor")
    return pairs.filter(F.col("repo") < F.col("other")).select(
        *_PAIR_KEY, F.lit(1).alias("shared")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least(*_PAIR_KEY).alias("repo"),
        F.greatest(*_PAIR_KEY).alias("other"),
        F.lit(0).alias("shared"),
    )


def _pairs_via_high_degree_actors(high_degree_links: DataFrame, k: int) -> DataFrame:
    """Pair each non-`wide` repository with the `k` most similar non-`wide` ones, counting only high-degree overlap."""
    actor_sets = (
        high_degree_links.filter(~F.col("wide"))
        .groupBy("repo", "size")
        .agg(F.sort_array(F.collect_list("actor")).alias("actors"))
    )
    masks = repartition_for_expansion(actor_sets).withColumn(
        "mask", F.explode(F.expr("sequence(1, shiftleft(1, size(actors)) - 1)"))
    )
    actor_subset = F.filter(
        "actors", lambda _, index: F.bit_get("mask", index) == 1
    ).alias("actors")
    subsets = masks.filter(F.bit_count("mask") >= MIN_SHARED_ACTORS).select(
        actor_subset, "repo", "size"
    )
    smallest_repos = top_k_per_key(
        subsets, ["actors"], asc_nulls_last("size", "repo"), k + 1, "place"
    ).drop("place")
    is_different_repo = F.col("repo") != F.col("other")
    shared_count = F.size("actors")
    candidates = lookup(
        subsets,
        smallest_repos.toDF("actors", "other", "other_size"),
        ["actors"],
        "inner",
        is_different_repo,
    )
    pairs = candidates.groupBy(*_PAIR_KEY).agg(
        F.max(
            shared_count / (F.col("size") + F.col("other_size") - shared_count)
        ).alias("at_least")
    )
    return _canonicalize_pairs(
        top_k_per_key(pairs, ["repo"], [F.desc("at_least"), F.asc("other")], k, "place")
    )


def _through_classes(
    high_degree_links: DataFrame, sizes: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return candidate pairs with a `wide` repository that could reach a top `k` on high-degree overlap alone."""
    # Identify a repository's equivalence class by two independent 64-bit hashes of its set of high-degree actors.
    signature = F.struct(
        F.bit_xor(F.xxhash64("actor")), F.bit_xor(F.xxhash64(F.md5("actor")))
    )
    classes = high_degree_links.groupBy("repo").agg(
        signature.alias("signature"),
        F.max(F.struct("actor_degree", "actor"))["actor"].alias("busiest"),
    )
    representatives = top_k_per_key(
        classes.join(sizes, "repo"),
        ["signature"],
        asc_nulls_last("size", "repo"),
        k + 1,
        "place",
    )
    prefix_links = lookup(high_degree_links, classes, ["repo"]).filter(
        F.col("actor") != F.col("busiest")
    )
    ranked_links = materialize(
        lookup(
            prefix_links.drop("signature", "busiest"),
            representatives.select("repo", "place"),
            ["repo"],
        )
    )
    is_representative = F.col("place").isNotNull()

    # Salt each actor's repositories into blocks to spread that actor's pair generation across many tasks.
    num_blocks = F.ceil(F.col("actor_degree") / block_size)
    join_keys = ["actor", "block", "wide"]
    # Wide repositories match all representatives; the others match only wide representatives.
    wide_flags = F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("wide"))))
    targets = (
        ranked_links.filter(is_representative)
        .withColumn("wide", wide_flags)
        .withColumnRenamed("repo", "other")
    )
    targets = targets.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(*join_keys, "other")
    probes = ranked_links.withColumn("block", F.pmod(F.xxhash64("repo"), num_blocks))
    pairs = repartition_for_expansion(probes, *join_keys).join(
        repartition_for_expansion(targets, *join_keys), join_keys
    )
    # Two representatives match in both directions, so keep only one.
    return _canonicalize_pairs(
        pairs.filter(~is_representative | (F.col("repo") < F.col("other")))
    )


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    overlaps = pairs.groupBy(*_PAIR_KEY).agg(F.sum("shared").alias("shared"))
    return lookup(
        lookup(overlaps, sizes, ["repo"]),
        sizes.toDF("other", "other_size", "other_busy"),
        ["other"],
    )


def _add_high_degree_overlap(
    pairs: DataFrame, high_degree_links: DataFrame
) -> DataFrame:
    """Add each pair's count of common high-degree actors to `shared`, probing from the side that has fewer."""
    first_has_fewer = F.col("busy") <= F.col("other_busy")
    oriented_pairs = pairs.select(
        *_PAIR_KEY,
        F.when(first_has_fewer, F.col("repo")).otherwise(F.col("other")).alias("fewer"),
        F.when(first_has_fewer, F.col("other")).otherwise(F.col("repo")).alias("more"),
    )
    probes = lookup(
        oriented_pairs,
        high_degree_links.select(F.col("repo").alias("fewer"), "actor"),
        ["fewer"],
        "inner",
    )
    shared_actors = lookup(
        probes,
        high_degree_links.select(F.col("repo").alias("more"), "actor"),
        ["more", "actor"],
        "left_semi",
    )
    with_counts = pairs.join(
        shared_actors.groupBy(*_PAIR_KEY).count(), _PAIR_KEY, "left"
    )
    return with_counts.withColumn(
        "shared", F.col("shared") + F.coalesce("count", F.lit(0))
    )


def top_k_similar(links: DataFrame, k: int = 5, busy_above: int = 128) -> DataFrame:
    """Return each repository's `k` most similar repositories by the Jaccard index of their participants."""
    links_with_degree = materialize(
        lookup(links, compute_degrees(links, "actor"), ["actor"])
    )
    is_high_degree = F.col("actor_degree") > busy_above
    sizes = links_with_degree.groupBy("repo").agg(
        F.count("*").alias("size"),
        F.count_if(is_high_degree).alias("busy"),
        F.sum(F.when(is_high_degree, F.col("actor_degree"))).alias("pairs"),
    )
    has_too_many_subsets = (F.col("busy") > _MAX_SET_BITS) | (
        F.pow(2, "busy") * (k + 1) > F.col("pairs")
    )
    sizes = sizes.withColumn(
        "wide", (F.col("busy") >= MIN_SHARED_ACTORS) & has_too_many_subsets
    ).drop("pairs")
    eligible_repos = materialize(sizes.filter(F.col("size") >= MIN_SHARED_ACTORS))
    sizes = eligible_repos.drop("wide")
    eligible_links = lookup(
        links_with_degree.filter(F.col("actor_degree") > 1),
        eligible_repos,
        ["repo"],
        "inner",
    )

    candidates = _pairs_via_low_degree_actors(eligible_links.filter(~is_high_degree))
    high_degree_links = eligible_links.filter(is_high_degree)
    if sizes.filter(F.col("busy") > 0).isEmpty():
        pairs = _with_sizes(candidates, sizes)
    else:
        candidates = candidates.union(
            _pairs_via_high_degree_actors(high_degree_links, k)
        )
        if not eligible_repos.filter("wide").isEmpty():
            candidates = candidates.union(
                _through_classes(high_degree_links, sizes, k, busy_above)
            )
        may_be_related = (
            F.col("shared") + F.least("busy", "other_busy") >= MIN_SHARED_ACTORS
        )
        pairs = _add_high_degree_overlap(
            materialize(_with_sizes(candidates, sizes).filter(may_be_related)),
            high_degree_links,
        )

    shared_count = F.col("shared")
    similarity = shared_count / (F.col("size") + F.col("other_size") - shared_count)
    related = symmetrize_pairs(
        pairs.filter(shared_count >= MIN_SHARED_ACTORS).withColumn(
            "similarity", similarity
        ),
        *_PAIR_KEY,
    )
    top_matches = top_k_per_key(
        related, ["repo"], [F.desc("similarity"), F.asc("other")], k, "related_rank"
    )
    return top_matches.select(
        "repo", "related_rank", "other", "shared", "similarity"
    ).withColumnsRenamed(
        {"repo": "repo_name", "other": "related_repo", "shared": "shared_actors"}
    )
