"""Recommend repositories using item-based collaborative filtering over developers' ordered interaction histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.analytics.activity import filter_human_events
from talentlake.functions.times import SECONDS_PER_DAY, to_instant
from talentlake.operators.joins import lookup
from talentlake.operators.ranking import top_k_per_key
from talentlake.operators.sequences import number_rows_per_key
from talentlake.operators.shaping import (
    symmetrize_pairs,
    filter_not_null,
    repartition_for_expansion,
    union_with_labels,
    union_all,
)
from talentlake.session import map_concurrently
from talentlake.sources.parquet import materialize

# Added to a repository's actor count to shrink scores based on very few actors.
SMOOTHING = 3


def first_interactions(events: DataFrame) -> DataFrame:
    """Return one row per human actor and repository, with its event count and earliest valid timestamp, if any."""
    valid_events = filter_not_null(filter_human_events(events), "repo_name")
    pairs = valid_events.groupBy(
        F.col("actor_login").alias("actor"), F.col("repo_name").alias("repo")
    )
    return materialize(
        pairs.agg(
            F.min(to_instant("created_at")).alias("joined_at"),
            F.count("*").alias("events"),
        )
    )


def _build_repository_pairs(interactions: DataFrame) -> DataFrame:
    """Build co-occurring repository pairs from each actor's history.

    Each repository is paired with the one where the actor is most active, and with those at lags 1, 2, 4, 8 and so
    on. This covers the full history, favours recent interests, and yields O(n log n) pairs for n interactions.
    """
    step = F.col("step")
    ordered = number_rows_per_key(
        interactions, "step", ["actor"], ["joined_at", "repo"]
    ).select("actor", "step", "repo")
    lag_steps = F.expr(
        "transform(sequence(0, length(bin(step - 1)) - 1), power -> step - shiftleft(1L, power))"
    )
    lagged = ordered.filter(step > 1).select(
        "actor", F.explode(lag_steps).alias("step"), F.col("repo").alias("source")
    )
    primary_repos = interactions.groupBy("actor").agg(
        F.min(F.struct(-F.col("events"), "repo"))["repo"].alias("source")
    )
    pairs = union_all(
        [
            ordered.join(lagged, ["actor", "step"]),
            lookup(interactions, primary_repos, ["actor"]),
        ]
    )
    canonical_pair = (
        F.least("source", "repo").alias("source"),
        F.greatest("source", "repo").alias("repo"),
    )
    return (
        pairs.filter(F.col("source") != F.col("repo"))
        .select("actor", *canonical_pair)
        .distinct()
    )


def fit_item_neighbours(interactions: DataFrame) -> DataFrame:
    """Build a ranked list of co-occurring repositories for each `source` repository.

    `score` is the smoothed probability that an actor of `source` has it paired with `repo`, and `place` is the rank
    by descending score. Rows with a null `source` hold global popularity scores.
    """
    neighbours = symmetrize_pairs(
        _build_repository_pairs(interactions), "source", "repo"
    )
    pair_counts = (
        union_all([neighbours, interactions]).groupBy("source", "repo").count()
    )

    actor_counts = (
        _candidate_sources(interactions)
        .groupBy("source")
        .agg(F.count("*").alias("people"))
    )
    score = F.col("count") / (F.col("people") + SMOOTHING)
    scores = materialize(
        lookup(pair_counts, actor_counts, ["source"]).select(
            "source", "repo", score.alias("score")
        )
    )
    ranked = number_rows_per_key(
        scores.withColumn("_down", -F.col("score")),
        "place",
        ["source"],
        ["_down", "repo"],
    )
    return ranked.select("source", "place", "repo", "score")


def _candidate_sources(interactions: DataFrame) -> DataFrame:
    """Return each actor's neighbour list keys: their repositories, plus a null `source` for global popularity."""
    return union_all(
        [
            interactions.select("actor", F.col("repo").alias("source")),
            interactions.select("actor").distinct(),
        ]
    )


def _top_k_unseen(candidates: DataFrame, interactions: DataFrame, k: int) -> DataFrame:
    """Return each actor's `k` highest-scoring candidates, excluding repositories they have interacted with."""
    grouped = union_all(
        [candidates.select("actor", "repo", "score", "source"), interactions]
    ).groupBy("actor", "repo")
    best_scores = grouped.agg(
        F.max(F.struct("score", "source")).alias("best"),
        F.count("events").alias("joined"),
    )
    unseen = best_scores.filter(F.col("joined") == 0).select("actor", "repo", "best.*")
    return top_k_per_key(unseen, ["actor"], [F.desc("score"), F.asc("repo")], k, "rank")


def _tail_candidates(
    initial_top_k: DataFrame, interactions: DataFrame, tails: DataFrame, k: int
) -> DataFrame:
    """Return candidates from the neighbour list `tails` that could displace one of an actor's `initial_top_k`.

    Each tail is split into blocks that double in size. A block is pruned unless its top score is at least the
    actor's k-th score and the actor's own repositories could fill nearly all the ranks before it.
    """
    tails = tails.withColumn("block", F.length(F.bin("place")))
    blocks = tails.groupBy("source", "block").agg(
        F.min("place").alias("start"), F.max("score").alias("highest")
    )
    score_threshold = F.coalesce(F.max("score"), F.lit(0.0)).alias("to_beat")
    by_actor = union_all(
        [initial_top_k.filter(F.col("rank") == k), interactions]
    ).groupBy("actor")
    active_actors = by_actor.agg(
        score_threshold, F.count("events").alias("own")
    ).filter(F.col("own") > k)

    is_eligible = (F.col("highest") >= F.col("to_beat")) & (
        F.col("start") <= F.col("own") + k
    )
    eligible_blocks = lookup(
        lookup(_candidate_sources(interactions), active_actors, ["actor"], "inner"),
        blocks,
        ["source"],
        "inner",
        is_eligible,
    )
    return lookup(eligible_blocks, tails, ["source", "block"], "inner")


def recommend(interactions: DataFrame, neighbours: DataFrame, k: int = 5) -> DataFrame:
    """Recommend the top `k` repositories that each actor has not interacted with.

    `score` is the maximum across the actor's neighbour lists, and `because_of` is the source repository of that
    list, or null for global popularity. The top `2 * k` entries of each list are enough for most actors; the rest
    are joined only where they can change the result.
    """
    in_head = F.col("place") <= 2 * k
    candidates = lookup(
        repartition_for_expansion(_candidate_sources(interactions), "actor", "source"),
        neighbours.filter(in_head),
        ["source"],
        "inner",
    )
    initial_top_k = materialize(_top_k_unseen(candidates, interactions, k))
    top_k = _top_k_unseen(
        union_all(
            [
                initial_top_k,
                _tail_candidates(
                    initial_top_k, interactions, neighbours.filter(~in_head), k
                ),
            ]
        ),
        interactions,
        k,
    )
    return top_k.select("actor", "rank", "repo", "score", "source").toDF(
        "actor_login", "recommendation_rank", "repo_name", "score", "because_of"
    )


def backtest(interactions: DataFrame, held_out_days: int = 14, k: int = 5) -> DataFrame:
    """Evaluate the model and a popularity baseline on the last `held_out_days`, training on earlier interactions.

    `hit_rate` is the fraction of actors present in both splits who received at least one correct recommendation.
    """
    max_timestamp = interactions.agg(F.max(F.unix_seconds("joined_at"))).first()[0] or 0
    is_train = F.col("joined_at").isNull() | (
        F.unix_seconds("joined_at") <= max_timestamp - held_out_days * SECONDS_PER_DAY
    )
    train_df = interactions.filter(is_train)
    test_df = materialize(
        lookup(
            interactions.filter(~is_train),
            train_df.select("actor").distinct(),
            ["actor"],
            "left_semi",
        )
    )
    histories = materialize(
        lookup(train_df, test_df.select("actor").distinct(), ["actor"], "left_semi")
    )
    neighbours = materialize(fit_item_neighbours(train_df))
    methods = {
        "companions": neighbours,
        "popularity": neighbours.filter(F.col("source").isNull()),
    }

    def evaluate(method: str) -> DataFrame:
        recommendations = recommend(histories, methods[method], k).select(
            "actor_login", "repo_name", "score"
        )
        scored = test_df.join(
            recommendations.toDF("actor", "repo", "score"), ["actor", "repo"], "left"
        )
        actor_hits = scored.groupBy("actor").agg(
            F.least(F.count("score"), F.lit(1)).alias("hit")
        )
        return actor_hits.agg(
            F.count("*").alias("actor_count"), F.avg("hit").alias("hit_rate")
        )

    return union_with_labels(
        map_concurrently(interactions.sparkSession, methods, evaluate), "method"
    )
