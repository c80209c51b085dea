"""Community detection: groups of repositories that share more contributors than expected by chance.

The objective is Barber's bipartite modularity (Phys. Rev. E 76, 066102). Every repository starts in its own
community, and communities are merged greedily while modularity increases. Each iteration runs on the
contracted graph from the previous one, which shrinks quickly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.network.links import compute_degrees
from talentlake.operators.components import replace_with_leaders
from talentlake.operators.joins import lookup
from talentlake.sources.parquet import Workspace, materialize


def _merged(edges: DataFrame) -> DataFrame:
    """Merge parallel edges, summing the `links` from actors in community `a` to repositories in community `b`."""
    return edges.groupBy("a", "b").agg(F.sum("links").alias("links"))


def _community_volumes(edges: DataFrame) -> DataFrame:
    """Compute the total actor degree and total repository degree of each community."""
    endpoints = edges.select(
        F.posexplode(F.array("a", "b")).alias("at_repo", "node"), "links"
    )
    actor_volume = F.sum(F.col("links") * (1 - F.col("at_repo")))
    repo_volume = F.sum(F.col("links") * F.col("at_repo"))
    return endpoints.groupBy("node").agg(
        actor_volume.cast("double").alias("actors"),
        repo_volume.cast("double").alias("repos"),
    )


def _propose_merges(edges: DataFrame, total_links: int, resolution: float) -> DataFrame:
    """Return each community whose best merge target is larger than itself, with that target as `leader`.

    The pair with the highest modularity gain select each other, so there is a proposal while any gain is positive.
    """
    volumes = _community_volumes(edges)
    cross_edges = edges.filter("a != b").groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    pairs = cross_edges.agg(F.sum("links").alias("links"))
    for side in "ab":
        pairs = lookup(
            pairs, volumes.toDF(side, f"{side}_actors", f"{side}_repos"), [side]
        )
    expected_links = (
        F.col("a_actors") * F.col("b_repos") + F.col("b_actors") * F.col("a_repos")
    ) / total_links
    improving_pairs = pairs.withColumn(
        "gain", F.col("links") - resolution * expected_links
    ).filter(F.col("gain") > 0)

    size_keys = {
        side: F.struct(
            F.col(f"{side}_actors") + F.col(f"{side}_repos"), F.xxhash64(side)
        )
        for side in "ab"
    }
    directions = [
        F.struct(
            F.col(src).alias("node"),
            F.col(dst).alias("leader"),
            (size_keys[src] < size_keys[dst]).alias("smaller"),
        )
        for src, dst in ("ab", "ba")
    ]
    # Break ties in gain with a hash of the pair, which is the same for both communities.
    candidates = improving_pairs.select(
        F.inline(F.array(*directions)), "gain", F.xxhash64("a", "b").alias("lot")
    )
    best_merges = candidates.groupBy("node").agg(
        F.max(F.struct("gain", "lot", "leader", "smaller")).alias("best")
    )
    return best_merges.filter("best.smaller").select("node", "best.leader")


def merge_until_converged(
    edges: DataFrame, total_links: int, resolution: float
) -> tuple[DataFrame, DataFrame]:
    """Merge communities while modularity increases. Return the contracted edges and each merged `node`'s final `leader`."""
    with Workspace(edges.sparkSession) as workspace:
        edges, merges = workspace.store(_merged(edges)), []
        while not (
            proposals := workspace.store(
                _propose_merges(edges, total_links, resolution)
            )
        ).isEmpty():
            # Defer a merge if its target has also proposed a merge.
            merges.append(
                lookup(
                    proposals,
                    proposals.select(F.col("node").alias("leader")),
                    ["leader"],
                    "left_anti",
                )
            )
            contracted = workspace.store(
                _merged(
                    replace_with_leaders(
                        replace_with_leaders(edges, "a", merges[-1]), "b", merges[-1]
                    )
                )
            )
            workspace.free(edges)
            edges = contracted
        leaders = proposals
        for mapping in reversed(merges):
            leaders = workspace.store(
                replace_with_leaders(mapping, "leader", leaders).union(leaders)
            )
        return workspace.keep(edges), workspace.keep(leaders)


def detect_communities(links: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each repository to a `community`, named after the member with the most contributors.

    A higher `resolution` gives smaller communities. `internal_share` is the fraction of a community's links that come
    from its own actors, where each actor belongs to the community of their lowest-degree repository.
    """
    repos = materialize(compute_degrees(links, "repo"))
    smallest_repo = F.min(F.struct("repo_degree", F.xxhash64("repo"), "repo"))["repo"]
    actor_communities = (
        lookup(links, repos, ["repo"]).groupBy("actor").agg(smallest_repo.alias("a"))
    )
    initial_edges = lookup(links, actor_communities, ["actor"]).select(
        "a", F.col("repo").alias("b"), F.lit(1).alias("links")
    )
    edges, leaders = merge_until_converged(initial_edges, links.count(), resolution)

    members = materialize(
        replace_with_leaders(repos.withColumn("group", F.col("repo")), "group", leaders)
    )
    communities = members.groupBy("group").agg(
        F.min(F.struct(-F.col("repo_degree"), "repo"))["repo"].alias("community"),
        F.count("*").alias("community_size"),
    )
    internal_links = F.sum(
        F.when(F.col("a") == F.col("b"), F.col("links")).otherwise(0)
    )
    cohesion = edges.groupBy(F.col("b").alias("group")).agg(
        (internal_links / F.sum("links")).alias("internal_share")
    )
    return lookup(members, communities.join(cohesion, "group"), ["group"]).select(
        F.col("repo").alias("repo_name"),
        "community",
        "community_size",
        F.col("repo_degree").alias("contributor_count"),
        "internal_share",
    )
