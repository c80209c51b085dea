"""Repository centrality measures: PageRank and distance from the highest-degree repository."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.network.links import compute_degrees
from talentlake.operators.joins import lookup, anti_join
from talentlake.sources.files import create_scratch_folder
from talentlake.sources.parquet import materialize
from talentlake.sources.tables import BatchedTable

_CHECKPOINT_INTERVAL = 4


def compute_pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each repository's PageRank after `iterations`, with every node initialised to 1.

    The graph is bipartite, so repository scores depend only on the previous actor scores, and vice
    versa. Each iteration therefore updates just one of the two sides.
    """
    sides = [
        "repo" if remaining % 2 == 0 else "actor"
        for remaining in range(iterations, -1, -1)
    ]
    scores = links.groupBy(sides[0]).agg(
        F.count("*").alias("degree"), F.lit(1.0).alias("score")
    )
    for iteration, (src_col, dst_col) in enumerate(zip(sides, sides[1:]), 1):
        contributions = scores.select(
            src_col, (F.col("score") / F.col("degree")).alias("share")
        )
        incoming = lookup(links, contributions, [src_col]).groupBy(dst_col)
        scores = incoming.agg(
            F.count("*").alias("degree"),
            (F.sum("share") * damping + (1 - damping)).alias("score"),
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.toDF("repo_name", "contributor_count", "influence")


def distance_from_hub(links: DataFrame) -> DataFrame:
    """Compute each repository's shortest distance, in shared-contributor hops, from the highest-degree repository.

    Runs a breadth-first search until the frontier is empty. The links are never rewritten; each iteration writes
    only its frontier. A frontier's neighbours can only be at the previous, current or next level, so earlier
    levels do not need to be checked.
    """
    spark = links.sparkSession
    repos = materialize(compute_degrees(links, "repo"))
    hub_row = repos.orderBy(F.desc("repo_degree"), "repo").first()
    hub = F.lit(hub_row and hub_row.repo).cast("string")
    visited = BatchedTable(
        spark, create_scratch_folder(spark), "repo string, distance int"
    )

    discovered = repos.filter(F.col("repo") == hub)
    for distance in count():
        frontier = visited.add(
            discovered.withColumn("distance", F.lit(distance)), str(distance)
        )
        if frontier.isEmpty():
            break
        actors = (
            lookup(links, frontier, ["repo"], "left_semi").select("actor").distinct()
        )
        neighbours = (
            lookup(links, actors, ["actor"], "left_semi").select("repo").distinct()
        )
        discovered = anti_join(
            neighbours,
            visited.read([str(d) for d in {max(distance - 1, 0), distance}]),
            ["repo"],
        )
    distances = repos.join(visited.read(), "repo", "left")
    return distances.select(
        F.col("repo").alias("repo_name"), hub.alias("hub_repo"), "distance"
    )
