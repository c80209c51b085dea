"""Actor-repository links, node degrees and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.components import connected_components, replace_with_leaders
from talentlake.operators.joins import lookup
from talentlake.operators.shaping import filter_not_null
from talentlake.sources.parquet import materialize


def build_links(events: DataFrame) -> DataFrame:
    """Materialize the distinct, non-null actor-repository pairs in `events`."""
    pairs = events.select(
        F.col("actor_login").alias("actor"), F.col("repo_name").alias("repo")
    )
    return materialize(filter_not_null(pairs, "actor", "repo").distinct())


def compute_degrees(links: DataFrame, side: str) -> DataFrame:
    """Count the links per `actor` or per `repo` as `<side>_degree`."""
    return links.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))


def repository_components(links: DataFrame) -> DataFrame:
    """Assign each repository to its connected component via shared actors, named after the member that sorts first."""
    # Link each actor's repositories to one anchor repository instead of pairwise, and count the actor at that anchor.
    anchors = materialize(links.groupBy("actor").agg(F.min("repo").alias("repo")))
    edges = lookup(
        links.withColumnRenamed("repo", "a"),
        anchors.withColumnRenamed("repo", "b"),
        ["actor"],
    )
    leaders = connected_components(edges)
    by_repo = anchors.unionByName(
        links.select("repo"), allowMissingColumns=True
    ).groupBy("repo")
    actor_counts = by_repo.agg(F.count("actor").alias("actors")).withColumn(
        "group", F.col("repo")
    )
    members = materialize(replace_with_leaders(actor_counts, "group", leaders))
    components = members.groupBy("group").agg(
        F.min("repo").alias("component"),
        F.count("*").alias("repo_count"),
        F.sum("actors").alias("actor_count"),
    )
    return lookup(members, components, ["group"]).select(
        F.col("repo").alias("repo_name"), *components.columns[1:]
    )
