"""Network queries that run on a directory of input tables. Every function takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from talentlake.analytics.activity import filter_human_events, filter_contributions
from talentlake.inputs import read_input
from talentlake.network.centrality import distance_from_hub, compute_pagerank
from talentlake.network.communities import detect_communities
from talentlake.network.links import repository_components, build_links
from talentlake.network.related import top_k_similar


def _load_contributor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_links(filter_contributions(read_input(spark, data_dir, "event_log")))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into connected components by shared contributors."""
    return repository_components(_load_contributor_links(spark, data_dir))


def repository_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by their PageRank in the contributor network."""
    return compute_pagerank(_load_contributor_links(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-contributor hops from the repository with the most contributors to every other."""
    return distance_from_hub(_load_contributor_links(spark, data_dir))


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected repositories in the contributor network."""
    return detect_communities(_load_contributor_links(spark, data_dir))


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's five most similar repositories by participant overlap."""
    return top_k_similar(
        build_links(filter_human_events(read_input(spark, data_dir, "event_log")))
    )
