"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.joins import lookup
from talentlake.sources.parquet import Workspace, create_empty_df


def replace_with_leaders(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader. Nodes without a leader are unchanged."""
    mapping = leaders.select(
        F.col("node").alias(node_col), F.col("leader").alias("_leader")
    )
    return (
        lookup(df, mapping, [node_col])
        .withColumn(node_col, F.coalesce("_leader", node_col))
        .drop("_leader")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _assign_leaders(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then apply one round of pointer jumping."""
    min_hash_endpoint = F.when(
        F.xxhash64("a") <= F.xxhash64("b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("leader")
    )
    min_hash_leader = F.min(F.struct(F.xxhash64("leader"), "leader"))["leader"]
    leaders = candidates.groupBy("node").agg(min_hash_leader.alias("leader"))
    return replace_with_leaders(leaders, "leader", leaders)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `leader` for every node with an edge (`a`, `b`). Connected nodes have the same leader.

    Each iteration merges nodes into their leaders and continues on the contracted graph. Leaders are
    chosen by hash, so even a long path converges in a roughly logarithmic number of iterations.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges, merges = workspace.store(_normalize_edges(edges)), []
        result = create_empty_df(edges.sparkSession, edges.schema).toDF(
            "node", "leader"
        )
        while not edges.isEmpty():
            merges.append(workspace.keep(_assign_leaders(edges)))
            contracted = workspace.store(
                _normalize_edges(
                    replace_with_leaders(
                        replace_with_leaders(edges, "a", merges[-1]), "b", merges[-1]
                    )
                )
            )
            workspace.free(edges)
            edges = contracted
    for leaders in reversed(merges):
        result = replace_with_leaders(leaders, "leader", result)
    return result
