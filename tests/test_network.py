"""Test the graph algorithms against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import count, product

import pytest

from talentlake.definitions import definition
from talentlake.network import queries, related
from talentlake.network.centrality import distance_from_hub, compute_pagerank
from talentlake.network.communities import detect_communities, merge_until_converged
from talentlake.network.related import top_k_similar
from talentlake.sources.parquet import create_small_df
from tests.support import assert_rows, collect_rows, run_sql

LINK_SCHEMA = "actor string, repo string"


def group_actors_by_repo(links) -> dict[str, set]:
    actors_by_repo = defaultdict(set)
    for actor, repo in links:
        actors_by_repo[repo].add(actor)
    return actors_by_repo


def load_contributor_links(data_dir: str) -> list[tuple]:
    return [
        (actor, repo)
        for repo, actor, _ in run_sql(definition("contributors"), data_dir)[1]
    ]


def compute_bfs_distances(
    source: str, actors_by_repo: dict[str, set]
) -> dict[str, int]:
    distances, frontier_actors = {source: 0}, actors_by_repo[source]
    for depth in count(1):
        frontier = [
            repo
            for repo in actors_by_repo
            if repo not in distances
            and not actors_by_repo[repo].isdisjoint(frontier_actors)
        ]
        if not frontier:
            return distances
        distances |= dict.fromkeys(frontier, depth)
        frontier_actors = set().union(*[actors_by_repo[repo] for repo in frontier])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_components_and_distances_match_bfs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actors_by_repo, components = (
        group_actors_by_repo(load_contributor_links(data_dir)),
        {},
    )
    for repo in sorted(actors_by_repo):
        if repo not in components:
            members = compute_bfs_distances(repo, actors_by_repo)
            component_actors = set().union(
                *[actors_by_repo[member] for member in members]
            )
            components |= dict.fromkeys(
                members, (repo, len(members), len(component_actors))
            )
    assert_rows(
        queries.collaboration_components(spark, data_dir),
        [(repo, *components[repo]) for repo in actors_by_repo],
    )

    hub = min(
        actors_by_repo,
        key=lambda repo: (-len(actors_by_repo[repo]), repo),
        default=None,
    )
    distances = compute_bfs_distances(hub, actors_by_repo) if actors_by_repo else {}
    assert_rows(
        queries.collaboration_distance(spark, data_dir),
        [(repo, hub, distances.get(repo)) for repo in actors_by_repo],
    )


def test_distance_from_hub_traverses_long_chain(spark):
    links = [(f"p{i}", f"r{i + offset:03}") for i in range(24) for offset in (0, 1)]
    expected = [(f"r{i:03}", "r001", abs(i - 1)) for i in range(25)]
    assert_rows(distance_from_hub(create_small_df(spark, links, LINK_SCHEMA)), expected)


def test_pagerank_with_odd_iteration_count(spark):
    links_df = create_small_df(
        spark, [("same", "same"), ("same", "other"), ("bob", "other")], LINK_SCHEMA
    )
    assert_rows(
        compute_pagerank(links_df, iterations=1),
        [("same", 1, 0.15 + 0.85 / 2), ("other", 2, 0.15 + 0.85 * 1.5)],
    )


def brute_force_related(links, k: int) -> list[tuple]:
    actors_by_repo = group_actors_by_repo(links)
    rows = []
    for repo, actors in actors_by_repo.items():
        similarities = [
            (
                other,
                len(actors & other_actors),
                len(actors & other_actors) / len(actors | other_actors),
            )
            for other, other_actors in actors_by_repo.items()
        ]
        candidates = [item for item in similarities if item[0] != repo and item[1] >= 2]
        candidates.sort(key=lambda item: (-item[2], item[0]))
        rows += [(repo, rank, *item) for rank, item in enumerate(candidates[:k], 1)]
    return rows


@pytest.mark.parametrize("busy_above", [1, 4, 40])
def test_top_k_similar_matches_brute_force_across_degree_thresholds(spark, busy_above):
    rng = random.Random(busy_above)
    repos = [f"r{i}" for i in range(150)]
    degrees = [150, 140, 60, 45, 20, 12, 9, *[rng.randint(1, 5) for _ in range(80)]]
    links = [
        (f"p{actor}", repo)
        for actor, degree in enumerate(degrees)
        for repo in rng.sample(repos, degree)
    ]
    assert_rows(
        top_k_similar(create_small_df(spark, links, LINK_SCHEMA), 3, busy_above),
        brute_force_related(links, 3),
    )


def test_planted_communities_are_recovered_despite_bridges(spark):
    links = [
        (f"p{team}{actor}", f"r{team}{repo}")
        for team, actor, repo in product(range(5), range(6), range(4))
    ]
    links += [(f"p{team}0", f"r{(team + 1) % 5}0") for team in range(5)]
    communities_df = detect_communities(
        create_small_df(spark, links, LINK_SCHEMA)
    ).select("repo_name", "community", "community_size")
    assert_rows(
        communities_df,
        [
            (f"r{team}{repo}", f"r{team}0", 4)
            for team, repo in product(range(5), range(4))
        ],
    )


def test_communities_partition_sample_with_high_modularity(spark, sample_dir):
    links = load_contributor_links(sample_dir)
    community_by_repo = {
        row.repo_name: row.community
        for row in queries.repository_communities(spark, sample_dir).collect()
    }
    assert community_by_repo.keys() == {repo for _, repo in links}
    assert max(Counter(community_by_repo.values()).values()) < 0.15 * len(
        community_by_repo
    )

    link_counts_by_actor = defaultdict(Counter)
    for actor, repo in links:
        link_counts_by_actor[actor][community_by_repo[repo]] += 1
    community_degrees = Counter(community_by_repo[repo] for _, repo in links)
    gains = [
        max(
            n - counts.total() * community_degrees[name] / len(links)
            for name, n in counts.items()
        )
        for counts in link_counts_by_actor.values()
    ]
    assert sum(gains) / len(links) > 0.8


def test_empty_event_log_yields_no_communities(spark, empty_dir):
    assert queries.repository_communities(spark, empty_dir).isEmpty()


def test_candidate_pairs_scale_linearly_with_thirty_high_degree_actors(
    spark, monkeypatch
):
    joined_dfs, original_lookup = [], related.lookup

    def spy_lookup(*args):
        joined_dfs.append(original_lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(related, "lookup", spy_lookup)
    monkeypatch.setattr(related, "_through_classes", pytest.fail)
    rng, candidate_counts = random.Random(1), []
    for num_repos in (2000, 1000):
        links = [
            (f"p{actor}", f"r{repo}")
            for repo in range(num_repos)
            for actor in rng.sample(range(30), 5)
        ]
        joined_dfs.clear()
        similar_df = top_k_similar(
            create_small_df(spark, links, LINK_SCHEMA), busy_above=100
        )
        candidate_counts.append(
            max(df.count() for df in joined_dfs if "other" in df.columns)
        )
    assert candidate_counts[0] < 2.5 * candidate_counts[1]
    assert_rows(similar_df, brute_force_related(links, 5))


def test_bfs_writes_only_frontier_per_iteration(spark, written):
    links = [(f"p{i}", f"r{i + offset}") for i in range(4) for offset in (0, 1)]
    links += [(f"q{isolated_id}", f"s{isolated_id}") for isolated_id in range(50)]
    distance_from_hub(create_small_df(spark, links, LINK_SCHEMA))
    assert [df.count() for df in written] == [55, 1, 2, 1, 1, 0]


def test_community_merging_stops_only_when_no_merge_improves_modularity(spark):
    rng = random.Random(2)
    links = [
        (f"r{a}", f"r{(a + rng.randint(0, 3)) % 400}", 1)
        for a in rng.choices(range(400), k=1500)
    ]
    community_links_df, assignments_df = merge_until_converged(
        create_small_df(spark, links, "a string, b string, links int"), len(links), 1.0
    )
    community_by_node = dict(collect_rows(assignments_df))
    link_counts = Counter(
        (community_by_node.get(a, a), community_by_node.get(b, b)) for a, b, _ in links
    )
    assert_rows(
        community_links_df,
        [(*endpoints, count) for endpoints, count in link_counts.items()],
    )
    actor_degrees, repo_degrees = (
        Counter(endpoints[side] for endpoints in link_counts.elements())
        for side in (0, 1)
    )
    for a, b in link_counts:
        expected_links = (
            actor_degrees[a] * repo_degrees[b] + actor_degrees[b] * repo_degrees[a]
        ) / len(links)
        assert a == b or link_counts[a, b] + link_counts[b, a] <= expected_links
