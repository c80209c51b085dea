"""Exact Jaccard self-join on word shingles, using the pigeonhole principle over a partition of the universe.

Shingles are hashed into segments, whose number depends on the size band of the larger set. If two sets differ in
at most `d` shingles, any `d + 1` lookups across one set's segments will find the other. A segment's first lookup
matches sets with the same subset in that segment, and its second matches subsets that are one deletion away.
Each set allocates its lookups to minimise the number of candidates (Deng, Li, Wen and Feng, VLDB 2015).

1. A prefilter prunes texts with enough unique segments, which removes most of a corpus.
2. The remaining texts are indexed by subset and by one-deletion neighbourhood, in the bands where they were not
   pruned, and their lookups are allocated by cost.
3. Candidate pairs are verified on the original words rather than their hashes.

In a large cluster of near-duplicates even the cheapest lookups hit hot keys, where generating all pairs would be
quadratic. Each set is first compared with the hot key's representative, which connects the cluster in linear time.
Components that remain separate are then matched using the finest partition, one shingle per segment, so no link
between components is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm import corpus
from talentlake.llm.segments import ALL_BANDS, Similarity
from talentlake.operators.components import connected_components, replace_with_leaders
from talentlake.operators.joins import bloom_filter_settings, lookup
from talentlake.operators.ranking import top_k_per_key
from talentlake.operators.shaping import union_all
from talentlake.session import configured
from talentlake.sources.parquet import Workspace

# Hot-key threshold: a set's lookups in a segment are `crowded` above this many matches. Does not affect the components.
_CROWD = 8

# The prefilter scans the corpus this many times, shuffling the signatures for a subset of the bands in each pass.
_NUM_FILTER_PASSES = 2

# Each candidate expands to hundreds of index rows, so their small partitions must not be coalesced into larger tasks.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _digest() -> Column:
    return F.unhex(F.sha2(corpus.text_bytes(), 256)).alias("digest")


@dataclass(frozen=True)
class SimilarTexts:
    """The result of the similarity join over distinct texts.

    `texts` has each text's SHA-256 `digest`, its `n_shingles`, its component's minimum id as `component_id`, and
    whether it is the component's leader (`leads`). `links` has the verified pairs that form the components: each
    text's minimum id as `doc_id` and `other_id`, and the sizes of their `intersection` and `union`.
    """

    texts: DataFrame
    links: DataFrame


def _summarize_distinct_texts(
    documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one row per distinct text, so that exact duplicates are treated as a single set downstream."""

    def count_shingles(texts: list[bytes]) -> dict:
        _, sizes = similarity.hashed_sets(texts)
        return {"size": sizes}

    set_stats = corpus.map_texts(
        documents.sparkSession, count_shingles, "size bigint"
    ).alias("set")
    rows = documents.select(corpus.doc_id(), _digest(), corpus.text_key(), set_stats)
    return rows.groupBy("digest", "text_key", "set.size").agg(
        F.min("doc_id").alias("first_id")
    )


def _find_candidate_keys(
    documents: DataFrame, similarity: Similarity, bands: range
) -> DataFrame:
    """Return the `text_key` of each text that may be on either side of a match in one of the bands.

    A text differs from all others in each segment where its subset is unique, and is pruned if it shares fewer
    segments than are `needed` for a match. Few subsets are shared, and only those are reshuffled for counting.
    Exact duplicates can inflate a count, but this never causes a false negative.

    A subset counts as shared only if a set containing it probes that band (`asks`). Pairs of smaller sets are
    matched in a lower band.
    """
    rows = documents.select(corpus.text_key(), corpus.text_bytes())
    schema = "signature bigint, needed int, asks boolean, surplus boolean"
    segments = corpus.flat_map_texts(
        rows, partial(similarity.sieve_rows, bands), schema
    )
    # Surplus rows need not be co-located with the others. Salt their key to avoid skew from very common subsets.
    salted_key = F.when(
        F.col("surplus"), F.xxhash64("signature", "text_key")
    ).otherwise(F.col("signature"))
    # Surplus rows always count as shared. Marking them with a null `asks` avoids an extra column in the sort.
    is_probe = F.when(~F.col("surplus"), F.col("asks"))
    salted = segments.select(
        salted_key.alias("signature"), "text_key", "needed", is_probe.alias("asks")
    )
    window = Window.partitionBy("signature")
    is_shared = F.bool_or("asks").over(window) & (
        F.min("text_key").over(window) != F.max("text_key").over(window)
    )
    flagged = salted.withColumn("shared", F.col("asks").isNull() | is_shared)
    relevant = flagged.filter(F.col("shared") | (F.col("needed") <= 0))
    shared_counts = relevant.groupBy("text_key", "needed").agg(
        F.count_if("shared").alias("shared")
    )
    return shared_counts.filter(F.col("shared") >= F.col("needed")).select("text_key")


def _find_candidate_texts(
    documents: DataFrame, texts: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return the texts that may have a match, with the prefilter passes that retained them as `turns`.

    Bands are independent, so they are filtered in separate passes to limit disk usage.
    """
    pass_keys = [
        workspace.store(
            _find_candidate_keys(
                documents, similarity, ALL_BANDS[i::_NUM_FILTER_PASSES]
            )
        )
        for i in range(_NUM_FILTER_PASSES)
    ]
    # The prefilter cannot distinguish texts whose keys collide, so all of them remain candidates.
    collisions = (
        texts.groupBy("text_key").count().filter(F.col("count") > 1).select("text_key")
    )
    collisions = collisions.withColumn(
        "turn", F.explode(F.lit(list(range(_NUM_FILTER_PASSES))))
    )
    candidate_keys = union_all(
        [
            *(keys.withColumn("turn", F.lit(i)) for i, keys in enumerate(pass_keys)),
            collisions,
        ]
    )
    candidates = texts.join(
        candidate_keys.groupBy("text_key").agg(F.collect_set("turn").alias("turns")),
        "text_key",
    )
    return workspace.store(candidates.select("digest", "size", "first_id", "turns"))


def _with_text(
    documents: DataFrame, candidates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join the candidates that contain words to their text, and assign each a unique `node` id.

    A Bloom filter keeps most other texts out of the shuffle, and duplicate texts are dropped map-side.
    """
    texts = documents.select(_digest(), corpus.text_bytes()).dropDuplicates(["digest"])
    nodes = texts.join(candidates.filter(F.col("size") > 0), "digest")
    with configured(
        documents.sparkSession,
        bloom_filter_settings(candidates.count()) | _NO_COALESCE_CONF,
    ):
        return workspace.store(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )


def _find_subset_neighbours(subsets: DataFrame) -> DataFrame:
    """Map each `signature` to every indexed subset one shingle away (`target`) and its set count (`holders`)."""
    deletions = subsets.select(
        "signature", "holders", F.explode("shingles").alias("shingle")
    )
    deletions = deletions.withColumn(
        "target", F.col("signature").bitwiseXOR(F.col("shingle"))
    ).drop("shingle")
    targets = subsets.select(
        F.col("signature").alias("target"), F.col("holders").alias("target_holders")
    )
    deletion_edge = F.struct(
        "signature", "target", F.col("target_holders").alias("holders")
    )
    insertion_edge = F.struct(
        F.col("target").alias("signature"),
        F.col("signature").alias("target"),
        "holders",
    )
    return lookup(deletions, targets, ["target"], "inner").select(
        F.inline(F.array(deletion_edge, insertion_edge))
    )


def _allocate_lookups(
    segments: DataFrame, subsets: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the segments that can produce matches, with the `lookups` (0 to 2) that each `node` allocates to them.

    A lookup's cost is the number of sets it matches, and each set skips its most expensive lookups. A second lookup
    requires the first, so it costs at least as much. `typical` is high for sets whose subsets are widely shared.
    """
    exact_counts = subsets.filter((F.col("holders") > 1) & F.col("asked"))
    exact_counts = exact_counts.select(
        "signature", (F.col("holders") - 1).alias("same")
    )
    neighbour_counts = neighbours.select("signature", F.col("holders").alias("near"))
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("same", "near")
    ]
    costs = (
        exact_counts.unionByName(neighbour_counts, allowMissingColumns=True)
        .groupBy("signature")
        .agg(*totals)
    )
    segment_costs = lookup(segments.drop("shingles"), costs, ["signature"], "inner")

    def build_lookup_option(cost: Column, level: int) -> Column:
        return F.when(
            (F.col("spare") >= 0) & (cost > 0),
            F.struct(cost.alias("cost"), "signature", F.lit(level)),
        )

    first = build_lookup_option(F.col("same"), 1)
    second = build_lookup_option(F.greatest("same", "near"), 2)
    options = F.struct(
        "signature", "same", "near", first.alias("first"), second.alias("second")
    )
    sets = segment_costs.groupBy("node", "size").agg(
        F.collect_list(options).alias("offers"),
        F.max("spare").alias("spare"),
        (F.sum(F.when(F.col("spare") >= 0, F.col("same"))) / F.col("size")).alias(
            "typical"
        ),
    )
    by_cost_desc = F.sort_array(
        F.array_compact(F.concat("offers.first", "offers.second")), asc=False
    )
    with_cutoff = sets.select(
        "node",
        "size",
        "typical",
        "offers",
        F.get(by_cost_desc, F.col("spare")).alias("dearest"),
    )
    n_lookups = (
        F.when(F.col("second") <= F.col("dearest"), 2)
        .when(F.col("first") <= F.col("dearest"), 1)
        .otherwise(0)
    )
    rows = with_cutoff.select(
        "node", "size", "typical", "dearest", F.inline_outer("offers")
    )
    n_matches = (
        F.when(n_lookups == 2, F.col("same") + F.col("near"))
        .when(n_lookups == 1, F.col("same"))
        .otherwise(0)
    )
    allocations = rows.withColumns(
        {"lookups": n_lookups, "crowded": n_matches > _CROWD}
    )
    return allocations.select(
        "node", "size", "typical", "signature", "lookups", "crowded"
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in ("node", "size", "part", "rest")}
    )


def _size_filtered_pairs(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct pairs of `node` and `other_node` whose sizes can meet the similarity threshold."""
    num, denom = similarity.ratio
    filtered = candidates.filter(
        F.least("size", "other_size") * denom >= F.greatest("size", "other_size") * num
    )
    pairs = filtered.select(
        F.least("node", "other_node").alias("a"),
        F.greatest("node", "other_node").alias("b"),
    )
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def _expand_lookup_targets(probes: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Expand each probe into one row per `target` subset that its lookups match."""
    neighbour_probes = lookup(
        probes.filter(F.col("lookups") == 2),
        neighbours.drop("holders"),
        ["signature"],
        "inner",
    )
    return probes.withColumn("target", F.col("signature")).unionByName(neighbour_probes)


def _direct_candidates(index: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Pair each set with the sets of equal or smaller size that its lookups match, skipping hot-key lookups."""
    probes = index.filter((F.col("lookups") > 0) & ~F.col("crowded")).select(
        "node", "size", "signature", "lookups"
    )
    targets = _with_other_prefix(
        index.select("node", "size", F.col("signature").alias("target"))
    )
    is_smaller = (F.col("other_size") < F.col("size")) | (
        (F.col("other_size") == F.col("size")) & (F.col("other_node") < F.col("node"))
    )
    return lookup(
        targets,
        _expand_lookup_targets(probes, neighbours),
        ["target"],
        "inner",
        is_smaller,
    )


def _hot_key_rows(index: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return the index rows matched by a hot-key lookup, including the probing rows themselves."""
    targets = _expand_lookup_targets(
        index.filter("crowded").select("signature", "lookups").distinct(), neighbours
    )
    return lookup(
        index,
        targets.select(F.col("target").alias("signature")).distinct(),
        ["signature"],
        "left_semi",
    )


def _pair_with_representatives(hot_rows: DataFrame) -> DataFrame:
    """Pair each set with the representative (highest `typical` score) of each of its hot keys."""
    representatives = hot_rows.groupBy("signature").agg(
        F.max(F.struct("typical", "node", "size")).alias("pivot")
    )
    representatives = _with_other_prefix(
        representatives.select("signature", "pivot.node", "pivot.size")
    )
    return lookup(hot_rows.filter("crowded"), representatives, ["signature"], "inner")


def _rarest_shingles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Apply prefix filtering: keep the shingles that could be the rarest one a member shares with a similar set.

    `rest` is the number of shingles from that one onwards, in order of increasing frequency.
    """
    num, denom = similarity.ratio
    shingles = corpus.flat_map_texts(members, similarity.shingle_rows, "shingle bigint")
    shared = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    sets = lookup(shingles, shared, ["shingle"], "inner").groupBy(
        *members.drop("text").columns
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )["shingle"]
    rows = sets.agg(by_frequency_desc.alias("shingles")).select(
        "*", F.posexplode("shingles").alias("place", "shingle")
    )
    rows = rows.withColumn("rest", F.col("place") + 1).drop("shingles", "place")
    return rows.filter(F.col("rest") * denom >= F.col("size") * num)


def _cross_component_candidates(
    prefixes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each set that has a hot-key lookup with candidates of equal or smaller size in other components.

    The overlap of two sets is bounded by the smaller `rest` at their rarest common shingle. Shingles are joined by
    component and size first, so pairs within a component, or with too small a `rest`, are never generated.
    """
    num, denom = similarity.ratio
    probes = prefixes.filter("crowded").drop("crowded")
    targets = prefixes.filter(
        F.col("rest") * (denom + num) >= F.col("size") * 2 * num
    ).drop("crowded")
    scaled_min_overlap = (F.col("size") + F.col("other_size")) * num
    may_link = (F.col("other_size") <= F.col("size")) & (
        F.least("rest", "other_rest") * (denom + num) >= scaled_min_overlap
    )

    group_keys = ["shingle", "part", "size"]
    probe_groups, target_groups = (
        df.groupBy(*group_keys).agg(F.max("rest").alias("rest"))
        for df in (probes, targets)
    )
    group_pairs = lookup(
        probe_groups,
        _with_other_prefix(target_groups),
        ["shingle"],
        "inner",
        may_link & (F.col("part") != F.col("other_part")),
    )
    matched_probes = lookup(
        probes, group_pairs.drop("rest"), group_keys, "inner", may_link
    ).drop("other_rest")
    return lookup(
        _with_other_prefix(targets),
        matched_probes,
        ["shingle", "other_part", "other_size"],
        "inner",
        may_link,
    )


def _verify(pairs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that meet the similarity threshold, with the sizes of their `intersection` and `union`."""

    def compute_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            intersections, unions = [], []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
                shingles_a = get_shingles(text_a.as_py())
                shingles_b = get_shingles(text_b.as_py())
                intersections.append(len(shingles_a & shingles_b))
                unions.append(len(shingles_a) + len(shingles_b) - intersections[-1])
            sizes = {
                "intersection": pa.array(intersections, pa.int64()),
                "union": pa.array(unions, pa.int64()),
            }
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], **sizes})

    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            nodes.select("node", "text").toDF(side, f"text_{side}"),
            [side],
            "inner",
        )
    num, denom = similarity.ratio
    overlaps = pairs.mapInArrow(
        compute_overlap, "a bigint, b bigint, intersection bigint, union bigint"
    )
    return overlaps.filter(F.col("intersection") * denom >= F.col("union") * num)


def _link_similar_nodes(
    nodes: DataFrame, similarity: Similarity, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return verified links that connect all similar nodes, and the leader of each linked node's component."""
    schema = "band int, signature bigint, shingles array<bigint>, spare int"
    segments = corpus.flat_map_texts(
        nodes.select("node", "size", "turns", "text"), similarity.index_rows, schema
    )
    segments = segments.filter(
        F.array_contains("turns", F.col("band") % _NUM_FILTER_PASSES)
    ).drop("turns", "band")
    set_count = F.count("*").alias("holders")
    is_probed = F.max(F.col("spare") >= 0).alias("asked")
    subsets = workspace.store(
        segments.groupBy("signature").agg(
            set_count, is_probed, F.first("shingles").alias("shingles")
        )
    )
    neighbours = workspace.store(_find_subset_neighbours(subsets))
    index = workspace.store(_allocate_lookups(segments, subsets, neighbours))
    workspace.free(subsets)

    hot_rows = workspace.store(_hot_key_rows(index, neighbours))
    candidates = union_all(
        [_direct_candidates(index, neighbours), _pair_with_representatives(hot_rows)]
    )
    links = workspace.store(
        _verify(_size_filtered_pairs(candidates, similarity), nodes, similarity)
    )
    leaders = workspace.store(connected_components(links))
    if hot_rows.isEmpty():
        return links, leaders

    members = (
        hot_rows.groupBy("node")
        .agg(F.max("crowded").alias("crowded"))
        .withColumn("part", F.col("node"))
    )
    members = lookup(
        nodes.select("node", "size", "text"),
        replace_with_leaders(members, "part", leaders),
        ["node"],
        "inner",
    )
    candidates = _cross_component_candidates(
        workspace.store(_rarest_shingles(members, similarity)), similarity
    )
    cross_links = workspace.store(
        _verify(_size_filtered_pairs(candidates, similarity), nodes, similarity)
    )
    if cross_links.isEmpty():
        return links, leaders
    links = links.unionByName(cross_links)
    return links, connected_components(links)


def find_similar_texts(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> SimilarTexts:
    """Self-join the distinct texts of `documents` by similarity and group them into connected components."""
    with Workspace(documents.sparkSession) as workspace:
        texts = workspace.store(_summarize_distinct_texts(documents, similarity))
        nodes = _with_text(
            documents,
            _find_candidate_texts(documents, texts, similarity, workspace),
            workspace,
        )
        links, leaders = _link_similar_nodes(nodes, similarity, workspace)

        members = lookup(
            nodes.select("node", "digest", "first_id"), leaders, ["node"], "inner"
        )
        min_member = F.min(
            F.struct(F.col("first_id").isNull(), "first_id", "digest")
        ).alias("head")
        canonical = lookup(
            members, members.groupBy("leader").agg(min_member), ["leader"]
        ).select("digest", "head")
        components = lookup(texts, canonical, ["digest"]).select(
            "digest",
            F.col("size").alias("n_shingles"),
            F.coalesce("head.first_id", "first_id").alias("component_id"),
            F.coalesce(F.col("head.digest") == F.col("digest"), F.lit(True)).alias(
                "leads"
            ),
        )
        for side, id_col in (("a", "doc_id"), ("b", "other_id")):
            links = lookup(
                links, nodes.select("node", "first_id").toDF(side, id_col), [side]
            )
        return SimilarTexts(
            workspace.keep(components),
            workspace.keep(links.select("doc_id", "other_id", "intersection", "union")),
        )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    into: str = "duplicates",
) -> DataFrame:
    """Add each document's `n_shingles` and `component_id`, the minimum id in its connected component.

    All rows are returned, including duplicates. A text that is null or has no words is never linked and keeps
    its own id. Null ids are ignored, so `component_id` is null only if every id in the component is null.
    """
    components = find_similar_texts(documents, similarity).texts
    temp_col = corpus.temp_column_name()
    n_shingles = F.col(temp_col)["n_shingles"]
    component_id = F.when(n_shingles > 0, F.col(temp_col)["component_id"]).otherwise(
        corpus.doc_id()
    )
    result = F.struct(
        n_shingles.alias("n_shingles"), component_id.alias("component_id")
    )
    return (
        corpus.join_results(documents, components, temp_col, digest=_digest())
        .withColumn(into, result)
        .drop(temp_col)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum id, even if ids or entire rows are duplicated.

    Rows without words belong to no component and are always kept.
    """
    digest_col = corpus.temp_column_name()
    rank_col = corpus.temp_column_name()
    near_duplicates = (
        find_similar_texts(documents, similarity)
        .texts.filter(~F.col("leads"))
        .select(F.col("digest").alias(digest_col))
    )
    has_words = corpus.text_bytes().cast("string").rlike(r"[^\x20\x09-\x0D]")
    non_blank = documents.filter(has_words).withColumn(digest_col, _digest())
    deduplicated = top_k_per_key(
        non_blank, [digest_col], corpus.tiebreak_order(documents), 1, rank_col
    )
    return (
        deduplicated.join(near_duplicates, digest_col, "left_anti")
        .drop(digest_col, rank_col)
        .union(documents.filter(~has_words))
    )
