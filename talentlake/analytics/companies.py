"""Entity resolution for company names, and profiles of the resolved employers."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.analytics.listings import find_reposts
from talentlake.analytics.salaries import advertised_usd
from talentlake.functions.text import fingerprint
from talentlake.operators.components import connected_components, replace_with_leaders
from talentlake.operators.joins import lookup
from talentlake.operators.percentiles import amount_percentiles
from talentlake.operators.shaping import (
    resolve_field,
    filter_not_null,
    repartition_for_expansion,
)
from talentlake.sources.parquet import materialize

LEGAL_FORMS = ("inc.", "ltd", "gmbh", "sas", "b.v.", "nv")

# Shorter names produce too many false matches at edit distance 1.
MIN_LENGTH_FOR_TYPO = 8


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name, strip its legal suffix and keep only letters and digits."""
    suffix_pattern = rf" ({'|'.join(map(re.escape, LEGAL_FORMS))})\z"
    return F.regexp_replace(
        F.regexp_replace(F.lower(name), suffix_pattern, ""), r"[^\p{L}0-9]", ""
    )


def _typo_edges(texts: DataFrame) -> DataFrame:
    """Build edges connecting the fingerprints of strings that differ by one insertion, deletion or substitution.

    Each string generates wildcard patterns by substituting or inserting `?` at every position. Two strings are one
    edit apart if and only if they share a pattern, which avoids pairwise comparison. Patterns are fingerprinted
    before the shuffle, since their total size would otherwise be quadratic in the string length.
    """
    candidates = repartition_for_expansion(
        texts.filter(F.length("text") >= MIN_LENGTH_FOR_TYPO).select("text"), "text"
    ).distinct()
    nodes = candidates.withColumn("node", fingerprint("text"))
    positions = nodes.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("text") + 1))
    )
    pattern_hashes = F.array(
        *[
            fingerprint(F.overlay("text", F.lit("?"), "place", replace_length))
            for replace_length in (0, 1)
        ]
    )
    # A pattern matches at most one string per possible character, which bounds the window partition size.
    min_node = F.min("node").over(Window.partitionBy("pattern"))
    patterns = positions.select("node", F.explode(pattern_hashes).alias("pattern"))
    return patterns.select(min_node.alias("a"), F.col("node").alias("b"))


def resolve_company_names(adverts: DataFrame) -> DataFrame:
    """Map each company name to its `canonical_company`, the variant in its cluster with the most adverts."""
    named_adverts = filter_not_null(adverts, "company.display_name")
    by_company = named_adverts.groupBy(
        F.trim(resolve_field(adverts, "company.display_name")).alias("company")
    )
    names = materialize(
        by_company.agg(F.count_distinct("id").alias("advert_count")).withColumn(
            "text", normalize_company_name("company")
        )
    )
    components = connected_components(_typo_edges(names))
    # A name without letters or digits matches nothing, so it forms a singleton cluster.
    keyed_names = names.withColumns(
        {
            "group": fingerprint("text"),
            "alone": F.when(F.col("text") == "", F.col("company")),
        }
    )
    clustered_names = replace_with_leaders(keyed_names, "group", components)
    cluster_keys = ["group", "alone"]
    clusters = clustered_names.groupBy(*cluster_keys).agg(
        F.min(F.struct(-F.col("advert_count"), "company"))["company"].alias(
            "canonical_company"
        ),
        F.count("*").alias("variant_count"),
    )
    return lookup(clustered_names, clusters, cluster_keys).select(
        "company", "canonical_company", "advert_count", "variant_count"
    )


def build_employer_profiles(
    current_adverts: DataFrame, name_mapping: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute current advert, location and repost counts and median pay per employer from `resolve_company_names`."""
    resolved_adverts = lookup(
        current_adverts.drop("description"),
        name_mapping.select("company", "canonical_company"),
        ["company"],
    )
    adverts = materialize(
        resolved_adverts.drop("company").withColumnRenamed(
            "canonical_company", "company"
        )
    )
    by_company = adverts.join(find_reposts(adverts), "advert_id", "left").groupBy(
        "company"
    )
    counts = by_company.agg(
        F.count("*").alias("advert_count"),
        F.count_distinct("location").alias("location_count"),
        F.count("previous_id").alias("repost_count"),
    )
    median_pay = amount_percentiles(
        advertised_usd(adverts, markets), ["company"], "usd", {"median_usd": 0.5}
    )
    return counts.join(median_pay.select("company", "median_usd"), "company", "left")
