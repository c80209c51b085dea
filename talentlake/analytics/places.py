"""Advert rollups by country, region and town, and resolution of locations to canonical names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.operators.joins import lookup
from talentlake.operators.ranking import asc_nulls_last, first_per_key
from talentlake.operators.shaping import resolve_field, filter_not_null
from talentlake.sources.parquet import materialize

PLACE_LEVELS = ("country", "region", "town")

# Spaces, tabs, line breaks and no-break spaces.
_WHITE_SPACE = r"[ \t\r\n\xa0]+"


def _path(adverts: DataFrame) -> list[Column]:
    """Return the country, region and town columns. A null or blank level and all levels below it become null."""
    area = resolve_field(adverts, "location.area")
    if dict(adverts.dtypes).get("location.area") == "string":
        area = F.from_json(area, "array<string>")
    level_cols, is_valid_prefix = [], F.lit(True)
    for level, name in enumerate(PLACE_LEVELS):
        level_value = F.trim(F.get(area, level))
        is_valid_prefix &= level_value != ""
        level_cols.append(F.when(is_valid_prefix, level_value).alias(name))
    return level_cols


def rollup_by_location(adverts: DataFrame) -> DataFrame:
    """Count distinct adverts and companies overall and per country, region and town."""
    company = F.trim(resolve_field(adverts, "company.display_name")).alias("company")
    advert_locations = (
        filter_not_null(adverts, "id").select("id", company, *_path(adverts)).distinct()
    )
    max_depth = F.size(F.array_compact(F.array(*PLACE_LEVELS)))
    exploded_levels = advert_locations.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), max_depth))
    )
    rollup_cols = [
        F.when(F.col("depth") > level, F.col(name)).alias(name)
        for level, name in enumerate(PLACE_LEVELS)
    ]
    return exploded_levels.groupBy("depth", *rollup_cols).agg(
        F.count_distinct("id").alias("advert_count"),
        F.count_distinct("company").alias("company_count"),
    )


def resolve_locations(adverts: DataFrame) -> DataFrame:
    """Map each location name in a market to its canonical name and its country, region and town hierarchy.

    Variants that differ only in case and whitespace are treated as one location. Its `canonical_location` is the
    variant with the most adverts, and its hierarchy is the most frequent one among its rows, so adverts with a
    missing or incomplete area can still be resolved. Blank names get a null hierarchy.
    """
    location = F.trim(resolve_field(adverts, "location.display_name")).alias("location")
    normalized_name = F.trim(
        F.regexp_replace(F.lower(location), _WHITE_SPACE, " ")
    ).alias("place")
    advert_locations = filter_not_null(
        adverts.select(
            "id", "search_country", normalized_name, location, *_path(adverts)
        ),
        "location",
    )

    location_keys = ["search_country", "place"]
    variants = materialize(
        advert_locations.groupBy(*location_keys, "location").agg(
            F.count_distinct("id").alias("advert_count")
        )
    )
    canonical_names = first_per_key(
        variants, location_keys, [F.desc("advert_count"), F.asc("location")]
    )
    hierarchy_counts = (
        filter_not_null(advert_locations, "country")
        .filter(F.col("place") != "")
        .groupBy(*location_keys, *PLACE_LEVELS)
        .count()
    )
    top_hierarchies = first_per_key(
        hierarchy_counts,
        location_keys,
        [F.desc("count"), *asc_nulls_last(*PLACE_LEVELS)],
    )
    canonical_locations = canonical_names.select(
        *location_keys, F.col("location").alias("canonical_location")
    ).join(top_hierarchies, location_keys, "left")
    return lookup(variants, canonical_locations, location_keys).select(
        "search_country",
        "location",
        "canonical_location",
        *PLACE_LEVELS,
        "advert_count"
    )
