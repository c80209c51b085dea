"""Reports on advert lifetimes, churn, collection anomalies, search overlap and reposts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.times import SECONDS_PER_DAY, seconds_between, add_seconds
from talentlake.operators.sequences import add_preceding_max, add_range_slices
from talentlake.operators.shaping import filter_not_null
from talentlake.plans.timeline import (
    get_collection_dates,
    expand_by_date,
    number_collections,
)
from talentlake.sources.parquet import materialize

REPOST_WITHIN_SECONDS = 60 * SECONDS_PER_DAY

# Each search is compared with a baseline of its recent collections. An anomaly must exceed both the deviation
# threshold (in Poisson standard deviations, to rule out noise) and the ratio threshold (to ignore small changes).
BASELINE_COLLECTIONS = 4
ANOMALY_DEVIATION_THRESHOLD = 3
ANOMALY_RATIO_THRESHOLD = 1.5


def compute_lifetimes(adverts: DataFrame) -> DataFrame:
    """Compute each advert's first and last seen dates and summarize its spells (runs of consecutive collections)."""
    dates = get_collection_dates(adverts)
    listings = (
        filter_not_null(adverts, "id")
        .select(F.col("id").alias("advert_id"), "collection_date")
        .distinct()
    )
    numbered_listings = listings.join(
        number_collections(adverts.sparkSession, dates), "collection_date"
    )
    # Gaps and islands: the number of collections an advert has missed so far is constant within a spell.
    spell_id = F.col("collection_no") - F.row_number().over(
        Window.partitionBy("advert_id").orderBy("collection_no")
    )
    by_spell = numbered_listings.withColumn("missed", spell_id).groupBy(
        "advert_id", "missed"
    )
    spells = by_spell.agg(
        F.min("collection_date").alias("start"),
        F.max("collection_date").alias("end"),
        F.count("*").alias("length"),
    )
    return spells.groupBy("advert_id").agg(
        F.min("start").alias("first_seen"),
        F.max("end").alias("last_seen"),
        F.sum("length").alias("collections_listed"),
        F.count("*").alias("spell_count"),
        F.max("length").alias("longest_spell"),
        F.max("end").isin(dates[-1:]).alias("still_listed"),
    )


def estimate_survival(adverts: DataFrame) -> DataFrame:
    """Estimate, per country, the share of adverts still open n collections after first appearing (Kaplan-Meier).

    A simple mean underestimates lifetimes because open adverts are right-censored. Here an advert counts as
    `at_risk` for as long as it was observed. Adverts in the first collection are excluded, as their age is unknown.
    """
    dates = get_collection_dates(adverts)
    numbered_listings = filter_not_null(adverts, "id").join(
        number_collections(adverts.sparkSession, dates), "collection_date"
    )
    lifetimes = numbered_listings.groupBy("search_country", "id").agg(
        F.min("collection_no").alias("first"), F.max("collection_no").alias("last")
    )
    # An advert is observed up to the collection that no longer lists it.
    duration = (F.least(F.col("last") + 1, F.lit(len(dates))) - F.col("first")).alias(
        "observed"
    )
    has_closed = (F.col("last") < len(dates)).alias("has_closed")
    outcome_counts = (
        lifetimes.filter(F.col("first") > 1)
        .groupBy("search_country", duration, has_closed)
        .count()
    )

    collections_later = F.col("collections_later")
    time_steps = outcome_counts.filter("observed > 0").withColumn(
        "collections_later", F.explode(F.sequence(F.lit(1), "observed"))
    )
    closed_count = F.when(
        F.col("has_closed") & (collections_later == F.col("observed")), F.col("count")
    ).otherwise(0)
    risk_table = time_steps.groupBy("search_country", collections_later).agg(
        F.sum("count").alias("at_risk"), F.sum(closed_count).alias("closed")
    )
    cumulative_window = Window.partitionBy("search_country").orderBy(collections_later)
    return risk_table.withColumn(
        "open_share",
        F.product(1 - F.col("closed") / F.col("at_risk")).over(cumulative_window),
    )


def compute_listing_churn(adverts: DataFrame) -> DataFrame:
    """Count listed, new, continuing, returned and removed adverts per collection and country."""
    dates = get_collection_dates(adverts)
    collections = number_collections(adverts.sparkSession, dates)
    listings = (
        adverts.select("search_country", "id", "collection_date")
        .distinct()
        .join(collections, "collection_date")
    )
    advert_window = Window.partitionBy("search_country", "id").orderBy("collection_no")
    collection_gap = F.col("collection_no") - F.lag("collection_no").over(advert_window)
    by_collection = (
        filter_not_null(listings, "id")
        .withColumn("since_last", collection_gap)
        .groupBy("search_country", "collection_date")
    )
    counts = by_collection.agg(
        F.count("*").alias("listed"),
        F.count_if(F.col("since_last").isNull()).alias("new_adverts"),
        F.count_if(F.col("since_last") == 1).alias("continuing"),
        F.count_if(F.col("since_last") > 1).alias("returned"),
    )
    date_spine = expand_by_date(adverts.select("search_country").distinct(), dates)
    previous_listed = F.lag("listed", 1, 0).over(
        Window.partitionBy("search_country").orderBy("collection_date")
    )
    gap_filled = date_spine.join(counts, date_spine.columns, "left").fillna(0)
    return gap_filled.withColumn("removed", previous_listed - F.col("continuing"))


def detect_collection_anomalies(adverts: DataFrame) -> DataFrame:
    """Compare each search's advert count per collection with its trailing mean, flagging a `drop` or `spike`.

    A collector that silently stops early looks like a fall in hiring in every other report.
    """
    search_keys = ["search_country", "search_query"]
    counts = adverts.groupBy(*search_keys, "collection_date").agg(
        F.count_distinct("id").alias("found_adverts")
    )
    counts = materialize(counts)
    date_spine = expand_by_date(
        counts.select(*search_keys).distinct(), get_collection_dates(counts)
    )
    baseline_window = (
        Window.partitionBy(*search_keys)
        .orderBy("collection_date")
        .rowsBetween(-BASELINE_COLLECTIONS, -1)
    )
    actual = F.col("found_adverts")
    expected = F.col("expected_adverts")
    series = (
        date_spine.join(counts, date_spine.columns, "left")
        .fillna(0)
        .withColumn("expected_adverts", F.avg(actual).over(baseline_window))
    )

    deviation = (actual - expected) / F.sqrt(expected + 1)
    is_drop = (deviation < -ANOMALY_DEVIATION_THRESHOLD) & (
        actual * ANOMALY_RATIO_THRESHOLD < expected
    )
    is_spike = (deviation > ANOMALY_DEVIATION_THRESHOLD) & (
        actual > expected * ANOMALY_RATIO_THRESHOLD
    )
    anomaly = F.when(is_drop, "drop").when(is_spike, "spike").alias("anomaly")
    return series.select(
        *search_keys,
        "collection_date",
        actual,
        expected,
        deviation.alias("deviation"),
        anomaly
    )


def phrase_overlap(adverts: DataFrame) -> DataFrame:
    """Compute advert counts, intersection size and Jaccard index for each pair of search phrases sharing an advert.

    Adverts are pre-aggregated by their set of matching phrases, so pairs are generated from only a few distinct sets.
    """
    advert_phrases = (
        filter_not_null(adverts, "id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("search_query")).alias("phrases"))
    )
    phrase_sets = advert_phrases.groupBy("phrases").count()
    exploded_phrases = phrase_sets.select(
        "count", "phrases", F.posexplode("phrases").alias("place", "query_a")
    )
    remaining_phrases = F.slice("phrases", F.col("place") + 2, F.size("phrases"))
    by_pair = exploded_phrases.withColumn(
        "query_b", F.explode(remaining_phrases)
    ).groupBy("query_a", "query_b")
    phrase_counts = exploded_phrases.groupBy("query_a").agg(
        F.sum("count").alias("adverts_a")
    )
    pair_counts = (
        by_pair.agg(F.sum("count").alias("shared_adverts"))
        .join(phrase_counts, "query_a")
        .join(phrase_counts.toDF("query_b", "adverts_b"), "query_b")
    )
    jaccard_index = F.col("shared_adverts") / (
        F.col("adverts_a") + F.col("adverts_b") - F.col("shared_adverts")
    )
    return pair_counts.select(
        "query_a",
        "query_b",
        "adverts_a",
        "adverts_b",
        "shared_adverts",
        jaccard_index.alias("overlap"),
    )


def find_reposts(
    current_adverts: DataFrame, max_gap_seconds: int = REPOST_WITHIN_SECONDS
) -> DataFrame:
    """Find adverts with the same title, company and location as one created at most `max_gap_seconds` earlier.

    Each row references the immediately preceding advert and the original advert of its repost chain.
    """
    key_cols = [
        F.lower(name).alias(name) for name in ("job_title", "company", "location")
    ]
    valid_adverts = filter_not_null(current_adverts, "created_at").filter(
        "job_title != '' AND company != '' AND location != ''"
    )
    order_cols = ["created_at", "advert_id"]
    adverts = add_range_slices(
        valid_adverts.select(F.struct(*key_cols).alias("vacancy"), *order_cols),
        ["vacancy", *order_cols],
    )

    with_previous = add_preceding_max(
        adverts, "previous", ["vacancy"], order_cols, F.struct(*order_cols)
    )
    is_repost = F.coalesce(
        F.col("created_at") <= add_seconds("previous.created_at", max_gap_seconds),
        F.lit(False),
    )
    with_original = add_preceding_max(
        with_previous,
        "original",
        ["vacancy"],
        order_cols,
        F.when(~is_repost, F.struct(*order_cols)),
    )
    return with_original.filter(is_repost).select(
        "advert_id",
        F.col("previous.advert_id").alias("previous_id"),
        F.col("original.advert_id").alias("original_id"),
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
    )
