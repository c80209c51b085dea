"""Reports on the archive of repository events. Days and weeks are in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.numbers import floor_div
from talentlake.functions.text import folded
from talentlake.functions.times import to_instant, utc_date
from talentlake.operators.joins import lookup
from talentlake.operators.ranking import top_k_per_key
from talentlake.operators.shaping import filter_not_null, with_column_evaluated_once
from talentlake.plans.silver import get_latest_captures

CONTRIBUTION_TYPES = ("PushEvent", "PullRequestEvent")

# 2^14 registers: at most 8 KB a day, with a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_human_events(events: DataFrame) -> DataFrame:
    """Keep events whose actor is neither null nor a bot."""
    return events.filter(~F.col("actor_login").endswith("[bot]"))


def filter_contributions(events: DataFrame) -> DataFrame:
    """Keep push and pull request events that have a human actor and a non-null repository name."""
    return filter_not_null(filter_human_events(events), "repo_name").filter(
        F.col("event_type").isin(*CONTRIBUTION_TYPES)
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add `event_time` and `event_date`, dropping events whose timestamp cannot be parsed."""
    valid_events = filter_not_null(
        with_column_evaluated_once(events, "event_time", to_instant("created_at")),
        "event_time",
    )
    return valid_events.withColumn("event_date", utc_date("event_time"))


def _language_periods(captures: DataFrame) -> DataFrame:
    """Return the language validity intervals of each repository name, by collection date. Most names have only one."""
    named_captures = filter_not_null(captures, "full_name").withColumn(
        "repository", folded("full_name")
    )
    daily_languages = get_latest_captures(
        named_captures, ["repository", "collection_date"]
    ).select(
        "repository",
        folded("language").alias("language"),
        F.col("collection_date").alias("valid_from"),
    )
    repo_window = Window.partitionBy("repository").orderBy("valid_from")
    changes = daily_languages.withColumn(
        "before", F.lag("language").over(repo_window)
    ).filter("NOT language <=> before")
    return changes.drop("before").withColumn(
        "valid_to", F.lead("valid_from").over(repo_window)
    )


def daily_by_language(events: DataFrame, captures: DataFrame) -> DataFrame:
    """Count events and distinct actors per day and language, using each repository's language as of that day."""
    counts = (
        with_event_date(events)
        .groupBy(F.lower("repo_name").alias("repository"), "event_date", "actor_login")
        .count()
    )
    date_key = F.date_format("event_date", "yyyyMMdd")
    in_period = (F.col("valid_from") <= date_key) & (
        F.col("valid_to").isNull() | (date_key < F.col("valid_to"))
    )
    with_language = lookup(
        counts, _language_periods(captures), ["repository"], where=in_period
    )
    return with_language.groupBy("event_date", "language").agg(
        F.sum("count").alias("event_count"),
        F.count_distinct("actor_login").alias("actor_count"),
    )


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention of human actors, grouped into cohorts by their first active week."""
    actor_weeks = (
        with_event_date(filter_human_events(events))
        .select("actor_login", F.trunc("event_date", "week").alias("week"))
        .distinct()
    )
    cohorts = actor_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("actor_login"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    active_counts = cohorts.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_actors")
    )
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active_actors").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_actors") / F.col("cohort_size")
    )


def rank_trending_repositories(
    events: DataFrame, k: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Return each day's top `k` repositories by increase in new watchers over the mean of the prior `lookback_days`."""
    watch_events = filter_not_null(
        events.filter(F.col("event_type") == "WatchEvent"), "repo_name", "actor_login"
    )
    daily_watchers = (
        with_event_date(watch_events)
        .groupBy("repo_name", "event_date")
        .agg(F.count_distinct("actor_login").alias("watchers"))
    )
    lookback_window = (
        Window.partitionBy("repo_name")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily_watchers.withColumn(
        "prior_watchers", F.coalesce(F.sum("watchers").over(lookback_window), F.lit(0))
    )
    trending = with_baseline.withColumn(
        "surge", F.col("watchers") * lookback_days - F.col("prior_watchers")
    ).filter("surge > 0")
    top_repos = top_k_per_key(
        trending, ["event_date"], [F.desc("surge"), F.asc("repo_name")], k, "trend_rank"
    )
    return top_repos.select(
        "event_date", "trend_rank", "repo_name", "watchers", "prior_watchers", "surge"
    )


def concentration(events: DataFrame) -> DataFrame:
    """Compute each repository's top contributor share and the fewest contributors covering over half its contributions.

    Contributors are first grouped by contribution count, so a repository with n contributions has at most
    sqrt(2n) rows to sort.
    """
    contributors = (
        filter_contributions(events)
        .groupBy("repo_name", "actor_login")
        .agg(F.count_distinct("event_id").alias("each"))
    )
    histogram = contributors.groupBy("repo_name", "each").agg(
        F.count("*").alias("people"), F.min("actor_login").alias("first")
    )
    contributions = F.col("each") * F.col("people")
    repo_window = Window.partitionBy("repo_name")
    with_totals = histogram.withColumns(
        {
            "total": F.sum(contributions).over(repo_window),
            "above": F.sum(contributions).over(repo_window.orderBy(F.desc("each")))
            - contributions,
        }
    )
    needed_for_majority = floor_div(F.col("total"), 2) + 1 - F.col("above")
    core_count = F.least(
        "people", F.greatest(F.ceil(needed_for_majority / F.col("each")), F.lit(0))
    )
    return with_totals.groupBy("repo_name").agg(
        F.sum("people").alias("contributor_count"),
        F.sum(contributions).alias("contribution_count"),
        F.max_by("first", "each").alias("top_actor"),
        (F.max("each") / F.sum(contributions)).alias("top_share"),
        F.sum(core_count).alias("core_size"),
    )


def daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Return each day's `event_count` and a mergeable HyperLogLog sketch of its `actors`."""
    # Hash logins first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("actor_login"), _SKETCH_BITS)
    by_date = with_event_date(filter_not_null(events, "actor_login")).groupBy(
        "event_date"
    )
    return by_date.agg(F.count("*").alias("event_count"), sketch.alias("actors"))


def estimate_active_actors(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and trailing 28-day active actors using only the daily sketches."""
    window_lengths = {"daily_actors": 1, "actors_7_days": 7, "actors_28_days": 28}
    age = F.col("age")
    exploded_sketches = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_lengths.values()) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("actors")))
        ).alias(name)
        for name, days in window_lengths.items()
    ]
    by_date = exploded_sketches.groupBy(
        F.date_add("event_date", age).alias("event_date")
    )
    daily_event_count = F.sum(F.when(age == 0, F.col("event_count"))).alias(
        "event_count"
    )
    return filter_not_null(by_date.agg(daily_event_count, *estimates), "event_count")
