"""Running event counts. Every delivery is counted, however late, so state is not evicted by default."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.ranking import first_per_key
from talentlake.operators.shaping import filter_not_null
from talentlake.sources.parquet import cached, materialize
from talentlake.sources.tables import VersionedTable
from talentlake.streaming.messages import parse_timestamped_events
from talentlake.streaming.outputs import StreamOutput, for_each_batch

# An event is late if it reaches the topic more than this many seconds after its event time.
LATE_AFTER_SECONDS = 600

# A heavy hitter has at least this share of all events; this many counters keep estimates within 0.01% of the total.
HEAVY_HITTER_MIN_SHARE = 0.0005
HEAVY_HITTER_COUNTERS = 10_000


def open_count_table(spark: SparkSession, path: str, *keys: str) -> VersionedTable:
    """Open the table that stores `event_count` keyed by the string columns `keys`."""
    return VersionedTable(
        spark,
        path,
        "".join(f"{key} string, " for key in keys) + "event_count bigint",
        keys,
    )


def count_events(
    events: DataFrame,
    key: str,
    path: str,
    every: str | None = None,
    few_keys: bool = False,
    after_batch: Callable[[DataFrame], None] | None = None,
) -> StreamOutput:
    """Maintain an all-time event count per `key`.

    With `few_keys` (low cardinality), each batch overwrites the table; otherwise it upserts the changed counts.
    `after_batch` is called with the written rows. On a run's first batch it receives all counts, as it may have
    missed earlier runs.
    """
    table = open_count_table(events.sparkSession, path, key)
    write_fn, output_mode = (
        (table.replace, "complete") if few_keys else (table.upsert, "update")
    )
    initial_sync_done = False

    def write_batch(batch_df: DataFrame, version: int) -> None:
        nonlocal initial_sync_done
        written_df = write_fn(batch_df, version)
        if after_batch is not None:
            after_batch(written_df if initial_sync_done else table.read())
            initial_sync_done = True

    counts = events.groupBy(key).agg(F.count("*").alias("event_count"))
    return StreamOutput(
        for_each_batch(
            counts, write_batch, path, every, output_mode, state_on_disk=not few_keys
        ),
        table.read,
    )


def hourly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `count_hourly`."""
    schema = "hour_start timestamp, event_type string, event_count bigint, late_count bigint, max_delay_seconds bigint"
    return VersionedTable(spark, path, schema, key=["hour_start", "event_type"])


def count_hourly(
    messages: DataFrame, path: str, every: str | None = None
) -> StreamOutput:
    """Maintain counts per UTC hour and event type. A late event updates its original event-time window.

    State grows with the number of hours times event types, not with the number of events.
    """
    table = hourly_table(messages.sparkSession, path)
    delay_seconds = F.unix_seconds("sent_at") - F.unix_seconds("event_time")
    hourly_groups = parse_timestamped_events(messages).groupBy(
        F.window("event_time", "1 hour"), "event_type"
    )
    counts = hourly_groups.agg(
        F.count("*").alias("event_count"),
        F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late_count"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    ).withColumn("hour_start", F.col("window.start"))
    return StreamOutput(
        for_each_batch(counts, table.upsert, path, every, "update"), table.read
    )


def language_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `count_by_language`."""
    return open_count_table(spark, path, "language", "event_type")


def count_by_language(
    events: DataFrame, repositories: DataFrame, path: str, every: str | None = None
) -> StreamOutput:
    """Maintain counts per event type and language, looked up in the silver `repositories` (null if unmatched).

    Each batch is pre-aggregated by repository before the join, so high-volume repositories do not cause skew.
    """
    table = language_table(events.sparkSession, path)
    keyed_repos = filter_not_null(repositories, "full_name").withColumn(
        "repository", F.lower("full_name")
    )
    latest_repos = first_per_key(
        keyed_repos, ["repository"], [F.desc_nulls_last("repository_id")]
    )
    language_lookup = materialize(latest_repos.select("repository", "language"))

    def write_batch(batch_df: DataFrame, version: int) -> None:
        repo_counts = batch_df.groupBy(
            F.lower("repo_name").alias("repository"), "event_type"
        ).count()
        increments = repo_counts.join(language_lookup, "repository", "left").select(
            *table.key, F.col("count").alias("event_count")
        )
        grouped_counts = increments.unionByName(table.read(before=version)).groupBy(
            *table.key
        )
        table.replace(
            grouped_counts.agg(F.sum("event_count").alias("event_count")), version
        )

    return StreamOutput(
        for_each_batch(
            events.select("repo_name", "event_type"), write_batch, path, every
        ),
        table.read,
    )


def _get_nth_largest_count(counts: DataFrame, n: int) -> int:
    """Return the `n`-th largest `event_count`, or 0 if there are fewer than `n` rows. Collects at most `n` rows."""
    cumulative_rows = 0
    for event_count, num_rows in (
        counts.groupBy("event_count").count().orderBy(F.desc("event_count")).take(n)
    ):
        cumulative_rows += num_rows
        if cumulative_rows >= n:
            return event_count
    return 0


def track_heavy_hitters(
    events: DataFrame,
    path: str,
    every: str | None = None,
    share: float = HEAVY_HITTER_MIN_SHARE,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> StreamOutput:
    """Track every repository with at least `share` of all events, storing at most `counters` counts.

    Uses the mergeable Misra-Gries summary: after merging a batch, subtract the (`counters` + 1)-th largest count
    from all counts and drop those that are no longer positive. Estimates never overcount, and undercount by at
    most total / (`counters` + 1). The total is stored in the row with a null `repo_name`.
    """
    table = open_count_table(events.sparkSession, path, "repo_name")
    event_count = F.col("event_count")
    is_total = F.col("repo_name").isNull()

    def write_batch(batch_df: DataFrame, version: int) -> None:
        repo_names = batch_df.select(
            F.explode(F.array("repo_name", F.lit(None))).alias("repo_name")
        )
        merged_df = repo_names.withColumn("event_count", F.lit(1)).unionByName(
            table.read(before=version)
        )
        with cached(
            merged_df.groupBy("repo_name").agg(F.sum(event_count).alias("event_count"))
        ) as repo_counts:
            decrement = _get_nth_largest_count(
                repo_counts.filter(~is_total), counters + 1
            )
            decremented_df = repo_counts.withColumn(
                "event_count",
                F.when(is_total, event_count).otherwise(event_count - decrement),
            )
            table.replace(
                decremented_df.filter(event_count > 0).hint("rebalance"), version
            )

    query = for_each_batch(
        filter_not_null(events, "repo_name").select("repo_name"),
        write_batch,
        path,
        every,
    )
    return StreamOutput(
        query, lambda: read_busiest(events.sparkSession, path, share, counters)
    )


def read_busiest(
    spark: SparkSession,
    path: str,
    share: float = HEAVY_HITTER_MIN_SHARE,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Return the repositories in the `track_heavy_hitters` summary whose true count may reach `share` of the total."""
    summary = open_count_table(spark, path, "repo_name").read()
    event_count = F.col("event_count")
    is_total = F.col("repo_name").isNull()
    total_events, tracked_events = (
        summary.agg(F.max(event_count), F.sum(F.when(~is_total, event_count)))
        .fillna(0)
        .first()
    )
    error_bound = (total_events - tracked_events) / (counters + 1)
    heavy_hitters = summary.filter(
        ~is_total & (event_count + error_bound >= share * total_events)
    )
    return heavy_hitters.select(
        "repo_name",
        event_count.alias("estimated_events"),
        F.lit(total_events).cast("bigint").alias("total_events"),
    )
