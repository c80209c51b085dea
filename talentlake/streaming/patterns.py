"""Event pattern detection: sessionization, bursts, and forks followed by a pull request.

A late event can change any earlier result, so watermarks cannot be used to evict state. State is stored
in tables partitioned by day instead, and each micro-batch reads only the affected partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    add_seconds,
    time_bucket,
)
from talentlake.operators.joins import lookup
from talentlake.operators.sequences import SLICE_COLUMN, add_preceding_max
from talentlake.operators.shaping import filter_not_null
from talentlake.sources.parquet import cached
from talentlake.sources.tables import BatchedTable, VersionedTable
from talentlake.streaming.counts import LATE_AFTER_SECONDS
from talentlake.streaming.messages import parse_timestamped_events
from talentlake.streaming.outputs import StreamOutput, for_each_batch

SESSION_GAP_SECONDS = 1_800
FORK_TO_PR_WINDOW_SECONDS = 604_800
BURST_WINDOW_SECONDS = 3_600
BURST_SLIDE_SECONDS = 900
BURST_MIN_EVENTS = 10

# Sentinel partition for sessions that cross midnight more than once. It cannot collide with a valid day bucket.
_LONG_SESSION_PARTITION = -(10**9)


def _day_bucket(timestamp: Column | str) -> Column:
    return time_bucket(timestamp, SECONDS_PER_DAY)


def _get_affected_spans(
    batch_df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Return the time spans a batch can affect, per key and day so that a late event does not widen other spans."""
    spans = batch_df.groupBy(*keys, _day_bucket(start)).agg(
        F.min(start).alias("span_start"), F.max(end).alias("span_end")
    )
    return spans.select(*keys, "span_start", "span_end")


def _get_affected_days(spans: DataFrame, following: int = 0) -> list[int]:
    """Collect the days each span covers, plus `following` days after it. The date range bounds the result size."""
    days = spans.select(
        F.explode(
            F.sequence(_day_bucket("span_start"), _day_bucket("span_end") + following)
        )
    )
    return [day for (day,) in days.distinct().collect()]


def _overlaps_span(start_col: str, end_col: str) -> Column:
    return (F.col(end_col) >= F.col("span_start")) & (
        F.col(start_col) <= F.col("span_end")
    )


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the `track_sessions` output table, partitioned by end day with a separate partition for long sessions."""
    schema = "actor_login string, session_start timestamp, session_end timestamp, event_count bigint, push_count bigint"
    end_day = _day_bucket("session_end")
    partition_expr = F.when(
        end_day - _day_bucket("session_start") > 1, _LONG_SESSION_PARTITION
    ).otherwise(end_day)
    return VersionedTable(
        spark, path, schema, key=["actor_login", "session_end"], part=partition_expr
    )


def _with_merged_end(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Add `merged_end`, the session end after merging partial sessions at most `gap` seconds apart."""
    desc_window = Window.partitionBy("actor_login").orderBy(F.desc("session_end"))
    next_start = F.min("session_start").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_end = F.coalesce(
        next_start > add_seconds("session_end", gap), F.lit(True)
    )
    with_boundaries = partial_sessions.withColumn(
        "merged_end", F.when(is_session_end, F.col("session_end"))
    )
    return with_boundaries.withColumn(
        "merged_end", F.min("merged_end").over(desc_window)
    )


def track_sessions(
    messages: DataFrame,
    path: str,
    every: str | None = None,
    gap: int = SESSION_GAP_SECONDS,
) -> StreamOutput:
    """Sessionize each actor's events with a maximum gap of `gap` seconds. A late event may merge two sessions.

    Events in the same `gap`-second bucket always share a session and are pre-aggregated before the shuffle.
    This limits skew, as even the most active actor contributes only one row per bucket.
    """
    table = session_table(messages.sparkSession, path)

    def upsert_sessions(batch_df: DataFrame, version: int) -> None:
        buckets = batch_df.groupBy(
            "actor_login", time_bucket("event_time", gap).alias("slot")
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "PushEvent").alias("push_count"),
        )
        with cached(buckets):
            spans = _get_affected_spans(
                buckets,
                ["actor_login"],
                add_seconds("session_start", -gap),
                add_seconds("session_end", gap),
            )
            candidates = table.read(
                before=version,
                parts=[
                    _LONG_SESSION_PARTITION,
                    *_get_affected_days(spans, following=1),
                ],
            )
            affected_sessions = lookup(
                candidates,
                spans,
                ["actor_login"],
                "left_semi",
                _overlaps_span("session_start", "session_end"),
            )
            partial_sessions = _with_merged_end(
                buckets.unionByName(affected_sessions, allowMissingColumns=True), gap
            )
            sessions = partial_sessions.groupBy(
                "actor_login", F.col("merged_end").alias("session_end")
            ).agg(
                F.min("session_start").alias("session_start"),
                F.sum("event_count").alias("event_count"),
                F.sum("push_count").alias("push_count"),
            )
            superseded_sessions = partial_sessions.filter(
                F.col("slot").isNull() & (F.col("session_end") != F.col("merged_end"))
            )
            table.upsert(sessions, version, removed=superseded_sessions)

    events = filter_not_null(parse_timestamped_events(messages), "actor_login").select(
        "actor_login", "event_type", "event_time"
    )
    return StreamOutput(
        for_each_batch(events, upsert_sessions, path, every), table.read
    )


def match_forks_to_pull_requests(
    events: DataFrame, within: int = FORK_TO_PR_WINDOW_SECONDS
) -> DataFrame:
    """Match each fork to the first pull request for the same actor and repository in the next `within` seconds.

    A running aggregate in reverse time order finds each fork's next pull request, avoiding a many-to-many join.
    """
    with_sort_keys = events.distinct().withColumns(
        {
            SLICE_COLUMN: -time_bucket("event_time", 3_600),
            "countdown": -F.unix_micros("event_time"),
        }
    )
    negated_pr_time = F.when(~F.col("is_fork"), F.col("countdown"))
    with_next_pr = add_preceding_max(
        with_sort_keys,
        "next_request",
        ["actor_login", "repo_name"],
        ["countdown", "is_fork"],
        negated_pr_time,
    )
    forks = with_next_pr.filter("is_fork").select(
        "actor_login",
        "repo_name",
        F.col("event_time").alias("forked_at"),
        F.timestamp_micros(-F.col("next_request")).alias("first_request_at"),
    )
    matched_forks = forks.filter(
        F.col("first_request_at") <= add_seconds("forked_at", within)
    )
    return matched_forks.withColumn(
        "wait_seconds", seconds_between("forked_at", "first_request_at")
    )


def answer_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the `track_answered_forks` output table."""
    schema = """
        actor_login string, repo_name string, forked_at timestamp, first_request_at timestamp, wait_seconds bigint
    """
    return VersionedTable(
        spark, f"{path}/answers", schema, key=["actor_login", "repo_name", "forked_at"]
    )


def track_answered_forks(
    messages: DataFrame,
    path: str,
    every: str | None = None,
    within: int = FORK_TO_PR_WINDOW_SECONDS,
) -> StreamOutput:
    """Incrementally maintain the result of `match_forks_to_pull_requests`, regardless of event arrival order."""
    spark = messages.sparkSession
    join_keys = ["actor_login", "repo_name"]
    schema = (
        "actor_login string, repo_name string, event_time timestamp, is_fork boolean"
    )
    history = VersionedTable(
        spark, f"{path}/seen", schema, part=_day_bucket("event_time")
    )
    matches = answer_table(spark, path)
    is_fork = F.col("is_fork")
    event_time = F.col("event_time")
    # Search forward from a new fork for pull requests, and backward from a new pull request for forks.
    span_start = F.when(is_fork, event_time).otherwise(add_seconds(event_time, -within))
    span_end = F.when(is_fork, add_seconds(event_time, within)).otherwise(event_time)
    # Do not recompute a later fork in another fork's look-ahead span: its first pull request may be outside the span.
    is_window_truncated = (
        is_fork
        & F.col("looks_ahead")
        & (add_seconds(event_time, within) > F.col("span_end"))
    )

    def upsert_matches(batch_df: DataFrame, version: int) -> None:
        new_events = history.upsert(batch_df.distinct(), version)
        spans = _get_affected_spans(
            new_events.withColumn("looks_ahead", is_fork),
            [*join_keys, "looks_ahead"],
            span_start,
            span_end,
        )
        join_condition = (
            _overlaps_span("event_time", "event_time") & ~is_window_truncated
        )
        affected_events = lookup(
            history.read(parts=_get_affected_days(spans)),
            spans,
            join_keys,
            "left_semi",
            join_condition,
        )
        matches.upsert(match_forks_to_pull_requests(affected_events, within), version)

    fork_and_pr_events = filter_not_null(
        parse_timestamped_events(messages), *join_keys
    ).filter(F.col("event_type").isin("ForkEvent", "PullRequestEvent"))
    events = fork_and_pr_events.select(
        *join_keys, "event_time", (F.col("event_type") == "ForkEvent").alias("is_fork")
    )
    return StreamOutput(
        for_each_batch(events, upsert_matches, path, every), matches.read
    )


def _detect_bursts(events: DataFrame, threshold: int) -> DataFrame:
    """Return burst alerts for windows fully contained between each event's `span_start` and `span_end`."""
    bucketed_events = events.withColumn(
        "slot", time_bucket("event_time", BURST_SLIDE_SECONDS)
    )
    # Most buckets have little activity, so prune them with cheap row counts before computing distinct counts.
    max_offset = BURST_WINDOW_SECONDS // BURST_SLIDE_SECONDS - 1
    rolling_count = F.sum("count").over(
        Window.partitionBy("repo_name")
        .orderBy("slot")
        .rangeBetween(-max_offset, max_offset)
    )
    bucket_counts = (
        bucketed_events.groupBy("repo_name", "slot")
        .count()
        .withColumn("around", rolling_count)
    )
    candidates = lookup(
        bucketed_events,
        bucket_counts.filter(F.col("around") >= threshold),
        ["repo_name", "slot"],
        "left_semi",
    )

    sliding_window = F.window(
        "event_time",
        f"{BURST_WINDOW_SECONDS} seconds",
        f"{BURST_SLIDE_SECONDS} seconds",
    )
    windowed_events = candidates.withColumn("window", sliding_window).filter(
        "window.start >= span_start AND window.end <= span_end"
    )
    counts = windowed_events.groupBy(
        F.col("window.start").alias("window_start"), "repo_name"
    ).agg(
        F.count_distinct("event_id").alias("event_count"),
        F.count_distinct("actor_login").alias("actor_count"),
    )
    return counts.filter(F.col("event_count") >= threshold)


def alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the `track_bursts` output table."""
    schema = "window_start timestamp, repo_name string, event_count bigint, actor_count bigint"
    return VersionedTable(
        spark, f"{path}/alerts", schema, key=["window_start", "repo_name"]
    )


def track_bursts(
    messages: DataFrame,
    path: str,
    every: str | None = None,
    threshold: int = BURST_MIN_EVENTS,
) -> StreamOutput:
    """Upsert an alert for each repository and one-hour sliding window with at least `threshold` distinct events.

    Late events are excluded from alerts and appended to the `late` table under `path`.
    """
    spark = messages.sparkSession
    schema = """
        event_id string, event_type string, repo_name string, actor_login string,
        event_time timestamp, sent_at timestamp
    """
    history = VersionedTable(
        spark, f"{path}/seen", schema, part=_day_bucket("event_time")
    )
    alerts = alert_table(spark, path)
    late_events = BatchedTable(spark, f"{path}/late", schema)
    is_late = F.col("sent_at") > add_seconds("event_time", LATE_AFTER_SECONDS)
    last_window_start = F.timestamp_seconds(
        time_bucket("event_time", BURST_SLIDE_SECONDS) * BURST_SLIDE_SECONDS
    )
    first_window_start = add_seconds(
        last_window_start, BURST_SLIDE_SECONDS - BURST_WINDOW_SECONDS
    )

    def upsert_alerts(batch_df: DataFrame, version: int) -> None:
        new_events = history.upsert(batch_df, version)
        late_events.add(new_events.filter(is_late), str(version))
        spans = _get_affected_spans(
            new_events.filter(~is_late),
            ["repo_name"],
            first_window_start,
            add_seconds(last_window_start, BURST_WINDOW_SECONDS),
        )
        on_time_events = history.read(parts=_get_affected_days(spans)).filter(~is_late)
        affected_events = lookup(
            on_time_events,
            spans,
            ["repo_name"],
            "inner",
            _overlaps_span("event_time", "event_time"),
        )
        alerts.upsert(_detect_bursts(affected_events, threshold), version)

    events = filter_not_null(parse_timestamped_events(messages), "repo_name").drop(
        "created_at", "source"
    )
    return StreamOutput(for_each_batch(events, upsert_alerts, path, every), alerts.read)
