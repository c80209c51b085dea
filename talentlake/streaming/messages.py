"""Event serialization and deserialization. These transforms work on both streaming and batch DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.functions.json import parse_object, to_json_record
from talentlake.functions.times import to_instant
from talentlake.operators.shaping import filter_not_null, with_column_evaluated_once


def normalize_events(raw_events: DataFrame) -> DataFrame:
    """Flatten polled events, using the poll timestamp as `collected_at`."""
    return raw_events.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
        "created_at",
        F.col("polled_at").alias("collected_at"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a UTF-8 JSON message `value`, including null fields."""
    payload = to_json_record(
        F.struct("*"), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    return events.select(payload.cast("binary").alias("value"))


def decode_messages(messages: DataFrame, schema: str = schemas.EVENTS) -> DataFrame:
    """Parse each message into an `event` struct column, which is null unless the value is a JSON object."""
    return with_column_evaluated_once(
        messages,
        "event",
        parse_object(F.make_valid_utf8(F.col("value").cast("string")), schema),
    )


def parse_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and the six event fields for every message that has an event ID."""
    return filter_not_null(decode_messages(messages), "event.event_id").select(
        *keep, "event.*"
    )


def decode_published_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deserialize messages produced by `encode_events`, passing through the `keep` columns."""
    decoded_df = decode_messages(
        messages, f"{schemas.EVENTS}, collected_at string"
    ).select(*keep, "event.*")
    return decoded_df.drop("source").withColumn(
        "collected_at", to_instant("collected_at")
    )


def parse_timestamped_events(messages: DataFrame) -> DataFrame:
    """Parse events with their `event_time` and the message's `sent_at`, dropping those without a valid event time."""
    events = parse_events(messages, keep=["sent_at"])
    return filter_not_null(
        with_column_evaluated_once(events, "event_time", to_instant("created_at")),
        "event_time",
    )


def get_dead_letters(messages: DataFrame) -> DataFrame:
    """Return exactly the messages that `parse_events` rejects, with the `reason` and their original bytes."""
    byte_count = F.octet_length("value")
    reason = (
        F.when(F.coalesce(byte_count, F.lit(0)) == 0, "empty")
        .when(F.col("event").isNull(), "malformed")
        .otherwise("missing_id")
    )
    invalid_df = decode_messages(messages).filter(F.col("event.event_id").isNull())
    return invalid_df.select(
        "message_offset",
        "sent_at",
        reason.alias("reason"),
        byte_count.alias("byte_count"),
        "value",
    )
