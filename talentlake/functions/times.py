"""UTC timestamp and date functions that are independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlake.functions.numbers import floor_div
from talentlake.functions.text import as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_ISO_TIME = r"^\s*(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\s*$"


def to_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    text = as_column(text)

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_TIME, group), F.lit("")),
            F.lit(default),
        )

    normalized = F.concat(
        extract_group(1, ""),
        F.lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    # Fast path: nearly all timestamps look like 2025-05-05T08:30:00Z and can skip the regex.
    is_canonical = (
        (F.octet_length(text) == 20) & (F.instr(text, "T") == 11) & text.endswith("Z")
    )
    return (
        F.when(is_canonical, text)
        .when(text.rlike(_ISO_TIME), normalized)
        .try_cast("timestamp")
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with its offset, so that it round-trips through `to_instant`."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-long tumbling window containing the timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_seconds(timestamp), seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Interval arithmetic would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def collection_day(text: Column | str) -> Column:
    """Parse a YYYYMMDD collection date, returning null if it is invalid."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^\d{8}\z"), iso_date.try_cast("date"))


def resolve_collection_date(text: str | None = None) -> str:
    """Validate and return a YYYYMMDD date string, defaulting to today's date."""
    if text is None:
        return date.today().strftime("%Y%m%d")
    if not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"A collection date is written YYYYMMDD, not {text!r}")
    date.fromisoformat(text)
    return text
