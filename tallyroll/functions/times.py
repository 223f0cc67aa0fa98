"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyroll.functions.text import is_full_match

SECONDS_PER_DAY = 86_400
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
)
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def to_utc_date(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hours_to_micros(hours: int) -> Column:
    """Convert hours to a `unix_micros` offset. Intervals of a day or more would be affected by daylight saving."""
    return F.lit(hours * 3_600_000_000)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset or Z; return null for any other text."""
    with_seconds = F.regexp_replace(
        F.translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return F.when(
        is_full_match(text, ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def format_timestamp(
    timestamp: Column, pattern: str = ISO_FORMAT, zone: str = "UTC"
) -> Column:
    """Format a timestamp in the given time zone, using `to_csv` because `date_format` does not accept a zone."""
    options = {"timestampFormat": pattern, "timeZone": zone, "sep": "\t"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))
