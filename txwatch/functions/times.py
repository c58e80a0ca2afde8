"""Timestamp parsing, bucketing and formatting, always in UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rlike,
    rpad,
    substring,
    timestamp_add,
    timestamp_micros,
    trim,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(?::?\d\d)?)"
_WITHOUT_SECONDS = rf"^{_DATE}(?:[T ](\d\d:\d\d))?{_ZONE}?\z"

# Timestamp format in watchlist files, e.g. 05-Mar-2025 14:03:09.
LISTING_TIME_FORMAT = "dd-MMM-yyyy HH:mm:ss"
_LISTING_TIME = r"^\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d:\d\d\z"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    minutes, remainder = divmod(duration, MINUTE)
    return (
        f"{to_microseconds(duration)} microseconds"
        if remainder
        else f"{minutes} minutes"
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO date with optional time, fraction and zone. Return null for anything else.

    A plain cast would also accept "2025" or "10:15" and default to the session time zone, so the
    text is validated and its missing components are filled in first.
    """
    text = trim(text)
    with_seconds = concat(
        substring(text, 1, 10),
        lit("T"),
        rpad(regexp_extract(text, _WITHOUT_SECONDS, 1), 5, "00:00"),
        lit(":00"),
        regexp_replace(regexp_extract(text, _WITHOUT_SECONDS, 2), "^$", "Z"),
    )
    return (
        when(text.rlike(rf"^{_DATE}{_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE}{_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(_WITHOUT_SECONDS), with_seconds)
        .try_cast("timestamp_ltz")
    )


def parse_listing_time(text: Column | str) -> Column:
    """Parse `LISTING_TIME_FORMAT` with a case-insensitive month. Return null for anything else."""
    utc_text = when(rlike(text, lit(_LISTING_TIME)), concat(text, lit("Z")))
    return try_to_timestamp(utc_text, lit(f"{LISTING_TIME_FORMAT}X"))


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index since the Unix epoch. `width` must be whole seconds."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Round the timestamp down to a multiple of `width`."""
    return timestamp_micros(
        time_bucket_index(timestamp, width) * to_microseconds(width)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), 24)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to the timestamp. Unlike interval arithmetic, this ignores daylight saving."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """An instant as text like "2025-03-05 10:00:00.25 UTC"."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return concat(utc_ntz.cast("string"), lit(" UTC"))
