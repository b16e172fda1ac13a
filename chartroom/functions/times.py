"""Timestamp and date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    translate,
    unix_seconds,
    when,
)

_RFC_3339 = r"^\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]\d\d:\d\d)\z"
_SECONDS_PER_DAY = 86_400


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 string into a timestamp truncated to microseconds, returning null for any other input."""
    return when(
        text.rlike(_RFC_3339), translate(text, "tz", "TZ").try_cast("timestamp")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
