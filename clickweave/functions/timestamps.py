"""Event-time parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or a space, hh:mm:ss, an optional fraction of
# up to six digits, and an optional offset (Z, +hh:mm or -hh:mm).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
OFFSET_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column | str) -> Column:
    """Instant named by ISO-8601 event-time text, or null.

    Text without an offset is read as UTC whatever the session time zone is.
    Anything else (empty text, bare epoch digits, an impossible date, a
    missing seconds field) gives null instead of an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    with_zone = F.when(c.rlike(OFFSET_SUFFIX_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


def iso_utc_text(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and a +00:00 offset."""
    c = F.col(ts) if isinstance(ts, str) else ts
    local = F.to_utc_timestamp(c, F.current_timezone())
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01T00:00Z as a double, with microsecond fraction."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c) / F.lit(1_000_000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in seconds, with microsecond fraction."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
