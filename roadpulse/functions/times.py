"""Event-time parsing, rendering and windowing, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.codec import as_column

# ISO-8601 date-time as the cars send it: date, 'T' or one space, hh:mm:ss, an
# optional fraction, then optionally 'Z' or +hh:mm / -hh:mm.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Rendering of a timestamp with exactly six fraction digits.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Text form of window starts in the stored changelog.
LOG_WINDOW_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(text: Column | str) -> Column:
    """Event-time text to a UTC timestamp; NULL when it does not parse.

    The text must have the full ISO date-time shape; a zone suffix is applied
    and text without one is UTC (the session zone). Digits after a microsecond are
    cut off. Impossible dates and times give NULL instead of an error.
    """
    text = as_column(text)
    return F.when(text.rlike(ISO_EVENT_TIME), text.try_cast("timestamp"))


def iso_time(ts: Column | str) -> Column:
    """Timestamp as yyyy-MM-ddTHH:mm:ss.ffffff (six fraction digits, UTC)."""
    return F.date_format(as_column(ts), ISO_MICROS)


def parse_log_time(text: Column | str) -> Column:
    """A changelog window start ('yyyy-MM-dd HH:mm:ss', UTC) as a timestamp."""
    return F.try_to_timestamp(as_column(text), F.lit(LOG_WINDOW_FORMAT))


def window_start(ts: Column | str, duration: str = "1 minute") -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    return F.window(as_column(ts), duration).start


def hour_start(ts: Column | str) -> Column:
    """The UTC hour holding ``ts``."""
    return F.date_trunc("hour", as_column(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / F.lit(1_000_000.0)
