"""Time expressions. Flow times carry no zone and are read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: whole seconds, or 1 to 6 fraction digits; no zone.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Text form of written times: the raw log and payload encoders use 6 fraction digits.
EVENT_TIME_OUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Text form of the feature store's ProcessingTime stamp.
STAMP_OUT = "yyyy-MM-dd'T'HH:mm:ss"


def parse_event_time(text: Column) -> Column:
    """Parse event time text strictly; NULL for anything not a real calendar time.

    The regular expression rejects zones, missing or extra fraction digits and
    unpadded fields; ``try_cast`` then rejects impossible dates such as February
    30 without raising under ANSI mode, and takes a fraction of the time that
    parsing by a pattern does.
    """
    return F.when(text.rlike(EVENT_TIME_REGEX), text.try_cast("timestamp"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, microseconds kept, negative allowed."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def cut_to_seconds(ts: Column) -> Column:
    """Drop the fraction of a timestamp."""
    return F.date_trunc("second", ts)


def stamp_text(ts: Column) -> Column:
    """Format a timestamp as the ``yyyy-MM-ddTHH:mm:ss`` stamp of the feature store."""
    return F.date_format(ts, STAMP_OUT)
