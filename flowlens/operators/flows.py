"""From parsed events to flow rows and raw log rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.parsing import parse_payloads
from flowlens.functions.times import cut_to_seconds, seconds_between
from flowlens.schemas import RAW_LOG_COLUMNS


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse message envelopes ``(message_id?, data, publish_time, ...)``.

    Returns every input row with the parsed fields, ``stage`` and ``error``
    (see :func:`flowlens.functions.parsing.parse_payloads`) and ``publishTime``
    set from the broker's ``publish_time``; a ``publishTime`` key in the payload
    is ignored.
    """
    return parse_payloads(messages, "data", binary=True, allow_publish_time=True).withColumn(
        "publishTime", F.col("publish_time")
    )


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse landed JSON lines; there is no envelope, so ``publishTime`` is an invalid key."""
    return parse_payloads(lines, column, binary=False, allow_publish_time=False)


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("stage").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("stage").isNotNull())


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per message id.

    A redelivered message repeats the whole envelope, and everything derived
    from it, so distinct rows are distinct ids as long as ``message_id`` is
    one of the columns. ``distinct`` plans a hash aggregate with no buffers:
    copies are removed map-side before the shuffle, and rows hash on all
    columns, so the shuffle stays balanced whatever the subscriber skew.
    (``dropDuplicates([id])`` would need ``first()`` buffers over strings and
    fall back to a sort-based aggregate.)
    """
    if "message_id" not in messages.columns:
        raise ValueError("dedup_messages needs the message_id column")
    return messages.distinct()


def with_duration(flows: DataFrame) -> DataFrame:
    """``duration`` = endTime minus startTime in seconds, fractions kept, negatives kept."""
    return flows.withColumn("duration", seconds_between(F.col("startTime"), F.col("endTime")))


def to_flows(parsed_valid: DataFrame) -> DataFrame:
    """Wide flow rows: typed times, ``publishTime`` cut to seconds, full-precision
    ``eventTime`` and ``duration``.

    ``parsed_valid`` holds valid rows of :func:`parse_messages`.
    """
    keep = [c for c in ("message_id",) if c in parsed_valid.columns]
    return parsed_valid.select(
        *keep,
        "subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
        F.col("startTs").alias("startTime"),
        F.col("endTs").alias("endTime"),
        cut_to_seconds(F.col("publish_time")).alias("publishTime"),
        F.col("publish_time").alias("eventTime"),
        "tcpFlag", "protocolName", "protocolNumber",
        seconds_between(F.col("startTs"), F.col("endTs")).alias("duration"),
    )


def processing_time(now: datetime | None = None) -> Column:
    """Wall-clock stamp, or a fixed instant for repeatable runs and tests."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def to_raw_log(flows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Shape flow rows (from :func:`to_flows`) as the 15-column raw log row."""
    return flows.withColumn("ProcessingTime", processing_time(now)).select(*RAW_LOG_COLUMNS)
