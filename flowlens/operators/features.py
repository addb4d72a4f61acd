"""Tumbling-window flow features per subscriber and destination.

One aggregation serves every job: messages windowed on publish time, landed
lines windowed on end time, the raw log windowed on either, in batch or as a
stream. It is a single ``groupBy(window, subscriberId, dstIP)``: Spark runs a
partial aggregate before the shuffle, so a subscriber with a large share of
all flows sends one partial row per task and group, not its raw flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.schemas import FEATURE_COLUMNS


def distinct_with_null(column: str) -> Column:
    """Exact distinct count that counts NULL as one value.

    Wrapping the value in a struct keeps NULL in the set. ``collect_set`` is
    also allowed on streams, where ``count(DISTINCT)`` is not, and plans one
    exchange where two distinct counts would plan an Expand and two.
    """
    return F.size(F.collect_set(F.struct(F.col(column)))).cast("long")


def _measures(records_name: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias(records_name),
        F.min("txBytes").alias("MinTxBytes"),
        F.max("txBytes").alias("MaxTxBytes"),
        F.avg("txBytes").alias("AvgTxBytes"),
        F.min("rxBytes").alias("MinRxBytes"),
        F.max("rxBytes").alias("MaxRxBytes"),
        F.avg("rxBytes").alias("AvgRxBytes"),
        F.min("duration").cast("double").alias("MinDuration"),
        F.max("duration").cast("double").alias("MaxDuration"),
        F.avg("duration").alias("AvgDuration"),
    ]


def _window(time_col: str, seconds: int) -> Column:
    return F.window(F.col(time_col), f"{int(seconds)} seconds").alias("window")


def with_window(flows: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Add the tumbling ``window`` struct of ``seconds`` on ``time_col``.

    On a watermarked stream the struct carries the watermark, so a later
    deduplication keyed on it keeps state only until the window closes.
    """
    return flows.withColumn("window", F.window(F.col(time_col), f"{int(seconds)} seconds"))


def window_features(windowed: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """The twelve features per existing ``window``, subscriberId and dstIP."""
    extra = extra or []
    agg = windowed.groupBy("window", "subscriberId", "dstIP").agg(
        distinct_with_null("srcIP").alias("UniqueIPs"),
        distinct_with_null("srcPort").alias("UniquePorts"),
        *_measures("NumRecords"),
        *extra,
    )
    names = [c for c in agg.columns if c not in ["window"] + FEATURE_COLUMNS]
    return agg.select(
        F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"),
        *FEATURE_COLUMNS[2:],
        *names,
    )


def flow_features(flows: DataFrame, time_col: str, seconds: int, extra: list[Column] | None = None) -> DataFrame:
    """Twelve features per tumbling window of ``seconds``, subscriberId and dstIP.

    ``flows`` needs subscriberId, dstIP, srcIP, srcPort, txBytes, rxBytes,
    duration and the event time column. Windows are half-open and aligned to
    the epoch. NULL srcIP and srcPort count as one distinct value; NULL byte
    counts and durations are ignored by Min, Max and Avg. NULL dstIP is a group
    of its own. ``extra`` adds named aggregates after the twelve features.
    """
    return window_features(with_window(flows, time_col, seconds), extra)


def subscriber_features(flows: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Per-subscriber window statistics across all destinations: Records and the nine Min/Max/Avg."""
    return subscriber_window_features(with_window(flows, time_col, seconds))


def subscriber_window_features(windowed: DataFrame) -> DataFrame:
    """Per-subscriber statistics per existing ``window``."""
    agg = windowed.groupBy("window", "subscriberId").agg(*_measures("Records"))
    return agg.select(
        F.col("window.start").alias("windowStart"),
        F.col("window.end").alias("windowEnd"),
        "subscriberId", "Records",
        "MinTxBytes", "MaxTxBytes", "AvgTxBytes",
        "MinRxBytes", "MaxRxBytes", "AvgRxBytes",
        "MinDuration", "MaxDuration", "AvgDuration",
    )


def sketched_count(column: str, size: int) -> Column:
    """Estimated distinct count by a sketch that starts small and grows to ``2 ** size`` registers at most."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), size))
    return F.coalesce(estimate, F.lit(0)).cast("long")


def approx_unique_sources(flows: DataFrame, time_col: str, seconds: int, size: int = 13) -> DataFrame:
    """Distinct srcIP and srcPort counts per window, subscriber and destination,
    with state of a bounded size per group however many flows arrive.

    Both are estimated with HyperLogLog sketches of ``2 ** size`` registers (a
    relative standard error of about 1 % at 13), which are practically exact
    for small groups. NULLs are not counted, and a group with no non-null
    value gives 0. NumRecords stays exact.
    """
    agg = flows.groupBy(_window(time_col, seconds), "subscriberId", "dstIP").agg(
        sketched_count("srcIP", size).alias("UniqueIPs"),
        sketched_count("srcPort", size).alias("UniquePorts"),
        F.count(F.lit(1)).alias("NumRecords"),
    )
    return agg.select(
        F.col("window.start").alias("windowStart"),
        "subscriberId", "dstIP", "UniqueIPs", "UniquePorts", "NumRecords",
    )


def busiest_destinations(flows: DataFrame, time_col: str, top: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``top`` destinations of each hour by number of flows, in memory of a bounded size.

    A frequent-items sketch counts ``tracked`` destinations for each hour, however
    many there are. ``time_col`` is a time or a shorter window. Returns
    ``hourStart, rank, dstIP, flows, max_error``: the
    true number is at most ``flows``, and at least ``flows - max_error``. No
    destination that is left out has more flows than the last one listed. Flows
    without a destination are not counted. An hour can only list fewer than
    ``top`` if more destinations than are tracked were all about equally busy.
    """
    # A sketch of 2 ** k counters, of which three quarters are used, is off by 3.5 / 2 ** k of all flows at most.
    counters = 1 << (4 * tracked // 3).bit_length()
    agg = flows.where(F.col("dstIP").isNotNull()).groupBy(F.window(F.col(time_col), "1 hour").alias("hour")).agg(
        F.expr(f"approx_top_k(dstIP, {int(top)}, {int(tracked)})").alias("found"),
        F.floor(F.count(F.lit(1)) * 3.5 / counters).alias("max_error"),
    )
    listed = agg.select(F.col("hour.start").alias("hourStart"), F.posexplode("found").alias("at", "found"), "max_error")
    return listed.select(
        "hourStart", (F.col("at") + 1).alias("rank"), "found.item", F.col("found.count").alias("flows"), "max_error"
    ).withColumnRenamed("item", "dstIP")
