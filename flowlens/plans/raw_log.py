"""Jobs over the landed raw log table (``flow_log``): backfill features, check,
deduplicate, encode, label, lay out and merge.

The raw log is taken as it is: repeated appends and replays count unless a job
removes them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.times import EVENT_TIME_OUT, seconds_between
from flowlens.operators.features import approx_unique_sources, flow_features, subscriber_features
from flowlens.plans.layout import create_day_table, insert_day_partitioned, on_days_of, write_day_partitioned
from flowlens.plans.messages import raw_log_rows, read_messages_table
from flowlens.schemas import EVENT_KEYS, PROTOCOLS, RAW_LOG, RAW_LOG_COLUMNS
from flowlens.session import ensure_checkpoint_dir, job, shared_dir
from flowlens.sources.tables import read_table

IDENTITY_COLUMNS = [c for c in RAW_LOG_COLUMNS if c != "ProcessingTime"]

# Reference SQL (DuckDB, tables as views under their names) for the raw log jobs.
RAW_LOG_FEATURES_SQL = """
WITH w AS (
  SELECT *, (epoch_us(publishTime) // 60000000) * 60000000 AS ws
  FROM flow_log WHERE publishTime IS NOT NULL
)
SELECT make_timestamp(ws) AS windowStart, make_timestamp(ws + 60000000) AS windowEnd,
       subscriberId, dstIP,
       count(DISTINCT srcIP) + max(CASE WHEN srcIP IS NULL THEN 1 ELSE 0 END) AS UniqueIPs,
       count(DISTINCT srcPort) + max(CASE WHEN srcPort IS NULL THEN 1 ELSE 0 END) AS UniquePorts,
       count(*) AS NumRecords,
       min(txBytes) AS MinTxBytes, max(txBytes) AS MaxTxBytes, avg(txBytes) AS AvgTxBytes,
       min(rxBytes) AS MinRxBytes, max(rxBytes) AS MaxRxBytes, avg(rxBytes) AS AvgRxBytes,
       min(duration) AS MinDuration, max(duration) AS MaxDuration, avg(duration) AS AvgDuration
FROM w GROUP BY ws, subscriberId, dstIP
"""

RAW_LOG_FEATURES_BY_END_TIME_SQL = """
WITH w AS (
  SELECT *, (epoch_us(endTime) // 120000000) * 120000000 AS ws
  FROM flow_log WHERE endTime IS NOT NULL
)
SELECT make_timestamp(ws) AS windowStart, make_timestamp(ws + 120000000) AS windowEnd,
       subscriberId, dstIP,
       count(DISTINCT srcIP) + max(CASE WHEN srcIP IS NULL THEN 1 ELSE 0 END) AS UniqueIPs,
       count(DISTINCT srcPort) + max(CASE WHEN srcPort IS NULL THEN 1 ELSE 0 END) AS UniquePorts,
       count(*) AS NumRecords,
       min(txBytes) AS MinTxBytes, max(txBytes) AS MaxTxBytes, avg(txBytes) AS AvgTxBytes,
       min(rxBytes) AS MinRxBytes, max(rxBytes) AS MaxRxBytes, avg(rxBytes) AS AvgRxBytes,
       min(duration) AS MinDuration, max(duration) AS MaxDuration, avg(duration) AS AvgDuration
FROM w GROUP BY ws, subscriberId, dstIP
"""

SUBSCRIBER_FEATURES_SQL = """
WITH w AS (
  SELECT *, (epoch_us(publishTime) // 60000000) * 60000000 AS ws
  FROM flow_log WHERE publishTime IS NOT NULL
)
SELECT make_timestamp(ws) AS windowStart, make_timestamp(ws + 60000000) AS windowEnd,
       subscriberId, count(*) AS Records,
       min(txBytes) AS MinTxBytes, max(txBytes) AS MaxTxBytes, avg(txBytes) AS AvgTxBytes,
       min(rxBytes) AS MinRxBytes, max(rxBytes) AS MaxRxBytes, avg(rxBytes) AS AvgRxBytes,
       min(duration) AS MinDuration, max(duration) AS MaxDuration, avg(duration) AS AvgDuration
FROM w GROUP BY ws, subscriberId
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT date_trunc('hour', endTime)::TIMESTAMP AS hourStart, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(publishTime) - epoch_us(endTime)) / 1e6 > 120) AS late_rows,
       max((epoch_us(publishTime) - epoch_us(endTime)) / 1e6) AS max_delay
FROM flow_log GROUP BY 1
"""

RAW_LOG_QUARANTINE_SQL = """
SELECT subscriberId, publishTime::TIMESTAMP AS publishTime, ProcessingTime::TIMESTAMP AS ProcessingTime, reason
FROM (
  SELECT *, CASE
    WHEN subscriberId IS NULL OR regexp_matches(subscriberId, '^\\s*$') THEN 'required'
    WHEN txBytes IS NULL OR rxBytes IS NULL OR txBytes < 0 OR rxBytes < 0 THEN 'bytes'
    WHEN coalesce(abs(duration - (epoch_us(endTime) - epoch_us(startTime)) / 1e6) > 1e-6, true) THEN 'duration'
    WHEN NOT coalesce((protocolName, protocolNumber) IN (('TCP', 6), ('UDP', 17), ('HTTP', 80), ('HTTPS', 443)), false)
      THEN 'protocol'
  END AS reason
  FROM flow_log
) WHERE reason IS NOT NULL
"""

DAY_PARTITIONED_RAW_LOG_SQL = """
SELECT subscriberId, srcIP, dstIP, srcPort, dstPort, txBytes, rxBytes, startTime::TIMESTAMP AS startTime,
       endTime::TIMESTAMP AS endTime, duration, publishTime::TIMESTAMP AS publishTime,
       ProcessingTime::TIMESTAMP AS ProcessingTime, tcpFlag, protocolName, protocolNumber,
       CAST(publishTime::TIMESTAMP AS DATE) AS day
FROM flow_log
"""

INJECT_ANOMALIES_SQL = """
SELECT l.subscriberId, srcIP, dstIP, srcPort, dstPort,
       CASE WHEN s.sub IS NOT NULL THEN txBytes * 20 ELSE txBytes END AS txBytes,
       CASE WHEN s.sub IS NOT NULL THEN rxBytes * 20 ELSE rxBytes END AS rxBytes,
       startTime::TIMESTAMP AS startTime, endTime::TIMESTAMP AS endTime, duration,
       publishTime::TIMESTAMP AS publishTime, ProcessingTime::TIMESTAMP AS ProcessingTime,
       tcpFlag, protocolName, protocolNumber,
       CASE WHEN s.sub IS NOT NULL THEN 1 ELSE 0 END AS label
FROM flow_log l
LEFT JOIN (SELECT DISTINCT subscriberId AS sub FROM traffic_sessions WHERE event_type <> 'normal') s
  ON l.subscriberId = s.sub
"""

RAW_LOG_DEDUP_SQL = """
SELECT subscriberId, srcIP, dstIP, srcPort, dstPort, txBytes, rxBytes, startTime::TIMESTAMP AS startTime,
       endTime::TIMESTAMP AS endTime, duration, publishTime::TIMESTAMP AS publishTime,
       min(ProcessingTime)::TIMESTAMP AS ProcessingTime, tcpFlag, protocolName, protocolNumber
FROM flow_log
GROUP BY subscriberId, srcIP, dstIP, srcPort, dstPort, txBytes, rxBytes, startTime, endTime, duration,
         publishTime, tcpFlag, protocolName, protocolNumber
"""


def read_raw_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_log")


@job
def raw_log_features_job(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """60 s features from the raw log, windowed on publishTime, stored duration."""
    return flow_features(read_raw_log(spark, root), "publishTime", seconds)


@job
def raw_log_features_by_end_time_job(spark: SparkSession, root: str, seconds: int = 120) -> DataFrame:
    """120 s features from the raw log with the flow's endTime as event time."""
    return flow_features(read_raw_log(spark, root), "endTime", seconds)


@job
def subscriber_features_job(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Per-subscriber 60 s statistics across destinations, on publishTime."""
    return subscriber_features(read_raw_log(spark, root), "publishTime", seconds)


@job
def approx_unique_sources_job(spark: SparkSession, root: str, seconds: int = 60, size: int = 13) -> DataFrame:
    """Sketch-based distinct sources per 60 s window, subscriber and destination."""
    return approx_unique_sources(read_raw_log(spark, root), "publishTime", seconds, size)


def late_arrivals(raw: DataFrame, lateness_seconds: float = 120.0) -> DataFrame:
    """Per hour of endTime: rows, rows published more than ``lateness_seconds``
    after their end, and the largest delay."""
    delay = seconds_between(F.col("endTime"), F.col("publishTime"))
    return (
        raw.select(F.date_trunc("hour", "endTime").alias("hourStart"), delay.alias("delay"))
        .groupBy("hourStart")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("delay") > F.lit(float(lateness_seconds)), 1)).alias("late_rows"),
            F.max("delay").alias("max_delay"),
        )
    )


@job
def late_arrival_report_job(spark: SparkSession, root: str, lateness_seconds: float = 120.0) -> DataFrame:
    return late_arrivals(read_raw_log(spark, root), lateness_seconds)


def dedup_raw_log(raw: DataFrame) -> DataFrame:
    """One row per event identity (all columns but ProcessingTime, nulls equal),
    keeping the earliest ProcessingTime. Grouping compares NULLs as equal."""
    return raw.groupBy(*IDENTITY_COLUMNS).agg(F.min("ProcessingTime").alias("ProcessingTime")).select(
        *RAW_LOG_COLUMNS
    )


@job
def raw_log_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_raw_log(read_raw_log(spark, root))


def _protocol_ok() -> Column:
    pairs = [(F.col("protocolName") == n) & (F.col("protocolNumber") == k) for n, k in PROTOCOLS]
    ok = pairs[0]
    for p in pairs[1:]:
        ok = ok | p
    return F.coalesce(ok, F.lit(False))


def raw_log_reason() -> Column:
    """The first raw-schema rule a raw log row breaks, or NULL.

    ``required``: no subscriberId, or only white space; ``bytes``: a byte count
    null or negative; ``duration``: not endTime minus startTime within 1 µs, or
    null; ``protocol``: not one of the emitted name and number pairs.
    """
    diff = seconds_between(F.col("startTime"), F.col("endTime"))
    # In whole microseconds: as fractions of a second, a gap of exactly 1 µs may come out larger.
    duration_bad = F.coalesce(F.abs(F.round((F.col("duration") - diff) * 1e6, 3)) > 1, F.lit(True))
    return (
        F.when(F.col("subscriberId").isNull() | F.col("subscriberId").rlike(r"(?U)^\s*$"), "required")
        .when(
            F.col("txBytes").isNull() | F.col("rxBytes").isNull()
            | (F.col("txBytes") < 0) | (F.col("rxBytes") < 0),
            "bytes",
        )
        .when(duration_bad, "duration")
        .when(~_protocol_ok(), "protocol")
    )


def raw_log_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows tagged with the first rule they break (NULL ``reason`` if none)."""
    return raw.withColumn("reason", raw_log_reason())


@job
def raw_log_quarantine_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the raw log: quarantined rows apart, clean rows to a day-partitioned table.

    Returns the quarantined rows' subscriberId, publishTime, ProcessingTime and reason.
    """
    out = out or shared_dir(spark, "raw_log_quarantine")
    tagged = raw_log_quarantine(read_raw_log(spark, root))
    bad = tagged.where(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = tagged.where(F.col("reason").isNull()).select(*RAW_LOG_COLUMNS).withColumn(
        "day", F.to_date("publishTime")
    )
    write_day_partitioned(clean, f"{out}/logs", tiebreak="publishTime")
    return spark.read.parquet(f"{out}/quarantine").select(
        "subscriberId", "publishTime", "ProcessingTime", "reason"
    )


def payload_column() -> Column:
    """UTF-8 JSON event payload of a raw row: all 12 keys, NULL as JSON null,
    numbers as JSON integers, times as ``yyyy-MM-ddTHH:mm:ss.ffffff`` text."""
    values = []
    for key in EVENT_KEYS:
        if key in ("startTime", "endTime"):
            values.append(F.date_format(F.col(key), EVENT_TIME_OUT).alias(key))
        else:
            values.append(F.col(key))
    return F.encode(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), "UTF-8")


def encode_events(raw: DataFrame) -> DataFrame:
    """Encode rows as event payloads the strict parsers accept back unchanged."""
    return raw.select("subscriberId", payload_column().alias("payload"))


def encode_events_with_time(raw: DataFrame) -> DataFrame:
    """Message envelopes of raw rows: a fresh message id, publish_time =
    publishTime, the subscriber as ordering key and the encoded payload."""
    return raw.select(
        F.expr("uuid()").alias("message_id"),
        F.col("publishTime").alias("publish_time"),
        F.col("subscriberId").alias("ordering_key"),
        payload_column().alias("data"),
    )


@job
def encode_events_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_events(read_raw_log(spark, root))


def inject_anomalies(raw: DataFrame, condition: Column, factor: int = 20) -> DataFrame:
    """Multiply both byte counts by ``factor`` where ``condition`` holds, and label it.

    NULL byte counts stay NULL; a NULL condition counts as false.
    """
    hit = F.coalesce(condition, F.lit(False))
    return raw.select(
        *[
            (F.when(hit, F.col(c) * F.lit(factor)).otherwise(F.col(c)).alias(c) if c in ("txBytes", "rxBytes") else F.col(c))
            for c in RAW_LOG_COLUMNS
        ],
        F.when(hit, 1).otherwise(0).cast("int").alias("label"),
    )


@job
def inject_anomalies_job(spark: SparkSession, root: str, factor: int = 20) -> DataFrame:
    """Label the raw flows of subscribers that have an anomalous traffic session.

    The subscriber set is derived from ``traffic_sessions`` (event_type not
    exactly ``normal``). It is joined, not collected; adaptive execution
    broadcasts it if it is small and splits a busy subscriber if not.
    """
    raw = read_raw_log(spark, root)
    chosen = (
        read_table(spark, root, "traffic_sessions")
        .where(F.col("event_type") != "normal")
        .select(F.col("subscriberId").alias("_sub"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = raw.join(chosen, raw["subscriberId"] == chosen["_sub"], "left")
    return inject_anomalies(joined, F.col("_hit"), factor)


@job
def day_partitioned_raw_log_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the raw log partitioned by UTC day of publishTime, clustered on
    dstIP then subscriberId; return the table read back with ``day``."""
    out = out or shared_dir(spark, "logs")
    raw = read_raw_log(spark, root).withColumn("day", F.to_date("publishTime"))
    write_day_partitioned(raw, out, tiebreak="publishTime")
    return spark.read.parquet(out).select(*RAW_LOG_COLUMNS, "day")


def merge_raw_log(new_rows: DataFrame, table: str) -> DataFrame:
    """Append to ``table`` the new rows whose event identity it does not hold yet.

    Identity is every raw column but ProcessingTime, NULLs equal. New rows
    (one run, one ProcessingTime) sharing an identity are appended once. Only the days of
    the new rows are read back. Rerunning with the same rows appends nothing.
    Returns the rows appended.
    """
    spark = new_rows.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"raw log table {table} does not exist")
    ensure_checkpoint_dir(spark)
    # New rows of one run share ProcessingTime, so rows with one identity are
    # whole-row equal: a buffer-free distinct keeps one of them.
    fresh = new_rows.withColumn("day", F.to_date("publishTime")).distinct().checkpoint(eager=True)
    existing = spark.table(table).where(on_days_of(fresh)).select(*IDENTITY_COLUMNS, "day")
    cond = [fresh["day"] == existing["day"]] + [fresh[c].eqNullSafe(existing[c]) for c in IDENTITY_COLUMNS]
    # Reliable checkpoint in the shared folder: the rows to add are fixed
    # before the table they were compared with is written to.
    to_add = fresh.join(existing, cond, "left_anti").checkpoint(eager=True)
    insert_day_partitioned(to_add, table, tiebreak="publishTime")
    return to_add.select(*RAW_LOG_COLUMNS)


@job
def raw_log_merge_job(
    spark: SparkSession, root: str, table: str, now: datetime | None = None
) -> DataFrame:
    """Merge raw rows built from messages into the landed raw log table ``table``."""
    stamp = now or datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    merge_raw_log(raw_log_rows(read_messages_table(spark, root), stamp), table)
    return spark.table(table).select(*RAW_LOG_COLUMNS)


def create_raw_log_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the day-partitioned raw log table (15 columns and ``day``)."""
    create_day_table(spark, name, RAW_LOG, location)


# ---- traffic reports ------------------------------------------------------------

DESTINATION_HOTSPOTS_SQL = """
WITH m AS (
  SELECT make_timestamp((epoch_us(publishTime) // 60000000) * 60000000) AS windowStart, dstIP,
         count(*) AS flows, coalesce(sum(txBytes), 0) + coalesce(sum(rxBytes), 0) AS bytes
  FROM flow_log WHERE publishTime IS NOT NULL GROUP BY 1, 2
)
SELECT windowStart, dstIP, flows, bytes, flows / sum(flows) OVER (PARTITION BY windowStart) AS flow_share
FROM m
"""

SUBSCRIBER_EGRESS_ADDRESSES_SQL = """
SELECT date_trunc('hour', publishTime)::TIMESTAMP AS hourStart, subscriberId,
       count(DISTINCT srcIP) AS source_addresses, count(*) AS flows
FROM flow_log WHERE publishTime IS NOT NULL GROUP BY 1, 2
"""


def destination_hotspots(raw: DataFrame, seconds: int = 60) -> DataFrame:
    """Flows and bytes per minute and destination, with the destination's share
    of that minute's flows, to watch the busiest destinations.

    Flows are first aggregated per minute and destination (partial before the
    shuffle), and those rows again per minute, so that no task gathers all
    destinations of a busy minute. Missing byte counts add nothing.
    """
    per = (
        raw.where(F.col("publishTime").isNotNull())
        .groupBy(F.window("publishTime", f"{int(seconds)} seconds").start.alias("windowStart"), "dstIP")
        .agg(F.count(F.lit(1)).alias("flows"), (F.coalesce(F.sum("txBytes"), F.lit(0)) + F.coalesce(F.sum("rxBytes"), F.lit(0))).alias("bytes"))
    )
    minutes = per.groupBy("windowStart").agg(F.sum("flows").alias("_all"))
    return per.join(minutes, "windowStart").withColumn("flow_share", F.col("flows") / F.col("_all")).drop("_all")


@job
def destination_hotspots_job(spark: SparkSession, root: str) -> DataFrame:
    return destination_hotspots(read_raw_log(spark, root))


def subscriber_egress_addresses(raw: DataFrame) -> DataFrame:
    """Distinct source addresses and flows per subscriber and hour.

    A carrier-NAT subscriber shows as one id leaving through many addresses.
    """
    return (
        raw.where(F.col("publishTime").isNotNull())
        .groupBy(F.date_trunc("hour", "publishTime").alias("hourStart"), "subscriberId")
        .agg(F.count_distinct("srcIP").alias("source_addresses"), F.count(F.lit(1)).alias("flows"))
    )


@job
def subscriber_egress_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_egress_addresses(read_raw_log(spark, root))
