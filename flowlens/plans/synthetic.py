"""Seeded synthetic flow traffic from session specifications.

Every draw is a hash of ``(seed, session_id, event, field)`` mapped to
[0, 1): the same seed gives the same rows however the sessions are
partitioned, and no state or driver-side generator is involved. Sessions
expand to their events with ``explode(sequence(...))``.

Draw rules per session: an event count uniform from 5 to ``max_events``; one
destination from the destination pool, a destination port from 1000 to 5000
and a protocol (TCP 6, UDP 17, HTTP 80, HTTPS 443). Per event: a lag uniform
in [0, 10) s; start at or after the session start, whole seconds, one event
per second; end = start + whole seconds of the lag; byte counts
``floor(min(uniform(10, 100) * lag, 5000))``, drawn separately, multiplied by
20 when the session's ``event_type`` is not exactly ``normal``; a TCP flag.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.features import flow_features
from flowlens.schemas import MESSAGE, PROTOCOLS, TCP_FLAGS
from flowlens.session import job, shared_dir
from flowlens.sources.tables import read_table

# Generator constants: the byte-rate range per second of lag, the lag range,
# the byte cap, the anomaly factor, the port range and the smallest session.
RATE_LOW, RATE_HIGH = 10.0, 100.0
MAX_LAG_SECONDS = 10.0
BYTE_CAP = 5000
ANOMALY_FACTOR = 20
PORT_LOW, PORT_HIGH = 1000, 5000
MIN_EVENTS = 5
DEFAULT_SEED = 42
#: Sessions a minute of the deployed load, about 2,000 events a second.
DEPLOYED_SESSIONS = 10_000


def draw(seed: int, *keys: Column | str) -> Column:
    """A uniform [0, 1) value determined by the seed and the keys."""
    h = F.xxhash64(F.lit(int(seed)), *[F.lit(k) if isinstance(k, str) else k for k in keys])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def uniform_int(u: Column, low: int, high: Column | int) -> Column:
    """An integer uniform in [low, high] from a [0, 1) draw."""
    high = F.lit(high) if isinstance(high, int) else high
    return (F.lit(low) + F.floor(u * (high - F.lit(low) + F.lit(1)))).cast("long")


def synth_flows(sessions: DataFrame, pool: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated, labelled flow events: one row per event.

    ``pool`` is the destination pool ``(dst_id, dstIP)`` with ids 1..N, a
    fixed-size table (10,000 addresses), which Spark broadcasts by its size.
    """
    pool_size = pool.agg(F.max("dst_id")).first()[0]
    sid = F.col("session_id")
    per_session = sessions.select(
        "session_id", "subscriberId", "srcIP", "srcPort", "event_type", "started_at",
        uniform_int(draw(seed, sid, "events"), MIN_EVENTS, F.greatest(F.col("max_events"), F.lit(MIN_EVENTS))).alias("n"),
        uniform_int(draw(seed, sid, "dst"), 1, int(pool_size)).alias("dst_id"),
        uniform_int(draw(seed, sid, "dstPort"), PORT_LOW, PORT_HIGH).alias("dstPort"),
        uniform_int(draw(seed, sid, "protocol"), 0, len(PROTOCOLS) - 1).alias("_proto"),
        (F.col("event_type") != F.lit("normal")).alias("_anomaly"),
    )
    names = F.array(*[F.lit(n) for n, _ in PROTOCOLS])
    numbers = F.array(*[F.lit(k).cast("long") for _, k in PROTOCOLS])
    flags = F.array(*[F.lit(f) for f in TCP_FLAGS])
    events = per_session.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("event"))
    ev = F.col("event")
    lag = draw(seed, sid, ev, "lag") * F.lit(MAX_LAG_SECONDS)
    factor = F.when(F.col("_anomaly"), F.lit(ANOMALY_FACTOR)).otherwise(F.lit(1))

    def bytes_(name: str) -> Column:
        rate = F.lit(RATE_LOW) + draw(seed, sid, ev, name) * F.lit(RATE_HIGH - RATE_LOW)
        return (F.floor(F.least(rate * lag, F.lit(float(BYTE_CAP)))) * factor).cast("long")

    first_second = F.ceil(F.unix_micros("started_at") / F.lit(1_000_000.0))
    start = F.timestamp_seconds(first_second + ev - F.lit(1))
    flows = events.select(
        "session_id", "subscriberId", "srcIP", "srcPort", "dst_id", "dstPort",
        bytes_("tx").alias("txBytes"),
        bytes_("rx").alias("rxBytes"),
        start.alias("startTime"),
        F.floor(lag).cast("long").alias("_lag_s"),
        F.element_at(flags, uniform_int(draw(seed, sid, ev, "flag"), 1, len(TCP_FLAGS)).cast("int")).alias("tcpFlag"),
        F.element_at(names, (F.col("_proto") + 1).cast("int")).alias("protocolName"),
        F.element_at(numbers, (F.col("_proto") + 1).cast("int")).alias("protocolNumber"),
        F.col("_anomaly").cast("int").alias("label"),
        draw(seed, sid, ev, "publish").alias("_pub"),
        ev.alias("event"),
    ).withColumn("endTime", F.timestamp_seconds(F.unix_seconds("startTime") + F.col("_lag_s")))
    joined = flows.join(pool.select("dst_id", "dstIP"), "dst_id", "left")
    return joined.select(
        "session_id", "event", "subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
        "startTime", "endTime",
        F.col("_lag_s").cast("double").alias("duration"),
        "tcpFlag", "protocolName", "protocolNumber", "label",
        F.timestamp_micros(F.unix_micros("endTime") + F.floor(F.col("_pub") * F.lit(1_000_000.0)).cast("long")).alias("publish_time"),
    )


def envelopes(flows: DataFrame) -> DataFrame:
    """JSON message envelopes of generated flows, with a unique message id per event."""
    values = []
    for key in ("subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
                "startTime", "endTime", "tcpFlag", "protocolName", "protocolNumber"):
        if key in ("startTime", "endTime"):
            values.append(F.date_format(key, "yyyy-MM-dd'T'HH:mm:ss").alias(key))
        else:
            values.append(F.col(key))
    payload = F.encode(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), "UTF-8")
    return flows.select(
        F.concat_ws("-", F.col("session_id").cast("string"), F.col("event").cast("string")).alias("message_id"),
        "session_id",
        F.col("subscriberId").alias("ordering_key"),
        payload.alias("data"),
        "publish_time",
    )


def read_sessions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "traffic_sessions"), read_table(spark, root, "dest_pool")


@job
def synth_flows_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Typed, labelled flow rows generated from the session specifications."""
    sessions, pool = read_sessions(spark, root)
    return synth_flows(sessions, pool, seed).drop("event", "publish_time")


@job
def synth_traffic_job(
    spark: SparkSession,
    root: str,
    seed: int = DEFAULT_SEED,
    sessions_per_minute: int = DEPLOYED_SESSIONS,
    interval: str = "0 seconds",
    out: str | None = None,
) -> DataFrame:
    """Publish generated events as JSON message envelopes to the topic ``out/topic``.

    Each micro-batch publishes one minute's sessions. Batches follow one
    another every ``interval``: at once by default, as fits a backlog; in real
    time with "1 minute". Returns ``(session_id, data, publish_time)`` as the
    topic holds them.
    """
    from flowlens.streaming.jobs import publish_paced

    out = out or shared_dir(spark, "synth_traffic")
    sessions, pool = read_sessions(spark, root)
    write_paced(envelopes(synth_flows(sessions, pool, seed)), f"{out}/generated", sessions_per_minute)
    query = publish_paced(spark, f"{out}/generated", f"{out}/topic", f"{out}/checkpoint", interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    session = F.regexp_replace("message_id", "-[0-9]+$", "").cast("long").alias("session_id")
    return spark.read.schema(MESSAGE).parquet(f"{out}/topic").select(session, "data", "publish_time")


def synth_messages(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated envelopes as a message topic holds them: a unique id per event,
    publish time, the subscriber as ordering key, and the payload."""
    sessions, pool = read_sessions(spark, root)
    env = envelopes(synth_flows(sessions, pool, seed))
    return env.select("message_id", "publish_time", F.col("ordering_key"), "data")


@job
def synth_labelled_features_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """60 s features of generated traffic on endTime, labelled 1 when any flow
    of the group comes from an anomalous session."""
    sessions, pool = read_sessions(spark, root)
    flows = synth_flows(sessions, pool, seed)
    return flow_features(flows, "endTime", 60, extra=[F.max("label").cast("int").alias("label")])


def write_paced(env: DataFrame, folder: str, sessions_per_minute: int) -> int:
    """Land envelopes (with ``session_id``, as :func:`envelopes` gives them)
    as files of about ``sessions_per_minute`` sessions each.

    A publisher stream reading ``folder`` with ``maxFilesPerTrigger=1`` and a
    one-minute processing-time trigger then publishes that many sessions a
    minute. Returns the number of files.
    """
    sessions = env.select("session_id").distinct().count()
    files = max(1, math.ceil(sessions / max(1, int(sessions_per_minute))))
    env.repartition(files, "session_id").write.mode("overwrite").parquet(folder)
    return files
