"""Jobs over the order of a subscriber's flows: time between requests, sessions
rebuilt from flows, and generated sessions that were running at a flow's start.

One subscriber may carry a large share of all flows, so none of these jobs
orders a subscriber's flows in one task. Flows are ordered within a minute
first; what is then ordered over all time is one row a minute and subscriber,
or one a session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.plans.raw_log import dedup_raw_log, read_raw_log
from flowlens.session import job
from flowlens.sources.tables import read_table

#: Seconds after which a flow to the same destination no longer continues a session.
SESSION_GAP = 10
#: Longest event of a generated session, in seconds.
EVENT_SECONDS = 10
#: Width in seconds of the narrowest time buckets in which sessions are looked up.
BUCKET_SECONDS = 256

# Reference SQL (DuckDB, tables as views under their names).
TIME_BETWEEN_REQUESTS_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (ProcessingTime) FROM flow_log WHERE startTime IS NOT NULL),
g AS (
  SELECT subscriberId, startTime,
         epoch_us(startTime) - lag(epoch_us(startTime)) OVER (PARTITION BY subscriberId ORDER BY startTime) AS gap
  FROM e
)
SELECT subscriberId, make_timestamp((epoch_us(startTime) // 3600000000) * 3600000000) AS hourStart,
       count(*) AS requests, count(gap) AS gaps, avg(gap) / 1e6 AS average_gap, max(gap) / 1e6 AS longest_gap
FROM g GROUP BY 1, 2
"""

SESSION_REBUILD_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (ProcessingTime) FROM flow_log WHERE startTime IS NOT NULL),
s AS (
  SELECT *, CASE WHEN epoch_us(startTime) - lag(epoch_us(startTime)) OVER w <= 10000000 THEN 0 ELSE 1 END AS opens
  FROM e WINDOW w AS (PARTITION BY subscriberId, dstIP ORDER BY startTime)
),
n AS (
  SELECT *, sum(opens) OVER (PARTITION BY subscriberId, dstIP ORDER BY startTime
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM s
)
SELECT subscriberId, dstIP, min(startTime)::TIMESTAMP AS sessionStart, max(startTime)::TIMESTAMP AS lastStart,
       count(*) AS flows, sum(txBytes)::BIGINT AS txBytes, sum(rxBytes)::BIGINT AS rxBytes
FROM n GROUP BY subscriberId, dstIP, session
"""

TRAFFIC_OVERLAP_SQL = """
WITH f AS (SELECT row_number() OVER () AS id, subscriberId, dstIP, startTime, publishTime FROM flow_log)
SELECT any_value(f.subscriberId), any_value(f.dstIP), any_value(f.startTime)::TIMESTAMP,
       any_value(f.publishTime)::TIMESTAMP, count(s.session_id) AS sessions,
       count(s.session_id) FILTER (WHERE s.event_type <> 'normal') AS anomalous,
       arg_max(s.session_id, (s.started_at, s.session_id)) AS latest_session
FROM f LEFT JOIN traffic_sessions s
  ON f.subscriberId = s.subscriberId AND f.startTime >= s.started_at
  AND epoch_us(f.startTime) < epoch_us(s.started_at) + s.max_events::BIGINT * 10000000
GROUP BY f.id
"""


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """The distinct events of the raw log that have a start time."""
    return dedup_raw_log(read_raw_log(spark, root)).where(F.col("startTime").isNotNull())


def request_gaps(events: DataFrame) -> DataFrame:
    """Per subscriber and hour: requests, and the time since the request before each.

    A gap belongs to the hour of its later request, however long ago the
    earlier one was; a subscriber's first request has none. The gaps within a
    minute add up to its last start minus its first, so only the longest one
    needs the minute's flows in order. Gaps are in seconds, NULL where an hour
    has none.
    """
    # Flows that start at the same time become one row, with gaps of 0 between them.
    starts = events.groupBy("subscriberId", F.unix_micros("startTime").alias("at")).agg(
        F.count(F.lit(1)).alias("flows")
    )
    starts = starts.withColumn("minute", F.floor(F.col("at") / F.lit(60_000_000)))
    in_minute = Window.partitionBy("subscriberId", "minute").orderBy("at")
    minutes = (
        starts.withColumn("gap", F.col("at") - F.lag("at").over(in_minute))
        .groupBy("subscriberId", "minute")
        .agg(
            F.sum("flows").alias("flows"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("gap").alias("longest"),
        )
    )
    over_time = Window.partitionBy("subscriberId").orderBy("minute")
    minutes = minutes.withColumn("before", F.col("first") - F.lag("last").over(over_time))
    hours = minutes.groupBy("subscriberId", F.floor(F.col("minute") / F.lit(60)).alias("hour")).agg(
        F.sum("flows").alias("requests"),
        (F.sum("flows") - F.count_if(F.col("before").isNull())).alias("gaps"),
        (F.sum(F.col("last") - F.col("first")) + F.coalesce(F.sum("before"), F.lit(0))).alias("total"),
        F.coalesce(F.greatest(F.max("longest"), F.max("before")), F.lit(0)).alias("longest"),
    )
    some = F.col("gaps") > 0
    return hours.select(
        "subscriberId",
        F.timestamp_seconds(F.col("hour") * F.lit(3600)).alias("hourStart"),
        "requests",
        "gaps",
        F.when(some, F.col("total") / F.lit(1e6) / F.col("gaps")).alias("average_gap"),
        F.when(some, F.col("longest") / F.lit(1e6)).alias("longest_gap"),
    )


@job
def time_between_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Time between each subscriber's requests per hour, by which generated traffic is set."""
    return request_gaps(read_requests(spark, root))


def rebuild_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Runs of a subscriber's flows to one destination, each at most ``gap_seconds`` after the one before.

    Flows merge into sessions minute by minute, and those parts into whole
    sessions, which may last for any time. A NULL destination is one of its
    own. Missing byte counts add nothing; they are NULL if all are missing.
    """
    # Session windows merge when one starts by the end of the other, so a flow at exactly the gap continues.
    gap = f"{int(gap_seconds)} seconds"
    keys = ["subscriberId", "dstIP"]
    parts = events.groupBy(
        *keys, F.date_trunc("minute", "startTime").alias("minute"), F.session_window("startTime", gap).alias("run")
    ).agg(*_session_sums("startTime", "startTime", F.count(F.lit(1))))
    length = (F.unix_micros("lastStart") - F.unix_micros("sessionStart")) / F.lit(1e6)
    reach = F.make_interval(secs=(length + F.lit(int(gap_seconds))).cast("decimal(18,6)"))
    return (
        parts.groupBy(*keys, F.session_window("sessionStart", reach).alias("run"))
        .agg(*_session_sums("sessionStart", "lastStart", F.sum("flows")))
        .drop("run")
    )


def _session_sums(first: str, last: str, flows: Column) -> list[Column]:
    return [
        F.min(first).alias("sessionStart"),
        F.max(last).alias("lastStart"),
        flows.alias("flows"),
        F.sum("txBytes").alias("txBytes"),
        F.sum("rxBytes").alias("rxBytes"),
    ]


@job
def session_rebuild_job(spark: SparkSession, root: str) -> DataFrame:
    """The sessions behind the raw log, to study how long and how heavy they are."""
    return rebuild_sessions(read_requests(spark, root))


def running_sessions(flows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every flow with the generated sessions of its subscriber that were running at its start.

    A session runs for ``max_events`` times the longest event. It is looked up
    by time bucket, in buckets about as wide as the session is long: it then
    lies in two or three of them, and a busy subscriber's flows are spread over
    many tasks. A flow is looked up once for each width in use, which are few.
    Flows without a start time meet no session.
    """
    seconds = F.col("max_events").cast("long") * F.lit(EVENT_SECONDS)
    level = F.greatest(F.lit(0), F.ceil(F.log2(seconds / F.lit(BUCKET_SECONDS)))).cast("int")
    runs = sessions.where(F.col("max_events") > 0).select(
        "subscriberId", "session_id", "started_at",
        (F.col("event_type") != "normal").alias("odd"),
        F.timestamp_micros(F.unix_micros("started_at") + seconds * F.lit(1_000_000)).alias("ended_at"),
        level.alias("level"),
    )
    # max_events is an integer, so there are at most thirty levels.
    levels = [r.level for r in runs.select("level").distinct().collect()]
    runs = runs.withColumn("bucket", F.explode(F.sequence(_bucket("started_at"), _bucket("ended_at"))))
    points = (
        flows.where(F.col("startTime").isNotNull())
        .select("subscriberId", "startTime")
        .distinct()
        .withColumn("level", F.explode(F.array(*(F.lit(n) for n in levels)).cast("array<int>")))
        .withColumn("bucket", _bucket("startTime"))
    )
    met = (
        points.join(runs, ["subscriberId", "level", "bucket"])
        .where((F.col("startTime") >= F.col("started_at")) & (F.col("startTime") < F.col("ended_at")))
        .groupBy("subscriberId", "startTime")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("odd").alias("anomalous"),
            F.max(F.struct("started_at", "session_id"))["session_id"].alias("latest_session"),
        )
    )
    return flows.join(met, ["subscriberId", "startTime"], "left").select(
        "subscriberId", "dstIP", "startTime", "publishTime",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("anomalous", F.lit(0)).alias("anomalous"),
        "latest_session",
    )


def _bucket(time: str) -> Column:
    width = F.lit(BUCKET_SECONDS) * F.pow(F.lit(2.0), F.col("level"))
    return F.floor(F.unix_seconds(F.col(time)) / width)


@job
def traffic_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Flows that may be generated traffic, so that they can be kept out of training data."""
    return running_sessions(read_raw_log(spark, root), read_table(spark, root, "traffic_sessions"))
