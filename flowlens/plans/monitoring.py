"""Reports that watch the raw log: rows too late for the stream's windows, and protocol use by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.plans.raw_log import read_raw_log
from flowlens.session import job, shared_dir

# Reference SQL (DuckDB, tables as views under their names).
LATE_DROPS_SQL = """
WITH arrived AS (
  SELECT time_bucket(INTERVAL 30 MINUTES, ProcessingTime::TIMESTAMP, TIMESTAMP '1970-01-01') AS batchStart,
         publishTime::TIMESTAMP AS published
  FROM flow_log WHERE publishTime IS NOT NULL AND ProcessingTime IS NOT NULL
), marks AS (
  SELECT batchStart, max(max(published)) OVER (ORDER BY batchStart ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM arrived GROUP BY batchStart
)
SELECT batchStart, s::INTEGER AS windowSeconds, count(*) AS input_rows,
       count(*) FILTER (WHERE (epoch_us(published) // (s * 1000000) + 1) * s * 1000000 <= epoch_us(mark)) AS dropped_rows
FROM arrived JOIN marks USING (batchStart), (VALUES (60), (120)) w(s)
GROUP BY batchStart, s
"""

PROTOCOL_FLAG_USAGE_SQL = """
WITH pairs AS (
  SELECT date_trunc('hour', publishTime::TIMESTAMP) AS hourStart,
         regexp_replace(upper(protocolName), '^\\s+|\\s+$', '', 'g') AS protocol,
         regexp_replace(upper(tcpFlag), '^\\s+|\\s+$', '', 'g') AS flag, count(*) AS flows
  FROM flow_log WHERE publishTime IS NOT NULL GROUP BY ALL
), hours AS (SELECT hourStart, sum(flows) AS total FROM pairs GROUP BY hourStart)
SELECT p.hourStart, p.protocol, p.flag, p.flows, p.flows / h.total AS share,
       CASE WHEN before.total IS NOT NULL THEN coalesce(q.flows, 0) / before.total END AS previous_share
FROM pairs p JOIN hours h USING (hourStart)
LEFT JOIN hours before ON before.hourStart = p.hourStart - INTERVAL 1 HOUR
LEFT JOIN pairs q ON q.hourStart = p.hourStart - INTERVAL 1 HOUR
  AND q.protocol IS NOT DISTINCT FROM p.protocol AND q.flag IS NOT DISTINCT FROM p.flag
"""


def with_watermark_of_arrival(raw: DataFrame, delay_seconds: int = 0, batch: str = "30 minutes") -> DataFrame:
    """Add the interval in which each row arrived, ``batchStart``, and the watermark that held then, ``mark``.

    That is the newest ``publishTime`` of all earlier intervals less the delay,
    in microseconds. Rows without either time are left out.
    """
    arrived = raw.where(F.col("publishTime").isNotNull() & F.col("ProcessingTime").isNotNull())
    arrived = arrived.withColumn("batchStart", F.window("ProcessingTime", batch).start)
    newest = arrived.groupBy("batchStart").agg(F.max("publishTime").alias("newest"))
    # One row for each interval, whatever the number of flows: fewer than 20,000 a year at half an hour.
    earlier = Window.orderBy("batchStart").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.unix_micros(F.max("newest").over(earlier)) - F.lit(delay_seconds * 1_000_000)
    return arrived.join(F.broadcast(newest.select("batchStart", mark.alias("mark"))), "batchStart")


def late_drops(
    raw: DataFrame, windows: tuple[int, ...] = (60, 120), delay_seconds: int = 0, batch: str = "30 minutes"
) -> DataFrame:
    """Rows that a stream would drop as late, per micro-batch and window length in seconds.

    Rows arrive at ``ProcessingTime``, one micro-batch for each ``batch``
    interval, and are windowed on ``publishTime``. A row is dropped if its
    window ends at or before the watermark: the newest ``publishTime`` of all
    earlier batches less ``delay_seconds``. This replays the whole log, so no
    batch is missed however long the stream ran. Rows without either time are
    left out.
    """
    second = F.unix_seconds("publishTime")
    arrived = raw.where(F.col("publishTime").isNotNull() & F.col("ProcessingTime").isNotNull())
    # One row for each batch and second of publish time from here on.
    counts = arrived.groupBy(F.window("ProcessingTime", batch).start.alias("batchStart"), second.alias("second")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("publishTime").alias("newest")
    )
    # This window has one row for each batch interval, whatever the number of flows.
    earlier = Window.orderBy("batchStart").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("batchStart").agg(F.max("newest").alias("newest"))
    mark = F.unix_micros(F.max("newest").over(earlier)) - F.lit(delay_seconds * 1_000_000)
    marks = marks.select("batchStart", mark.alias("mark"))
    sized = counts.join(marks, "batchStart").withColumn("windowSeconds", F.explode(F.array(*map(F.lit, windows))))
    end = F.col("second") - F.pmod("second", "windowSeconds") + F.col("windowSeconds")
    return sized.groupBy("batchStart", "windowSeconds").agg(
        F.sum("rows").alias("input_rows"),
        F.sum(F.when(end * 1_000_000 <= F.col("mark"), F.col("rows")).otherwise(0)).alias("dropped_rows"),
    )


@job
def late_drops_job(spark: SparkSession, root: str) -> DataFrame:
    """Late rows of the 60 s and 120 s windows per half hour of arrival, to tune the watermark delay."""
    return late_drops(read_raw_log(spark, root))


def _plain(column: str) -> Column:
    return F.regexp_replace(F.upper(column), r"^\s+|\s+$", "")


def protocol_flag_usage(raw: DataFrame) -> DataFrame:
    """Flows per hour, protocol and TCP flag, with their share of the hour and of the hour before.

    Case and surrounding white space do not matter, and null is a value of its
    own. ``previous_share`` is 0 for a pair that the hour before did not have,
    and null if that hour has no flows at all.
    """
    pairs = (
        raw.where(F.col("publishTime").isNotNull())
        .groupBy(
            F.date_trunc("hour", "publishTime").alias("hourStart"),
            _plain("protocolName").alias("protocol"),
            _plain("tcpFlag").alias("flag"),
        )
        .agg(F.count(F.lit(1)).alias("flows"))
    )
    hours = pairs.groupBy("hourStart").agg(F.sum("flows").alias("total"))
    shares = pairs.join(hours, "hourStart").withColumn("share", F.col("flows") / F.col("total")).drop("total")
    next_hour = F.col("hourStart") + F.expr("INTERVAL 1 HOUR")
    before = hours.select(next_hour.alias("hourStart"), F.lit(0.0).alias("none"))
    past = shares.select(next_hour.alias("_hour"), F.col("protocol").alias("_p"), F.col("flag").alias("_f"), F.col("share").alias("_share"))
    same = (
        (F.col("hourStart") == F.col("_hour"))
        & F.col("protocol").eqNullSafe(F.col("_p"))
        & F.col("flag").eqNullSafe(F.col("_f"))
    )
    return shares.join(before, "hourStart", "left").join(past, same, "left").select(
        "hourStart", "protocol", "flag", "flows", "share", F.coalesce("_share", "none").alias("previous_share")
    )


@job
def protocol_flag_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return protocol_flag_usage(read_raw_log(spark, root))


# ---- destinations contacted in a sliding window ---------------------------------


def minute_summaries(raw: DataFrame, size: int = 13) -> DataFrame:
    """Flows per minute and subscriber, with sketches of the destinations and endpoints contacted.

    A sketch starts small and grows to ``2 ** size`` registers at most. Rows
    without a publish time are left out; a missing address or port counts as
    no destination or endpoint.
    """
    endpoint = F.concat("dstIP", F.lit("|"), F.col("dstPort").cast("string"))
    return (
        raw.where(F.col("publishTime").isNotNull())
        .groupBy(F.date_trunc("minute", "publishTime").alias("minute"), "subscriberId")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.hll_sketch_agg("dstIP", size).alias("destinations"),
            F.hll_sketch_agg(endpoint, size).alias("endpoints"),
        )
    )


def sliding_spread(summaries: DataFrame, minutes: int = 10) -> DataFrame:
    """Flows and estimated destinations and endpoints per subscriber in windows of ``minutes``.

    A window starts at every whole minute. It is merged from the summaries of
    its minutes, so flows are not read again. At the default sketch size the
    standard error is about 1.2 %.
    """
    back = F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("back")

    def merged(sketch: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).cast("long").alias(sketch)

    return (
        summaries.select("*", back)
        .groupBy(
            F.timestamp_seconds(F.unix_seconds("minute") - F.col("back") * F.lit(60)).alias("windowStart"), "subscriberId"
        )
        .agg(F.sum("flows").alias("flows"), merged("destinations"), merged("endpoints"))
    )


@job
def destination_scan_watch_job(spark: SparkSession, root: str, out: str | None = None, minutes: int = 10) -> DataFrame:
    """How many destinations each subscriber contacts in a sliding window: a sudden spread suggests a scan.

    The summaries per minute are kept under ``out``, by day; windows of any
    other length can be made from them with :func:`sliding_spread`.
    """
    out = out or shared_dir(spark, "minute_summaries")
    summaries = minute_summaries(read_raw_log(spark, root)).withColumn("day", F.to_date("minute"))
    summaries.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(out)
    return sliding_spread(spark.read.parquet(out), minutes)
