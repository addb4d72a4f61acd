"""The stream job and its variants.

``run_feature_stream`` is the stream job. It starts three queries over one
message stream, each with its own checkpoint so each can restart alone:

* raw: valid events are appended to the existing raw log table;
* dead letters: rejected payloads are written under ``badletters/`` by stage.
  No watermark applies to these two, so a message is kept however late it
  comes, and a ledger of message ids by publish day keeps redelivered copies out;
* features: 120 s tumbling windows on publish time, emitted once when the
  watermark passes the window end, written as JSON lines under ``aggregate/``.
"""

from __future__ import annotations

import time
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from flowlens.functions.times import EVENT_TIME_OUT, seconds_between
from flowlens.operators.features import (
    busiest_destinations,
    flow_features,
    subscriber_window_features,
    window_features,
    with_window,
)
from flowlens.operators.flows import dedup_messages, parse_lines, parse_messages, rejected, to_flows, valid
from flowlens.operators.scoring import flag_column
from flowlens.operators.vae import VAEModel, score
from flowlens.plans.layout import insert_day_partitioned, on_days_of
from flowlens.schemas import RAW_LOG_COLUMNS


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start stateful queries inside this block to give them ``partitions``
    state partitions (default: the cluster's cores).

    A stream's state partitioning is fixed by its first start and kept in the
    checkpoint; every micro-batch commits each partition, so one per core
    keeps the per-batch cost proportional to the cluster rather than to the
    batch shuffle setting.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(int(n)))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _seconds(delay: str | int | float) -> str:
    return delay if isinstance(delay, str) else f"{float(delay)} seconds"


class LateRows(StreamingQueryListener):
    """Counts the rows that queries drop as late, from the report of every micro-batch.

    A query itself keeps only its last hundred reports.
    """

    def __init__(self):
        self.total = 0
        self.ended: set[str] = set()
        self._last: dict[str, tuple[int, int]] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        # An idle query reports its next batch before it runs: only what is new counts.
        batch, before = self._last.get(str(progress.runId), (-1, 0))
        before = before if batch == progress.batchId else 0
        self.total += max(0, dropped - before)
        self._last[str(progress.runId)] = progress.batchId, max(dropped, before)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))
        self._last.pop(str(event.runId), None)


@dataclass
class StreamRun:
    """Handles of the queries a job started, and where they write."""

    queries: dict[str, StreamingQuery] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    late: LateRows | None = None

    def count_late_rows(self, spark: SparkSession) -> None:
        """Call before the queries start, so that no report is missed."""
        self.late = LateRows()
        spark.streams.addListener(self.late)

    def process_all_available(self) -> None:
        for q in self.queries.values():
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries.values():
            q.stop()
        if self.late:
            # Reports arrive in order behind the queries; the end of a query is its last one.
            runs, limit = {str(q.runId) for q in self.queries.values()}, time.monotonic() + 30
            while not runs <= self.late.ended and time.monotonic() < limit:
                time.sleep(0.05)
            SparkSession.active().streams.removeListener(self.late)

    def rows_dropped_by_watermark(self) -> int:
        """Rows that the stateful operators have dropped as late since the start."""
        return self.late.total if self.late else 0


def spread_stream(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread each micro-batch round-robin over ``partitions`` tasks before parsing.

    A file topic read one file per trigger, or a topic with few partitions,
    gives each micro-batch a handful of tasks; parsing is the costly per-row
    step, so it is worth one cheap exchange of the raw payloads. ``0`` keeps
    the source's own partitioning (for example a Kafka topic with many
    partitions); ``None`` uses the default parallelism.
    """
    if partitions == 0:
        return messages
    n = partitions or messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(n)


def windowed_flow_stream(messages: DataFrame, seconds: int, delay: str | int | float) -> DataFrame:
    """Valid flows in their tumbling window, each message once.

    Copies of a message share its publish time, hence its window, so the
    deduplication is keyed on ``(message_id, window)``: its state is dropped
    when the window closes, and a row counts as late only when its window has
    closed, exactly as for the aggregation. An out-of-order row whose window
    is still open is kept.
    """
    parsed = parse_messages(messages.select("message_id", "publish_time", "data"))
    flows = to_flows(parsed.where(F.col("stage").isNull())).withWatermark("eventTime", _seconds(delay))
    return with_window(flows, "eventTime", seconds).dropDuplicates(["message_id", "window"])


def feature_stream(messages: DataFrame, seconds: int = 120, delay: str | int | float = 0) -> DataFrame:
    """Window features of a message stream, emitted once per closed window,
    stamped with the micro-batch's wall-clock time."""
    flows = windowed_flow_stream(messages, seconds, delay)
    return window_features(flows).withColumn("ProcessingTime", F.current_timestamp())


def subscriber_feature_stream(messages: DataFrame, seconds: int = 120, delay: str | int | float = 0) -> DataFrame:
    flows = windowed_flow_stream(messages, seconds, delay)
    return subscriber_window_features(flows)


def busiest_destination_stream(messages: DataFrame, top: int = 10, delay: str | int | float = 0) -> DataFrame:
    """The ``top`` destinations of each hour of a message stream, emitted once when the hour closes.

    See :func:`flowlens.operators.features.busiest_destinations`. Message ids are
    kept for two minutes only, which is enough to leave copies out, since they
    share their publish time.
    """
    flows = windowed_flow_stream(messages, 120, delay).select("window", "dstIP")
    return busiest_destinations(flows, "window", top)


def land_batch(batch: DataFrame, number: int, table: str | None, dead_letters: str | None, ledger: str) -> None:
    """Write the messages of one micro-batch that no earlier one has written.

    Valid events go to ``table``, or rejected payloads under ``dead_letters``.
    ``ledger`` keeps ``message_id`` and publish day of each batch, and only the
    days of this batch are looked up. The batch's entry is written before its
    rows and holds their ProcessingTime, so a replay after a failure finds the
    rows that have reached the table, and appends just the others. Dead letters
    have a folder for each batch, which a replay replaces.
    """
    spark = batch.sparkSession
    # Leaving copies out first spreads the payloads over the cluster as well, and each is parsed once.
    parsed = parse_messages(dedup_messages(batch.select("message_id", "publish_time", "data")))
    if table:
        parsed = to_flows(valid(parsed)).withColumn("day", F.to_date("publishTime"))
    else:
        parsed = rejected(parsed).select("message_id", "data", "error", "stage", F.to_date("publish_time").alias("day"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days, stamp, fresh = on_days_of(parsed), None, parsed
        if _exists(spark, ledger):
            known = spark.read.schema(LEDGER).option("basePath", ledger).parquet(ledger)
            own = known.where(F.col("batch") == number).select("written").first()
            stamp = own and own.written
            earlier = known.where((F.col("batch") < number) & days).select("message_id", "day")
            fresh = parsed.join(earlier, ["message_id", "day"], "left_anti")
        replayed = stamp is not None
        if not replayed:
            stamp = datetime.now(timezone.utc).replace(tzinfo=None)
            entry = fresh.select("message_id", F.lit(stamp).cast("timestamp").alias("written"), "day", F.lit(number).alias("batch"))
            _overwrite(entry, ledger, "parquet", "batch", "day")
        if dead_letters:
            rejects = fresh.select("message_id", "data", "error", "stage", F.lit(number).alias("batch"))
            _overwrite(rejects, dead_letters, "parquet", "stage", "batch")
        if table:
            rows = fresh.withColumn("ProcessingTime", F.lit(stamp).cast("timestamp")).select(*RAW_LOG_COLUMNS, "day")
            if replayed:
                landed = spark.table(table).where(days & (F.col("ProcessingTime") == F.lit(stamp)))
                rows = rows.exceptAll(landed.select(*rows.columns))
            insert_day_partitioned(rows, table, tiebreak="publishTime")
    finally:
        parsed.unpersist()


LEDGER = "message_id string, written timestamp, batch long, day date"


def _exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def _overwrite(rows: DataFrame, path: str, kind: str, *columns: str) -> None:
    """Replace just the partitions that ``rows`` has."""
    writer = rows.write.format(kind).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).save(path)


def start_landing(
    messages: DataFrame, checkpoint: str, table: str | None = None, dead_letters: str | None = None, trigger=None
) -> StreamingQuery:
    """Land one output of a message stream: valid events in ``table``, or rejected payloads under ``dead_letters``.

    Checks that the table exists before starting and fails otherwise. Rows
    already in the table stay as they are, and batch jobs can go on appending
    to it.
    """
    spark = messages.sparkSession
    if (table is None) == (dead_letters is None):
        raise ValueError("give either a table or a folder for dead letters")
    if table and not spark.catalog.tableExists(table):
        raise ValueError(f"raw log table {table} does not exist; create it first")

    def write(batch: DataFrame, number: int) -> None:
        land_batch(batch, number, table, dead_letters, f"{checkpoint}-ledger")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_raw_append(messages: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append the raw rows of valid events to the existing table, once for each message."""
    return start_landing(messages, checkpoint, table=table, trigger=trigger)


def start_json_sink(df: DataFrame, path: str, checkpoint: str, trigger=None, partition_by=None) -> StreamingQuery:
    writer = (
        df.writeStream.format("json")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", EVENT_TIME_OUT)
        .option("ignoreNullFields", "false")
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_parquet_sink(df: DataFrame, path: str, checkpoint: str, trigger=None, partition_by=None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_feature_stream(
    messages: DataFrame,
    out: str,
    raw_table: str,
    *,
    seconds: int = 120,
    delay: str | int | float = 0,
    trigger: dict | None = None,
    spread: int | None = None,
    partitions: int | None = None,
) -> StreamRun:
    """Start the stream job's three queries over ``messages`` (a streaming
    DataFrame of envelopes). Outputs and checkpoints live under ``out``;
    restarting with the same ``out`` resumes from the checkpoints.
    ``spread`` is passed to :func:`spread_stream` for the features, while the
    other two spread their messages as they leave copies out; ``partitions``
    sets the state partitions (see :func:`state_partitions`)."""
    run = StreamRun()
    run.count_late_rows(messages.sparkSession)
    run.paths = {
        "features": f"{out}/aggregate",
        "dead_letters": f"{out}/badletters",
    }
    with state_partitions(messages.sparkSession, partitions):
        run.queries["raw"] = start_raw_append(messages, raw_table, f"{out}/_checkpoints/raw", trigger)
        run.queries["dead_letters"] = start_landing(
            messages, f"{out}/_checkpoints/dead_letters", dead_letters=run.paths["dead_letters"], trigger=trigger
        )
        run.queries["features"] = start_json_sink(
            feature_stream(spread_stream(messages, spread), seconds, delay),
            run.paths["features"], f"{out}/_checkpoints/features", trigger,
        )
    return run


def line_feature_stream(lines: DataFrame, seconds: int = 120, delay: str | int | float = 0) -> DataFrame:
    """The text job as a stream: valid lines, windows on the parsed endTime."""
    parsed = parse_lines(lines)
    flows = parsed.where(F.col("stage").isNull()).select(
        "subscriberId", "srcIP", "srcPort", "dstIP", "txBytes", "rxBytes",
        F.col("endTs").alias("endTime"),
        seconds_between(F.col("startTs"), F.col("endTs")).alias("duration"),
    ).withWatermark("endTime", _seconds(delay))
    return flow_features(flows, "endTime", seconds)


def line_dead_letter_stream(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines)
    return parsed.where(F.col("stage").isNotNull()).select("path", "line_no", "line", "stage", "error")


def start_line_dead_letters(lines: DataFrame, out: str, checkpoints: str, trigger=None) -> dict[str, StreamingQuery]:
    """Rejected lines under ``out/json`` and ``out/row``, as the text job lays
    them out: one exactly-once file sink per stage, each with its checkpoint."""
    dead = line_dead_letter_stream(lines)
    return {
        stage: start_json_sink(
            dead.where(F.col("stage") == stage).drop("stage"), f"{out}/{stage}", f"{checkpoints}/{stage}", trigger
        )
        for stage in ("json", "row")
    }


def scored_stream(features: DataFrame, model: VAEModel, threshold: float) -> DataFrame:
    """Score feature rows as they arrive and flag them against a given threshold.

    Stateless: each row is scored on its own, whatever the micro-batches.
    """
    return score(features, model).withColumn(
        "flag", flag_column(F.col("score"), F.lit(float(threshold)))
    )


def dedup_message_stream(messages: DataFrame, delay: str | int | float = "10 minutes") -> DataFrame:
    """One envelope per message id on a stream; state is kept for ``delay``
    behind the largest publish time seen. Payloads are not parsed."""
    return messages.withWatermark("publish_time", _seconds(delay)).dropDuplicatesWithinWatermark(["message_id"])


def run_flag_stream(features: DataFrame, model: VAEModel, threshold: float, out: str, trigger=None) -> StreamRun:
    """Score a stream of stored feature rows; write every scored row under
    ``out/scored`` and the flagged ones to the anomalies table under
    ``out/anomalies`` (outlier schema, partitioned by window day)."""
    from flowlens.plans.model import to_outliers

    run = StreamRun(paths={"scored": f"{out}/scored", "anomalies": f"{out}/anomalies"})
    scored = scored_stream(features, model, threshold)
    run.queries["scored"] = start_parquet_sink(
        scored.select("windowStart", "subscriberId", "dstIP", "score", "flag"),
        run.paths["scored"], f"{out}/_checkpoints/scored", trigger,
    )
    outliers = to_outliers(scored).where(
        F.col("ProcessingTime").isNotNull() & F.col("subscriberId").isNotNull() & F.col("dstIP").isNotNull()
    )
    run.queries["anomalies"] = start_parquet_sink(
        outliers, run.paths["anomalies"], f"{out}/_checkpoints/anomalies", trigger, partition_by=["day"]
    )
    return run


def run_detect_stream(
    messages: DataFrame, model: VAEModel, threshold: float, out: str, seconds: int = 120, delay=0, trigger=None
) -> StreamRun:
    """Near-real-time detection: 120 s message features, each closed window
    scored once when emitted and flagged against ``threshold``.

    Writes every scored window under ``out/scored`` and flagged windows to the
    anomalies table under ``out/anomalies``.
    """
    from flowlens.plans.model import to_outliers

    run = StreamRun(paths={"scored": f"{out}/scored", "anomalies": f"{out}/anomalies"})
    feats = feature_stream(spread_stream(messages), seconds, delay).withColumn(
        "ProcessingTime", F.date_format("ProcessingTime", "yyyy-MM-dd'T'HH:mm:ss")
    )
    scored = scored_stream(feats, model, threshold)
    with state_partitions(messages.sparkSession):
        run.queries["scored"] = start_parquet_sink(
            scored.select("windowStart", "subscriberId", "dstIP", "NumRecords", "score", "flag"),
            run.paths["scored"], f"{out}/_checkpoints/scored", trigger,
        )
        outliers = to_outliers(scored).where(F.col("dstIP").isNotNull())
        run.queries["anomalies"] = start_parquet_sink(
            outliers, run.paths["anomalies"], f"{out}/_checkpoints/anomalies", trigger, partition_by=["day"]
        )
    return run


def run_roundtrip(rows: DataFrame, out: str, trigger=None) -> StreamRun:
    """Publish raw log rows as envelopes to a message stream and read them back.

    Rows without byte counts are left out, since they are not valid events.
    The envelope's publish time is the row's publishTime.
    """
    from flowlens.plans.raw_log import encode_events_with_time

    spark = rows.sparkSession
    run = StreamRun(paths={"topic": f"{out}/topic", "parsed": f"{out}/parsed"})
    envelopes = encode_events_with_time(
        rows.where(F.col("txBytes").isNotNull() & F.col("rxBytes").isNotNull())
    )
    from flowlens.streaming.sources import read_message_stream, write_message_stream

    pub = write_message_stream(envelopes, run.paths["topic"], f"{out}/_checkpoints/publish", trigger)
    pub.processAllAvailable()
    run.queries["publish"] = pub
    back = read_message_stream(spark, run.paths["topic"])
    parsed = parse_messages(back).where(F.col("stage").isNull()).select(
        "subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
        F.col("startTs").alias("startTime"), F.col("endTs").alias("endTime"),
        "tcpFlag", "protocolName", "protocolNumber", "publishTime",
    )
    run.queries["parsed"] = start_parquet_sink(parsed, run.paths["parsed"], f"{out}/_checkpoints/parsed", trigger)
    return run


def run_synthetic_load(
    spark: SparkSession, generated: str, out: str, raw_table: str, trigger=None, files_per_batch: int = 1
) -> StreamRun:
    """Load-test the stream path: publish generated envelopes (landed under
    ``generated``) to a topic, run the stream job on the topic, wait for all
    input, and record events per second parsed and aggregated.

    Files are published one by one, which keeps their order; the stream job
    takes ``files_per_batch`` of them at a time."""
    from flowlens.streaming.sources import read_message_stream, write_message_stream

    topic = f"{out}/topic"
    pub = write_message_stream(read_message_stream(spark, generated, 1), topic, f"{out}/_checkpoints/publish", trigger)
    pub.processAllAvailable()
    pub.stop()
    events = spark.read.parquet(topic).count()
    started = time.monotonic()
    run = run_feature_stream(read_message_stream(spark, topic, files_per_batch), f"{out}/job", raw_table, trigger=trigger)
    run.process_all_available()
    run.stop()
    elapsed = time.monotonic() - started
    run.paths.update({"topic": topic, "features": f"{out}/job/aggregate", "metrics": f"{out}/metrics"})
    run.metrics = {
        "events": events,
        "seconds": elapsed,
        "events_per_second": events / elapsed if elapsed else None,
        "rows_dropped_by_watermark": run.rows_dropped_by_watermark(),
    }
    import json

    spark.createDataFrame([(json.dumps(run.metrics),)], "value string").coalesce(1).write.mode("overwrite").text(
        run.paths["metrics"]
    )
    return run


def publish_paced(
    spark: SparkSession, landed: str, topic: str, checkpoint: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Publish landed envelope files to ``topic`` one file per ``interval``.

    With files written by :func:`flowlens.plans.synthetic.write_paced`, each
    holding about the wanted number of sessions, this publishes that many
    sessions per interval, as a paced traffic generator would.
    """
    from flowlens.streaming.sources import read_message_stream, write_message_stream

    return write_message_stream(
        read_message_stream(spark, landed, max_files_per_trigger=1),
        topic,
        checkpoint,
        trigger={"processingTime": interval},
    )
