"""Jobs over message envelopes (``flow_messages``): parse, reject, shape, aggregate.

Every job counts a message id once: a redelivered message repeats the whole
envelope. The id dedup runs after parsing and projection, so the shuffle on
``message_id`` carries only the columns the job needs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.features import flow_features
from flowlens.operators.flows import (
    dedup_messages,
    parse_messages,
    rejected,
    to_flows,
    to_raw_log,
    valid,
)
from flowlens.plans.layout import insert_day_partitioned
from flowlens.schemas import EVENT_KEYS, RAW_LOG_COLUMNS
from flowlens.session import job, shared_dir
from flowlens.sources.tables import read_table

ENVELOPE_COLUMNS = ("message_id", "publish_time", "data")

# Reference SQL (DuckDB, tables as views under their names).
MESSAGE_DEDUP_SQL = """
SELECT DISTINCT message_id, publish_time::TIMESTAMP AS publish_time, ordering_key, data FROM flow_messages
"""


def read_messages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_messages").select(*ENVELOPE_COLUMNS)


def valid_events(messages: DataFrame) -> DataFrame:
    """One row per valid distinct message id: id, the 12 fields as sent, publishTime."""
    out = valid(parse_messages(messages)).select(
        "message_id", *EVENT_KEYS, F.col("publish_time").alias("publishTime")
    )
    return dedup_messages(out)


def dead_letters(messages: DataFrame) -> DataFrame:
    """One row per invalid distinct message id: the payload unchanged, stage and error."""
    out = rejected(parse_messages(messages)).select("message_id", "data", "stage", "error")
    return dedup_messages(out)


def flow_rows(messages: DataFrame) -> DataFrame:
    """Wide flow rows of valid distinct messages (see :func:`to_flows`)."""
    return dedup_messages(to_flows(valid(parse_messages(messages))))


def message_features(messages: DataFrame, seconds: int) -> DataFrame:
    """Window features of valid distinct messages, windowed on full-precision publish time."""
    flows = to_flows(valid(parse_messages(messages))).select(
        "message_id", "eventTime", "subscriberId", "dstIP", "srcIP", "srcPort",
        "txBytes", "rxBytes", "duration",
    )
    return flow_features(dedup_messages(flows), "eventTime", seconds)


# ---- jobs over a dataset folder ------------------------------------------------


@job
def parse_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid message events: message_id, the 12 fields exactly as sent, publishTime."""
    return valid_events(read_messages_table(spark, root))


@job
def message_dead_letters_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write invalid message payloads, unchanged, under ``out/badletters`` by the stage
    that rejected them; return them read back."""

    out = out or shared_dir(spark, "message_dead_letters")
    dead = dead_letters(read_messages_table(spark, root))
    write_dead_letters(dead, f"{out}/badletters")
    return spark.read.schema(dead.schema).parquet(f"{out}/badletters").select(*dead.columns)


@job
def flow_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid message events as wide flow rows with typed times and duration."""
    return flow_rows(read_messages_table(spark, root))


@job
def message_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """One envelope per message id; payloads are not parsed."""
    msgs = read_table(spark, root, "flow_messages").select(
        "message_id", "publish_time", "ordering_key", "data"
    )
    return dedup_messages(msgs)


@job
def features_60s_job(spark: SparkSession, root: str) -> DataFrame:
    """Twelve features per 60 s window, subscriber and destination, on publish time."""
    return message_features(read_messages_table(spark, root), 60)


@job
def features_120s_job(spark: SparkSession, root: str) -> DataFrame:
    """The same features over the stream job's 120 s windows, in batch."""
    return message_features(read_messages_table(spark, root), 120)


def raw_log_rows(messages: DataFrame, now: datetime | None = None) -> DataFrame:
    """Raw log rows (15 columns, table order) of valid distinct messages."""
    return to_raw_log(flow_rows(messages), now)


def append_raw_log(rows: DataFrame, table: str) -> DataFrame:
    """Append raw log rows to the existing day-partitioned table ``table``.

    Fails before writing when the table is missing. Rows without a
    subscriberId, which the table requires, are not written; they are
    returned as dead letters ``(row, stage, error)`` for the caller to keep.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"raw log table {table} does not exist; create it first")
    required = F.col("subscriberId").isNotNull()
    good = rows.where(required).withColumn("day", F.to_date("publishTime"))
    insert_day_partitioned(good, table, tiebreak="publishTime")
    return rows.where(~required).select(
        F.to_json(F.struct(*RAW_LOG_COLUMNS)).alias("row"),
        F.lit("row").alias("stage"),
        F.lit("subscriberId is required").alias("error"),
    )


@job
def raw_log_load_job(
    spark: SparkSession, root: str, table: str, now: datetime | None = None, out: str | None = None
) -> DataFrame:
    """Append each valid message event, shaped as a raw log row, to ``table``.

    Rows that the table does not accept are written under ``out/badletters``.
    Returns the rows this run appended, read back from the table. The run's
    ProcessingTime is fixed once on the driver so it is one value for the run.
    """
    stamp = now or datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    rows = raw_log_rows(read_messages_table(spark, root), stamp)
    write_dead_letters(append_raw_log(rows, table), f"{out or shared_dir(spark, 'raw_log_load')}/badletters")
    return spark.table(table).where(F.col("ProcessingTime") == F.lit(stamp)).select(*RAW_LOG_COLUMNS)


@job
def dead_letter_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per publish hour and stage, beside all messages of that hour."""
    parsed = parse_messages(read_messages_table(spark, root)).select(
        "message_id", "publish_time", "stage"
    )
    hourly = (
        dedup_messages(parsed)
        .groupBy(F.date_trunc("hour", "publish_time").alias("hourStart"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count(F.when(F.col("stage") == "json", 1)).alias("json"),
            F.count(F.when(F.col("stage") == "row", 1)).alias("row"),
        )
    )
    long = hourly.select(
        "hourStart", "total",
        F.explode(F.array(
            F.struct(F.lit("json").alias("stage"), F.col("json").alias("rejected")),
            F.struct(F.lit("row").alias("stage"), F.col("row").alias("rejected")),
        )).alias("s"),
    )
    return long.select("hourStart", "s.stage", "s.rejected", "total").where(F.col("rejected") > 0)


def stage_counts(parsed: DataFrame, key: str | None) -> DataFrame:
    """Input, distinct, valid and rejected counts of parsed records, as one row.

    With a ``key``, copies sharing it count once: rows are first grouped by
    key (a balanced shuffle, keys being near-unique), then summed. The stage
    is carried as a small integer so both aggregates stay hash-based.
    """
    code = F.when(F.col("stage").isNull(), 0).when(F.col("stage") == "json", 1).otherwise(2)
    if key:
        per_key = parsed.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.max(code).alias("code"))
    else:
        per_key = parsed.select(F.lit(1).cast("long").alias("copies"), code.alias("code"))
    return per_key.agg(
        F.sum("copies").cast("long").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("code") == 0, 1)).alias("valid_rows"),
        F.count(F.when(F.col("code") == 1, 1)).alias("json_rows"),
        F.count(F.when(F.col("code") == 2, 1)).alias("row_rows"),
    )


@job
def validation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Input, distinct, valid and rejected counts per source: messages and landed lines."""
    from flowlens.operators.flows import parse_lines

    msgs = parse_messages(read_messages_table(spark, root)).select("message_id", "stage")
    lines = parse_lines(read_table(spark, root, "flow_lines").select("line")).select("stage")
    m = stage_counts(msgs, "message_id").select(F.lit("messages").alias("source"), "*")
    ln = stage_counts(lines, None).select(F.lit("lines").alias("source"), "*")
    return m.unionByName(ln)


# ---- message archive and the Avro backfill -------------------------------------


def archive_messages(messages: DataFrame, out: str, whole: bool = False) -> None:
    """Write envelopes ``(message_id, data, publish_time)`` as Avro files under
    one folder per UTC publish hour, each message id once.

    Reruns replace only the hours they write (dynamic partition overwrite);
    with ``whole`` the messages are the complete archive, and other hours go.
    """
    from flowlens.sources.tables import AVRO_FORMAT

    rows = dedup_messages(messages.select("message_id", "data", "publish_time")).withColumn(
        "publish_hour", F.date_format("publish_time", "yyyy-MM-dd'T'HH")
    )
    # Rebalance on the hour: few files per hour, and adaptive execution splits
    # an hour too large for one task rather than funnelling it.
    (
        rows.hint("rebalance", "publish_hour")
        .write.format(AVRO_FORMAT)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("publish_hour")
        .save(out)
    )


@job
def message_archive_write_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive message envelopes as Avro by publish hour; return the archive read
    back by file pattern."""
    from flowlens.sources.tables import read_avro_archive

    out = out or shared_dir(spark, "message_archive")
    archive_messages(read_table(spark, root, "flow_messages"), out)
    return read_avro_archive(spark, f"{out}/*/*.avro").select("message_id", "data", "publish_time")


def write_dead_letters(dead: DataFrame, out: str) -> None:
    """Rejected payloads as Parquet under ``out``, one folder per stage."""
    dead.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("stage").parquet(out)


@job
def avro_backfill_job(
    spark: SparkSession, root: str, out: str | None = None, now: datetime | None = None, seconds: int = 60
) -> DataFrame:
    """Backfill 60 s features from an Avro archive of envelopes.

    Archives ``flow_messages`` as Avro, reads the archive back by file
    pattern, writes features as JSON lines with one folder per windowStart
    (ProcessingTime stamped after aggregation) and the rejected payloads under
    ``badletters/`` by stage. Returns the features read back.
    """
    from pyspark.sql import types as T

    from flowlens.operators.flows import processing_time
    from flowlens.schemas import FEATURES
    from flowlens.sources.tables import read_avro_archive

    out = out or shared_dir(spark, "avro_backfill")
    archive_messages(read_table(spark, root, "flow_messages"), f"{out}/archive", whole=True)
    envelopes = read_avro_archive(spark, f"{out}/archive/*/*.avro")
    features = message_features(envelopes, seconds).withColumn("ProcessingTime", processing_time(now))
    keyed = features.withColumn("window", F.date_format("windowStart", "yyyyMMdd'T'HHmmss"))
    # Rebalance on the window: normally one file set per window, and adaptive
    # execution splits a window too large for one task instead of funnelling it.
    (
        keyed.hint("rebalance", "window")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .partitionBy("window")
        .json(f"{out}/aggregate")
    )
    write_dead_letters(dead_letters(envelopes), f"{out}/badletters")
    schema = T.StructType(FEATURES.fields + [T.StructField("ProcessingTime", T.TimestampType())])
    back = spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(f"{out}/aggregate")
    return back.select(*[f.name for f in schema.fields])
