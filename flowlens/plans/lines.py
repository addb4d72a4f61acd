"""The text backfill: landed JSON lines to 120 s features keyed on end time.

Lines have no envelope, so a ``publishTime`` key makes a line invalid. Every
line counts, identical lines at different positions included.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.times import EVENT_TIME_OUT, seconds_between
from flowlens.operators.features import flow_features
from flowlens.operators.flows import parse_lines, processing_time, rejected, valid
from flowlens.schemas import FEATURES
from flowlens.session import job, shared_dir
from flowlens.sources.tables import number_lines, read_table, scan_lines

LINE_FIELDS = [
    "subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
    "startTime", "endTime", "tcpFlag", "protocolName", "protocolNumber",
]


DEAD_LINE = "path string, line_no long, line string, error string"


def read_lines_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_lines").select("path", "line_no", "line")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed flow events: path, line_no, the 12 values, times parsed."""
    return _typed(parse_lines(lines))


def _typed(parsed: DataFrame) -> DataFrame:
    return valid(parsed).select(
        "path", "line_no",
        "subscriberId", "srcIP", "srcPort", "dstIP", "dstPort", "txBytes", "rxBytes",
        F.col("startTs").alias("startTime"), F.col("endTs").alias("endTime"),
        "tcpFlag", "protocolName", "protocolNumber",
    )


def line_dead_letters(lines: DataFrame) -> DataFrame:
    """Invalid lines unchanged, with stage ``json`` or ``row`` and the reason."""
    return _dead(parse_lines(lines))


def _dead(parsed: DataFrame) -> DataFrame:
    return rejected(parsed).select("path", "line_no", "line", "stage", "error")


def line_features(lines: DataFrame, seconds: int = 120) -> DataFrame:
    """Window features of valid lines, event time = parsed endTime."""
    return _features(parse_lines(lines), seconds)


def _features(parsed: DataFrame, seconds: int) -> DataFrame:
    flows = _typed(parsed).withColumn("duration", seconds_between(F.col("startTime"), F.col("endTime")))
    return flow_features(flows, "endTime", seconds)


@job
def parse_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed lines as typed flow events."""
    return typed_lines(read_lines_table(spark, root))


@job
def line_dead_letters_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write invalid landed lines under ``out/badletters/json`` and ``out/badletters/row``; return them read back."""
    out = out or shared_dir(spark, "line_dead_letters")
    write_line_dead_letters(line_dead_letters(read_lines_table(spark, root)), f"{out}/badletters")
    stages = [
        spark.read.text(f"{out}/badletters/{stage}").select(F.from_json("value", DEAD_LINE).alias("dead"), F.lit(stage).alias("stage"))
        for stage in ("json", "row")
    ]
    return stages[0].union(stages[1]).select("dead.path", "dead.line_no", "dead.line", "stage", "dead.error")


def write_features_json(features: DataFrame, path: str) -> None:
    """Features as JSON text, every key written, times with microseconds."""
    (
        features.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", EVENT_TIME_OUT)
        .json(path)
    )


def write_line_dead_letters(dead: DataFrame, out: str) -> None:
    """Rejected lines as text under ``out/json/`` and ``out/row/``.

    Rejects are a small share of the input, so they are kept in memory (or
    on local disk) for the two writes instead of parsing the input twice more.
    """
    dead = dead.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for stage in ("json", "row"):
            (
                dead.where(F.col("stage") == stage)
                .select(F.to_json(F.struct("path", "line_no", "line", "error")).alias("value"))
                .write.mode("overwrite")
                .text(f"{out}/{stage}")
            )
    finally:
        dead.unpersist()


@job
def text_backfill_job(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    now: datetime | None = None,
    seconds: int = 120,
) -> DataFrame:
    """Backfill 120 s features on endTime from landed lines, with dead letters.

    Writes ``aggregate/`` (features as JSON lines, ProcessingTime stamped after
    aggregation) and ``badletters/json``, ``badletters/row`` under ``out``,
    replacing what a previous run wrote there. Returns the features read back.
    """
    out = out or shared_dir(spark, "text_backfill")
    parsed = parse_lines(read_lines_table(spark, root))
    # Valid lines are not needed as text any more.
    parsed = parsed.withColumn("line", F.when(F.col("stage").isNotNull(), F.col("line")))
    write_backfill(_stored(parsed), out, now, seconds)
    schema = T.StructType(FEATURES.fields + [T.StructField("ProcessingTime", T.TimestampType())])
    return spark.read.schema(schema).option("timestampFormat", EVENT_TIME_OUT).json(f"{out}/aggregate")


def _stored(parsed: DataFrame) -> DataFrame:
    """Parsed lines written to the shared folder, so that several outputs share one parse."""
    store = shared_dir(parsed.sparkSession, "parsed_lines")
    parsed.write.parquet(store)
    return parsed.sparkSession.read.parquet(store)


def write_backfill(parsed: DataFrame, out: str, now: datetime | None = None, seconds: int = 120) -> None:
    """Write the features of valid lines under ``out/aggregate`` and rejected lines under ``out/badletters``."""
    features = _features(parsed, seconds).withColumn("ProcessingTime", processing_time(now))
    write_features_json(features, f"{out}/aggregate")
    write_line_dead_letters(_dead(parsed), f"{out}/badletters")


@job
def landed_files_job(
    spark: SparkSession, pattern: str, out: str | None = None, now: datetime | None = None, seconds: int = 120
) -> DataFrame:
    """Run the text backfill from landed files, given by path pattern.

    Files may be of any size: many tasks read a large one. Writes what
    :func:`text_backfill_job` writes. Returns every line with its file, its
    place there from 1 and the stage that rejected it, NULL if it is valid.
    """
    out = out or shared_dir(spark, "landed_files")
    parsed = number_lines(_stored(parse_lines(scan_lines(spark, pattern))))
    write_backfill(parsed, out, now, seconds)
    return parsed.select("path", "line_no", "line", "stage")
