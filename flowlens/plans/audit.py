"""Audit of the raw log against the messages it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.messages import raw_log_rows, read_messages_table
from flowlens.plans.raw_log import IDENTITY_COLUMNS
from flowlens.session import job, shared_dir

#: Ranges of keys into which an hour of events is divided for comparison.
KEY_RANGES = 256


def differing_events(expected: DataFrame, found: DataFrame, ranges: int = KEY_RANGES) -> DataFrame:
    """Events whose number of rows differs, with both numbers, ``expected`` and ``found``.

    An event is all raw log columns but ProcessingTime, NULLs equal. Both
    sides are first summed up by hour and range of keys, as a count and a sum
    of row hashes. Only events of ranges whose sums differ are shuffled and
    compared, so auditing a sound log moves next to no data. Two different
    ranges have equal sums with a chance of one in 2^64.
    """
    sides = expected.select(*IDENTITY_COLUMNS, F.lit(1).alias("side")).unionByName(
        found.select(*IDENTITY_COLUMNS, F.lit(-1).alias("side"))
    )
    key = F.pmod(F.xxhash64("subscriberId", "dstIP", "startTime"), F.lit(ranges))
    # A missing publish time has an hour of its own, so that joins find it.
    hour = F.coalesce(F.floor(F.unix_seconds("publishTime") / F.lit(3600)), F.lit(-(2**40)))
    sides = sides.withColumn("hour", hour).withColumn("range", key)
    digest = F.xxhash64(*IDENTITY_COLUMNS).cast("decimal(20,0)")
    suspect = (
        sides.groupBy("hour", "range")
        .agg(F.sum("side").alias("rows"), F.sum(digest * F.col("side")).alias("digests"))
        .where("rows <> 0 OR digests <> 0")
    )
    return (
        sides.join(suspect, ["hour", "range"], "left_semi")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.count_if(F.col("side") == 1).alias("expected"), F.count_if(F.col("side") == -1).alias("found"))
        .where("expected <> found")
    )


@job
def raw_log_audit_job(spark: SparkSession, root: str, table: str, out: str | None = None) -> DataFrame:
    """List the events that raw log ``table`` lacks or holds too often, given the messages under ``root``.

    The rows that the messages should have given are written under ``out``
    first, since they are read twice and parsing them is the costly part.
    """
    out = out or shared_dir(spark, "raw_log_audit")
    rows = raw_log_rows(read_messages_table(spark, root))
    rows.select(*IDENTITY_COLUMNS).write.mode("overwrite").parquet(f"{out}/expected")
    return differing_events(spark.read.parquet(f"{out}/expected"), spark.table(table))
