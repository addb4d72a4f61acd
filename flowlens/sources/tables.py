"""Parquet tables of a dataset folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.schemas import FEATURES, STORED_FEATURES
from flowlens.session import shared_dir

# The Avro file source by class name: it resolves wherever the Avro module is on
# the classpath, whether or not the short name "avro" is registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; column pruning and filters reach the scan."""
    return spread(spark.read.parquet(table_path(root, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it comes in fewer splits than cores.

    A table written as one large row group is read by one task, which would
    leave every per-row step (parsing, scoring) on one core. Large inputs
    come in many splits and pass through unchanged; only inputs with fewer
    splits than the default parallelism get a round-robin repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_avro_archive(spark: SparkSession, pattern: str) -> DataFrame:
    """Scan an Avro archive of message envelopes by file pattern (glob)."""
    return spark.read.format(AVRO_FORMAT).load(pattern)


def scan_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Scan landed text files of any size as ``(path, block, place, line)``.

    A large file is read by many tasks, each of which takes one ``block``;
    ``place`` orders the lines of a block. Store the scan, then let
    :func:`number_lines` turn both into line numbers. A line ends at a line
    feed, together with a carriage return just before it, and nowhere else.
    """
    line = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    return spark.read.option("lineSep", "\n").text(pattern).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
    )


def number_lines(stored: DataFrame) -> DataFrame:
    """Replace ``block`` and ``place`` of a stored scan by ``line_no``, counted from 1 in each file.

    Only one row a block is put in order: a block starts after the lines of all blocks before it.
    """
    blocks = stored.groupBy("path", "block").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    offsets = blocks.select("path", "block", (before - F.col("first") + 1).alias("offset"))
    others = [c for c in stored.columns if c not in ("path", "block", "place")]
    return stored.join(offsets, ["path", "block"]).select(
        "path", (F.col("place") + F.col("offset")).alias("line_no"), *others
    )


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Landed text files as ``(path, line_no, line)``, stored once in the shared folder."""
    store = shared_dir(spark, "lines")
    scan_lines(spark, pattern).write.parquet(store)
    return number_lines(spark.read.parquet(store))


def read_features(spark: SparkSession, pattern: str, stored: bool = False) -> DataFrame:
    """Load feature rows written as JSON lines, with the declared schema (no inference)."""
    schema = STORED_FEATURES if stored else FEATURES
    return spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(pattern)
