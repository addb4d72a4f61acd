"""The day-partitioned feature store: checks, dedup, layout, upserts and day backfills.

The store holds feature rows with the text stamp of the run that wrote them
(``ProcessingTime``) and an optional label (``injected``), partitioned by the
UTC day of ``windowStart`` and clustered on ``dstIP, subscriberId``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.times import stamp_text
from flowlens.plans.layout import create_day_table, insert_day_partitioned, on_days_of, write_day_partitioned
from flowlens.operators.features import window_features, with_window
from flowlens.plans.messages import message_features, read_messages_table
from flowlens.plans.monitoring import with_watermark_of_arrival
from flowlens.plans.raw_log import read_raw_log
from flowlens.schemas import FEATURE_COLUMNS, MODEL_INPUTS, STORED_FEATURE_COLUMNS, STORED_FEATURES
from flowlens.session import ensure_checkpoint_dir, job, shared_dir
from flowlens.sources.tables import read_table

MERGE_KEY = ("windowStart", "subscriberId", "dstIP")

# Reference SQL (DuckDB, tables as views under their names).
FEATURE_QUARANTINE_SQL = """
SELECT windowStart::TIMESTAMP AS windowStart, subscriberId, dstIP, reason
FROM (
  SELECT *, CASE
    WHEN coalesce(epoch_us(windowEnd) - epoch_us(windowStart) <> 60000000
                  OR epoch_us(windowStart) % 60000000 <> 0, true) THEN 'window'
    WHEN coalesce(NumRecords < 1 OR UniqueIPs < 1 OR UniqueIPs > NumRecords
                  OR UniquePorts < 1 OR UniquePorts > NumRecords, true) THEN 'counts'
    WHEN dstIP IS NULL OR MinTxBytes IS NULL OR MaxTxBytes IS NULL OR AvgTxBytes IS NULL
      OR MinRxBytes IS NULL OR MaxRxBytes IS NULL OR AvgRxBytes IS NULL
      OR MinDuration IS NULL OR MaxDuration IS NULL OR AvgDuration IS NULL THEN 'missing'
    WHEN (MinTxBytes - AvgTxBytes) > 1e-9 * greatest(abs(MinTxBytes), abs(AvgTxBytes))
      OR (AvgTxBytes - MaxTxBytes) > 1e-9 * greatest(abs(AvgTxBytes), abs(MaxTxBytes))
      OR (MinRxBytes - AvgRxBytes) > 1e-9 * greatest(abs(MinRxBytes), abs(AvgRxBytes))
      OR (AvgRxBytes - MaxRxBytes) > 1e-9 * greatest(abs(AvgRxBytes), abs(MaxRxBytes))
      OR (MinDuration - AvgDuration) > 1e-9 * greatest(abs(MinDuration), abs(AvgDuration))
      OR (AvgDuration - MaxDuration) > 1e-9 * greatest(abs(AvgDuration), abs(MaxDuration)) THEN 'order'
    WHEN MinTxBytes < 0 OR MaxTxBytes < 0 OR AvgTxBytes < 0
      OR MinRxBytes < 0 OR MaxRxBytes < 0 OR AvgRxBytes < 0 THEN 'negative'
  END AS reason
  FROM window_features
) WHERE reason IS NOT NULL
"""

DAY_PARTITIONED_FEATURES_SQL = """
SELECT windowStart::TIMESTAMP AS windowStart, windowEnd::TIMESTAMP AS windowEnd, subscriberId, dstIP,
       UniqueIPs, UniquePorts, NumRecords, MinTxBytes, MaxTxBytes, AvgTxBytes, MinRxBytes, MaxRxBytes, AvgRxBytes,
       MinDuration, MaxDuration, AvgDuration, ProcessingTime, injected,
       CAST(windowStart::TIMESTAMP AS DATE) AS day
FROM window_features
"""

FEATURE_DEDUP_SQL = """
SELECT DISTINCT windowStart::TIMESTAMP AS windowStart, windowEnd::TIMESTAMP AS windowEnd, subscriberId, dstIP,
       UniqueIPs, UniquePorts, NumRecords, MinTxBytes, MaxTxBytes, AvgTxBytes, MinRxBytes, MaxRxBytes, AvgRxBytes,
       MinDuration, MaxDuration, AvgDuration, ProcessingTime, injected
FROM window_features
"""
BYTE_STATS = ["MinTxBytes", "MaxTxBytes", "AvgTxBytes", "MinRxBytes", "MaxRxBytes", "AvgRxBytes"]


def read_window_features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_features")


def dedup_features(features: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULLs equal); rows that differ anywhere stay."""
    return features.distinct()


@job
def feature_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_features(read_window_features(spark, root))


def _gt_rel(a: Column, b: Column, rel: float = 1e-9) -> Column:
    """``a > b`` by more than ``rel`` relative to the larger magnitude."""
    return (a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))


def feature_reason(seconds: int = 60) -> Column:
    """The first feature-schema invariant a row breaks, or NULL.

    ``window``: bounds not ``seconds`` apart or start not on a whole minute;
    ``counts``: no records, or a distinct count outside 1..NumRecords;
    ``missing``: no dstIP or a null statistic; ``order``: Min > Avg or
    Avg > Max beyond 1e-9 relative; ``negative``: a byte statistic below 0.
    """
    start_us, end_us = F.unix_micros("windowStart"), F.unix_micros("windowEnd")
    window_bad = F.coalesce(
        ((end_us - start_us) != F.lit(seconds * 1_000_000)) | ((start_us % F.lit(60_000_000)) != 0),
        F.lit(True),
    )
    n = F.col("NumRecords")
    counts_bad = F.coalesce(
        (n < 1)
        | (F.col("UniqueIPs") < 1) | (F.col("UniqueIPs") > n)
        | (F.col("UniquePorts") < 1) | (F.col("UniquePorts") > n),
        F.lit(True),
    )
    missing = F.col("dstIP").isNull()
    for c in MODEL_INPUTS:
        missing = missing | F.col(c).isNull()
    order = F.lit(False)
    for stat in ("TxBytes", "RxBytes", "Duration"):
        mn, av, mx = F.col(f"Min{stat}"), F.col(f"Avg{stat}"), F.col(f"Max{stat}")
        order = order | _gt_rel(mn, av) | _gt_rel(av, mx)
    negative = F.lit(False)
    for c in BYTE_STATS:
        negative = negative | (F.col(c) < 0)
    return (
        F.when(window_bad, "window")
        .when(counts_bad, "counts")
        .when(missing, "missing")
        .when(order, "order")
        .when(negative, "negative")
    )


@job
def feature_quarantine_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split archived features into clean and quarantined rows, written apart.

    Returns the quarantined rows' keys and the first broken rule.
    """
    out = out or shared_dir(spark, "feature_quarantine")
    tagged = read_window_features(spark, root).withColumn("reason", feature_reason())
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine").select("windowStart", "subscriberId", "dstIP", "reason")


def with_day(features: DataFrame) -> DataFrame:
    return features.withColumn("day", F.to_date("windowStart"))


@job
def day_partitioned_features_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lay out the archived features by window day, clustered; return them read back."""
    out = out or shared_dir(spark, "features")
    write_day_partitioned(with_day(read_window_features(spark, root)), out, tiebreak="windowEnd")
    return spark.read.parquet(out).select(*STORED_FEATURE_COLUMNS, "day")


def create_feature_table(spark: SparkSession, name: str, location: str) -> None:
    create_day_table(spark, name, STORED_FEATURES, location)


def new_store_rows(spark: SparkSession, root: str, run_time: datetime) -> DataFrame:
    """Fresh 60 s features from messages in store form: the run's text stamp, no label."""
    return message_features(read_messages_table(spark, root), 60).select(
        *[c for c in STORED_FEATURE_COLUMNS if c not in ("ProcessingTime", "injected")],
        stamp_text(F.lit(run_time).cast("timestamp")).alias("ProcessingTime"),
        F.lit(None).cast("int").alias("injected"),
    )


def upsert_features(new_rows: DataFrame, table: str) -> None:
    """Merge ``new_rows`` into the store ``table`` on (windowStart, subscriberId, dstIP).

    Only the days that have new rows are read and rewritten: their old rows
    whose key has no new row are kept, the rest replaced, and each such day is
    overwritten whole (dynamic partition overwrite), so other days are never
    touched and a day is either old or new. The merged days are checkpointed
    to the shared folder first, since a table cannot be overwritten while the
    same query reads it. Keys compare NULLs as equal.
    """
    spark = new_rows.sparkSession
    ensure_checkpoint_dir(spark)
    # The new rows are fixed once in the shared folder: the day check and the
    # merge below both read them, and recomputing features twice would cost more.
    fresh = with_day(new_rows).select(*STORED_FEATURE_COLUMNS, "day").checkpoint(eager=True)
    old = spark.table(table).where(on_days_of(fresh))
    keys = fresh.select(*[F.col(k).alias(f"_k_{k}") for k in MERGE_KEY], F.col("day").alias("_k_day"))
    cond = [old["day"] == keys["_k_day"]] + [old[k].eqNullSafe(keys[f"_k_{k}"]) for k in MERGE_KEY]
    kept = old.join(keys, cond, "left_anti").select(*STORED_FEATURE_COLUMNS, "day")
    merged = kept.unionByName(fresh).checkpoint(eager=True)
    insert_day_partitioned(merged, table, tiebreak="windowEnd", overwrite=True)


def replace_days(new_rows: DataFrame, table: str, first_day: date, last_day: date) -> None:
    """Replace the days ``first_day`` .. ``last_day`` of the store with ``new_rows``.

    New rows outside the range are ignored. The new rows are worked out and
    stored before the table is touched; then the days that have any are
    overwritten in one commit, and those left without rows are emptied. So a
    run that stops at any point leaves each day either old or new.
    """
    spark = new_rows.sparkSession
    ensure_checkpoint_dir(spark)
    inside = F.col("day").between(F.lit(first_day), F.lit(last_day))
    fresh = with_day(new_rows).where(inside).select(*STORED_FEATURE_COLUMNS, "day").checkpoint(eager=True)
    insert_day_partitioned(fresh, table, tiebreak="windowEnd", overwrite=True)
    filled = {r.day for r in fresh.select("day").distinct().collect()}
    stale = {r.day for r in spark.table(table).where(inside).select("day").distinct().collect()} - filled
    # Overwriting a partition with no rows removes its files; dropping it would keep them.
    fields = [f for f in spark.table(table).schema if f.name != "day"]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    for day in sorted(stale):
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (day = DATE'{day.isoformat()}') "
            f"SELECT {nothing} WHERE false"
        )


def load_store(features: DataFrame, table: str) -> None:
    """Append feature rows (store columns) to the store table, by window day."""
    insert_day_partitioned(with_day(features.select(*STORED_FEATURE_COLUMNS)), table, tiebreak="windowEnd")


@job
def feature_table_upsert_job(spark: SparkSession, root: str, table: str, run_time: datetime) -> DataFrame:
    """Upsert fresh 60 s message features into the store ``table``; return the store."""
    upsert_features(new_store_rows(spark, root, run_time), table)
    return spark.table(table).select(*STORED_FEATURE_COLUMNS)


def late_repairs(raw: DataFrame, seconds: int = 120, delay_seconds: int = 0, batch: str = "30 minutes") -> DataFrame:
    """Features of the groups from which a stream dropped late rows, over all of their rows.

    ``StreamRecords`` counts the rows that the stream did not drop. The rows'
    arrival is replayed as in :func:`flowlens.plans.monitoring.late_drops`. The
    late rows decide which windows are aggregated at all.
    """
    arrived = with_watermark_of_arrival(raw, delay_seconds, batch)
    rows = with_window(arrived, "publishTime", seconds)
    rows = rows.withColumn("late", F.coalesce(F.unix_micros("window.end") <= F.col("mark"), F.lit(False)))
    kept = F.count(F.when(~F.col("late"), 1)).alias("StreamRecords")
    found = window_features(rows, [kept]).where(F.col("StreamRecords") < F.col("NumRecords"))
    return found.select(*FEATURE_COLUMNS[:4], "StreamRecords", *FEATURE_COLUMNS[4:])


@job
def late_window_repair_job(
    spark: SparkSession, root: str, table: str, run_time: datetime, seconds: int = 120, delay_seconds: int = 0
) -> DataFrame:
    """Repair the features in ``table`` from which the stream dropped late rows; return the repaired rows.

    The table holds what the stream stored. Only rows that differ from the
    recomputed ones are replaced, or added where the stream had dropped a whole
    group, so a second run writes nothing.
    """
    ensure_checkpoint_dir(spark)
    repairs = late_repairs(read_raw_log(spark, root), seconds, delay_seconds).checkpoint(eager=True)
    stored = spark.table(table).where(on_days_of(with_day(repairs)))
    same = [repairs[c].eqNullSafe(stored[c]) for c in FEATURE_COLUMNS]
    changed = repairs.join(stored, same, "left_anti").select(
        *FEATURE_COLUMNS,
        stamp_text(F.lit(run_time).cast("timestamp")).alias("ProcessingTime"),
        F.lit(None).cast("int").alias("injected"),
    )
    changed = changed.checkpoint(eager=True)
    if not changed.isEmpty():
        upsert_features(changed, table)
    return repairs


@job
def features_day_backfill_job(
    spark: SparkSession, root: str, table: str, first_day: date, last_day: date, run_time: datetime
) -> DataFrame:
    """Recompute 60 s features from messages for ``first_day`` .. ``last_day`` and
    overwrite only those days of the store ``table``; return the store."""
    replace_days(new_store_rows(spark, root, run_time), table, first_day, last_day)
    return spark.table(table).select(*STORED_FEATURE_COLUMNS)


def input_ranges(features: DataFrame) -> DataFrame:
    """The smallest and largest value of each model input: ``input, low, high``, one row each."""
    pairs = [
        F.struct(F.lit(c).alias("input"), F.min(c).cast("double").alias("low"), F.max(c).cast("double").alias("high"))
        for c in MODEL_INPUTS
    ]
    return features.agg(F.array(*pairs).alias("ranges")).select(F.inline("ranges"))


def normalize(features: DataFrame, ranges: DataFrame) -> DataFrame:
    """Row keys, label and the model inputs as ``s1`` .. ``s9``, each scaled by its range to 0 to 1.

    ``ranges`` are those of :func:`input_ranges`, one row for each input. An
    input that has only one value becomes 0.
    """
    found = {r.input: r for r in ranges.collect()}
    scaled = []
    for i, c in enumerate(MODEL_INPUTS):
        low, high = F.lit(found[c].low).cast("double"), F.lit(found[c].high).cast("double")
        value = F.when(high == low, 0.0).otherwise((F.col(c).cast("double") - low) / F.nullif(high - low, F.lit(0.0)))
        scaled.append(value.alias(f"s{i + 1}"))
    return features.select(*MERGE_KEY, "injected", *scaled)


@job
def feature_normalization_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scale the model inputs of the distinct, clean archived features to 0 to 1.

    The ranges are saved under ``out/ranges``, where scoring jobs can read them
    and pass them to :func:`normalize`.
    """
    out = out or shared_dir(spark, "feature_normalization")
    clean = read_window_features(spark, root).select(*STORED_FEATURE_COLUMNS).where(feature_reason().isNull())
    input_ranges(clean).write.mode("overwrite").parquet(f"{out}/ranges")
    return normalize(dedup_features(clean), spark.read.parquet(f"{out}/ranges"))
