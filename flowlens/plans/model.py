"""Scoring jobs: saved autoencoder versions applied to archived window features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import scoring
from flowlens.operators.vae import decode, encode, load_model, model_versions, score
from flowlens.plans.layout import write_day_partitioned
from flowlens.schemas import MODEL_INPUTS, OUTLIER_COLUMNS
from flowlens.session import job, shared_dir
from flowlens.sources.tables import read_table

KEYS = ["windowStart", "subscriberId", "dstIP"]
DEFAULT_VERSION = 2

# Reference SQL (DuckDB, tables as views under their names).
MODEL_INPUTS_SQL = """
SELECT windowStart::TIMESTAMP AS windowStart, subscriberId, dstIP,
       MinTxBytes::DOUBLE AS x1, MaxTxBytes::DOUBLE AS x2, AvgTxBytes AS x3,
       MinRxBytes::DOUBLE AS x4, MaxRxBytes::DOUBLE AS x5, AvgRxBytes AS x6,
       MinDuration AS x7, MaxDuration AS x8, AvgDuration AS x9
FROM window_features
"""


def read_window_features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_features")


def read_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vae_weights")


def model_inputs(features: DataFrame) -> DataFrame:
    """Row keys, then the nine statistics as doubles ``x1`` .. ``x9`` in model order."""
    return features.select(
        *KEYS, *[F.col(c).cast("double").alias(f"x{i + 1}") for i, c in enumerate(MODEL_INPUTS)]
    )


@job
def model_inputs_job(spark: SparkSession, root: str) -> DataFrame:
    return model_inputs(read_window_features(spark, root))


@job
def vae_encode_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Latent mean and log variance of each feature row under a saved version."""
    model = load_model(read_weights(spark, root), version)
    return encode(read_window_features(spark, root), model).select(*KEYS, "mean", "log_var")


@job
def vae_reconstruct_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Reconstruction of each row's nine inputs from its latent mean."""
    model = load_model(read_weights(spark, root), version)
    enc = encode(read_window_features(spark, root), model)
    return decode(enc, model, F.col("mean")).select(*KEYS, *[f"xh{k}" for k in range(1, 10)])


def scored_features(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    model = load_model(read_weights(spark, root), version)
    return score(read_window_features(spark, root), model)


@job
def vae_score_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Reconstruction error plus KL divergence per feature row."""
    return scored_features(spark, root, version).select(*KEYS, "injected", "mse", "kl", "score")


@job
def fit_threshold_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """mean + 3 sample standard deviations of the row scores."""
    return scoring.threshold_stats(scored_features(spark, root, version))


@job
def fit_threshold_literal_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """The literal rule: mean + 3 x mean."""
    return scoring.threshold_stats(scored_features(spark, root, version), spread="mean")


def flagged_features(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Scored rows flagged against the threshold fitted on the same rows.

    The threshold is one aggregate over all scores (partial per task, one row
    back to the driver); flagging is then a projection with it as a literal.
    """
    scored = scored_features(spark, root, version).select(
        *KEYS, *MODEL_INPUTS, "UniqueIPs", "UniquePorts", "NumRecords", "ProcessingTime",
        "injected", "mse", "kl", "score",
    )
    t = scoring.fit_threshold(scored)
    return scoring.flag(scored, t.threshold)


@job
def flag_rows_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return flagged_features(spark, root, version).select(*KEYS, "score", "flag")


@job
def flag_quality_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return scoring.confusion(flagged_features(spark, root, version))


@job
def window_loss_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return scoring.window_loss(scored_features(spark, root, version))


@job
def subscriber_anomaly_summary_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return scoring.subscriber_summary(flagged_features(spark, root, version))


@job
def window_anomaly_counts_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return scoring.window_counts(flagged_features(spark, root, version))


@job
def model_version_compare_job(spark: SparkSession, root: str) -> DataFrame:
    """Score, threshold and flag counts of every saved version on the same rows.

    Each version scores the rows; its threshold comes from a per-version
    aggregate joined back on ``model_version`` (one small row per version).
    """
    weights = read_weights(spark, root)
    features = read_window_features(spark, root)
    parts = []
    for v in model_versions(weights):
        s = score(features, load_model(weights, v)).select(
            F.lit(v).cast("long").alias("model_version"), "score", "injected"
        )
        parts.append(s)
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    stats = (
        scored.where(F.col("score").isNotNull())
        .groupBy("model_version")
        .agg(F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("_sd"))
        .select("model_version", "mean_score", (F.col("mean_score") + 3.0 * F.col("_sd")).alias("threshold"))
    )
    # One row per version (a handful, collected above), so broadcasting is
    # bounded; a shuffle join on two keys would send each version to one task.
    joined = scored.join(F.broadcast(stats), "model_version", "left").withColumn(
        "flag", scoring.flag_column(F.col("score"), F.col("threshold"))
    )
    return joined.groupBy("model_version").agg(
        F.count("score").alias("scored"),
        F.first("mean_score").alias("mean_score"),
        F.first("threshold").alias("threshold"),
        F.count(F.when(F.col("flag") == 1, 1)).alias("flagged"),
        F.count(F.when((F.col("flag") == 1) & (F.col("injected") == 1), 1)).alias("flagged_injected"),
    )


def to_outliers(flagged: DataFrame) -> DataFrame:
    """Flagged rows in the outlier table schema (plus ``day`` of the window).

    ``Records`` is NumRecords; Min and Max duration are truncated toward zero.
    """
    return flagged.where(F.col("flag") == 1).select(
        F.col("ProcessingTime").cast("string").alias("ProcessingTime"),
        "subscriberId", "dstIP", "UniqueIPs", "UniquePorts",
        F.col("NumRecords").alias("Records"),
        "MinTxBytes", "MaxTxBytes", "AvgTxBytes", "MinRxBytes", "MaxRxBytes", "AvgRxBytes",
        F.col("MinDuration").cast("long").alias("MinDuration"),
        F.col("MaxDuration").cast("long").alias("MaxDuration"),
        "AvgDuration",
        F.to_date("windowStart").alias("day"),
    )


def write_outliers(flagged: DataFrame, out: str) -> DataFrame:
    """Write flagged rows to the anomalies table under ``out``.

    Rows missing a field the table requires (ProcessingTime, subscriberId,
    dstIP) go to ``out/badletters`` instead. Returns the rows written to the table.
    """
    rows = to_outliers(flagged)
    required = (
        F.col("ProcessingTime").isNotNull() & F.col("subscriberId").isNotNull() & F.col("dstIP").isNotNull()
    )
    rows.where(~required).select(
        F.to_json(F.struct(*OUTLIER_COLUMNS)).alias("value")
    ).write.mode("overwrite").text(f"{out}/badletters")
    write_day_partitioned(rows.where(required), f"{out}/anomalies", tiebreak="ProcessingTime", whole=True)
    # Read by the declared schema: there may be no flagged row, and so no file.
    schema = rows.schema
    return flagged.sparkSession.read.schema(schema).parquet(f"{out}/anomalies").select(*OUTLIER_COLUMNS)


@job
def outlier_table_load_job(
    spark: SparkSession, root: str, version: int = DEFAULT_VERSION, out: str | None = None
) -> DataFrame:
    """Score with a saved version, keep rows above the fitted threshold, load them
    into the day-partitioned anomalies table in the outlier schema."""
    out = out or shared_dir(spark, "outliers")
    return write_outliers(flagged_features(spark, root, version), out)


def drift_by_day(flagged: DataFrame) -> DataFrame:
    """Per UTC day of the window: rows, scored rows, mean score and the share
    of rows flagged, to see when a saved model drifts from the traffic."""
    return flagged.groupBy(F.to_date("windowStart").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
        (F.sum("flag") / F.count(F.lit(1))).alias("flagged_share"),
    )


@job
def model_drift_report_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Daily score level and flagged share under a saved model and its fitted threshold."""
    return drift_by_day(flagged_features(spark, root, version))
