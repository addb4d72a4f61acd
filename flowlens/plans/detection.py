"""Training and detection jobs: fit the autoencoder, score, threshold, flag, store."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import scoring
from flowlens.operators.features import window_features, with_window
from flowlens.operators.training import FitResult, fit_vae
from flowlens.operators.vae import VAEModel, load_model, model_rows, model_versions, score
from flowlens.plans.messages import avro_backfill_job
from flowlens.plans.model import (
    DEFAULT_VERSION,
    KEYS,
    read_weights,
    read_window_features,
    scored_features,
    write_outliers,
)
from flowlens.plans.raw_log import read_raw_log
from flowlens.schemas import MODEL_INPUTS, WEIGHTS
from flowlens.session import job, shared_dir
from flowlens.sources.tables import read_features

DEFAULT_EPOCHS = 20
TRAINED_VERSION = 1


def save_artifact(spark: SparkSession, fit: FitResult, out: str, threshold: float | None = None) -> None:
    """Save the model in the weights-table layout (Parquet) and its metadata
    (input scaling, threshold, loss history) as JSON next to it."""
    model_rows(spark, fit.model, TRAINED_VERSION).coalesce(1).write.mode("overwrite").parquet(f"{out}/weights")
    meta = {
        "inputs": MODEL_INPUTS,
        "scale": [float(s) for s in fit.scale],
        "threshold": threshold,
        "history": [{"epoch": e, "loss": loss} for e, loss in fit.history],
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out}/metadata"
    )


@job
def vae_fit_job(
    spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS, partitions: int | None = None, seed: int = 7,
    out: str | None = None,
) -> DataFrame:
    """Train on the archived window features; save the model; return (epoch, loss)."""
    out = out or shared_dir(spark, "vae_fit")
    fit = fit_vae(read_window_features(spark, root), epochs=epochs, partitions=partitions, seed=seed)
    save_artifact(spark, fit, out)
    return spark.createDataFrame([(int(e), float(l)) for e, l in fit.history], "epoch int, loss double")


@job
def detect_anomalies_job(
    spark: SparkSession, root: str, epochs: int = DEFAULT_EPOCHS, partitions: int | None = None, seed: int = 7,
    out: str | None = None,
) -> DataFrame:
    """Train, score every row, fit mean + 3 sd, flag, and load flagged rows
    into the day-partitioned anomalies table (outlier schema).

    Returns one row per input row: keys, score, threshold and flag.
    """
    out = out or shared_dir(spark, "detect")
    features = read_window_features(spark, root)
    fit = fit_vae(features, epochs=epochs, partitions=partitions, seed=seed)
    scored = score(features, fit.model)
    t = scoring.fit_threshold(scored)
    save_artifact(spark, fit, f"{out}/model", t.threshold)
    flagged = scoring.flag(scored, t.threshold)
    write_outliers(flagged, out)
    return flagged.select(*KEYS, "score", F.lit(t.threshold).cast("double").alias("threshold"), "flag")


PROMOTION = "promoted_at timestamp, model_version long, threshold double"


def save_version(spark: SparkSession, store: str, model: VAEModel, version: int) -> None:
    """Save a model under ``store/weights``, in the layout of the weights table. Other versions stay as they are."""
    rows = model_rows(spark, model, version).coalesce(1).write.mode("overwrite")
    rows.option("partitionOverwriteMode", "dynamic").partitionBy("model_version").parquet(f"{store}/weights")


def promote(spark: SparkSession, store: str, version: int, threshold: float | None) -> None:
    """Record the version that scoring jobs are to use from now on, with its threshold."""
    row = [(datetime.now(timezone.utc).replace(tzinfo=None), version, threshold)]
    spark.createDataFrame(row, PROMOTION).coalesce(1).write.mode("append").parquet(f"{store}/promotions")


def promoted_model(spark: SparkSession, store: str) -> tuple[int, VAEModel, float | None]:
    """The version promoted last, its model and its threshold."""
    promotions = spark.read.schema(PROMOTION).parquet(f"{store}/promotions")
    last = promotions.orderBy(F.desc("promoted_at")).first()
    weights = spark.read.schema(WEIGHTS).parquet(f"{store}/weights")
    return last.model_version, load_model(weights, last.model_version), last.threshold


@job
def model_retrain_job(
    spark: SparkSession, root: str, since: datetime = datetime(2025, 6, 3), epochs: int = DEFAULT_EPOCHS,
    partitions: int | None = None, seed: int = 7, store: str | None = None,
) -> DataFrame:
    """Train a new model version for drifted traffic and promote it if it fits new traffic better.

    The new version learns from the complete feature rows before ``since`` and
    is compared with the latest saved version on the normal rows from then on:
    the lower mean score wins, and the current version stays on a tie. Both are
    saved in ``store``, with the winner's threshold over all feature rows;
    :func:`promoted_model` gives it to scoring jobs.
    """
    store = store or shared_dir(spark, "models")
    features, weights = read_window_features(spark, root), read_weights(spark, root)
    complete = features.dropna(subset=MODEL_INPUTS)
    fit = fit_vae(complete.where(F.col("windowStart") < F.lit(since)), epochs=epochs, partitions=partitions, seed=seed)
    saved = {version: load_model(weights, version) for version in model_versions(weights)}
    current = max(saved)
    models = {current: saved[current], current + 1: fit.model}
    held_out = complete.where((F.col("windowStart") >= F.lit(since)) & (F.col("injected") == 0))
    for version, model in (saved | models).items():
        save_version(spark, store, model, version)
    means = {v: score(held_out, model).agg(F.count("*"), F.avg("score")).first() for v, model in models.items()}
    old, new = (math.inf if mean is None or math.isnan(mean) else mean for _, mean in means.values())
    best = current + 1 if new < old else current
    promote(spark, store, best, scoring.fit_threshold(score(features, models[best])).threshold)
    rows = [(version, n, mean, int(version == best)) for version, (n, mean) in means.items()]
    return spark.createDataFrame(rows, "model_version long, holdout_rows long, mean_score double, promoted int")


@job
def archive_detection_job(
    spark: SparkSession, root: str, version: int = DEFAULT_VERSION, out: str | None = None
) -> DataFrame:
    """Detect anomalies in feature files made from an archive of messages.

    The backfill writes the feature files (one folder per window) and the
    rejected payloads under ``out``. The files are read back by pattern,
    scored with a saved model version and flagged against the threshold of the
    archived window features. Flagged rows go to ``out/detected/anomalies``. A
    rerun into the same folder replaces all of it. Returns every feature row's
    keys, NumRecords, score and flag.
    """
    out = out or shared_dir(spark, "archive_detection")
    avro_backfill_job(spark, root, out)
    # The pattern also matches the marker of a finished write, so an archive without valid messages is no error.
    features = read_features(spark, f"{out}/aggregate/*", stored=True)
    threshold = scoring.fit_threshold(scored_features(spark, root, version)).threshold
    flagged = scoring.flag(score(features, load_model(read_weights(spark, root), version)), threshold)
    write_outliers(flagged, f"{out}/detected")
    return flagged.select(*KEYS, "NumRecords", "score", "flag")


@job
def anomaly_flow_trace_job(spark: SparkSession, root: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """The raw flows behind each anomaly, with the window and score of the feature row they belong to.

    Features of the raw log are flagged against the threshold of the archived
    window features. Every flow of a flagged row is returned, repeated ones
    too. A null ``dstIP`` is a destination of its own.
    """
    flows = with_window(read_raw_log(spark, root).where(F.col("publishTime").isNotNull()), "publishTime", 60)
    threshold = scoring.fit_threshold(scored_features(spark, root, version)).threshold
    flagged = scoring.flag(score(window_features(flows), load_model(read_weights(spark, root), version)), threshold)
    found = flagged.where("flag = 1").select(
        "windowStart", F.col("subscriberId").alias("_subscriber"), F.col("dstIP").alias("_destination"), "score"
    )
    flows = flows.withColumn("_start", F.col("window.start"))
    same = (
        (F.col("_start") == F.col("windowStart"))
        & (F.col("subscriberId") == F.col("_subscriber"))
        & F.col("dstIP").eqNullSafe(F.col("_destination"))
    )
    keys = ["windowStart", "subscriberId", "dstIP", "score"]
    rest = [
        "srcIP", "srcPort", "dstPort", "txBytes", "rxBytes", "startTime", "endTime", "duration", "publishTime",
        "tcpFlag", "protocolName", "protocolNumber",
    ]
    return flows.join(found, same).select(*keys, *rest)
