"""Thresholds, flags and detector summaries over scored feature rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    n: int
    mean_score: float | None
    spread: float | None
    threshold: float | None


def threshold_stats(scored: DataFrame, col: str = "score", k: float = 3.0, spread: str = "stddev") -> DataFrame:
    """One row: n, mean_score, spread and threshold = mean + k * spread over non-null scores.

    ``spread="stddev"`` uses the sample standard deviation; ``spread="mean"``
    reproduces the literal rule that adds k times the mean itself.
    """
    s = F.col(col)
    agg = scored.where(s.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("_sd"),
    )
    if spread == "stddev":
        sp = F.col("_sd")
    elif spread == "mean":
        sp = F.col("mean_score")
    else:
        raise ValueError("spread must be 'stddev' or 'mean'")
    return agg.select(
        "n", "mean_score", sp.alias("spread"),
        (F.col("mean_score") + F.lit(float(k)) * sp).alias("threshold"),
    )


def fit_threshold(scored: DataFrame, col: str = "score", k: float = 3.0, spread: str = "stddev") -> Threshold:
    """Fit the threshold; the one aggregated row comes back to the driver."""
    r = threshold_stats(scored, col, k, spread).first()
    return Threshold(int(r["n"]), r["mean_score"], r["spread"], r["threshold"])


def flag_column(score: Column, threshold: Column) -> Column:
    """1 when the score is strictly above the threshold, else 0.

    A NULL score gives 0; NaN sorts above every number in Spark, so a NaN
    score gives 1. Stateless, so it applies row by row to streams too.
    """
    return F.coalesce((score > threshold).cast("int"), F.lit(0))


def flag(scored: DataFrame, threshold: float | None, col: str = "score") -> DataFrame:
    t = F.lit(threshold).cast("double")
    return scored.withColumn("flag", flag_column(F.col(col), t))


def window_loss(scored: DataFrame) -> DataFrame:
    """Per window: rows with a score, and the training loss of a batch made of
    them: the mean reconstruction error plus the summed KL term."""
    return (
        scored.where(F.col("score").isNotNull())
        .groupBy("windowStart")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.avg("mse") + F.sum("kl")).alias("loss"),
        )
    )


def confusion(flagged: DataFrame, label: str = "injected") -> DataFrame:
    """tp, fp, fn, tn of ``flag`` against a 0/1 label, with precision and recall."""
    f, y = F.col("flag") == 1, F.col(label) == 1
    agg = flagged.agg(
        F.count(F.when(f & y, 1)).alias("tp"),
        F.count(F.when(f & ~y, 1)).alias("fp"),
        F.count(F.when(~f & y, 1)).alias("fn"),
        F.count(F.when(~f & ~y, 1)).alias("tn"),
    )
    return agg.select(
        "tp", "fp", "fn", "tn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def subscriber_summary(flagged: DataFrame) -> DataFrame:
    """Per subscriber: windows, flagged windows, worst score, labelled windows."""
    return flagged.groupBy("subscriberId").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("flag") == 1, 1)).alias("flagged"),
        F.max("score").alias("max_score"),
        F.count(F.when(F.col("injected") == 1, 1)).alias("injected_windows"),
    )


def window_counts(flagged: DataFrame) -> DataFrame:
    """Per windowStart: rows, flagged rows, subscribers, flagged subscribers.

    Two exact distinct counts are computed by first grouping on
    ``(windowStart, subscriberId)``, which also pre-aggregates a busy
    subscriber before the shuffle on the window alone.
    """
    per_sub = flagged.groupBy("windowStart", "subscriberId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("flag").alias("flagged"),
        F.max("flag").alias("any_flag"),
    )
    return per_sub.groupBy("windowStart").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("flagged").cast("long").alias("flagged"),
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("any_flag").cast("long").alias("flagged_subscribers"),
    )
