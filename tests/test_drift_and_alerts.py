"""Alerts per episode, repaired windows, and retrained models, against plain versions."""

import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flowlens.operators.vae import load_model, score
from flowlens.plans import detection, feature_store, monitoring, raw_log
from flowlens.plans.model import read_weights
from flowlens.schemas import WEIGHTS

START = datetime(2024, 1, 1)


# Scored windows made up for the tests.
def _windows():
    rows = []
    for s in range(12):
        for w in range(0, 60):
            for d in range(1 + (s + w) % 2):
                flagged = (w * 7 + s * 5) % 11 == 0 or (s == 3 and w < 30) or s == 4 and w % 6 == 0
                value = float("nan") if s == 5 and d else float(w + d)
                rows.append((START + timedelta(minutes=2 * w), f"s{s}", None if d else "d", 1, value, int(flagged)))
    return rows


def _plain_alerts(rows):
    windows = defaultdict(list)
    for start, subscriber, _, _, value, flag in rows:
        if flag:
            windows[subscriber, start].append(value)
    found = {}
    for (subscriber, start), scores in windows.items():
        if not any((subscriber, start - timedelta(minutes=m)) in windows for m in range(2, 11, 2)):
            found[subscriber, start] = (len(scores), "nan" if any(v != v for v in scores) else max(scores))
    return found


def _table(spark, name, rows):
    base = tempfile.mkdtemp(prefix=name)
    feature_store.create_feature_table(spark, name, base)
    stamp = F.lit("before").alias("ProcessingTime"), F.lit(None).cast("int").alias("injected")
    feature_store.load_store(rows.select("*", *stamp), name)


def test_only_windows_with_late_rows_are_repaired(spark, small):
    raw = raw_log.read_raw_log(spark, small)
    arrived = monitoring.with_watermark_of_arrival(raw)
    rows = feature_store.with_window(arrived, "publishTime", 120).withColumn("late", F.expr("coalesce(unix_micros(window.end) <= mark, false)"))
    _table(spark, "streamed_features", feature_store.window_features(rows.where("not late")))
    before = spark.createDataFrame(spark.table("streamed_features").collect(), spark.table("streamed_features").schema)
    repaired = feature_store.late_window_repair_job(spark, small, "streamed_features", START)
    late = monitoring.late_drops(raw).where("windowSeconds = 120").agg(F.sum("dropped_rows")).first()[0]
    assert late > 0 and repaired.agg(F.sum(F.col("NumRecords") - F.col("StreamRecords"))).first()[0] == late
    assert repaired.where("StreamRecords >= NumRecords").isEmpty()
    # The table now equals the features of all rows, and only repaired keys have changed.
    after = spark.table("streamed_features")
    want = feature_store.window_features(rows)
    measures = [c for c in want.columns if not c.startswith("Avg")]
    assert after.select(measures).exceptAll(want.select(measures)).isEmpty() and after.count() == want.count()
    keys = ["windowStart", "subscriberId", "dstIP"]
    assert after.where("ProcessingTime <> 'before'").select(keys).exceptAll(repaired.select(keys)).isEmpty()
    assert after.where("ProcessingTime = 'before'").exceptAll(before).isEmpty()
    feature_store.late_window_repair_job(spark, small, "streamed_features", START + timedelta(days=1))
    again = spark.table("streamed_features")
    assert again.select("ProcessingTime").distinct().count() == 2  # the second run wrote nothing


def test_the_better_model_is_promoted(spark, small, tmp_path):
    since, store = datetime(2025, 6, 3), str(tmp_path)
    result = {r.model_version: r for r in detection.model_retrain_job(spark, small, since, epochs=3, store=store).collect()}
    weights = read_weights(spark, small)
    assert sorted(result) == [2, 3] and sum(r.promoted for r in result.values()) == 1
    held_out = feature_store.read_window_features(spark, small).where((F.col("windowStart") >= F.lit(since)) & (F.col("injected") == 0))
    mean = score(held_out, load_model(weights, 2)).agg(F.avg("score")).first()[0]
    assert result[2].mean_score == pytest.approx(mean, rel=1e-9)
    best = min(result.values(), key=lambda r: (r.mean_score, r.model_version))
    version, model, threshold = detection.promoted_model(spark, store)
    assert version == best.model_version and best.promoted == 1
    scores = score(feature_store.read_window_features(spark, small), model)
    assert detection.scoring.fit_threshold(scores).threshold == pytest.approx(threshold)
    # A later version leaves the earlier ones as they are.
    old = load_model(spark.read.schema(WEIGHTS).parquet(f"{store}/weights"), 2)
    detection.save_version(spark, store, model, 4)
    kept = load_model(spark.read.schema(WEIGHTS).parquet(f"{store}/weights"), 2)
    assert all((old[name] == kept[name]).all() for name in old.tensors)
    detection.promote(spark, store, 4, 1.5)
    assert detection.promoted_model(spark, store)[::2] == (4, 1.5)
