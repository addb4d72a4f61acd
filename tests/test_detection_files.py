"""Detection on feature files, flows behind anomalies, and normalised model inputs."""

import pytest
from pyspark.sql import functions as F

from flowlens.operators import scoring
from flowlens.plans import detection, feature_store, messages, model, raw_log


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_files_keep_every_feature_row(spark, data_dir, tmp_path, scale):
    root = f"{data_dir}/{scale}"
    got = detection.archive_detection_job(spark, root, out=str(tmp_path)).cache()
    expected = messages.features_60s_job(spark, root).select(*model.KEYS, "NumRecords")
    assert got.select(*model.KEYS, "NumRecords").exceptAll(expected).count() == 0
    assert got.count() == expected.count()
    limit = model.fit_threshold_job(spark, root).first().threshold
    assert got.where((F.col("flag") == 1) != F.coalesce(F.col("score") > limit, F.lit(False))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_traced_flows_are_all_those_of_flagged_rows(spark, data_dir, monkeypatch, scale):
    root = f"{data_dir}/{scale}"
    # A low threshold, so that many rows are flagged.
    monkeypatch.setattr(scoring, "fit_threshold", lambda scored: scoring.Threshold(1, 0.0, 0.0, 1000.0))
    traced = detection.anomaly_flow_trace_job(spark, root).groupBy(*model.KEYS).agg(F.count("*").alias("NumRecords"))
    features = raw_log.raw_log_features_job(spark, root)
    scored = model.score(features, model.load_model(model.read_weights(spark, root), 2))
    expected = scored.where("score > 1000").select(*model.KEYS, "NumRecords")
    assert expected.count() > 0
    assert traced.exceptAll(expected).count() == expected.exceptAll(traced).count() == 0


def test_inputs_are_scaled_by_saved_ranges(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    got = feature_store.feature_normalization_job(spark, root, str(tmp_path)).collect()
    clean = model.read_window_features(spark, root).distinct().where(feature_store.feature_reason().isNull()).collect()
    ranges = {r.input: r for r in spark.read.parquet(f"{tmp_path}/ranges").collect()}
    assert len(got) == len(clean) > 0
    for i, name in enumerate(model.MODEL_INPUTS):
        scaled = sorted(r[f"s{i + 1}"] for r in got)
        low, high = ranges[name].low, ranges[name].high
        assert 0 <= scaled[0] and scaled[-1] <= 1
        for s, value in zip(scaled, sorted(r[name] for r in clean)):
            assert low + s * (high - low) == pytest.approx(value, rel=1e-9, abs=1e-6)
