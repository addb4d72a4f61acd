"""The autoencoder's column arithmetic, thresholds, flags and training."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import scoring
from flowlens.operators import training as tr
from flowlens.operators.vae import load_model, model_rows, score
from flowlens.plans import model as jobs
from flowlens.schemas import MODEL_INPUTS


def numpy_forward(m, x):
    """Inference forward pass written directly from the layer definitions."""
    def bn(u, p):
        return (u - m[f"{p}.running_mean"]) / np.sqrt(m[f"{p}.running_var"] + 1e-5) * m[f"{p}.weight"] + m[f"{p}.bias"]

    a = bn(x @ m["enc_layer.linear.0.weight"].T + m["enc_layer.linear.0.bias"], "enc_layer.linear.1")
    h = np.maximum(a @ m["enc_layer.linear.2.weight"].T + m["enc_layer.linear.2.bias"], 0)
    mean = h @ m["enc_layer.mu_layer.weight"].T + m["enc_layer.mu_layer.bias"]
    logv = h @ m["enc_layer.sigma_layer.weight"].T + m["enc_layer.sigma_layer.bias"]
    d = bn(mean @ m["dec_layer.linear.0.weight"].T + m["dec_layer.linear.0.bias"], "dec_layer.linear.1")
    xh = np.maximum(d @ m["dec_layer.linear.2.weight"].T + m["dec_layer.linear.2.bias"], 0)
    mse = ((xh - x) ** 2).mean(axis=1)
    kl = -0.5 * (1 + logv[:, 0] - mean[:, 0] ** 2 - np.exp(logv[:, 0]))
    return mean[:, 0], logv[:, 0], xh, mse, kl


def _model():
    m = tr.init_model(3)
    rng = np.random.default_rng(5)
    m.tensors["enc_layer.linear.1.running_mean"] = rng.normal(size=20)
    m.tensors["enc_layer.linear.1.running_var"] = rng.uniform(0.5, 2, size=20)
    m.tensors["dec_layer.linear.1.running_var"] = rng.uniform(0.5, 2, size=20)
    return m


def test_columns_match_numpy(spark):
    m = _model()
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 3, size=(6, 9))
    rows = [tuple(float(v) for v in r) for r in x] + [tuple([None] + [1.0] * 8)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in MODEL_INPUTS))
    got = score(df, m).collect()
    mean, logv, xh, mse, kl = numpy_forward(m.tensors, x)
    for i in range(6):
        r = got[i]
        assert r["mean"] == pytest.approx(mean[i], rel=1e-9, abs=1e-12)
        assert r["log_var"] == pytest.approx(logv[i], rel=1e-9, abs=1e-12)
        assert [r[f"xh{k + 1}"] for k in range(9)] == pytest.approx(list(xh[i]), rel=1e-9, abs=1e-12)
        assert r["mse"] == pytest.approx(mse[i], rel=1e-9)
        assert r["score"] == pytest.approx(mse[i] + kl[i], rel=1e-9)
    assert got[6]["score"] is None and got[6]["mse"] is None and got[6]["kl"] is None


def test_weights_round_trip(spark):
    m = _model()
    back = load_model(model_rows(spark, m, 5), 5)
    for name, arr in m.tensors.items():
        assert np.allclose(np.asarray(back[name]), arr)


def test_threshold_examples(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]] + [(None,)], "score double")
    t = scoring.fit_threshold(df)
    assert t.n == 5 and t.threshold == pytest.approx(7.743416, abs=1e-6)
    assert scoring.fit_threshold(df, spread="mean").threshold == pytest.approx(12.0)


def test_flag_rules(spark):
    df = spark.createDataFrame([(3.0,), (3.5,), (None,), (float("nan"),), (2.0,)], "score double")
    flags = [r.flag for r in scoring.flag(df, 3.0).collect()]
    assert flags == [0, 1, 0, 1, 0]


def test_window_loss_example(spark):
    df = spark.createDataFrame([(1, 4.0, 0.5, 4.5), (1, 4.0, 0.5, 4.5)], "windowStart int, mse double, kl double, score double")
    r = scoring.window_loss(df).first()
    assert (r.rows, r.loss) == (2, 5.0)


def test_saved_model_laws(spark, small):
    scored = jobs.vae_score_job(spark, small)
    bad = scored.where((F.col("mse") < 0) | (F.col("kl") < 0)).count()
    assert bad == 0
    assert scored.count() == spark.read.parquet(f"{small}/window_features.parquet").count()
    rec = jobs.vae_reconstruct_job(spark, small)
    assert rec.where(" OR ".join(f"xh{k} < 0" for k in range(1, 10))).count() == 0


def test_confusion_adds_up(spark, small):
    r = jobs.flag_quality_job(spark, small).first()
    assert r.tp + r.fp + r.fn + r.tn == spark.read.parquet(f"{small}/window_features.parquet").count()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = dict(tr.init_model(1).tensors)
    x = rng.uniform(0, 1, (7, 9))
    eps = rng.standard_normal((7, 1))
    _, g, _ = tr.loss_and_grads(p, x, eps)
    for name in tr.TRAINABLE:
        arr = p[name]
        for _ in range(3):
            idx = tuple(int(rng.integers(0, s)) for s in arr.shape)
            old = arr[idx]
            arr[idx] = old + 1e-6
            lp, _, _ = tr.loss_and_grads(p, x, eps)
            arr[idx] = old - 1e-6
            lm, _, _ = tr.loss_and_grads(p, x, eps)
            arr[idx] = old
            num = (lp - lm) / 2e-6
            assert num == pytest.approx(g[name][idx], rel=1e-4, abs=1e-7), name


def test_minibatches_take_every_row_and_hold_one_block():
    blocks = [np.arange(a, b, dtype=float)[:, None] for a, b in ((0, 10), (10, 13), (13, 13), (13, 30))]
    read = []

    def arriving():
        for block in blocks:
            read.append(len(block))
            yield block

    found = []
    for x in tr.minibatches(arriving(), 4, np.random.default_rng(1)):
        found.append(x[:, 0])
        assert sum(read[:-1]) - sum(map(len, found)) < 4  # earlier blocks are used up, but for a rest
    assert sorted(np.concatenate(found)) == list(range(30))
    assert [len(x) for x in found] == [4] * 7 + [2]


def test_fit_learns_and_ranks_injected_higher(spark, small):
    wf = spark.read.parquet(f"{small}/window_features.parquet")
    fit = tr.fit_vae(wf, epochs=8, partitions=2, seed=3)
    losses = [l for _, l in fit.history]
    assert len(losses) == 8 and all(math.isfinite(l) and l >= 0 for l in losses)
    assert losses[-1] < losses[0]
    s = score(wf, fit.model).groupBy("injected").agg(F.avg("score").alias("s"))
    means = {r.injected: r.s for r in s.collect()}
    if 1 in means and 0 in means:
        assert means[1] > means[0]
    again = tr.fit_vae(wf, epochs=2, partitions=2, seed=3).history
    assert again == fit.history[:2]
