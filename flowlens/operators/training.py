"""Distributed training of the 9-20-1 autoencoder.

Each epoch is one Spark job over the cached training rows. The current
weights and Adam moments are broadcast; every partition runs minibatch Adam in
NumPy on its rows as they arrive (``mapInPandas``), each block of them in a
seeded random order, starting from the broadcast state; the partitions'
results are then averaged, weighted by row count (local SGD with model
averaging). Only one parameter vector per partition leaves the executors,
and it is summed by a Spark aggregation, so the driver receives a single
vector per epoch however many partitions there are.

Rows with a NULL input are left out. Inputs are divided by each column's
largest absolute value, which is recorded; the saved model folds that
scaling back into its first and last layers, so it scores unscaled rows.

The loss of a minibatch is the mean squared error over all its cells plus the
KL divergence summed over its rows. Batch norm uses batch statistics while
training and keeps running statistics (momentum 0.1, unbiased variance) for
inference. One-row batches are skipped: their batch variance is zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.vae import BN_EPS, TENSOR_SHAPES, VAEModel, is_matrix
from flowlens.schemas import MODEL_INPUTS
from flowlens.session import ship_package

BN_MOMENTUM = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
# Rows that one task trains on in an epoch, unless the caller sets the number of partitions.
PARTITION_ROWS = 500_000
TRAINABLE = [n for n in TENSOR_SHAPES if "running_" not in n]
RUNNING = [n for n in TENSOR_SHAPES if "running_" in n]


def _shape(name: str) -> tuple[int, ...]:
    r, c = TENSOR_SHAPES[name]
    return (r, c) if is_matrix(name) else (r,)


def init_model(seed: int) -> VAEModel:
    """Linear layers uniform in +-1/sqrt(fan_in); batch norm scale 1, shift 0,
    running mean 0 and variance 1."""
    rng = np.random.default_rng(seed)
    t: dict[str, np.ndarray] = {}
    for name in TENSOR_SHAPES:
        shape = _shape(name)
        if ".linear.1." in name:
            fill = {"weight": 1.0, "bias": 0.0, "running_mean": 0.0, "running_var": 1.0}[name.rsplit(".", 1)[1]]
            t[name] = np.full(shape, fill)
        else:
            layer = name.rsplit(".", 1)[0]
            fan_in = TENSOR_SHAPES[layer + ".weight"][1]
            bound = 1.0 / np.sqrt(fan_in)
            t[name] = rng.uniform(-bound, bound, size=shape)
    return VAEModel(t)


def flatten(model: VAEModel, names: list[str]) -> np.ndarray:
    return np.concatenate([np.asarray(model[n], dtype=float).ravel() for n in names])


def unflatten(vec: np.ndarray, names: list[str]) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for n in names:
        size = int(np.prod(_shape(n)))
        out[n] = vec[i : i + size].reshape(_shape(n)).copy()
        i += size
    return out


def _bn_forward(u, g, b, running_mean, running_var):
    mu = u.mean(axis=0)
    var = u.var(axis=0)
    inv = 1.0 / np.sqrt(var + BN_EPS)
    xhat = (u - mu) * inv
    n = u.shape[0]
    new_mean = (1 - BN_MOMENTUM) * running_mean + BN_MOMENTUM * mu
    new_var = (1 - BN_MOMENTUM) * running_var + BN_MOMENTUM * var * n / max(n - 1, 1)
    return xhat * g + b, (xhat, inv), new_mean, new_var


def _bn_backward(dy, g, cache):
    xhat, inv = cache
    n = dy.shape[0]
    dg = (dy * xhat).sum(axis=0)
    db = dy.sum(axis=0)
    dxhat = dy * g
    du = inv / n * (n * dxhat - dxhat.sum(axis=0) - xhat * (dxhat * xhat).sum(axis=0))
    return du, dg, db


def loss_and_grads(p: dict[str, np.ndarray], x: np.ndarray, eps: np.ndarray):
    """Loss of one batch and its gradients; also the batch-norm running statistics.

    ``eps`` holds the standard normal draws of the reparameterised sample.
    """
    e = "enc_layer"
    d = "dec_layer"
    a0 = x @ p[f"{e}.linear.0.weight"].T + p[f"{e}.linear.0.bias"]
    a1, c1, rm1, rv1 = _bn_forward(a0, p[f"{e}.linear.1.weight"], p[f"{e}.linear.1.bias"],
                                   p[f"{e}.linear.1.running_mean"], p[f"{e}.linear.1.running_var"])
    a2 = a1 @ p[f"{e}.linear.2.weight"].T + p[f"{e}.linear.2.bias"]
    h = np.maximum(a2, 0.0)
    mean = h @ p[f"{e}.mu_layer.weight"].T + p[f"{e}.mu_layer.bias"]
    logv = h @ p[f"{e}.sigma_layer.weight"].T + p[f"{e}.sigma_layer.bias"]
    std = np.exp(0.5 * logv)
    z = mean + std * eps
    d0 = z @ p[f"{d}.linear.0.weight"].T + p[f"{d}.linear.0.bias"]
    d1, c2, rm2, rv2 = _bn_forward(d0, p[f"{d}.linear.1.weight"], p[f"{d}.linear.1.bias"],
                                   p[f"{d}.linear.1.running_mean"], p[f"{d}.linear.1.running_var"])
    d2 = d1 @ p[f"{d}.linear.2.weight"].T + p[f"{d}.linear.2.bias"]
    xh = np.maximum(d2, 0.0)
    n = x.shape[0]
    mse = ((xh - x) ** 2).mean()
    kl = (-0.5 * (1.0 + logv - mean**2 - np.exp(logv))).sum()
    loss = mse + kl

    g: dict[str, np.ndarray] = {}
    dxh = 2.0 * (xh - x) / x.size
    dd2 = dxh * (d2 > 0)
    g[f"{d}.linear.2.weight"] = dd2.T @ d1
    g[f"{d}.linear.2.bias"] = dd2.sum(axis=0)
    dd1 = dd2 @ p[f"{d}.linear.2.weight"]
    dd0, g[f"{d}.linear.1.weight"], g[f"{d}.linear.1.bias"] = _bn_backward(dd1, p[f"{d}.linear.1.weight"], c2)
    g[f"{d}.linear.0.weight"] = dd0.T @ z
    g[f"{d}.linear.0.bias"] = dd0.sum(axis=0)
    dz = dd0 @ p[f"{d}.linear.0.weight"]
    dmean = dz + mean
    dlogv = dz * 0.5 * std * eps + 0.5 * (np.exp(logv) - 1.0)
    g[f"{e}.mu_layer.weight"] = dmean.T @ h
    g[f"{e}.mu_layer.bias"] = dmean.sum(axis=0)
    g[f"{e}.sigma_layer.weight"] = dlogv.T @ h
    g[f"{e}.sigma_layer.bias"] = dlogv.sum(axis=0)
    dh = dmean @ p[f"{e}.mu_layer.weight"] + dlogv @ p[f"{e}.sigma_layer.weight"]
    da2 = dh * (a2 > 0)
    g[f"{e}.linear.2.weight"] = da2.T @ a1
    g[f"{e}.linear.2.bias"] = da2.sum(axis=0)
    da1 = da2 @ p[f"{e}.linear.2.weight"]
    da0, g[f"{e}.linear.1.weight"], g[f"{e}.linear.1.bias"] = _bn_backward(da1, p[f"{e}.linear.1.weight"], c1)
    g[f"{e}.linear.0.weight"] = da0.T @ x
    g[f"{e}.linear.0.bias"] = da0.sum(axis=0)
    running = {
        f"{e}.linear.1.running_mean": rm1, f"{e}.linear.1.running_var": rv1,
        f"{d}.linear.1.running_mean": rm2, f"{d}.linear.1.running_var": rv2,
    }
    return loss, g, running


@dataclass
class TrainState:
    """Flat vectors: trainable weights, Adam moments, running statistics, step."""

    weights: np.ndarray
    m: np.ndarray
    v: np.ndarray
    running: np.ndarray
    step: int = 0

    def model(self) -> VAEModel:
        t = unflatten(self.weights, TRAINABLE)
        t.update(unflatten(self.running, RUNNING))
        return VAEModel(t)


def minibatches(blocks: Iterable[np.ndarray], size: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """All rows of the blocks, ``size`` at a time, in a random order within each block.

    Only one block is held at a time; what it leaves over goes with the next one.
    """
    rest = None
    for x in blocks:
        x = x if rest is None else np.concatenate([rest, x])
        x = x[rng.permutation(len(x))]
        full = len(x) - len(x) % size
        for start in range(0, full, size):
            yield x[start : start + size]
        rest = x[full:].copy()
    if rest is not None and len(rest):
        yield rest


def train_partition(
    blocks: Iterable[np.ndarray], state: TrainState, *, lr: float, batch_size: int, seed: int
) -> tuple[TrainState, float, int, int]:
    """Minibatch Adam over one partition's rows, as they arrive in blocks.

    Returns the new state, the summed minibatch loss, the number of minibatches
    and the number of rows.
    """
    rng = np.random.default_rng(seed)
    w, m, v = state.weights.copy(), state.m.copy(), state.v.copy()
    running = unflatten(state.running, RUNNING)
    step, total, batches, rows = state.step, 0.0, 0, 0
    b1, b2 = ADAM_BETAS
    for x in minibatches(blocks, batch_size, rng):
        rows += len(x)
        if len(x) < 2:
            continue
        params = unflatten(w, TRAINABLE)
        params.update(running)
        eps = rng.standard_normal((len(x), 1))
        loss, grads, running = loss_and_grads(params, x, eps)
        gvec = np.concatenate([grads[n].ravel() for n in TRAINABLE])
        step += 1
        m = b1 * m + (1 - b1) * gvec
        v = b2 * v + (1 - b2) * gvec * gvec
        mhat = m / (1 - b1**step)
        vhat = v / (1 - b2**step)
        w = w - lr * mhat / (np.sqrt(vhat) + ADAM_EPS)
        total += float(loss)
        batches += 1
    return TrainState(w, m, v, np.concatenate([running[n].ravel() for n in RUNNING]), step), total, batches, rows


@dataclass
class FitResult:
    model: VAEModel
    scale: np.ndarray
    history: list[tuple[int, float]] = field(default_factory=list)


def fold_scaling(model: VAEModel, scale: np.ndarray) -> VAEModel:
    """A model for unscaled inputs: divide the first layer's input weights by
    the scale and multiply the last layer's outputs by it (ReLU commutes with
    a positive factor)."""
    out = model.copy()
    out.tensors["enc_layer.linear.0.weight"] = out["enc_layer.linear.0.weight"] / scale[None, :]
    out.tensors["dec_layer.linear.2.weight"] = out["dec_layer.linear.2.weight"] * scale[:, None]
    out.tensors["dec_layer.linear.2.bias"] = out["dec_layer.linear.2.bias"] * scale
    return out


def training_rows(features: DataFrame) -> DataFrame:
    """Rows with all nine inputs present, duplicates kept, as doubles, with
    ``_h``, a hash of the whole row."""
    cols = [F.col(c).cast("double").alias(c) for c in MODEL_INPUTS]
    cond = F.lit(True)
    for c in MODEL_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond).select(*cols, F.xxhash64(*[F.col(c) for c in features.columns]).alias("_h"))


def fit_vae(
    features: DataFrame,
    *,
    epochs: int,
    partitions: int | None = None,
    lr: float = 1e-3,
    batch_size: int = 64,
    seed: int = 7,
) -> FitResult:
    """Train on ``features`` (rows with the nine model inputs) across the cluster.

    Rows are assigned to ``partitions`` partitions (by default one for each
    ``PARTITION_ROWS`` rows) by a hash of all their columns and ordered by it,
    so a fixed seed and partition count repeat the run on the same input. A
    task trains on its rows as they arrive and never holds all of them.
    """
    spark = features.sparkSession
    ship_package(spark)
    rows = training_rows(features)
    largest = [F.max(F.abs(c)).alias(c) for c in MODEL_INPUTS]
    scale_row = rows.agg(*largest, F.count("*").alias("rows")).first()
    partitions = partitions or max(1, math.ceil(scale_row["rows"] / PARTITION_ROWS))
    scale = np.array([float(scale_row[c] or 0.0) for c in MODEL_INPUTS])
    scale[~np.isfinite(scale) | (scale <= 0)] = 1.0
    data = (
        # Partition on a hash of the whole row, not only the nine inputs: rows
        # with equal statistics but other keys spread over partitions, and
        # the assignment does not depend on the order rows arrive in.
        rows.select(*[(F.col(c) / F.lit(float(s))).alias(c) for c, s in zip(MODEL_INPUTS, scale)], "_h")
        .repartition(partitions, "_h")
        .sortWithinPartitions("_h")
        .select(F.spark_partition_id().alias("_p"), *MODEL_INPUTS)
        .cache()
    )
    init = init_model(seed)
    w0 = flatten(init, TRAINABLE)
    state = TrainState(w0, np.zeros_like(w0), np.zeros_like(w0), flatten(init, RUNNING), 0)
    history = []
    n_w, n_r = len(state.weights), len(state.running)
    try:
        for epoch in range(1, epochs + 1):
            bstate = spark.sparkContext.broadcast(state)

            def run(batches, bstate=bstate, epoch=epoch):
                batches = iter(batches)
                first = next(batches, None)
                if first is None:
                    return
                part = int(first["_p"].iloc[0])
                blocks = (b[MODEL_INPUTS].to_numpy(dtype=float) for b in chain([first], batches))
                st, total, nb, n = train_partition(
                    blocks, bstate.value, lr=lr, batch_size=batch_size, seed=seed * 1_000_003 + epoch * 1009 + part
                )
                # Weighted state, then the partition's row count, loss sum and batch count.
                vec = np.concatenate([np.concatenate([st.weights, st.m, st.v, st.running]) * n, [n, total, nb, 1.0]])
                yield pd.DataFrame({"p": [part], "vec": [vec.tolist()]})

            parts = data.mapInPandas(run, "p int, vec array<double>")
            # Sum each coordinate over partitions in partition order, so that a
            # fixed seed and partition count repeat the run to the last bit.
            cells = parts.select("p", F.posexplode("vec").alias("i", "x"))
            summed = cells.groupBy("i").agg(
                F.aggregate(
                    F.array_sort(F.collect_list(F.struct("p", "x"))),
                    F.lit(0.0),
                    lambda acc, c: acc + c["x"],
                ).alias("x")
            )
            total_vec = np.zeros(3 * n_w + n_r + 4)
            for r in summed.collect():
                total_vec[r["i"]] = r["x"]
            n_total, loss_sum, n_batches, n_parts = total_vec[-4:]
            vec = total_vec[:-4] / n_total
            state = TrainState(
                vec[:n_w], vec[n_w : 2 * n_w], vec[2 * n_w : 3 * n_w], vec[3 * n_w :],
                state.step + int(np.ceil(n_batches / max(n_parts, 1.0))),
            )
            history.append((epoch, float(loss_sum) / max(float(n_batches), 1.0)))
            bstate.unpersist()
    finally:
        data.unpersist()
    return FitResult(fold_scaling(state.model(), scale), scale, history)
