"""The 9-20-1 variational autoencoder as Spark column arithmetic.

Layout of the saved weights (one row per tensor cell, ``model_version``,
``tensor``, ``row_idx``, ``col_idx``, ``value``):

* encoder: ``enc_layer.linear.0`` Linear(9, 20); ``enc_layer.linear.1`` batch
  norm; ``enc_layer.linear.2`` Linear(20, 20) then ReLU; ``enc_layer.mu_layer``
  and ``enc_layer.sigma_layer`` Linear(20, 1) giving the latent mean and log
  variance;
* decoder: ``dec_layer.linear.0`` Linear(1, 20); ``dec_layer.linear.1`` batch
  norm; ``dec_layer.linear.2`` Linear(20, 9) then ReLU.

A Linear ``weight`` has ``row_idx`` = output unit and ``col_idx`` = input
unit; vectors use ``col_idx`` 0. Batch norm at inference maps unit i to
``(u_i - running_mean_i) / sqrt(running_var_i + 1e-5) * weight_i + bias_i``.

Scoring needs no Python on the executors: the model is a few hundred
multiply-adds per row, written as column expressions inside whole-stage
codegen. Each layer is its own projection, so Catalyst keeps every unit as a
column computed once rather than inlining it into each consumer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.schemas import MODEL_INPUTS

N_IN, N_HIDDEN, N_LATENT = 9, 20, 1
BN_EPS = 1e-5

# Every tensor of the saved layout with its shape (rows, cols).
TENSOR_SHAPES = {
    "enc_layer.linear.0.weight": (N_HIDDEN, N_IN),
    "enc_layer.linear.0.bias": (N_HIDDEN, 1),
    "enc_layer.linear.1.weight": (N_HIDDEN, 1),
    "enc_layer.linear.1.bias": (N_HIDDEN, 1),
    "enc_layer.linear.1.running_mean": (N_HIDDEN, 1),
    "enc_layer.linear.1.running_var": (N_HIDDEN, 1),
    "enc_layer.linear.2.weight": (N_HIDDEN, N_HIDDEN),
    "enc_layer.linear.2.bias": (N_HIDDEN, 1),
    "enc_layer.mu_layer.weight": (N_LATENT, N_HIDDEN),
    "enc_layer.mu_layer.bias": (N_LATENT, 1),
    "enc_layer.sigma_layer.weight": (N_LATENT, N_HIDDEN),
    "enc_layer.sigma_layer.bias": (N_LATENT, 1),
    "dec_layer.linear.0.weight": (N_HIDDEN, N_LATENT),
    "dec_layer.linear.0.bias": (N_HIDDEN, 1),
    "dec_layer.linear.1.weight": (N_HIDDEN, 1),
    "dec_layer.linear.1.bias": (N_HIDDEN, 1),
    "dec_layer.linear.1.running_mean": (N_HIDDEN, 1),
    "dec_layer.linear.1.running_var": (N_HIDDEN, 1),
    "dec_layer.linear.2.weight": (N_IN, N_HIDDEN),
    "dec_layer.linear.2.bias": (N_IN, 1),
}
CELLS_PER_MODEL = sum(r * c for r, c in TENSOR_SHAPES.values())


@dataclass
class VAEModel:
    """Weights as NumPy arrays keyed by tensor name (vectors as shape (n,))."""

    tensors: dict[str, np.ndarray] = field(default_factory=dict)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.tensors[name]

    def copy(self) -> "VAEModel":
        return VAEModel({k: v.copy() for k, v in self.tensors.items()})


def load_model(weights: DataFrame, version: int) -> VAEModel:
    """Collect one model version (a fixed 1,051 cells) from the weights table.

    The collect is capped at twice the cell count (copies of a cell are
    allowed), so a wrong filter cannot pull a large table to the driver.
    """
    # One bounded collect, capped a little above two copies of every cell.
    rows = (
        weights.where(F.col("model_version") == F.lit(version))
        .select("tensor", "row_idx", "col_idx", "value")
        .limit(2 * CELLS_PER_MODEL + 1)
        .collect()
    )
    cells = {(r["tensor"], r["row_idx"], r["col_idx"]): r["value"] for r in rows}
    if len(cells) != CELLS_PER_MODEL or len(rows) > 2 * CELLS_PER_MODEL:
        raise ValueError(f"model version {version} has {len(cells)} weight cells, expected {CELLS_PER_MODEL}")
    arrays = {name: np.full(shape, np.nan) for name, shape in TENSOR_SHAPES.items()}
    for (tensor, i, j), value in cells.items():
        if tensor not in arrays:
            raise ValueError(f"model version {version}: unknown tensor {tensor}")
        arrays[tensor][i, j] = value
    tensors = {}
    for name, arr in arrays.items():
        if np.isnan(arr).any():
            raise ValueError(f"model version {version}: tensor {name} is incomplete")
        tensors[name] = arr if is_matrix(name) else arr[:, 0].copy()
    return VAEModel(tensors)


def is_matrix(name: str) -> bool:
    """Linear weights are matrices; biases and batch-norm tensors are vectors."""
    return name.endswith(".weight") and ".linear.1." not in name


def model_versions(weights: DataFrame) -> list[int]:
    """Versions present in the weights table (a handful of small rows)."""
    return sorted(r[0] for r in weights.select("model_version").distinct().collect())


def model_rows(spark: SparkSession, model: VAEModel, version: int) -> DataFrame:
    """The model in the saved weights layout."""
    out = []
    for name, shape in TENSOR_SHAPES.items():
        arr = np.asarray(model[name], dtype=float).reshape(shape)
        for i in range(shape[0]):
            for j in range(shape[1]):
                out.append((int(version), name, i, j, float(arr[i, j])))
    return spark.createDataFrame(
        out, "model_version bigint, tensor string, row_idx int, col_idx int, value double"
    )


# ---- column arithmetic ----------------------------------------------------------
#
# Expressions are built as SQL text and handed to ``selectExpr``: one call per
# layer parses on the JVM side, instead of thousands of small Column calls.


def _num(v: float) -> str:
    """A DOUBLE literal that round-trips the float exactly."""
    v = float(v)
    if not np.isfinite(v):
        raise ValueError(f"non-finite model weight {v}")
    return f"({v!r}D)"


def _affine(inputs: list[str], weights: np.ndarray, bias: float) -> str:
    terms = [f"{x} * {_num(w)}" for x, w in zip(inputs, weights)]
    return "(" + " + ".join(terms) + f" + {_num(bias)})"


def relu_sql(x: str) -> str:
    """max(x, 0) that keeps NULL as NULL (``greatest`` would skip the NULL)."""
    return f"(({x}) + abs({x})) * 0.5D"


def _batch_norm(u: str, model: VAEModel, prefix: str, i: int) -> str:
    mean = model[f"{prefix}.running_mean"][i]
    var = model[f"{prefix}.running_var"][i]
    scale = model[f"{prefix}.weight"][i]
    shift = model[f"{prefix}.bias"][i]
    return f"(({u} - {_num(mean)}) / {_num(np.sqrt(var + BN_EPS))} * {_num(scale)} + {_num(shift)})"


def input_sql() -> list[str]:
    return [f"CAST(`{c}` AS DOUBLE)" for c in MODEL_INPUTS]


def _keep(df: DataFrame, prefix: str) -> list[str]:
    return [f"`{c}`" for c in df.columns if not c.startswith(prefix)]


def _barrier(df: DataFrame, outputs: list[str]) -> DataFrame:
    """Re-emit ``outputs`` through a one-row ``inline`` generator.

    Catalyst pushes a filter on a derived column through projections by
    substituting its expression; on the model outputs, which expand to
    hundreds of thousands of terms when fully substituted, that stalls the
    optimizer. Filters are not pushed below a generator, so they stay here.
    """
    rest = [c for c in df.columns if c not in outputs]
    return df.select(*rest, F.inline(F.array(F.struct(*outputs))))


def encode(df: DataFrame, model: VAEModel, inputs: list[str] | None = None) -> DataFrame:
    """Add the latent ``mean`` and ``log_var`` of each row's nine inputs."""
    x = inputs or input_sql()
    w0, b0 = model["enc_layer.linear.0.weight"], model["enc_layer.linear.0.bias"]
    h1 = [
        f"{_batch_norm(_affine(x, w0[j], b0[j]), model, 'enc_layer.linear.1', j)} AS _h1_{j}"
        for j in range(N_HIDDEN)
    ]
    df = df.selectExpr(*[f"`{c}`" for c in df.columns], *h1)
    h1c = [f"_h1_{j}" for j in range(N_HIDDEN)]
    w2, b2 = model["enc_layer.linear.2.weight"], model["enc_layer.linear.2.bias"]
    h2 = [f"{relu_sql(_affine(h1c, w2[k], b2[k]))} AS _h2_{k}" for k in range(N_HIDDEN)]
    df = df.selectExpr(*_keep(df, "_h1_"), *h2)
    h2c = [f"_h2_{k}" for k in range(N_HIDDEN)]
    mu = _affine(h2c, model["enc_layer.mu_layer.weight"][0], model["enc_layer.mu_layer.bias"][0])
    lv = _affine(h2c, model["enc_layer.sigma_layer.weight"][0], model["enc_layer.sigma_layer.bias"][0])
    out = df.selectExpr(*_keep(df, "_h2_"), f"{mu} AS mean", f"{lv} AS log_var")
    return _barrier(out, ["mean", "log_var"])


def decode(df: DataFrame, model: VAEModel, z: Column, prefix: str = "xh") -> DataFrame:
    """Add the reconstruction ``xh1`` .. ``xh9`` of latent ``z``."""
    df = df.withColumn("_z", z)
    wd0, bd0 = model["dec_layer.linear.0.weight"], model["dec_layer.linear.0.bias"]
    d1 = [
        f"{_batch_norm(f'(_z * {_num(wd0[j, 0])} + {_num(bd0[j])})', model, 'dec_layer.linear.1', j)} AS _d1_{j}"
        for j in range(N_HIDDEN)
    ]
    df = df.selectExpr(*[f"`{c}`" for c in df.columns if c != "_z"], *d1)
    d1c = [f"_d1_{j}" for j in range(N_HIDDEN)]
    wd2, bd2 = model["dec_layer.linear.2.weight"], model["dec_layer.linear.2.bias"]
    xh = [f"{relu_sql(_affine(d1c, wd2[k], bd2[k]))} AS {prefix}{k + 1}" for k in range(N_IN)]
    out = df.selectExpr(*_keep(df, "_d1_"), *xh)
    return _barrier(out, [f"{prefix}{k + 1}" for k in range(N_IN)])


def reconstruct(df: DataFrame, model: VAEModel, seed: int | None = None) -> DataFrame:
    """Encode, then decode the latent mean; with a ``seed``, decode a sample
    ``mean + exp(log_var / 2) * eps`` with ``eps`` standard normal instead."""
    enc = encode(df, model)
    z = F.col("mean")
    if seed is not None:
        z = z + F.exp(F.col("log_var") * F.lit(0.5)) * F.randn(seed)
    return decode(enc, model, z)


def score(df: DataFrame, model: VAEModel) -> DataFrame:
    """Add ``mse`` (mean squared reconstruction error over the nine inputs),
    ``kl`` (KL divergence of the latent from a standard normal) and
    ``score = mse + kl``. Rows with a NULL input get NULL for all three."""
    rec = reconstruct(df, model)
    x = input_sql()
    sq = " + ".join(f"(xh{k + 1} - {x[k]}) * (xh{k + 1} - {x[k]})" for k in range(N_IN))
    mse = f"({sq}) / {float(N_IN)!r}D"
    kl = "-0.5D * (1.0D + log_var - mean * mean - exp(log_var))"
    out = rec.selectExpr(*[f"`{c}`" for c in rec.columns], f"{mse} AS mse", f"{kl} AS kl")
    out = out.withColumn("score", F.col("mse") + F.col("kl"))
    return _barrier(out, ["mse", "kl", "score"])
