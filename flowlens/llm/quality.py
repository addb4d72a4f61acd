"""A text quality classifier: logistic regression on hashed word n-grams.

A text's features are its words, pairs of neighbouring words, and runs of
three word shapes (case, length and closing characters), each hashed to one of
``2 ** BITS`` weights, plus words that repeat the one before them. Their
frequencies form a vector of length one, shorter for texts of a few words,
which say little. The weights are trained one text at a
time by follow-the-regularised-leader updates, and a score is the sigmoid of a
sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.texts import U, hash_spans, mix, whole_text, word_spans

BITS = 18
#: Labelled texts that a model is trained on at most: those with the smallest hash of their id.
TRAINING_ROWS = 10_000
EPOCHS = 3

#: Texts whose features are worked out together.
PORTION = 500

_KIND = np.full(256, 4, U)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 1, 2, 3, 2
_CLOSING = np.where(_KIND == 4, np.arange(256), 0).astype(U)


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct features and their values; a text without words has none."""
    for low in range(0, len(texts), PORTION):
        yield from _features(texts[low : low + PORTION])


def _features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    joined, starts, ends, firsts = word_spans(texts)
    words = hash_spans(joined, starts, ends)
    # Letters and digits at the end of a word count as 0 there, signs as themselves.
    last, before = _CLOSING[joined[ends - 1]], _CLOSING[joined[np.maximum(starts, ends - 2)]]
    size = np.minimum((ends - starts) // 4, 5).astype(U)
    shapes = mix(((_KIND[joined[starts]] * U(8) + size) * U(256) + last) * U(256) + before)
    for a, b in zip(firsts, firsts[1:]):
        w, s = words[a:b], shapes[a:b]
        found = [w, mix(w[1:] * U(3) + w[:-1]), s + U(1), mix(mix(s[2:] * U(5) + s[1:-1]) * U(5) + s[:-2])]
        found.append(np.full((w[1:] == w[:-1]).sum(), 7, U))
        index, counts = np.unique(mix(np.concatenate(found)) >> U(64 - BITS), return_counts=True)
        values = np.sqrt(counts) * (len(w) / (len(w) + 5))
        yield index.astype(np.int64), values / max(1e-9, np.sqrt(counts.sum()))


def train(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights after ``EPOCHS`` passes of follow-the-regularised-leader updates.

    The last one is the bias: the log-odds of the labels, fixed from the start,
    so that a text of a few unknown words scores like an average one.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias = np.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))

    def weights(i=slice(None)) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(0, np.abs(z[i]) - l1)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            index, values = examples[k]
            w = weights(index)
            gradient = (_sigmoid(w @ values + bias) - labels[k]) * values
            z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / alpha * w
            n[index] += gradient**2
    return np.append(weights(), bias)


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on the texts of at most ``rows`` of the ``labels`` (``doc_id`` and a 0 or 1 label), in one task.

    Rows without a label or a text are left out; without any, every score is
    0.5. The result has a fixed size, whatever the number of texts.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    # Chosen before any text is read, so the side that is sent to every task has ``rows`` rows at most.
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", whole_text().alias("text")).join(known, "doc_id")
    chosen = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            examples += features(batch["text"].to_pylist())
            labels += batch["label"].to_pylist()
        if examples:
            weights = train(examples, labels).astype("<f4").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], ["weights"])

    found = chosen.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0].weights, "<f4") if found else np.zeros((1 << BITS) + 1, np.float32)


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A function of a column of UTF-8 bytes: how likely each text is of label 1, from 0 to 1."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        w = shared.value
        return pa.array([float(_sigmoid(w[i] @ v + w[-1])) for i, v in features(texts.to_pylist())], pa.float64())

    return score_texts


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for each row; the score depends on the text alone.

    A null or blank text gets the score of no features. Repeated rows and null
    ids are kept, other columns ignored.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), scorer(docs.sparkSession, weights)(whole_text()).alias("score")
    )
