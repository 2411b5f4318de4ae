"""Document quality classifier: a two-layer MLP over pooled random-indexing vectors, with temperature scaling.

The word vectors are trained on all documents without labels. Only the network is trained on a sample, of at most
``max_documents`` labelled rows. A fifth of that sample is held out to calibrate the temperature (Guo et al. 2017).

A text with no words is scored as usual, from a zero vector. If the labels contain fewer than two classes, every text
is assigned the smoothed positive rate, which is 0.5 when there are no labels.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import map_column, to_list_array
from tallyweir.llm.random_indexing import (
    WordVectors,
    train_word_vectors,
    pool_embeddings,
)
from tallyweir.llm.rows import pack_columns, unpack_columns, sanitize_text
from tallyweir.llm.training import sample_labelled_texts, minimise_with_adam, sigmoid
from tallyweir.sources.scratch import scratch_scope

THRESHOLD = 0.7

_CALIBRATION_STRIDE = 5
_TRAIN_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.1, 10, 201)


class MlpNetwork(NamedTuple):
    """A multilayer perceptron with one ReLU hidden layer and a linear output."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def activations(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        return self.activations(inputs) @ self.output + self.output_bias

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, weight_decay: float
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy plus an L2 penalty of ``weight_decay / 2 * sum(w ** 2)``."""
        activations = self.activations(inputs)
        logit_grad = (
            sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        hidden_grad = np.outer(logit_grad, self.output) * (activations > 0)
        return (
            inputs.T @ hidden_grad + weight_decay * self.hidden,
            hidden_grad.sum(0),
            logit_grad @ activations + weight_decay * self.output,
            logit_grad.sum(),
        )


class QualityModel(NamedTuple):
    """The word vectors, the mean and standard deviation for feature scaling, the network and its temperature."""

    vectors: WordVectors
    mean: np.ndarray
    spread: np.ndarray
    network: MlpNetwork
    temperature: float


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimises the weighted cross-entropy, or 1 for empty input.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would push scores to 0 and 1.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 0.5) / (len(labels) + 1)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits) @ weights
            ).argmin()
        ]
    )


def _pool_to_list_array(vectors: WordVectors, texts: pa.Array) -> pa.Array:
    pooled = pool_embeddings(vectors, texts)
    return to_list_array(pooled.ravel(), np.arange(len(texts) + 1) * pooled.shape[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    vectors: WordVectors | None = None,
    max_documents: int = 20_000,
    hidden_size: int = 32,
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels``. If ``vectors`` is omitted, train them on ``docs``.

    The sample takes as many rows of each class as it can, and sample weights restore the true class distribution.
    """
    spark, vectors = docs.sparkSession, vectors or train_word_vectors(docs, text_col)
    with scratch_scope(spark):
        sample_df, class_counts = sample_labelled_texts(
            docs, labels, label_col, max_documents, seed, key_col, text_col
        )
        pooled = map_column(
            "text", lambda: partial(_pool_to_list_array, vectors), "array<double>"
        )
        table = sample_df.select(
            "label", F.xxhash64("text").alias("order"), pooled.alias("pooled")
        ).toArrow()
    table = table.sort_by([("label", "ascending"), ("order", "ascending")])

    num_features = pool_embeddings(vectors, pa.array([""])).shape[1]
    targets, inputs = table["label"].to_numpy(), table[
        "pooled"
    ].combine_chunks().flatten().to_numpy().reshape(-1, num_features)
    rng = np.random.default_rng(seed)
    prior_logit = np.log([(class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)])
    network = MlpNetwork(
        rng.normal(0, 0.3 * num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        prior_logit,
    )
    if len(np.unique(targets)) < 2:
        return QualityModel(
            vectors, np.zeros(num_features), np.ones(num_features), network, 1.0
        )

    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0) + 1e-3
    inputs, weights = (inputs - mean) / std, (
        np.array([class_counts[0], class_counts[1]]) / np.bincount(targets)
    )[targets]
    held_out = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
    cumulative_weights = np.cumsum(weights * ~held_out)

    def compute_batch_gradients() -> tuple[np.ndarray, ...]:
        batch_indices = np.searchsorted(
            cumulative_weights,
            rng.uniform(0, cumulative_weights[-1], _TRAIN_BATCH_SIZE),
        )
        return network.gradients(
            inputs[batch_indices], targets[batch_indices], _WEIGHT_DECAY
        )

    minimise_with_adam(network, compute_batch_gradients, steps, _LEARNING_RATE)
    temperature = fit_temperature(
        network.logits(inputs[held_out]), targets[held_out], weights[held_out]
    )
    return QualityModel(vectors, mean, std, network, temperature)


def score_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    """Return the calibrated probability of label 1 for each text."""
    logits = model.network.logits(
        (pool_embeddings(model.vectors, texts) - model.mean) / model.spread
    )
    return pa.array(sigmoid(logits / model.temperature).round(12))


def score(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` in a single pass over full texts with no shuffle."""
    packed_df = pack_columns(
        docs,
        score=map_column(
            sanitize_text(text_col), lambda: partial(score_batch, model), "double"
        ),
    )
    return unpack_columns(
        packed_df,
        {"score": "score", "predicted": (F.col("score") >= threshold).cast("int")},
    )
