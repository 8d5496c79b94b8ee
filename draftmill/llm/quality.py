"""A quality classifier: pooled random-indexing vectors, a two-layer network and temperature scaling.

The temperature (Guo et al., 2017) is fitted on held-out examples to calibrate the scores, so that about nine in
ten texts scoring 0.9 are high quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, xxhash64

from draftmill.llm.arrays import (
    Adam,
    matrix_to_list_array,
    list_array_to_matrix,
    sigmoid,
)
from draftmill.llm.frames import sample_texts
from draftmill.llm.text import apply_text_kernel
from draftmill.llm.word_vectors import WordVectors

_CALIBRATION_FRACTION = 0.2
_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_WEIGHT_DECAY = 1e-4

# Most pooled dimensions only encode topic and language. A group lasso penalty on each input's weights, divided by
# the square root of the number of examples, suppresses those dimensions.
_INPUT_PENALTY = 0.1


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, units: int, seed: int
    ) -> Network:
        """Minimise cross-entropy over random mini-batches. With no examples, every logit is 0."""
        rng = np.random.default_rng(seed)
        input_dim = inputs.shape[1]
        w1 = rng.normal(0, input_dim**-0.5, (input_dim, units))
        w2 = np.zeros(units)
        parameters = [w1, np.zeros(units), w2, np.zeros(1)]
        if not len(inputs):
            return cls(np.zeros(input_dim), np.ones(input_dim), parameters)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 0.01, parameters)
        optimizer = Adam(parameters, rate=0.0)
        for step in range(_TRAINING_STEPS):
            batch = rng.integers(0, len(inputs), _BATCH_SIZE)
            standardised, hidden, logits = network._layers(inputs[batch])
            logit_grad = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
            hidden_grad = np.outer(logit_grad, w2) * (hidden > 0)
            lasso_grad = w1 / (np.linalg.norm(w1, axis=1, keepdims=True) + 1e-3)
            optimizer.rate = 0.01 * (1 - step / _TRAINING_STEPS)
            optimizer.step(
                standardised.T @ hidden_grad
                + _WEIGHT_DECAY * w1
                + _INPUT_PENALTY / len(inputs) ** 0.5 * lasso_grad,
                hidden_grad.sum(axis=0),
                hidden.T @ logit_grad + _WEIGHT_DECAY * w2,
                logit_grad.sum(keepdims=True),
            )
        return network

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._layers(inputs)[2]

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.parameters
        standardised = (inputs - self.centre) / self.scale
        hidden = np.maximum(standardised @ w1 + b1, 0)
        return standardised, hidden, hidden @ w2 + b2


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.network.logits(self.vectors.pooled(texts)) / self.temperature
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the labels, or 1 if there are none.

    Labels are smoothed with one pseudo-example so that a few correct predictions do not cause overconfidence.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 0.5) / (len(labels) + 1)
    candidates = np.geomspace(1 / 16, 16, 161)
    losses = [
        np.sum(np.logaddexp(0, logits / value) - targets * logits / value)
        for value in candidates
    ]
    return float(candidates[np.argmin(losses)])


def train_quality_model(
    docs: DataFrame,
    examples: DataFrame,
    sample_size: int = 20_000,
    units: int = 32,
    seed: int = 0,
    text: str = "text",
) -> QualityModel:
    """Train word vectors on all `docs`, and the network on at most `sample_size` rows of `examples` (text, label).

    Label 1 means high quality. Unlabelled examples are ignored, and duplicate texts count once, with their mean
    label. With no examples, the model scores every text 0.5.
    """
    vectors = WordVectors.learn(docs, seed=seed, text=text)
    pooled = apply_text_kernel(
        "text",
        lambda texts: matrix_to_list_array(vectors.pooled(texts)),
        "array<float>",
    )
    sample = sample_texts(examples.filter(isnotnull("label")), sample_size, seed)
    sample = sample.select(
        pooled.alias("pooled"), "label", xxhash64("text").alias("draw")
    )
    sample = sample.orderBy("draw").limit(sample_size).toArrow()

    inputs = list_array_to_matrix(sample["pooled"], vectors.pooled_width)
    labels = sample["label"].to_numpy()
    num_holdout = int(len(labels) * _CALIBRATION_FRACTION)
    network = Network.fit(inputs[num_holdout:], labels[num_holdout:], units, seed)
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(inputs[:num_holdout]), labels[:num_holdout]),
    )


def with_quality(
    docs: DataFrame, model: QualityModel, output: str = "quality", text: str = "text"
) -> DataFrame:
    """Add the probability that each text is high quality as `output`, replacing any column of that name.

    The score depends only on the full text, so identical texts get identical scores. Null is scored as an empty
    text. All input rows are preserved, including duplicates, and an empty input returns no rows.
    """
    return docs.withColumn(
        output,
        apply_text_kernel(
            text, lambda texts: pa.array(model.probabilities(texts)), "double"
        ),
    )
