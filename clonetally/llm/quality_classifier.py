"""Document quality classifier: a two-layer MLP over pooled word vectors, calibrated with temperature scaling."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clonetally.llm.corpus import sample_labelled_documents
from clonetally.llm.descent import minimise
from clonetally.llm.word_vectors import WordVectors, learn_word_vectors
from clonetally.llm.words import map_texts

MIN_QUALITY = 0.3
HIDDEN_UNITS = 32
WEIGHT_DECAY = 1e-4
CALIBRATION_FRACTION = 0.2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean binary cross-entropy and its gradient with respect to the logits."""
    return np.mean(np.logaddexp(0, logits) - targets * logits), (
        _sigmoid(logits) - targets
    ) / len(logits)


class Network:
    """An MLP with one ReLU hidden layer and a single output, the logit of the positive class."""

    def __init__(self, n_features: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        hidden_weights = self._random.normal(
            0, n_features**-0.5, (n_features, HIDDEN_UNITS)
        )
        self.parameters = [
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        ]

    def _forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        hidden = np.maximum(features @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the logit for each row. An untrained network returns 0."""
        return self._forward(features)[1]

    def objective(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy and its gradients, in the same order as ``parameters``."""
        hidden, logits = self._forward(features)
        loss, grad = _cross_entropy(logits, labels)
        hidden_grad = np.outer(grad, self.parameters[2]) * (hidden > 0)
        return loss, [
            features.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            grad @ hidden,
            grad.sum(keepdims=True),
        ]

    def train(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Train until the loss stops decreasing. Does nothing if there are no examples."""
        if len(features):
            minimise(
                self.parameters,
                partial(self.objective, features.astype(float), labels),
                WEIGHT_DECAY,
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises cross-entropy, or 1 if there are no examples.

    Platt's target smoothing prevents overconfidence on a small, perfectly classified sample. Logits that are
    uninformative or negatively correlated with the labels get an infinite temperature.
    """
    if not len(logits):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inverse_temperature = np.ones(1)

    def objective() -> tuple[float, list[np.ndarray]]:
        loss, grad = _cross_entropy(inverse_temperature * logits, targets)
        return loss, [grad @ logits]

    minimise([inverse_temperature], objective, decay=0, tolerance=1e-9)
    return float(1 / inverse_temperature[0]) if inverse_temperature[0] > 0 else np.inf


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier. Its size is dominated by the word vectors and fixed by their hyperparameters."""

    vectors: WordVectors
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 for a text with no words."""
        pooled = self.vectors.pool(texts)
        return pa.array(
            _sigmoid(self.network.logits(pooled) / self.temperature)
            * pooled.any(axis=1)
        )

    def score(self) -> Column:
        """Return a column expression that applies ``probabilities`` to the ``text`` column."""
        return map_texts(self.probabilities, "double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **vector_kwargs: int
) -> QualityModel:
    """Train word vectors on all ``docs``, then train the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality, 0 for low). 20% of the examples are held out to
    fit the temperature. Given a single class, the network learns to always predict it; given no examples,
    it returns 0.5 for every text with words. ``vector_kwargs`` is forwarded to ``learn_word_vectors``.
    """
    vectors = learn_word_vectors(docs, **vector_kwargs)

    def embed_texts(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * vectors.pooled_size, vectors.pool(texts).ravel()
        )

    examples = (
        sample_labelled_documents(docs, labels, max_examples)
        .select(
            F.xxhash64("text").alias("lot"),
            "label",
            map_texts(embed_texts, "array<float>").alias("pooled"),
        )
        .orderBy("lot", "label")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.pooled_size)
    )
    features, targets = (
        features[features.any(axis=1)],
        examples["label"].to_numpy()[features.any(axis=1)],
    )
    n_holdout = int(len(features) * CALIBRATION_FRACTION)
    network = Network(vectors.pooled_size)
    network.train(features[n_holdout:], targets[n_holdout:])
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(features[:n_holdout]), targets[:n_holdout]),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] that depends only on the row's full text. Null and blank texts score 0."""
    return docs.withColumn("score", model.score())


def drop_poor_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Filter to rows that score at least ``min_score``, leaving the columns unchanged."""
    return docs.filter(model.score() >= min_score)
