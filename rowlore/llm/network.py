"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from rowlore.llm.arrays import sigmoid

_TRAINING_STEPS = 1200
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 0.001
_NUM_FOLDS = 3
_TEMPERATURES = np.geomspace(1 / 4, 8, 101)


@dataclass(frozen=True)
class Network:
    """A ReLU hidden layer and a single output unit. The last row of each weight matrix holds the biases."""

    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute logits row by row, so that a result doesn't depend on the other rows in the batch."""
        activations = np.maximum(
            np.einsum("rf,fh->rh", _add_bias_column(features), self.hidden), 0
        )
        return np.einsum("rh,h->r", _add_bias_column(activations), self.output)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Fit the weights on all rows and calibrate the temperature on out-of-fold predictions.

    If either class is missing, the network always predicts the smoothed positive rate (0.5 for empty input).
    """
    positives = np.count_nonzero(labels)
    negatives = np.count_nonzero(labels == 0)
    if not positives or not negatives:
        return Network(
            np.zeros((features.shape[1] + 1, 0)),
            np.log([(positives + 1) / (negatives + 1)]),
        )
    folds = np.arange(len(labels)) % _NUM_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        is_holdout = folds == fold
        fold_model = _train_with_adam(
            features[~is_holdout], labels[~is_holdout], hidden_units
        )
        oof_logits[is_holdout] = fold_model.logits(features[is_holdout])
    return replace(
        _train_with_adam(features, labels, hidden_units),
        temperature=fit_temperature(oof_logits, labels),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the negative log-likelihood of the labels."""
    neg_margins = np.where(labels == 1, -logits, logits)
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: np.logaddexp(0, neg_margins / temperature).sum(),
        )
    )


def _train_with_adam(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> Network:
    """Minimise L2-regularised cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    inputs = _add_bias_column(features)
    hidden = rng.standard_normal((inputs.shape[1], hidden_units)) / np.sqrt(
        inputs.shape[1]
    )
    output = rng.standard_normal(hidden_units + 1) / np.sqrt(hidden_units)
    moments = [
        (np.zeros_like(layer), np.zeros_like(layer)) for layer in (hidden, output)
    ]
    for step, indices in enumerate(
        rng.integers(len(labels), size=(_TRAINING_STEPS, _BATCH_SIZE)), 1
    ):
        batch = inputs[indices]
        activations = _add_bias_column(np.maximum(batch @ hidden, 0))
        errors = (sigmoid(activations @ output) - labels[indices]) / len(indices)
        gradients = (
            batch.T @ (np.outer(errors, output[:-1]) * (activations[:, :-1] > 0)),
            errors @ activations,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, (first_moment, second_moment) in zip(
            (hidden, output), gradients, moments
        ):
            gradient[:-1] += _WEIGHT_PENALTY * layer[:-1]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(hidden, output)


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.concatenate([matrix, np.ones((len(matrix), 1))], axis=1)
