"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999

# Every fifth row of each class is held out for calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 20, 200)


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU layer and a logit divided by ``temperature``."""

    center: np.ndarray
    scale: float
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, hidden: int, seed: int
    ) -> "Network":
        """Train on 0/1 labels, then calibrate on held-out rows.

        If either class is missing, training is skipped and the model always predicts the smoothed
        positive rate, which is 0.5 for an empty training set.
        """
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        n_pos = labels.sum()
        prior_logit = np.log((n_pos + 1) / (len(labels) - n_pos + 1))
        w1 = rng.normal(0, n_features**-0.5, (n_features, hidden))
        weights = (w1, np.zeros(hidden), np.zeros(hidden), np.array(prior_logit))
        if n_pos in (0, len(labels)):
            return cls(np.zeros(n_features), 1.0, weights)

        rank_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
        center = inputs[~is_holdout].mean(axis=0)
        network = cls(
            center, float((inputs[~is_holdout] - center).std()) or 1.0, weights
        )
        network._descend(inputs[~is_holdout], labels[~is_holdout], rng)
        temperature = fit_temperature(
            network.logits(inputs[is_holdout]), labels[is_holdout]
        )
        return replace(network, temperature=temperature)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return self._forward(inputs)[-1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(inputs) / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        standardized = (inputs - self.center) / self.scale
        activations = np.maximum(standardized @ w1 + b1, 0)
        return standardized, activations, activations @ w2 + b2

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradient of the mean log loss, with weight decay, for each parameter."""
        w1, _, w2, _ = self.weights
        standardized, activations, logits = self._forward(inputs)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, w2) * (activations > 0)
        return (
            standardized.T @ grad_hidden + _WEIGHT_DECAY * w1,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits + _WEIGHT_DECAY * w2,
            grad_logits.sum(),
        )

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Update the weights in place with Adam, decaying the learning rate linearly to zero."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            bias_correction = np.sqrt(1 - _SQUARE_MOMENTUM**step) / (
                1 - _MOMENTUM**step
            )
            step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
            gradients = self._gradients(inputs[batch_indices], labels[batch_indices])
            for weight, gradient, (exp_avg, exp_avg_sq) in zip(
                self.weights, gradients, moments
            ):
                exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
                exp_avg_sq += (1 - _SQUARE_MOMENTUM) * (gradient**2 - exp_avg_sq)
                weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss, or return 1 for empty input.

    Labels are smoothed as in Platt scaling, so a small, perfectly classified calibration set
    doesn't make the model overconfident.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
