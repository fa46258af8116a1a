"""A small two-layer classifier in NumPy, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 256
_LEARNING_RATE = 0.01

# The decay rates of Adam's running means of the gradient and of its square.
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999

_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MlpClassifier:
    """Standardised inputs, one rectified hidden layer, and a softmax with a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        targets: np.ndarray,
        hidden_units: int,
        steps: int,
        decay: float,
    ) -> MlpClassifier:
        """Minimise cross-entropy with Adam. A row of ``targets`` holds class probabilities."""
        random, (n_rows, n_inputs) = np.random.default_rng(0), inputs.shape
        spread = inputs.std(axis=0)
        weights = (
            random.normal(0, n_inputs**-0.5, (n_inputs, hidden_units)),
            np.zeros(hidden_units),
            np.zeros((hidden_units, targets.shape[1])),
            np.log((targets.sum(axis=0) + 1) / (n_rows + targets.shape[1])),
        )
        network = cls(
            inputs.mean(axis=0), np.where(spread > 1e-12, spread, 1.0), *weights
        )
        moments = [np.zeros((2, *part.shape)) for part in weights]
        for step in range(1, steps + 1):
            batch = random.integers(n_rows, size=_BATCH_SIZE)
            gradients = network._gradients(inputs[batch], targets[batch], decay)
            unbiasing = np.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
            rate = _LEARNING_RATE * unbiasing * (1 - (step - 1) / steps)
            for part, gradient, (mean, square) in zip(
                weights, gradients, moments, strict=True
            ):
                mean += (1 - _MOMENTUM) * (gradient - mean)
                square += (1 - _SQUARE_MOMENTUM) * (gradient**2 - square)
                part -= rate * mean / (np.sqrt(square) + 1e-8)
        return network

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> MlpClassifier:
        """The network with the temperature that best fits rows on which it was not trained.

        The targets are drawn towards even odds by the weight of one row per class, so that a few
        rows without a mistake do not make the network certain.
        """
        softened = (targets * len(targets) + 1) / (len(targets) + targets.shape[1])
        logits = self._layers(inputs)[-1]
        fits = [
            (softened * _log_softmax(logits / heat)).sum() for heat in _TEMPERATURES
        ]
        return replace(self, temperature=float(_TEMPERATURES[np.argmax(fits)]))

    def log_probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """For each row, the logarithm of each class's probability."""
        return _log_softmax(self._layers(inputs)[-1] / self.temperature)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standard = (inputs - self.centre) / self.scale
        hidden = np.maximum(standard @ self.hidden_weights + self.hidden_bias, 0)
        return standard, hidden, hidden @ self.output_weights + self.output_bias

    def _gradients(
        self, inputs: np.ndarray, targets: np.ndarray, decay: float
    ) -> tuple:
        standard, hidden, logits = self._layers(inputs)
        output_error = (np.exp(_log_softmax(logits)) - targets) / len(inputs)
        hidden_error = output_error @ self.output_weights.T * (hidden > 0)
        return (
            standard.T @ hidden_error + decay * self.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ output_error + decay * self.output_weights,
            output_error.sum(axis=0),
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
