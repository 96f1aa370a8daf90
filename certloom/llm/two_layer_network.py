"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

# Every Nth example is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)
_BATCH_EXAMPLES = 256


class Network(NamedTuple):
    """Model parameters: feature mean and standard deviation, layer weights (bias last), and temperature."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and logits."""
        inputs = _add_bias_column((features - self.mean) / self.spread)
        hidden = _add_bias_column(np.maximum(inputs @ self.hidden, 0))
        return inputs, hidden, hidden @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.activations(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 48,
    n_steps: int = 2000,
    weight_decay: float = 1e-3,
) -> Network:
    """Train on shuffled examples. Given a single class the model always predicts it; given no examples, 1."""
    n_inputs = features.shape[1]
    if len(np.unique(labels)) < 2:
        constant_logit = np.array([np.inf if labels.all() else -np.inf])
        return Network(
            np.zeros(n_inputs),
            np.ones(n_inputs),
            np.zeros((n_inputs + 1, 0)),
            constant_logit,
        )

    rng = np.random.default_rng(0)
    network = Network(
        features.mean(axis=0, dtype=np.float64),
        features.std(axis=0, dtype=np.float64) + 1e-3,
        rng.normal(0, n_inputs**-0.5, (n_inputs + 1, hidden_size)),
        np.zeros(hidden_size + 1),
    )
    calibration_mask = (
        np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    layers = [
        (weights, np.zeros_like(weights), np.zeros_like(weights))
        for weights in (network.hidden, network.output)
    ]
    for step, batch in enumerate(
        rng.choice(np.flatnonzero(~calibration_mask), (n_steps, _BATCH_EXAMPLES))
    ):
        inputs, hidden, logits = network.activations(features[batch])
        logit_grads = (_sigmoid(logits) - labels[batch]) / len(batch)
        hidden_grads = np.outer(logit_grads, network.output[:-1]) * (hidden[:, :-1] > 0)
        for (weights, first_moment, second_moment), gradient in zip(
            layers, (inputs.T @ hidden_grads, hidden.T @ logit_grads)
        ):
            gradient = gradient + weight_decay * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                0.005
                * (1 - step / n_steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    logits = network.activations(features[calibration_mask])[2]
    return network._replace(
        temperature=fit_temperature(logits, labels[calibration_mask])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Labels are Laplace-smoothed so that a small, perfectly classified sample does not cause overconfidence.
    """
    if len(np.unique(labels)) < 2:
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
            )
        ]
    )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.hstack([matrix, np.ones((len(matrix), 1))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
