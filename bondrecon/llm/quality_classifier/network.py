"""A two-layer binary classifier calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

# Hold out every fifth example of each class to fit the temperature.
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.25, 8, 51)

_STEPS = 1500
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class Network:
    """A network with one ReLU hidden layer and one output logit, divided by ``temperature``."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1."""
        return (
            self.hidden(features) @ self.output_weights + self.output_bias
        ) / self.temperature

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return (1 + np.tanh(self.log_odds(features) / 2)) / 2


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train a network and calibrate it on a holdout set. With no examples, it predicts 0.5."""
    holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        holdout[
            np.flatnonzero(labels == label)[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
        ] = True
    network = _train(features[~holdout], labels[~holdout], np.random.default_rng(seed))
    if not holdout.any():
        return network
    temperature = _fit_temperature(network.log_odds(features[holdout]), labels[holdout])
    return replace(network, temperature=temperature)


def _train(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimise the log loss using Adam with linear learning rate decay."""
    parameters = [
        rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    network = Network(*parameters)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        gradients = _compute_gradients(
            network, features[batch_indices], labels[batch_indices]
        )
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = _LEARNING_RATE * (1 - step / _STEPS) * bias_correction
        for param, grad, exp_avg, exp_avg_sq in zip(
            parameters, gradients, exp_avgs, exp_avg_sqs
        ):
            grad = grad + _WEIGHT_DECAY * param
            exp_avg += (1 - _MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = network.hidden(features)
    errors = (network.probabilities(features) - labels) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return [
        features.T @ hidden_errors,
        hidden_errors.sum(axis=0),
        errors @ hidden,
        errors.sum(),
    ]


def _fit_temperature(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Platt's label smoothing prevents
    overconfidence on a small, perfectly classified calibration set."""
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    scaled_log_odds = log_odds / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_log_odds) - targets * scaled_log_odds).sum(axis=1)
    return float(_TEMPERATURES[losses.argmin()])
