"""NumPy forward and backward passes of the sequence model, run within each Spark task.

A gated recurrent encoder processes the history one week at a time. A small decoder maps its state
and a future day's known covariates to that day's mean and prediction interval. This follows the
multi-horizon quantile forecaster of Wen et al. (2017), which predicts all horizons in one step.
"""

from dataclasses import dataclass

import numpy as np

# Huber threshold in units of a series' spread: loss on the mean is quadratic below, linear above.
_HUBER_LIMIT = 4.0


def _with_bias(inputs: np.ndarray) -> np.ndarray:
    return np.concatenate([inputs, np.ones_like(inputs[..., :1])], axis=-1)


@dataclass(frozen=True)
class Network:
    """The network architecture. Weights are one flat vector so that Spark can sum the gradients."""

    week_inputs: int
    day_inputs: int
    quantiles: tuple[float, float]
    state_size: int = 16
    hidden_size: int = 32

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.week_inputs + self.state_size + 1, 2 * self.state_size),
            (self.state_size, self.hidden_size),
            (self.day_inputs + 1, self.hidden_size),
            (self.hidden_size + 1, 1 + len(self.quantiles)),
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, scaled by each layer's fan-in."""
        rng = np.random.default_rng(seed)
        return np.concatenate(
            [rng.normal(0, 0.5 / n**0.5, n * m) for n, m in self._shapes()]
        )

    def _matrices(self, weights: np.ndarray) -> list[np.ndarray]:
        offsets = np.cumsum([n * m for n, m in self._shapes()])
        return list(map(np.reshape, np.split(weights, offsets[:-1]), self._shapes()))

    def _forward(
        self, weights: np.ndarray, weeks: np.ndarray, days: np.ndarray
    ) -> tuple:
        w_recurrent, w_state, w_day, w_output = self._matrices(weights)
        state = np.zeros((len(weeks), self.state_size), weights.dtype)
        cache = []
        for week in weeks.swapaxes(0, 1):
            cell_input = _with_bias(np.hstack([week, state]))
            candidate, gate = np.split(np.tanh(cell_input @ w_recurrent), 2, axis=1)
            cache.append((cell_input, state, candidate, gate))
            state = state + (1 + gate) / 2 * (candidate - state)
        hidden = np.maximum((state @ w_state)[:, None] + _with_bias(days) @ w_day, 0)
        return _with_bias(hidden) @ w_output, hidden, state, cache

    def predict(
        self, weights: np.ndarray, weeks: np.ndarray, days: np.ndarray
    ) -> np.ndarray:
        """Return the mean followed by the quantiles for each window and forecast day."""
        return self._forward(weights, weeks, days)[0]

    def loss_and_gradient(
        self,
        weights: np.ndarray,
        weeks: np.ndarray,
        days: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the average loss per forecast day and its gradient.

        The loss is the Huber loss of the mean plus the pinball loss of the quantiles.
        """
        w_recurrent, w_state, _, w_output = self._matrices(weights)
        outputs, hidden, state, cache = self._forward(weights, weeks, days)
        errors = outputs - targets[..., None]
        clipped_errors = np.clip(errors[..., :1], -_HUBER_LIMIT, _HUBER_LIMIT)
        pinball_grad = (errors[..., 1:] > 0) - np.array(self.quantiles, weights.dtype)
        d_outputs = (
            np.concatenate([clipped_errors, pinball_grad], axis=-1) / targets.size
        )
        loss = np.sum(d_outputs * errors) - np.mean(clipped_errors**2) / 2

        d_hidden = (d_outputs @ w_output[:-1].T) * (hidden > 0)
        d_state = d_hidden.sum(axis=1) @ w_state.T
        d_recurrent = np.zeros_like(w_recurrent)
        for cell_input, prev_state, candidate, gate in reversed(cache):
            d_candidate = d_state * (1 + gate) / 2 * (1 - candidate**2)
            d_gate = d_state * (candidate - prev_state) / 2 * (1 - gate**2)
            d_preactivation = np.hstack([d_candidate, d_gate])
            d_recurrent += cell_input.T @ d_preactivation
            d_state = (
                d_state * (1 - gate) / 2
                + d_preactivation @ w_recurrent[self.week_inputs : -1].T
            )
        sum_axes = ((0, 1), (0, 1))
        gradients = [
            d_recurrent,
            state.T @ d_hidden.sum(axis=1),
            np.tensordot(_with_bias(days), d_hidden, sum_axes),
            np.tensordot(_with_bias(hidden), d_outputs, sum_axes),
        ]
        return float(loss), np.concatenate([gradient.ravel() for gradient in gradients])


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). It updates its own copy of the weights."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.steps = weights.copy(), 0
        self._mean, self._square = np.zeros_like(self.weights), np.zeros_like(
            self.weights
        )

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self.steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.999**self.steps)) + 1e-8
        self.weights -= learning_rate * self._mean / (1 - 0.9**self.steps) / denominator
