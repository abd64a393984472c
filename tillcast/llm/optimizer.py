"""Adam and projected L-BFGS optimizers for training the small text models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

# Number of steps in the L-BFGS history, and in the window used to check convergence.
_HISTORY_SIZE = 10


class Adam:
    """In-place Adam optimizer whose learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one Adam update to each parameter."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.02 * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.98**self._done)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**self._done) / scale


def _lbfgs_direction(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion.

    ``history`` holds ``(s, y)`` pairs: the change in position and in gradient at each recent step.
    """
    valid_pairs = [(s, y) for s, y in history if s @ y > 1e-12]
    direction, alphas = -grad, []
    for s, y in reversed(valid_pairs):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    if not valid_pairs:
        return direction / max(np.abs(grad).max(), 1)
    direction *= (
        valid_pairs[-1][0]
        @ valid_pairs[-1][1]
        / (valid_pairs[-1][1] @ valid_pairs[-1][1])
    )
    for s, y in valid_pairs:
        direction += (alphas.pop() - y @ direction / (s @ y)) * s
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    lower_bounds: np.ndarray,
    max_evaluations: int,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize ``objective``, which returns a loss and its gradient, subject to ``lower_bounds``.

    Runs L-BFGS from zero, projecting each step onto the bounds. Stops early once the relative
    improvement over the last ten steps falls below ``tolerance``.
    """
    x = np.zeros(len(lower_bounds))
    step_size = 1.0
    history = deque(maxlen=_HISTORY_SIZE)
    loss, grad = objective(x)
    losses = deque([np.inf, loss], _HISTORY_SIZE + 1)
    for _ in range(max_evaluations - 1):
        is_free = (x > lower_bounds) | (grad < 0)
        direction = _lbfgs_direction(
            grad * is_free, [(s * is_free, y * is_free) for s, y in history]
        )
        trial_x = np.maximum(x + step_size * direction, lower_bounds)
        if losses[0] - losses[-1] < tolerance * losses[-1] or np.allclose(trial_x, x):
            break
        loss, trial_grad = objective(trial_x)
        if loss < losses[-1]:
            history.append((trial_x - x, trial_grad - grad))
            losses.append(loss)
            x, grad, step_size = trial_x, trial_grad, 1.0
        else:
            step_size /= 3
    return x
