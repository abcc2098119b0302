"""Limited-memory BFGS (L-BFGS) for fitting small models on a bounded sample."""

import warnings
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4


class ConvergenceError(UserWarning):
    """Warning issued when a fit reaches a limit before converging."""


def _compute_descent_direction(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from recent steps and gradient differences, using the two-loop recursion."""
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimise(
    parameters: Sequence[np.ndarray],
    objective: Callable[[], tuple[float, Sequence[np.ndarray]]],
    decay: float,
    tolerance: float = 1e-4,
    max_steps: int = 2000,
) -> None:
    """Optimise ``parameters`` in place with an L2 penalty; ``objective`` returns the current loss and its gradients.

    The fit has converged when the loss decreases by less than ``tolerance`` over ten steps. Issues a
    ``ConvergenceError`` warning if it has not converged after ``max_steps``.
    """
    split_indices = np.cumsum([array.size for array in parameters])[:-1]

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray]:
        for array, values in zip(parameters, np.split(point, split_indices)):
            array[...] = values.reshape(array.shape)
        loss, grads = objective()
        return (
            loss + decay * (point @ point) / 2,
            np.concatenate(grads, axis=None) + decay * point,
        )

    point, history = np.concatenate(parameters, axis=None), deque(maxlen=HISTORY_SIZE)
    loss, grad = evaluate(point)
    recent_losses = deque([np.inf], maxlen=HISTORY_SIZE)
    for _ in range(max_steps):
        if recent_losses[0] - loss < tolerance:
            return
        step = _compute_descent_direction(grad, history)
        while not (trial := evaluate(point + step))[0] <= loss + SUFFICIENT_DECREASE * (
            step @ grad
        ):
            step = step / 2
        if step @ (trial[1] - grad) > 1e-18:
            history.append((step, trial[1] - grad))
        recent_losses.append(loss)
        point, (loss, grad) = point + step, trial
    warnings.warn(
        f"the loss was still falling after {max_steps} steps",
        ConvergenceError,
        stacklevel=2,
    )
