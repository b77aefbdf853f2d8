"""Shared training utilities for the package's small NumPy models."""

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates in place, decaying the learning rate to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
