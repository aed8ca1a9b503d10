"""Shared training utilities for the small NumPy models."""

from collections.abc import Iterator, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minibatches(
    n_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield randomly sampled example indices for each training step, or nothing if there are no examples."""
    for _ in range(steps if n_examples else 0):
        yield rng.integers(n_examples, size=batch_size)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, ICLR 2015). The learning rate decays linearly to zero over `steps`."""

    _DECAYS = 0.9, 0.999

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        steps: int,
        epsilon: float = 1e-8,
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._epsilon = epsilon
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        beta1, beta2 = self._DECAYS
        for param, (exp_avg, exp_avg_sq), gradient in zip(
            self._parameters, self._moments, gradients, strict=True
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - beta2**self._taken)) + self._epsilon
            param -= learning_rate * exp_avg / (1 - beta1**self._taken) / denominator
