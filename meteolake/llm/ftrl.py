"""Follow-the-regularised-leader (FTRL-proximal) updates for sparse linear models."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Weights of `features` x `outputs`, each with a learning rate of its own.

    `l1` keeps weights at exactly zero until their gradients add up to more than it, `l2`
    shrinks the rest."""

    def __init__(self, features: int, outputs: int, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.total = np.zeros((features, outputs))
        self.squares = np.zeros((features, outputs))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        total = self.total[at]
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return -np.sign(total) * np.maximum(np.abs(total) - self.l1, 0) / rate

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Learn from the gradients of the features `at`, which must be distinct."""
        before = self.squares[at]
        after = before + gradient**2
        self.total[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.alpha * self.weights(at)
        self.squares[at] = after
