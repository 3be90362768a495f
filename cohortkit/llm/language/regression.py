"""Sparse multinomial logistic regression and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortkit.llm.language.features import SparseVector
from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

TEMPERATURES = np.geomspace(1 / 64, 64, 337)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class FtrlOptimiser:
    """Follow-the-regularized-leader (FTRL) with elastic-net penalties and per-coordinate learning rates.

    See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). A weight stays exactly
    zero until the magnitude of its accumulated gradient exceeds ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        vectors: Sequence[SparseVector],
        labels: Sequence[int],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train on the examples in the given order and return weights indexed by feature and class."""
        linear_acc = np.zeros(shape, np.float32)
        sq_grad_acc = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels):
                prev_linear = linear_acc.take(indices, axis=0)
                prev_sq_grad = sq_grad_acc.take(indices, axis=0)
                weights = self._weights(prev_linear, prev_sq_grad)
                error = np.exp(log_softmax(values @ weights))
                error[label] -= 1
                gradient = np.outer(values, error)
                new_sq_grad = prev_sq_grad + gradient**2
                linear_acc[indices] = (
                    prev_linear
                    + gradient
                    - (np.sqrt(new_sq_grad) - np.sqrt(prev_sq_grad))
                    / self.alpha
                    * weights
                )
                sq_grad_acc[indices] = new_sq_grad
        return self._weights(linear_acc, sq_grad_acc)

    def _weights(self, linear_acc: np.ndarray, sq_grad_acc: np.ndarray) -> np.ndarray:
        return (np.clip(linear_acc, -self.l1, self.l1) - linear_acc) / (
            (self.beta + np.sqrt(sq_grad_acc)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy on held-out examples, or 1 if there are none.

    Label smoothing with the weight of one example prevents overconfidence on a small, perfectly classified sample.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: -(
                targets * log_softmax(logits / temperature)
            ).sum(),
        )
    )
