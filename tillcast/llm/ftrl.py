"""Sparse logistic regression trained with follow-the-regularised-leader (FTRL) updates.

Implements FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillcast.llm.words import Vector


def sigmoid(margin):
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def append_features(
    vector: Vector, start_index: int, values: Sequence[float]
) -> Vector:
    """Return `vector` with extra features, such as a bias term, starting at `start_index`."""
    indices = np.arange(start_index, start_index + len(values), dtype=np.int32)
    return Vector(
        np.concatenate([vector.indices, indices]),
        np.concatenate([vector.values, values], dtype=np.float32),
    )


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with learning rate `alpha`, smoothing `beta`, L1/L2 penalties and `epochs`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.001
    epochs: int = 4

    def fit(
        self, vectors: Sequence[Vector], labels: Sequence[float], num_features: int
    ) -> np.ndarray:
        """Fit weights on the examples in the given order. Return zeros if there are no examples."""
        z = np.zeros(num_features)
        grad_norms = np.zeros(num_features)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels):
                active_idx = indices.astype(np.intp)
                active_z = z.take(active_idx)
                active_norms = grad_norms.take(active_idx)
                weights = self._weights(active_z, active_norms)
                gradient = (sigmoid(weights @ values) - label) * values
                grad_norms[active_idx] = new_norms = np.sqrt(
                    active_norms**2 + gradient**2
                )
                z[active_idx] = (
                    active_z
                    + gradient
                    - (new_norms - active_norms) / self.alpha * weights
                )
        return self._weights(z, grad_norms)

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Compute weights from the gradient accumulator `z`; they are zero where `|z| <= l1`."""
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)
