"""Adam optimiser (Kingma and Ba, 2015) for model weights stored as a dictionary of arrays."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser that updates `weights` in place from the supplied gradients."""

    def __init__(self, weights: Weights):
        self.weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update, changing each weight by roughly ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            # Adding 1e-20 stops the moments of unused weights from decaying to subnormal floats, which are slow.
            first_moment += 0.1 * (gradient - first_moment) + 1e-20
            second_moment += 0.01 * (gradient * gradient - second_moment) + 1e-20
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
