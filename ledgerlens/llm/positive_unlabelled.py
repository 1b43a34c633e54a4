"""Train a linear classifier with positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017)."""

from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.adam import Adam, sigmoid


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `n_rows` rows, stored in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one entry per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each margin, using the sigmoid loss.

    The negative risk is estimated as the loss on unlabelled examples minus the positives' contribution, weighted
    by the class ``prior``. An estimate below zero indicates overfitting and is corrected by gradient ascent.
    """
    losses = sigmoid(margins)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    weights = (
        -negative_weights
        if negative_weights @ losses < 0
        else negative_weights - positive_weights
    )
    return weights * losses * (1 - losses)


def fit(
    features: SparseMatrix,
    is_positive: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    steps: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the PU risk with per-feature L1 ``penalties``.

    Examples not marked positive are treated as unlabelled. Weights are constrained to be non-negative, so
    features can only raise the positive-class score, and an example with no features scores lowest.
    """
    model = {"weights": np.zeros(len(penalties)), "bias": np.log([prior / (1 - prior)])}
    optimiser = Adam(model)
    for step in range(steps):
        margin_gradients = risk_gradients(
            features.times(model["weights"]) + model["bias"], is_positive, prior
        )
        weight_gradients = np.bincount(
            features.columns,
            features.values * margin_gradients[features.rows],
            len(penalties),
        )
        gradients = {
            "weights": weight_gradients + penalties,
            "bias": margin_gradients.sum(keepdims=True),
        }
        optimiser.step(gradients, 0.15 * (1 - step / steps))
        np.maximum(model["weights"], 0, out=model["weights"])
    return model["weights"], float(model["bias"][0])
