"""Helpers for checking analytical gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from ledgerlens.llm.adam import Weights


def perturb_weights(weights: Weights) -> Weights:
    """Return float64 weights with Gaussian noise added to avoid special-case initial values."""
    rng = np.random.default_rng(0)
    return {
        name: values + rng.normal(0, 0.4, values.shape)
        for name, values in weights.items()
    }


def assert_gradients(
    gradients: Weights, loss_fn: Callable[[Weights], float], weights: Weights
) -> None:
    """Assert that ``gradients`` match central differences of ``loss_fn`` along a random direction per array."""
    rng = np.random.default_rng(1)
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        loss_delta = loss_fn(weights | {name: values + step}) - loss_fn(
            weights | {name: values - step}
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            loss_delta / 2, rel=1e-4
        ), name
