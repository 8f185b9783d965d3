"""Adam, for the small numpy networks trained here."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(params: list[np.ndarray], slopes: Callable[[int, list[np.ndarray]], list[np.ndarray]], steps: int, rate: float,
             decay: float = 1e-5) -> list[np.ndarray]:
    """``params`` after ``steps`` steps against ``slopes(step, params)``."""
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        for i, slope in enumerate(slopes(step, params)):
            slope = slope + decay * params[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            params[i] = params[i] - rate * mean[i] / (1 - 0.9 ** step) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return params
