"""AdamW, after Loshchilov and Hutter, "Decoupled Weight Decay Regularization" (2019)."""

from dataclasses import dataclass, field

import numpy as np


@dataclass
class AdamW:
    """The state for one array of parameters."""

    rate: float
    betas: tuple[float, float] = (0.9, 0.999)
    epsilon: float = 1e-8
    decay: float = 0.01
    _steps: int = field(default=0, init=False)
    _mean: np.ndarray | float = field(default=0.0, init=False)
    _mean_square: np.ndarray | float = field(default=0.0, init=False)

    def step(self, parameters: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """The parameters after one step; those given stay as they are."""
        self._steps += 1
        stepped = self.update(
            parameters, gradient, self._mean, self._mean_square, self._steps
        )
        parameters, self._mean, self._mean_square = stepped
        return parameters

    def update(self, parameters, gradient, mean, mean_square, step: int) -> tuple:
        """The parameters and both moments after the given step, counted from 1. Takes arrays or columns."""
        first, second = self.betas
        mean = first * mean + (1 - first) * gradient
        mean_square = second * mean_square + (1 - second) * gradient**2
        direction = mean / (1 - first**step)
        scale = (mean_square / (1 - second**step)) ** 0.5 + self.epsilon
        return (
            parameters * (1 - self.rate * self.decay) - self.rate * direction / scale,
            mean,
            mean_square,
        )
