"""Sentiment model definition: a text encoder and two linear heads over its feature vector."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyline.plugins.encoders import Encoder


@dataclass(frozen=True, eq=False)
class LinearHead:
    """A linear layer. ``matrix`` has one row per output: the feature weights followed by the bias."""

    matrix: np.ndarray

    @classmethod
    def of(
        cls, weight: Sequence[Sequence[float]], bias: Sequence[float]
    ) -> "LinearHead":
        return cls(np.column_stack([weight, bias]).astype(np.float64))

    @classmethod
    def stack(cls, heads: Sequence["LinearHead"]) -> "LinearHead":
        """Concatenate heads so that they can be applied in a single matrix multiplication."""
        return cls(np.concatenate([head.matrix for head in heads]))

    @property
    def weight(self) -> np.ndarray:
        return self.matrix[:, :-1]

    @property
    def bias(self) -> np.ndarray:
        return self.matrix[:, -1]

    @property
    def width(self) -> int:
        return self.weight.shape[1]

    def apply(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weight.T + self.bias


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """An encoder and its heads. Output ``3a + c`` of the sentiment head is the logit for aspect a and class c.

    ``model_id`` is None until the model is saved. ``mention`` is None if the model has no valid mention head.
    """

    model_id: int | None
    encoder: Encoder
    sentiment: LinearHead
    mention: LinearHead | None = None
