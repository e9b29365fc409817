"""Numeric column expressions for validation, aggregation and classification scores."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.domain import SENTIMENTS


def all_finite(*columns: str) -> Column:
    """Return whether all columns are finite (not null, NaN or infinite). The result is never null."""
    condition = " AND ".join(f"abs(`{name}`) < double('inf')" for name in columns)
    return F.expr(f"coalesce({condition}, false)")


def sums_or_zero(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name and defaulting to 0 if it has no non-null values."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in columns]


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert logits to class probabilities, subtracting the maximum logit for numerical stability."""
    exp_logits = _shifted_exponentials(logits)
    total = reduce(add, exp_logits)
    return [exp_logit / total for exp_logit in exp_logits]


def cross_entropy(logits: Sequence[Column], label: Column) -> Column:
    """Return the negative natural log of the true class's probability."""
    logit_gap = F.greatest(*logits) - F.get(F.array(*logits), label)
    return F.log(reduce(add, _shifted_exponentials(logits))) + logit_gap


def argmax(values: Sequence[Column]) -> Column:
    """Return the zero-based index of the maximum value. Ties resolve to the first occurrence."""
    return (F.array_position(F.array(*values), F.greatest(*values)) - 1).cast("int")


def decode_label(class_id: Column, class_names: Sequence[str] = SENTIMENTS) -> Column:
    """Return the name for a class ID, or null if the ID is out of range."""
    return F.get(F.array(*map(F.lit, class_names)), class_id)


def _shifted_exponentials(logits: Sequence[Column]) -> list[Column]:
    max_logit = F.greatest(*logits)
    return [F.exp(logit - max_logit) for logit in logits]
