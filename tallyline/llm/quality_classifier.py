"""Quality classifier using regularized quadratic discriminant analysis (Friedman, 1989) on document statistics.

Each class is modeled as a Gaussian over the transformed statistics. Fitting only needs per-class sums and sums of
products, so it takes a single aggregation over the labeled rows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.arrays import from_tensor, to_matrix
from tallyline.llm.columns import map_slices, to_valid_utf8, with_struct_fields
from tallyline.llm.text_statistics import count_distinct, text_statistics
from tallyline.llm.texts import Words, segment_ids, segment_sums

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "symbol_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "short_word_share",
    "distinct_word_share",
    "repeated_word_share",
    "duplicate_line_share",
)

_SHORT_WORD_BYTES = 3
_MIN_VARIANCE = 1e-4


def add_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column with the ``FEATURES`` statistics, computed over each full ``text``.

    Values are finite even for null and empty texts. Sizes are log-transformed and ratios are square-root-transformed
    to bring their distributions closer to normal.
    """
    return with_struct_fields(
        docs, map_slices(_compute_features, "features array<double>", to_valid_utf8())
    )


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian class density weighted by its prior. The covariance is factorized once and stored as ``whitening``."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    poor: ClassDensity
    good: ClassDensity

    def probability_good(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def fit_discriminant(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> Discriminant:
    """Fit the classifier on ``features`` and ``label`` (1 = good, 0 = poor), ignoring other labels and nulls.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward the pooled
    diagonal by ``shrinkage``. Rows are not deduplicated. If either class has no examples, every text gets the same
    score: the smoothed fraction of good examples, or 0.5 for an empty training set.
    """
    moments = _class_moments(examples)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(
            *(
                ClassDensity.of(np.zeros(len(FEATURES)), np.eye(len(FEATURES)), p)
                for p in priors
            )
        )

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    blended = (1 - pooling) * covariances + pooling * pooled
    regularized = (1 - shrinkage) * blended + np.diag(
        shrinkage * np.diag(pooled) + _MIN_VARIANCE
    )
    return Discriminant(*map(ClassDensity.of, means, regularized, priors))


def score_quality(
    df: DataFrame, model: Discriminant, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of good quality given ``features``) and ``predicted`` (1 if score >= ``threshold``)."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probability_good(to_matrix(features, len(FEATURES))))

    scored = df.withColumn("score", score("features"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_features(texts: pa.Array) -> dict:
    words = Words(texts)
    stats = text_statistics(texts, words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(stats["word_chars"], 1)
    n_lines = words.count_bytes(b"\n")
    sizes = [words.counts, stats["word_chars"] / n_words, words.counts / n_lines]
    ratios = [
        stats["n_symbols"] / n_chars,
        words.count_bytes(string.ascii_uppercase.encode()) / n_chars,
        words.count_bytes(string.digits.encode()) / n_chars,
        words.count_bytes(string.punctuation.encode()) / n_chars,
        segment_sums(words.ends - words.starts <= _SHORT_WORD_BYTES, words.bounds)
        / n_words,
        count_distinct(words.hashes, segment_ids(words.bounds), len(texts)) / n_words,
        stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / n_lines,
    ]
    return {
        "features": from_tensor(np.concatenate([np.log1p(sizes), np.sqrt(ratios)]).T)
    }


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class, giving the count, feature sums and sums of products."""
    shape = (2, len(FEATURES) + 1, len(FEATURES) + 1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            design_matrix = np.insert(
                to_matrix(batch["features"], len(FEATURES)), 0, 1, axis=1
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                moments[label] += class_rows.T @ class_rows
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "part": moments.ravel()}
        )

    valid_examples = examples.filter(
        F.col("label").isin(0, 1) & F.col("features").isNotNull()
    ).select("label", "features")
    totals = dict(
        valid_examples.mapInArrow(compute_partial_moments, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    )
    return np.reshape([totals.get(cell, 0.0) for cell in range(np.prod(shape))], shape)
