"""Classification metrics for samples with one label and one prediction per aspect.

F1 is always the macro average: the unweighted mean of 2TP / (2TP + FP + FN) over the classes that occur
in labels or predictions.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS, OVERALL, SEED, SENTIMENTS
from tallyline.execution import materialize
from tallyline.functions.numbers import cross_entropy, decode_label
from tallyline.schemas import LONG, make_schema

_CLASSES = range(len(SENTIMENTS))
_CELLS = tuple(product(_CLASSES, _CLASSES))

# Number of shards that the bootstrap resamples independently.
_BOOTSTRAP_SHARDS = 32


def align_predictions(
    samples: DataFrame, predictions: DataFrame, join_key: str = "review_id"
) -> DataFrame:
    """Join samples to a predictions table with one class column per aspect, adding the ``predicted`` array."""
    return samples.join(
        predictions.select(join_key, F.array(*ASPECTS).alias("predicted")), join_key
    )


def confusion_matrix(
    df: DataFrame, first: Column, second: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``rows`` for each ``first_class`` and ``second_class`` pair per group and aspect, zero-filled.

    ``first`` and ``second`` are class arrays in aspect order. Without grouping, empty input gives an all-zero matrix.
    """
    cells = ", ".join(
        f"struct({a} AS first_class, {b} AS second_class, cell_{a}{b} AS rows)"
        for a, b in _CELLS
    )
    counts = _count_class_pairs(df, first, second, by)
    if not by:
        all_aspects = df.sparkSession.sql(f"SELECT explode(array{ASPECTS}) AS aspect")
        counts = counts.unionByName(all_aspects, allowMissingColumns=True)
    return _pivot_pair_counts(counts, by).selectExpr(
        *by, "aspect", f"inline(array({cells}))"
    )


def classification_metrics(
    df: DataFrame, labels: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pairs``, ``accuracy`` and ``f1`` per group and aspect, plus an ``overall`` row pooling all aspects."""
    counts = _count_class_pairs(df, labels, predicted, by)
    matrices = _pivot_pair_counts(
        counts.withColumn("aspect", F.expr(f"explode(array(aspect, '{OVERALL}'))")), by
    )
    total_pairs = " + ".join(f"cell_{a}{b}" for a, b in _CELLS)
    true_positives = [f"cell_{c}{c}" for c in _CLASSES]
    class_totals = [
        " + ".join(f"cell_{c}{other} + cell_{other}{c}" for other in _CLASSES)
        for c in _CLASSES
    ]
    return matrices.selectExpr(
        *by,
        "aspect",
        f"{total_pairs} AS pairs",
        f"({' + '.join(true_positives)}) / ({total_pairs}) AS accuracy",
        f"{_macro_f1_sql(true_positives, class_totals)} AS f1",
    )


def mean_loss(
    aspect_logits: DataFrame, labels: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean cross-entropy per group and aspect, plus an ``overall`` row averaging the aspects."""
    loss = cross_entropy(
        [F.col(f"logit_{c}") for c in _CLASSES], F.get(labels, "aspect_number")
    )
    losses = aspect_logits.groupBy(*by, "aspect_number").agg(
        F.count("*").alias("samples"), F.avg(loss).alias("loss")
    )
    aspect_names = F.array(
        decode_label(F.col("aspect_number"), ASPECTS), F.lit(OVERALL)
    )
    grouped = losses.withColumn("aspect", F.explode(aspect_names)).groupBy(
        *by, "aspect"
    )
    return grouped.agg(F.max("samples").alias("samples"), F.avg("loss").alias("loss"))


def bootstrap_f1_gain(
    df: DataFrame,
    labels: Column,
    old_preds: Column,
    new_preds: Column,
    replicates: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute the pooled F1 gain of new over old predictions, with a 95% paired bootstrap confidence interval.

    F1 depends on a sample only through twelve small counts, so samples are first grouped by count pattern;
    the number of patterns is bounded regardless of table size. Each replicate then draws multinomial weights
    for the patterns, which is equivalent to resampling with replacement. Empty input returns no rows.
    """
    count_exprs = {}
    for model, c in product(("old", "new"), _CLASSES):
        indicators = [
            (f"int(labels[{i}] = {c})", f"int({model}[{i}] = {c})")
            for i in range(len(ASPECTS))
        ]
        count_exprs[f"{model}_hits_{c}"] = " + ".join(
            f"{label} * {pred}" for label, pred in indicators
        )
        count_exprs[f"{model}_mentions_{c}"] = " + ".join(
            f"{label} + {pred}" for label, pred in indicators
        )
    patterns = (
        df.select(
            labels.alias("labels"), old_preds.alias("old"), new_preds.alias("new")
        )
        .selectExpr(*(f"{expr} AS {name}" for name, expr in count_exprs.items()))
        .groupBy(*count_exprs)
        .agg(F.count("*").alias("samples"))
        .withColumn("share", F.pmod(F.xxhash64(*count_exprs), _BOOTSTRAP_SHARDS))
    )
    patterns = materialize(patterns, "sample-kinds")
    shard_sizes = dict(patterns.groupBy("share").sum("samples").collect())

    resampled = patterns.groupBy("share").applyInArrow(
        lambda shard: _resample_shard(
            list(count_exprs), shard_sizes, replicates, seed, shard
        ),
        make_schema(replicate=LONG, **dict.fromkeys(count_exprs, LONG)),
    )
    old_f1, new_f1 = (
        _macro_f1_sql(
            [f"sum({model}_hits_{c})" for c in _CLASSES],
            [f"sum({model}_mentions_{c})" for c in _CLASSES],
        )
        for model in ("old", "new")
    )
    gains = resampled.groupBy("replicate").agg(F.expr(f"{new_f1} - {old_f1} AS gain"))
    return gains.selectExpr(
        f"{sum(shard_sizes.values())}L AS val_samples",
        "max(gain) FILTER (WHERE replicate = 0) AS gain",
        "percentile(gain, 0.025) FILTER (WHERE replicate > 0) AS gain_low",
        "percentile(gain, 0.975) FILTER (WHERE replicate > 0) AS gain_high",
    ).filter("gain IS NOT NULL")


def _resample_shard(
    count_cols: list[str],
    shard_sizes: dict[int, int],
    replicates: int,
    seed: int,
    patterns: pa.Table,
) -> pa.Table:
    """Compute one shard's partial counts for every replicate. Replicate 0 holds the observed counts."""
    shard_id = patterns["share"][0].as_py()
    sizes = np.array([shard_sizes[i] for i in sorted(shard_sizes)])
    # Every task uses the same seed for this draw, so all shards agree on each replicate's per-shard sample sizes.
    allocations = np.random.default_rng(seed).multinomial(
        sizes.sum(), sizes / sizes.sum(), replicates
    )
    sample_sizes = allocations[:, sorted(shard_sizes).index(shard_id)]

    patterns = patterns.sort_by([(name, "ascending") for name in count_cols])
    weights = patterns["samples"].to_numpy()
    counts = np.column_stack([patterns[name].to_numpy() for name in count_cols])
    rng = np.random.default_rng([seed, shard_id + 1])
    batches = np.array_split(sample_sizes, replicates // 50 + 1)
    resampled = (
        rng.multinomial(batch, weights / weights.sum()) @ counts for batch in batches
    )
    totals = np.vstack([weights @ counts, *resampled])
    return pa.table(
        {
            "replicate": np.arange(len(totals)),
            **dict(zip(count_cols, totals.T, strict=True)),
        }
    )


def _count_class_pairs(
    df: DataFrame, first: Column, second: Column, by: Sequence[str]
) -> DataFrame:
    class_arrays = df.select(*by, first.alias("first"), second.alias("second"))
    # A non-outer explode would add a filter on empty arrays, which would run model inference a second time.
    pairs = class_arrays.select(
        *by, "second", F.posexplode_outer("first").alias("aspect", "a")
    )
    counts = pairs.groupBy(*by, "aspect", "a", F.expr("second[aspect] AS b")).count()
    return counts.withColumn("aspect", decode_label(F.col("aspect"), ASPECTS))


def _pivot_pair_counts(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    cells = (
        F.expr(f"sum(IF(a = {a} AND b = {b}, count, 0)) AS cell_{a}{b}")
        for a, b in _CELLS
    )
    return pair_counts.groupBy(*by, "aspect").agg(*cells)


def _macro_f1_sql(true_positives: Sequence[str], class_totals: Sequence[str]) -> str:
    """Build the SQL for macro F1 from each class's true positives and total (label count plus prediction count)."""
    f1_sum = " + ".join(
        f"2 * {tp} / greatest({n}, 1)"
        for tp, n in zip(true_positives, class_totals, strict=True)
    )
    num_present_classes = " + ".join(f"int({n} > 0)" for n in class_totals)
    return f"(({f1_sum}) / ({num_present_classes}))"
