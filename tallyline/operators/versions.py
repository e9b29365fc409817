"""Queries on the model versions table, which has one small row per training run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS, FEATURE_WIDTH, SENTIMENTS


def is_usable(feature_width: int = FEATURE_WIDTH) -> Column:
    """Check that the sentiment head has finite weights and biases for every aspect and class."""
    return _is_valid_head("sentiment", len(ASPECTS) * len(SENTIMENTS), feature_width)


def has_mention_head(feature_width: int = FEATURE_WIDTH) -> Column:
    return _is_valid_head("mention", len(ASPECTS), feature_width)


def newest_first() -> list[Column]:
    """Return descending sort keys: promotion time (save time if never promoted), then ``model_id`` to break ties."""
    return [F.coalesce("promoted_at", "saved_at").desc(), F.desc("model_id")]


def classify_versions(
    versions: DataFrame, feature_width: int = FEATURE_WIDTH
) -> DataFrame:
    """Return each version's validation flags and ``state``: broken, current, backup, candidate or unused."""
    flagged = versions.withColumns(
        {"usable": is_usable(feature_width), "promoted": F.isnotnull("promoted_at")}
    )
    is_newest = (
        F.row_number().over(
            Window.partitionBy("usable", "promoted").orderBy(*newest_first())
        )
        == 1
    )
    state = F.expr(
        "CASE WHEN NOT usable THEN 'broken' WHEN promoted THEN IF(newest, 'current', 'backup')"
        " ELSE IF(newest, 'candidate', 'unused') END"
    )
    ranked = flagged.withColumn(
        "mention_usable", has_mention_head(feature_width)
    ).withColumn("newest", is_newest)
    return ranked.select("model_id", "usable", "mention_usable", state.alias("state"))


def find_unevaluated_versions(versions: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Return the versions whose ``model_id`` is not in ``evaluated``."""
    return versions.join(
        evaluated.select("model_id").distinct(), "model_id", "left_anti"
    )


def _is_valid_head(head: str, num_outputs: int, feature_width: int) -> Column:
    has_valid_shape = (
        f"array_size({head}_weight) = {num_outputs} AND array_size({head}_bias) = {num_outputs}"
        f" AND forall({head}_weight, weights -> array_size(weights) = {feature_width})"
    )
    is_finite = f"forall(concat(flatten({head}_weight), {head}_bias), value -> abs(value) < double('inf'))"
    return F.expr(f"coalesce({has_valid_shape} AND {is_finite}, false)")
