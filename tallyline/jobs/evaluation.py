"""Model evaluation jobs. Metrics are persisted per model and validation set so they are never recomputed."""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS
from tallyline.models.model import SentimentModel
from tallyline.models.store import ModelStore
from tallyline.operators.metrics import classification_metrics
from tallyline.operators.reviews import label_vector
from tallyline.operators.scoring import predict_classes
from tallyline.operators.versions import is_usable, find_unevaluated_versions
from tallyline.sources.folders import VersionedFolder

log = logging.getLogger(__name__)

# Maximum number of models scored in a single pass over the validation set.
MODELS_PER_PASS = 32


def dataset_id(samples: DataFrame) -> str:
    """Return a fingerprint of the dataset's texts and labels that is independent of row order."""
    hash_sum = F.sum(F.xxhash64("text", *ASPECTS).cast("decimal(28)"))
    row_count, digest = samples.agg(F.count("*"), hash_sum).first()
    return f"{row_count}-{int(digest or 0) % 2**64:016x}"


def measure(samples: DataFrame, models: Sequence[SentimentModel]) -> DataFrame:
    """Compute per-aspect and overall accuracy and F1 for each ``model_id`` in a single pass over the samples."""
    model_predictions = F.posexplode_outer("predicted").alias("at", "classes")
    predictions_df = predict_classes(samples, models).select(
        *ASPECTS, model_predictions
    )
    metrics_df = classification_metrics(
        predictions_df, label_vector(), F.col("classes"), ["at"]
    )
    model_id = F.get(F.lit([model.model_id for model in models]), "at").cast("long")
    return metrics_df.withColumn("model_id", model_id).drop("at")


def evaluate(
    store: ModelStore, samples: DataFrame, models: Sequence[SentimentModel]
) -> DataFrame:
    """Return the metrics of saved models on ``samples``, computing and persisting any that are missing."""
    fingerprint = dataset_id(samples)
    predicate = (F.col("dataset_id") == fingerprint) & F.col("model_id").isin(
        [model.model_id for model in models]
    )
    evaluated_ids = {
        row.model_id
        for row in store.metrics.read().filter(predicate).select("model_id").collect()
    }
    if pending_models := [
        model for model in models if model.model_id not in evaluated_ids
    ]:
        store.metrics.append(
            measure(samples, pending_models).withColumn(
                "dataset_id", F.lit(fingerprint)
            )
        )
    return store.metrics.read().filter(predicate).drop("dataset_id")


def evaluate_pending(
    store: ModelStore, samples: DataFrame, evaluated_df: DataFrame
) -> DataFrame:
    """Return metrics for usable models whose ``model_id`` is not in ``evaluated_df``. Log and skip unusable ones."""
    fingerprint = dataset_id(samples)

    def read_metrics() -> DataFrame:
        return store.metrics.read().filter(F.col("dataset_id") == fingerprint)

    unusable_ids = [
        row.model_id
        for row in store.versions()
        .filter(~is_usable(store.width))
        .select("model_id")
        .collect()
    ]
    if unusable_ids:
        log.warning("skipping broken models %s", sorted(unusable_ids))
    pending_df = find_unevaluated_versions(
        store.versions().filter(is_usable(store.width)), evaluated_df
    )
    for models in store.load_in_groups(
        find_unevaluated_versions(pending_df, read_metrics()), MODELS_PER_PASS
    ):
        store.metrics.append(
            measure(samples, models).withColumn("dataset_id", F.lit(fingerprint))
        )
    return read_metrics().join(pending_df, "model_id", "left_semi").drop("dataset_id")


def build_metrics_documents(metrics_df: DataFrame) -> dict[int, dict]:
    """Collect metrics into one dict per model, mapping each aspect and ``overall`` to accuracy and F1."""
    metrics_by_model = defaultdict(dict)
    for row in metrics_df.collect():
        metrics_by_model[row.model_id][row.aspect] = {
            "accuracy": row.accuracy,
            "f1": row.f1,
        }
    return dict(metrics_by_model)


def write_metrics(metrics: dict, folder: VersionedFolder) -> None:
    with folder.new_version() as staging_dir:
        staging_dir.write_json("metrics.json", metrics)


def evaluate_to_file(
    store: ModelStore, samples: DataFrame, model: SentimentModel, out: str
) -> DataFrame:
    """``evaluate`` one model and publish its ``metrics.json`` as a new version of ``out``."""
    metrics_df = evaluate(store, samples, [model])
    write_metrics(
        build_metrics_documents(metrics_df).get(model.model_id, {}),
        VersionedFolder(store.spark, out),
    )
    return metrics_df
