"""Model training queries. ``out`` is the model store directory where new versions are saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS
from tallyline.execution import create_small_df
from tallyline.jobs.retraining import (
    build_cycle_report,
    run_cycle,
    run_cycles,
    search_learning_rate,
    train_with_report,
)
from tallyline.models.store import ModelStore
from tallyline.models.training import (
    FINE_TUNING_SETTINGS,
    HEAD_ONLY_SETTINGS,
    TrainingSettings,
    fit_full_batch,
    fit_model,
)
from tallyline.operators import scoring
from tallyline.operators.reviews import TRAIN, VALIDATION, label_vector
from tallyline.plans.datasets import load_samples
from tallyline.plugins.encoders import Encoder
from tallyline.schemas import DOUBLE, INT, make_schema
from tallyline.sources.catalog import load_table


def train_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: TrainingSettings = FINE_TUNING_SETTINGS,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Jointly fine-tune the embeddings and head, save the new version and return its validation set predictions."""
    store = ModelStore(spark, data_dir, out, encoder)
    model = store.save(
        fit_model(load_samples(spark, data_dir, TRAIN), store.current(), settings)
    )
    class_exprs = (
        f"CAST(predicted[0][{i}] AS INT) AS {aspect}"
        for i, aspect in enumerate(ASPECTS)
    )
    return scoring.predict_classes(
        load_samples(spark, data_dir, VALIDATION), [model]
    ).selectExpr("review_id", *class_exprs)


def training_summary(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: TrainingSettings = FINE_TUNING_SETTINGS,
) -> DataFrame:
    """Fine-tune the current model, save it and return the run's settings and losses."""
    return train_with_report(
        ModelStore(spark, data_dir, out), load_samples(spark, data_dir, TRAIN), settings
    )


def train_sentiment_head(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: TrainingSettings = HEAD_ONLY_SETTINGS,
) -> DataFrame:
    """Retrain the head with the encoder frozen, save it and return its validation predictions with the true labels."""
    store = ModelStore(spark, data_dir, out)
    model = store.save(
        fit_model(load_samples(spark, data_dir, TRAIN), store.current(), settings)
    )
    return scoring.aspect_probabilities(
        load_samples(spark, data_dir, VALIDATION), model
    ).select(
        "review_id",
        "aspect",
        F.get(label_vector(), "aspect_number").alias("label_class"),
        "predicted_class",
        F.greatest(*scoring.PROBABILITIES).alias("probability"),
    )


def train_head_full_batch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    learning_rate: float = 0.05,
    steps: int = 20,
) -> DataFrame:
    """Train the head with deterministic full-batch updates, save it and return the loss curve."""
    store = ModelStore(spark, data_dir, out)
    [(run, final_metrics)] = fit_full_batch(
        load_samples(spark, data_dir, TRAIN), store.current(), [learning_rate], steps
    )
    store.save(run)
    loss_curve = (
        {"step": step, **vars(metrics)}
        for step, metrics in enumerate([*run.steps, final_metrics])
    )
    return create_small_df(
        spark, loss_curve, make_schema(step=INT, loss=DOUBLE, weight_norm=DOUBLE)
    )


def learning_rate_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Try four learning rates, save the head with the lowest validation loss and return all trials."""
    return search_learning_rate(
        ModelStore(spark, data_dir, out), load_samples(spark, data_dir)
    )


def retrain_cycle(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run one retraining cycle and return its outcome."""
    store = ModelStore(spark, data_dir, out)
    cycle = run_cycle(store, load_table(spark, data_dir, "labeled_reviews"))
    return build_cycle_report(store, cycle, cycle).drop("cycle")


def repeated_retraining(
    spark: SparkSession, data_dir: str, out: str | None = None, cycles: int = 3
) -> DataFrame:
    """Run several retraining cycles, each starting from the latest promoted model, and return their outcomes."""
    store = ModelStore(spark, data_dir, out)
    run_cycles(store, load_table(spark, data_dir, "labeled_reviews"), cycles)
    return build_cycle_report(store, 1, cycles).drop("val_samples", "improvement")
