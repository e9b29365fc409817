"""Queries that evaluate, compare and promote models. ``out`` is the directory of the model store they modify."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.execution import make_run_path
from tallyline.jobs.evaluation import evaluate_pending, evaluate_to_file
from tallyline.jobs.promotion import evaluate_candidate, promote_from_files
from tallyline.models.store import ModelStore
from tallyline.operators import metrics, promotion, scoring
from tallyline.operators.reviews import VALIDATION, label_vector
from tallyline.operators.versions import classify_versions
from tallyline.plans.datasets import load_samples
from tallyline.sources.catalog import load_table
from tallyline.sources.tables import save_table


def validate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved model versions and identify the current and candidate models."""
    return classify_versions(load_table(spark, data_dir, "model_versions"))


def evaluate_current_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the current model's accuracy and F1 on the validation set, per aspect and overall."""
    store = ModelStore(spark, data_dir, out)
    samples_df = load_samples(spark, data_dir, VALIDATION)
    metrics_df = evaluate_to_file(
        store, samples_df, store.current(), f"{store.path}/current_metrics"
    )
    return metrics_df.select("aspect", "model_id", "pairs", "accuracy", "f1")


def evaluate_pending_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute metrics for every usable model not yet evaluated in a retraining cycle."""
    evaluated_df = load_table(spark, data_dir, "metric_files").filter(
        "new_metrics IS NOT NULL"
    )
    samples_df = load_samples(spark, data_dir, VALIDATION)
    return evaluate_pending(
        ModelStore(spark, data_dir, out), samples_df, evaluated_df
    ).drop("pairs")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix per dataset and aspect."""
    predictions_df = scoring.predict_classes(
        load_samples(spark, data_dir), [ModelStore(spark, data_dir).current()]
    )
    matrix_df = metrics.confusion_matrix(
        predictions_df, label_vector(), F.col("predicted")[0], ["dataset"]
    )
    return matrix_df.toDF(
        "dataset", "aspect", "label_class", "predicted_class", "samples"
    )


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's cross-entropy loss per dataset; a train/validation gap suggests overfitting."""
    logits_df = scoring.aspect_logits(
        load_samples(spark, data_dir), ModelStore(spark, data_dir).current()
    )
    return metrics.mean_loss(logits_df, label_vector(), ["dataset"])


def candidate_promotion_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Promote the candidate if it outperforms the current model, and return the comparison."""
    return evaluate_candidate(
        ModelStore(spark, data_dir, out), load_samples(spark, data_dir, VALIDATION)
    )


def f1_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candidate's F1 gain with a bootstrap confidence interval to assess its significance."""
    store = ModelStore(spark, data_dir)
    current = store.current()
    candidate = store.candidate()
    samples_df = load_samples(spark, data_dir, VALIDATION)
    predictions_df = scoring.predict_classes(
        samples_df if candidate else samples_df.limit(0),
        [current, candidate or current],
    )
    return metrics.bootstrap_f1_gain(
        predictions_df, label_vector(), F.col("predicted")[0], F.col("predicted")[1]
    )


def compare_and_promote(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute, log and return the promotion decision for each past retraining cycle from its metrics files."""
    decisions_df = promote_from_files(
        load_table(spark, data_dir, "metric_files"),
        out or make_run_path(spark, "promotions"),
    )
    score_columns = ("old_f1", "new_f1", "improvement")
    return decisions_df.select(
        "cycle_id",
        "deployment",
        *score_columns,
        "status",
        "backup_number",
        "backup_name",
    )


def promotion_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Log all past promotion decisions and return the history with both models' per-aspect metrics."""
    decisions_df = promote_from_files(
        load_table(spark, data_dir, "metric_files"),
        out or make_run_path(spark, "promotions"),
    )
    return decisions_df.select(
        "cycle_id",
        "deployment",
        F.col("timestamp").alias("time_stamp"),
        *("old_f1", "new_f1", "improvement", "status", "backup_name"),
        *(
            promotion.summary_to_array(F.col(f"{prefix}_metrics_summary")).alias(
                f"{prefix}_summary"
            )
            for prefix in ("old", "new")
        ),
    )


def metric_changes_by_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the old and new models' per-aspect metrics for each retraining cycle."""
    return promotion.compare_aspect_metrics(
        promotion.parse_metrics(load_table(spark, data_dir, "metric_files"))
    )


def serving_model_periods(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return each deployment's serving model history with validity intervals (SCD Type 2)."""
    cycles_df = promotion.parse_metrics(
        load_table(spark, data_dir, "metric_files"), overall_f1_only=True
    )
    return save_table(
        promotion.compute_serving_periods(promotion.decide(cycles_df)),
        out or make_run_path(spark, "serving-periods"),
    )
