"""Jobs that build training and validation sets from manually labeled reviews."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyline.domain import ASPECTS, SAMPLE_RATE, SEED
from tallyline.execution import run_concurrently
from tallyline.operators.reviews import (
    TRAIN,
    VALIDATION,
    parse_labeled_csv,
    filter_by_dataset,
    find_rejected_reviews,
    to_samples,
    find_unlabeled_files,
)
from tallyline.operators.sampling import sample_exact
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.samples import write_samples
from tallyline.sources.tables import save_table

log = logging.getLogger(__name__)


class BadLabelError(ValueError):
    """Raised in strict mode when a review has text but a null, NaN or infinite label."""


@dataclass(frozen=True)
class PreparedData:
    train: DataFrame
    validation: DataFrame
    manifest: dict


def import_labeled_files(files_df: DataFrame, out: str) -> DataFrame:
    """Parse labeled CSV files into ``reviews`` and list files with an unexpected header in ``rejected_files``."""
    reviews_df, rejected_count = run_concurrently(
        files_df.sparkSession,
        lambda: save_table(parse_labeled_csv(files_df), f"{out}/reviews"),
        lambda: save_table(
            find_unlabeled_files(files_df), f"{out}/rejected_files"
        ).count(),
    )
    if rejected_count:
        log.warning(
            "%d files lack the labelled header; they are listed in %s/rejected_files",
            rejected_count,
            out,
        )
    return reviews_df


def clean_reviews(
    labeled: DataFrame, quarantine: str, strict: bool = False
) -> DataFrame:
    """Convert labeled reviews to samples. Rows with invalid labels go to ``quarantine``, or raise in strict mode."""
    if strict:
        _validate_labels(labeled)
    save_table(find_rejected_reviews(labeled), quarantine)
    return to_samples(labeled)


def prepare_data(
    labeled: DataFrame,
    out: str,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    strict: bool = False,
) -> PreparedData:
    """Clean the reviews, sample the training set and keep the full validation set.

    Each run publishes a new version of ``out`` containing ``samples`` (both splits as JSON Lines),
    ``table`` (the same samples with their IDs, as Parquet), the ``rejected`` rows and ``manifest.json``.
    """
    spark = labeled.sparkSession
    if strict:
        _validate_labels(labeled)
    samples_df = to_samples(labeled)
    train_df = sample_exact(
        filter_by_dataset(samples_df, TRAIN), "review_id", rate, seed
    )
    output_dir = VersionedFolder(spark, out)
    with output_dir.new_version() as staging_dir:
        train_df.unionByName(filter_by_dataset(samples_df, VALIDATION)).write.parquet(
            f"{staging_dir.path}/table"
        )
        prepared_df = spark.read.schema(samples_df.schema).parquet(
            f"{staging_dir.path}/table"
        )
        split_counts, *_ = run_concurrently(
            spark,
            lambda: dict(prepared_df.groupBy("dataset").count().collect()),
            lambda: write_samples(prepared_df, f"{staging_dir.path}/samples"),
            lambda: find_rejected_reviews(labeled).write.parquet(
                f"{staging_dir.path}/rejected"
            ),
        )
        manifest = {
            "total_samples": sum(split_counts.values()),
            "train_samples": split_counts.get(TRAIN, 0),
            "val_samples": split_counts.get(VALIDATION, 0),
            "aspects": list(ASPECTS),
        }
        staging_dir.write_json("manifest.json", manifest)
    prepared_df = spark.read.schema(samples_df.schema).parquet(
        f"{output_dir.current().path}/table"
    )
    return PreparedData(
        filter_by_dataset(prepared_df, TRAIN),
        filter_by_dataset(prepared_df, VALIDATION),
        manifest,
    )


def _validate_labels(labeled: DataFrame) -> None:
    if row := find_rejected_reviews(labeled).select("review_id").first():
        raise BadLabelError(
            f"review {row.review_id} has a label that is null, NaN or infinite"
        )
