"""Queries that turn labelled reviews into training data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.domain import SAMPLE_RATE, SEED
from tallyline.execution import make_run_path, run_concurrently, create_small_df
from tallyline.jobs.datasets import clean_reviews, import_labeled_files, prepare_data
from tallyline.models.store import ModelStore
from tallyline.operators.reviews import (
    TRAIN,
    summarize_cleaning,
    filter_by_dataset,
    label_vector,
    to_samples,
)
from tallyline.operators.sampling import sample_exact
from tallyline.operators.scoring import pad_tokens
from tallyline.plugins.tokenizers import Tokenizer
from tallyline.schemas import LONG, STRING, make_schema
from tallyline.sources.catalog import load_table, load_table_or_empty
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.samples import LAYOUTS, read_samples, write_samples

_MANIFEST = make_schema(
    total_samples=LONG, train_samples=LONG, val_samples=LONG, aspects=ArrayType(STRING)
)


def import_labeled_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import the uploaded CSV files that contain labels into one typed table and return it."""
    files_df = load_table_or_empty(spark, data_dir, "review_files")
    return import_labeled_files(files_df, out or make_run_path(spark, "labeled-import"))


def clean_labeled_reviews(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the cleaned training samples, quarantining rows with invalid labels in ``out``."""
    labeled_df = load_table(spark, data_dir, "labeled_reviews")
    return clean_reviews(
        labeled_df, out or make_run_path(spark, "rejected-reviews"), strict
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaning outcomes of the labelled reviews per dataset."""
    return summarize_cleaning(load_table(spark, data_dir, "labeled_reviews"))


def sample_training_rows(
    spark: SparkSession, data_dir: str, rate: float = SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Return a deterministic, exact-size sample of the training set (10% by default)."""
    return sample_exact(
        load_samples(spark, data_dir, TRAIN), "review_id", rate, seed
    ).select("review_id", "text")


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Write the sampled training set and the validation set, and return their manifest."""
    labeled_df = load_table(spark, data_dir, "labeled_reviews")
    prepared_data = prepare_data(
        labeled_df, out or make_run_path(spark, "training-data"), rate, seed, strict
    )
    return create_small_df(spark, [prepared_data.manifest], _MANIFEST)


def samples_json_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the samples as JSON arrays and JSON Lines, read both back and return their union, tagged by layout."""
    samples_df = load_samples(spark, data_dir)
    export_folder = VersionedFolder(spark, out or make_run_path(spark, "sample-export"))
    with export_folder.new_version() as staging:
        run_concurrently(
            spark,
            *(
                partial(write_samples, samples_df, f"{staging.path}/{layout}", layout)
                for layout in LAYOUTS
            ),
        )
    export_path = export_folder.current().path
    layout_dfs = (
        read_samples(spark, f"{export_path}/{layout}", layout).select(
            F.lit(layout).alias("layout"), "*"
        )
        for layout in LAYOUTS
    )
    return reduce(DataFrame.unionByName, layout_dfs)


def tokenize_reviews(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Convert each sample to fixed-length token IDs, an attention mask and labels for training."""
    padded_df = pad_tokens(
        load_samples(spark, data_dir),
        tokenizer or ModelStore(spark, data_dir).encoder().tokenizer,
    )
    labels = label_vector().cast("array<bigint>").alias("labels")
    return padded_df.select("review_id", "input_ids", "attention_mask", labels)


def load_samples(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Load the samples, optionally filtered to one dataset."""
    samples_df = to_samples(load_table(spark, data_dir, "labeled_reviews"))
    return filter_by_dataset(samples_df, dataset) if dataset else samples_df
