"""Jobs that build the vehicle and sentiment dashboards. A refresh publishes a dashboard's datasets as one version."""

import logging
import re
from collections.abc import Callable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.execution import cached, run_concurrently, create_small_df
from tallyline.operators import sentiment_reports, vehicle_reports
from tallyline.operators.ordering import top_rows
from tallyline.schemas import SENTIMENT_RESULTS
from tallyline.sources.folders import Folder, VersionedFolder

log = logging.getLogger(__name__)

# Number of raw rows shown on the vehicle dashboard.
RAW_VIEW_ROWS = 100

# Spark and Parquet error messages that indicate missing or corrupt input rather than a job failure.
_BAD_INPUT_PATTERN = re.compile(
    "PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|CANNOT_MERGE_SCHEMAS|PARQUET_COLUMN_DATA_TYPE_MISMATCH"
    "|is not a Parquet file|corrupted file|can not read class org.apache.parquet|ParquetDecodingException"
)


def refresh_vehicle_dashboard(counts_df: DataFrame, out: str) -> dict[str, DataFrame]:
    """Publish the vehicle dashboard datasets and return them keyed by name."""
    with VersionedFolder(counts_df.sparkSession, out).new_version() as staging_dir:
        return write_vehicle_datasets(counts_df, staging_dir)


def write_vehicle_datasets(
    counts_df: DataFrame, folder: Folder
) -> dict[str, DataFrame]:
    """Write the vehicle dashboard datasets and return them keyed by name. Three share a cached aggregation."""
    with cached(vehicle_reports.video_subtotals(counts_df)) as subtotals_df:
        builders = {
            "totals": lambda: vehicle_reports.sum_subtotals(subtotals_df),
            "distribution": lambda: vehicle_reports.type_distribution(subtotals_df),
            "timeline": lambda: vehicle_reports.count_series(counts_df),
            "videos": lambda: subtotals_df.filter("video_id IS NOT NULL").drop(
                "records", "last_update"
            ),
            "latest": lambda: vehicle_reports.get_latest_rows(counts_df, RAW_VIEW_ROWS),
        }
        return _write_datasets(builders, folder)


def refresh_sentiment_dashboard(
    spark: SparkSession, read_results: Callable[[], DataFrame], out: str
) -> dict[str, DataFrame]:
    """Publish the sentiment dashboard datasets and return them keyed by name.

    If the table loaded by ``read_results`` is missing or corrupt, log a warning and publish an empty dashboard.
    Any other error propagates and leaves the previous version in place.
    """
    try:
        results_df = read_results()
        grid_df = sentiment_reports.count_sentiments(results_df)
        grid_rows = [row.asDict() for row in grid_df.collect()]
    except (Py4JJavaError, PySparkException) as error:
        if not _BAD_INPUT_PATTERN.search(str(error)):
            raise
        log.warning(
            "the sentiment results cannot be read, so the report is empty: %s", error
        )
        results_df, grid_rows = create_small_df(spark, [], SENTIMENT_RESULTS), []
        grid_df = sentiment_reports.count_sentiments(results_df)
    grid_df = create_small_df(spark, grid_rows, grid_df.schema).coalesce(1)
    randomized_df = results_df.withColumn("_draw", F.rand())
    builders = {
        "grid": lambda: grid_df,
        "shares": lambda: sentiment_reports.compute_sentiment_shares(grid_df),
        "preview": lambda: top_rows(
            randomized_df, ["_draw"], sentiment_reports.PREVIEW_ROWS
        ).drop("position", "_draw"),
    }
    with VersionedFolder(spark, out).new_version() as staging_dir:
        return _write_datasets(builders, staging_dir)


def _write_datasets(
    builders: Mapping[str, Callable[[], DataFrame]], folder: Folder
) -> dict[str, DataFrame]:
    def write_dataset(name: str) -> DataFrame:
        df = builders[name]()
        path = folder.child(name).path
        df.write.parquet(path)
        return folder.spark.read.schema(df.schema).parquet(path)

    written_dfs = run_concurrently(
        folder.spark, *(partial(write_dataset, name) for name in builders)
    )
    return dict(zip(builders, written_dfs, strict=True))
