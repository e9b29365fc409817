"""Input table catalog. Each table is a ``<name>.parquet`` file or directory directly under the data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.execution import create_small_df
from tallyline.schemas import INPUT_TABLES
from tallyline.sources.folders import Folder

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def load_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or log a warning and return an empty DataFrame if it is missing."""
    if Folder(spark, table_path(data_dir, name)).exists():
        return load_table(spark, data_dir, name)
    log.warning("table %s is missing from %s", name, data_dir)
    return create_small_df(spark, [], INPUT_TABLES[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files under a directory."""
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    # With the default maxFileAge, Spark skips late-arriving files dated over a week before the newest file.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True, **options
    )
    return reader.parquet(path)
