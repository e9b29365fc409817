"""Spark execution helpers for shared scratch space, materialization, caching and concurrent writes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from tempfile import mkdtemp
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# A single cell is limited to 2 GB, which equals this many input partitions at the default 128 MB.
_PARTITIONS_PER_LARGEST_CELL = 16

# Batch size for large rows. Kept small because a Python worker holds several copies of each batch.
BATCH_BYTES = 2 * 1024 * 1024
# Limits batch growth when output rows are larger than input rows, e.g. tiny frames resized to thumbnails.
_BATCH_ROWS = 256
_ROW_BYTES = 256


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured directory that is accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def make_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a run with no explicit output path."""
    return f"{get_shared_folder(spark)}/tallyline/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back to avoid recomputation after executor loss.

    The files are kept for the lifetime of the application.
    """
    spark = rows.sparkSession
    path = (
        Folder(spark, f"{get_shared_folder(spark)}/tallyline")
        .make_scratch(prefix)
        .child("rows")
        .path
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow so its query plan needs no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def flat_map_rows(
    rows: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Flat-map ``func`` over a few large rows, such as whole files, emitting the output in small Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        input_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for output_row in (
            output_row for row in input_rows for output_row in func(row)
        ):
            buffer.append(output_row)
            buffer_bytes += _ROW_BYTES + sum(
                len(value) for value in output_row.values() if isinstance(value, bytes)
            )
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for expensive stages. Spark's default of 200 is ignored in local mode."""
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_SETTING)), num_cores)


def has_many_partitions(df: DataFrame) -> bool:
    """Return whether there are too many partitions to merge large partial results, such as sketches, on one node."""
    return df.rdd.getNumPartitions() > 2 * get_shuffle_partitions(df.sparkSession)


def merge_group_id(spark: SparkSession) -> Column:
    """Assign input partitions to groups, one per shuffle partition, for an intermediate merge of partial results."""
    return F.spark_partition_id() % get_shuffle_partitions(spark)


def repartition_for_parallelism(
    rows: DataFrame, num_tasks: int, *keys: str
) -> DataFrame:
    """Repartition into up to ``num_tasks`` partitions if cores would be idle, e.g. with highly compressed files."""
    num_tasks = min(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > 1 and rows.rdd.getNumPartitions() < num_tasks
        else rows
    )


def one_cell_could_dominate(df: DataFrame) -> bool:
    """Return whether the table is small enough for a single cell to exceed one core's share of the data.

    If not, callers can skip measuring cell sizes.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.rdd.getNumPartitions() < _PARTITIONS_PER_LARGEST_CELL * num_cores


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset session config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within a ``with`` block, unless the session already sets its own limits."""
    limits = {"maxBytesPerBatch": BATCH_BYTES, "maxRecordsPerBatch": _BATCH_ROWS}
    return session_defaults(
        spark,
        {
            f"spark.sql.execution.arrow.{key}": str(limit)
            for key, limit in limits.items()
        },
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
