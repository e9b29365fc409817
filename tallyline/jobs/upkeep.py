"""Maintenance and data quality jobs for result tables and their input messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.execution import cached, run_concurrently
from tallyline.operators.counts import upsert_counts
from tallyline.operators.messages import (
    validate_frame_messages,
    flatten_counts,
    has_frame_key,
)
from tallyline.operators.vehicle_reports import video_summary
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.tables import ResultTable, save_table
from tallyline.streaming.runner import begin_reset, prepare_table

log = logging.getLogger(__name__)


def reset_table(spark: SparkSession, table: ResultTable, checkpoint: str) -> int:
    """Truncate a result table, creating it if needed, and return the number of rows removed.

    Also clears the checkpoint of the stream that writes to it, which would otherwise skip already processed input.
    A single commit covers both: if the job stops after the commit, the stream truncates the table on startup.
    """
    removed_count = table.read().count() if table.exists() else 0
    begin_reset(spark, checkpoint)
    prepare_table(table, checkpoint)
    log.info("removed %d rows from the result table", removed_count)
    return removed_count


def monitor_counts(counts_df: DataFrame) -> DataFrame:
    """Return row and vehicle counts per video with the total row count. Log a warning if the table is empty."""
    row_count = counts_df.count()
    if row_count == 0:
        log.warning("the counts table is empty")
    return video_summary(counts_df).withColumn(
        "table_rows", F.lit(row_count).cast("long")
    )


def upsert_messages(
    existing_df: DataFrame, messages_df: DataFrame, out: str
) -> DataFrame:
    """Upsert frame messages into the existing counts and write the result to ``counts`` under ``out``.

    Records with an incomplete key are written to ``keyless_rows`` or ``keyless_messages``. ``existing_df`` may be
    the output of an earlier merge into the same folder, which stays readable until this merge completes.
    """
    payload_if_missing_key = F.when(~has_frame_key(), F.col("payload"))
    with cached(
        flatten_counts(messages_df).withColumn("payload", payload_if_missing_key)
    ) as updates_df:
        merged_df = upsert_counts(
            existing_df.filter(has_frame_key()), updates_df.filter(has_frame_key())
        )
        missing_key_df = updates_df.filter(~has_frame_key()).select(
            *messages_df.columns
        )
        written_df, *_ = run_concurrently(
            existing_df.sparkSession,
            lambda: save_table(merged_df, f"{out}/counts"),
            lambda: save_table(
                existing_df.filter(~has_frame_key()), f"{out}/keyless_rows"
            ),
            lambda: save_table(missing_key_df, f"{out}/keyless_messages"),
        )
    return written_df


def audit_messages(messages_df: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate frame messages and return the valid rows and the quarantined rows with their ``problems``.

    A single pass writes the ``verdict=sound`` and ``verdict=quarantine`` partitions, so each message is in exactly one.
    """
    validated_df = validate_frame_messages(messages_df).withColumn(
        "verdict", F.expr("IF(size(problems) = 0, 'sound', 'quarantine')")
    )
    with VersionedFolder(messages_df.sparkSession, out).new_version() as staging_dir:
        validated_df.write.partitionBy("verdict").parquet(staging_dir.path, "append")
    written_df = messages_df.sparkSession.read.schema(validated_df.schema).parquet(
        staging_dir.path
    )
    valid_df = written_df.filter("verdict = 'sound'").select(*messages_df.columns)
    return valid_df, written_df.filter("verdict = 'quarantine'").drop("verdict")
