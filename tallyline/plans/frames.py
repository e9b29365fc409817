"""Batch and streaming queries over frame messages.

The streaming queries replay archived messages through the live consumers until the backlog is drained
or ``limits`` stops the run, then return the consumers' output. Rerunning with the same ``out`` resumes
from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.execution import make_run_path
from tallyline.jobs.upkeep import audit_messages
from tallyline.operators import messages
from tallyline.schemas import MESSAGES, VEHICLE_COUNTS
from tallyline.sources.catalog import table_path
from tallyline.sources.tables import FolderTable
from tallyline.sources.topics import MessageArchive
from tallyline.streaming import frames
from tallyline.streaming.runner import BACKLOG_LIMITS, RunLimits


def parse_frame_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed columns, keeping and flagging malformed messages."""
    return messages.summarize_frames(frame_archive(spark, data_dir).read())


def unpack_message_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message's detections into one row per bounding box."""
    return messages.explode_detections(frame_archive(spark, data_dir).read())


def audit_frame_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine messages that violate the producer's data contract and return one row per violation."""
    _, quarantined_df = audit_messages(
        frame_archive(spark, data_dir).read(), out or make_run_path(spark, "audit")
    )
    return quarantined_df.select("message_id", F.explode("problems").alias("problem"))


def out_of_order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-order frame delivery per video."""
    return messages.summarize_out_of_order_messages(
        frame_archive(spark, data_dir).read()
    )


def frame_stream_to_counts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Stream frames into the counts table, deduplicating within each 10-second window, and return the table."""
    out = out or make_run_path(spark, "frame-counts")
    table = FolderTable(spark, f"{out}/counts", VEHICLE_COUNTS)
    frames.write_frame_counts(
        frame_archive(spark, data_dir), table, f"{out}/checkpoint", limits
    )
    return table.read()


def frame_stream_batch_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Populate the counts table and return the batch log: vehicle totals and dropped duplicates per 10 seconds."""
    out = out or make_run_path(spark, "frame-batches")
    table = FolderTable(spark, f"{out}/counts", VEHICLE_COUNTS)
    batch_log = FolderTable(spark, f"{out}/batch_log", frames.BATCH_LOG_SCHEMA)
    frames.write_frame_counts(
        frame_archive(spark, data_dir), table, f"{out}/checkpoint", limits, batch_log
    )
    return frames.read_batch_totals(batch_log)


def frame_stream_dedup(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Deduplicate video frames, keeping the first arrival regardless of how late a duplicate arrives."""
    out = out or make_run_path(spark, "frame-dedup")
    table = FolderTable(spark, f"{out}/frames", frames.DISTINCT_FRAMES_SCHEMA)
    quarantine_table = FolderTable(spark, f"{out}/quarantine", MESSAGES)
    frames.write_distinct_frames(
        frame_archive(spark, data_dir),
        table,
        quarantine_table,
        f"{out}/checkpoint",
        limits,
    )
    return table.read()


def frame_stream_restart(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Process the backlog in ``batches`` micro-batches, restarting after the first, and return one row per message."""
    out = out or make_run_path(spark, "frame-backlog")
    backlog, batch_limit = frame_archive(spark, data_dir).in_batches(
        batches, f"{out}/backlog"
    )
    table = FolderTable(spark, f"{out}/frames", frames.RECEIVED_FRAMES_SCHEMA)
    for max_batches in (1, None):
        limits = RunLimits(batch_limit=batch_limit, max_batches=max_batches)
        frames.write_all_messages(backlog, table, f"{out}/checkpoint", limits)
    return table.read()


def frame_stream_merge_sources(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Maintain running totals per video across two streams: shard 0 and all other shards."""
    out = out or make_run_path(spark, "frame-totals")
    archive = frame_archive(spark, data_dir)
    table = frames.open_video_totals_table(spark, f"{out}/totals")
    streams = [
        archive.stream(limits.batch_limit).filter(shard_filter)
        for shard_filter in ("shard = 0", "shard <> 0")
    ]
    frames.update_video_totals(streams, table, f"{out}/checkpoint", limits)
    return table.read()


def frame_stream_minute_windows(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Sum vehicle counts per video in 1-minute event-time windows, separating out frames over 10 minutes late."""
    out = out or make_run_path(spark, "frame-minutes")
    tables = frames.MinuteTables(spark, out)
    frames.aggregate_counts_by_minute(
        frame_archive(spark, data_dir), tables, f"{out}/checkpoint", limits
    )
    return tables.totals.read()


def frame_stream_latest_per_video(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Upsert and return each video's latest frame and image for a live camera dashboard."""
    out = out or make_run_path(spark, "frame-latest")
    table = frames.open_latest_frames_table(spark, f"{out}/latest")
    frames.upsert_latest_frames(
        frame_archive(spark, data_dir), table, f"{out}/checkpoint", limits
    )
    return table.read()


def frame_archive(spark: SparkSession, data_dir: str) -> MessageArchive:
    return MessageArchive(spark, table_path(data_dir, "frame_messages"))
