"""Reporting and maintenance queries for the vehicle counts table."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.execution import make_run_path
from tallyline.jobs.dashboards import refresh_vehicle_dashboard
from tallyline.jobs.upkeep import upsert_messages, monitor_counts
from tallyline.operators import counts, vehicle_reports
from tallyline.sources.catalog import load_table, load_table_or_empty, table_path
from tallyline.sources.tables import save_table
from tallyline.streaming.live_view import LiveView
from tallyline.streaming.runner import BACKLOG_LIMITS, RunLimits


def vehicle_report_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the vehicle dashboard's datasets and return per-video statistics."""
    return refresh_vehicle_dashboard(
        _load_vehicle_counts(spark, data_dir),
        out or make_run_path(spark, "vehicle-dashboard"),
    )["videos"]


def vehicle_live_view_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Refresh the dashboard with the latest 500 rows as data arrives, and return the totals for each refresh."""
    out = out or make_run_path(spark, "live-view")
    view = LiveView(spark, out)
    view.follow(table_path(data_dir, "vehicle_counts"), f"{out}/checkpoint", limits)
    return view.refreshes.read()


def vehicle_table_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and vehicles per video to verify ingestion. Warns if the table is empty or missing."""
    return monitor_counts(load_table_or_empty(spark, data_dir, "vehicle_counts"))


def vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall totals with the table's row count and last update time."""
    return vehicle_reports.compute_overall_totals(_load_vehicle_counts(spark, data_dir))


def vehicle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle type's total and share."""
    return vehicle_reports.type_distribution(_load_vehicle_counts(spark, data_dir))


def counts_by_video_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per video and type, in long format for grouped charts."""
    return vehicle_reports.count_by_video_and_type(
        _load_vehicle_counts(spark, data_dir)
    )


def vehicle_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four count series in processing order."""
    return vehicle_reports.build_timeline(_load_vehicle_counts(spark, data_dir))


def latest_vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recently stored rows."""
    return vehicle_reports.get_latest_rows(_load_vehicle_counts(spark, data_dir))


def recent_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view's per-video statistics over the 500 most recently stored rows."""
    return vehicle_reports.live_video_stats(_load_vehicle_counts(spark, data_dir))


def recent_vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view's overall totals over the 500 most recently stored rows."""
    return vehicle_reports.compute_overall_totals(latest_vehicle_rows(spark, data_dir))


def recent_vehicle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view's vehicle type distribution over the 500 most recently stored rows."""
    return vehicle_reports.type_distribution(latest_vehicle_rows(spark, data_dir))


def traffic_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic across all videos by local date and hour."""
    return vehicle_reports.aggregate_hourly_traffic(
        _load_vehicle_counts(spark, data_dir)
    )


def busiest_minutes_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest minutes of each video."""
    return vehicle_reports.find_busiest_minutes(_load_vehicle_counts(spark, data_dir))


def dedup_vehicle_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return the counts with one row per video frame, dropping duplicates from replays and reruns."""
    return save_table(
        counts.dedup_frames(_load_vehicle_counts(spark, data_dir)),
        out or make_run_path(spark, "compacted-counts"),
    )


def duplicate_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate rows and of frames with conflicting counts per video."""
    return counts.summarize_duplicates(_load_vehicle_counts(spark, data_dir))


def missing_frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of sampled frames that are missing and would need to be resent."""
    return counts.find_frame_gaps(_load_vehicle_counts(spark, data_dir))


def merge_frames_into_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert frame messages into the counts, write the result and return it with the action taken on each frame."""
    messages = load_table(spark, data_dir, "frame_messages")
    return upsert_messages(
        _load_vehicle_counts(spark, data_dir),
        messages,
        out or make_run_path(spark, "merge"),
    )


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantiles of the lag between frame capture and ingestion."""
    return counts.ingest_lag(_load_vehicle_counts(spark, data_dir))


def distinct_frames_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct video and frame counts alongside the row count, as a cheap check for duplicates."""
    return counts.estimate_distinct(_load_vehicle_counts(spark, data_dir))


def _load_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "vehicle_counts")
