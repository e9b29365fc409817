"""Queries over video files and detector output (frames and bounding boxes)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.domain import FRAME_KEY, FRAME_STEP, VEHICLE_TYPES
from tallyline.execution import make_run_path, limit_batch_size
from tallyline.jobs.videos import (
    GRAYSCALE_VIDEO_SETTINGS,
    VideoSettings,
    publish_detections,
    publish_videos,
    run_video_application,
)
from tallyline.operators import detections, frames
from tallyline.operators.messages import flatten_counts, parse_payload
from tallyline.operators.tracking import link_tracks
from tallyline.operators.vehicle_reports import video_stats
from tallyline.plugins.decoders import VideoDecoder, decode_y4m
from tallyline.plugins.detectors import Detector, detect_grey_levels
from tallyline.plugins.images import ImageCodec, encode_png
from tallyline.schemas import FRAME_PAYLOAD, VEHICLE_COUNTS, select_fields
from tallyline.sources.catalog import load_table
from tallyline.sources.tables import FolderTable, save_table
from tallyline.sources.topics import FolderTopic


def video_to_frame_messages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    settings: VideoSettings = GRAYSCALE_VIDEO_SETTINGS,
) -> DataFrame:
    """Publish a message for every fifth frame of each video, and return the published counts and detections."""
    out = out or make_run_path(spark, "publish-videos")
    topic = FolderTopic(spark, f"{out}/topic")
    topic.clear()
    publish_videos(
        load_table(spark, data_dir, "video_files"), topic, f"{out}/problems", settings
    )
    payload_schema = select_fields(
        FRAME_PAYLOAD, *FRAME_KEY, "vehicle_counts", "total_vehicles", "detections"
    )
    count_exprs = (
        f"vehicle_counts['{vehicle_type}'] AS {vehicle_type}_count"
        for vehicle_type in VEHICLE_TYPES
    )
    published_df = parse_payload(topic.read(), payload_schema).select("body.*")
    return published_df.selectExpr(
        *FRAME_KEY, *count_exprs, "total_vehicles", "detections"
    )


def video_run_end_to_end(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the video application end to end, and return the stored frame and vehicle counts per video."""
    out = out or make_run_path(spark, "video-run")
    topic = FolderTopic(spark, f"{out}/topic")
    table = FolderTable(spark, f"{out}/counts", VEHICLE_COUNTS)
    return run_video_application(
        load_table(spark, data_dir, "video_files"), topic, table, out
    ).drop("table_rows")


def detections_to_video_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish logged detections, load the messages into the counts table and return totals per video and vehicle type."""
    out = out or make_run_path(spark, "detections")
    topic = FolderTopic(spark, f"{out}/topic")
    table = FolderTable(spark, f"{out}/counts", VEHICLE_COUNTS)
    topic.clear()
    publish_detections(*_load_frames_and_boxes(spark, data_dir), topic)
    table.replace(
        flatten_counts(topic.read()).withColumnRenamed("arrived_at", "processed_at")
    )
    return video_stats(table.read())


def extract_video_frames(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    decoder: VideoDecoder = decode_y4m,
) -> DataFrame:
    """Decode all videos into a table of frames, and return each frame's dimensions and the MD5 of its pixels."""
    frames_df = frames.extract_frames(
        load_table(spark, data_dir, "video_files"), decoder
    )
    with limit_batch_size(spark):
        saved_df = save_table(
            frames_df.withColumn("pixels_md5", F.md5("pixels")),
            out or make_run_path(spark, "frames"),
        )
    return saved_df.drop("pixels")


def video_decode_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report how much of each video can be decoded, and list corrupt and unreadable files in ``bad_files``."""
    out = out or make_run_path(spark, "decode-report")
    with limit_batch_size(spark):
        report_df = save_table(
            frames.inspect_videos(load_table(spark, data_dir, "video_files")),
            f"{out}/report",
        )
    save_table(report_df.filter(F.col("status") != frames.COMPLETE), f"{out}/bad_files")
    return report_df


def detect_frame_objects(
    spark: SparkSession, data_dir: str, detector: Detector = detect_grey_levels
) -> DataFrame:
    """Run object detection on every frame and return one row per bounding box."""
    frames_df = frames.extract_frames(load_table(spark, data_dir, "video_files"))
    return frames.explode_boxes(frames.detect_objects(frames_df, detector))


def frame_thumbnails(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    codec: ImageCodec = encode_png,
) -> DataFrame:
    """Write a thumbnail of every fifth frame, and return each thumbnail's source dimensions and middle pixel row."""
    sampled_df = frames.extract_frames(
        load_table(spark, data_dir, "video_files"), every=FRAME_STEP
    )
    thumbnails_df = frames.make_thumbnails(sampled_df, codec).selectExpr(
        *FRAME_KEY,
        "width AS source_width",
        "height AS source_height",
        "middle_row",
        "frame_base64",
    )
    with limit_batch_size(spark):
        return save_table(
            thumbnails_df, out or make_run_path(spark, "thumbnails")
        ).drop("frame_base64")


def count_vehicles_per_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by type for every logged frame."""
    return detections.count_per_frame(*_load_frames_and_boxes(spark, data_dir))


def collect_frame_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect an ordered list of vehicle detections for every fifth logged frame."""
    return detections.collect_detections(
        *map(detections.sample_frames, _load_frames_and_boxes(spark, data_dir))
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections retained per vehicle type at confidence thresholds from 25 to 95 percent."""
    return detections.sweep_thresholds(load_table(spark, data_dir, "detector_boxes"))


def frame_skip_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's mean vehicles per frame when sampling all frames versus every 5th, 10th or 25th."""
    return detections.compare_frame_steps(count_vehicles_per_frame(spark, data_dir))


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection confidence quantiles per video and vehicle type, to help identify low-quality footage."""
    return detections.compute_confidence_quantiles(
        load_table(spark, data_dir, "detector_boxes")
    )


def track_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link boxes that overlap from frame to frame into tracks, and return one row per tracked vehicle."""
    return link_tracks(load_table(spark, data_dir, "detector_boxes"))


def _load_frames_and_boxes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "video_frames"), load_table(
        spark, data_dir, "detector_boxes"
    )
