"""Video pipeline: publish frame messages from video files or detector logs and load them into the counts table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.domain import FRAME_KEY, FRAME_STEP
from tallyline.execution import materialize, limit_batch_size
from tallyline.jobs.upkeep import monitor_counts, reset_table
from tallyline.operators.detections import (
    collect_detections,
    count_detections,
    sample_frames,
    vehicle_detections,
)
from tallyline.operators.frames import (
    COMPLETE,
    detect_objects,
    make_thumbnails,
    scan_videos,
)
from tallyline.operators.messages import to_frame_messages
from tallyline.plugins.decoders import VideoDecoder, decode_y4m
from tallyline.plugins.detectors import Detector, detect_grey_levels
from tallyline.plugins.images import ImageCodec, encode_png
from tallyline.sources.tables import ResultTable, save_table
from tallyline.sources.topics import MAX_MESSAGE_BYTES, Topic
from tallyline.streaming.frames import write_frame_counts
from tallyline.streaming.runner import BACKLOG_LIMITS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VideoSettings:
    decoder: VideoDecoder = decode_y4m
    detector: Detector = detect_grey_levels
    codec: ImageCodec = encode_png
    frame_step: int = FRAME_STEP
    max_message_bytes: int = MAX_MESSAGE_BYTES

    def __post_init__(self):
        if self.frame_step < 1:
            raise ValueError("the frame step must be positive")


GRAYSCALE_VIDEO_SETTINGS = VideoSettings()


def publish_videos(
    videos_df: DataFrame,
    topic: Topic,
    report_path: str,
    settings: VideoSettings = GRAYSCALE_VIDEO_SETTINGS,
) -> DataFrame:
    """Publish a message with counts, detections and a thumbnail for every nth frame, reading each video once.

    Writes an error report to ``report_path`` and returns it. The report lists ``unreadable`` or ``damaged``
    files and ``too_large`` messages. These errors do not fail the job.
    """
    frames_df = scan_videos(videos_df, settings.decoder, settings.frame_step)
    detections_df = make_thumbnails(
        detect_objects(frames_df, settings.detector), settings.codec
    )
    counts_df = count_detections(
        detections_df.withColumn("detections", vehicle_detections(F.col("boxes")))
    )
    error_expr = (
        f"CASE WHEN frame_number IS NULL THEN status"
        f" WHEN octet_length(payload) > {settings.max_message_bytes} THEN 'too_large' END AS problem"
    )
    messages_df = to_frame_messages(counts_df, F.col("detected_epoch"))
    with limit_batch_size(videos_df.sparkSession):
        outbox_df = materialize(
            messages_df.selectExpr(*FRAME_KEY, error_expr, "payload"), "outbox"
        )
    topic.publish(outbox_df.filter("problem IS NULL"))
    errors_df = save_table(
        outbox_df.filter(F.col("problem") != COMPLETE).drop("payload"), report_path
    )
    if error_counts := dict(errors_df.groupBy("problem").count().collect()):
        log.warning("left out, as listed in %s: %s", report_path, error_counts)
    return errors_df


def publish_detections(
    frames_df: DataFrame,
    boxes_df: DataFrame,
    topic: Topic,
    frame_step: int = FRAME_STEP,
) -> None:
    """Publish a message without a thumbnail for every nth frame in a detector log."""
    detections_df = collect_detections(
        sample_frames(frames_df, frame_step), sample_frames(boxes_df, frame_step)
    )
    topic.publish(
        to_frame_messages(count_detections(detections_df), F.col("detected_epoch"))
    )


def run_video_application(
    videos_df: DataFrame,
    topic: Topic,
    table: ResultTable,
    work_dir: str,
    settings: VideoSettings = GRAYSCALE_VIDEO_SETTINGS,
) -> DataFrame:
    """Reset the table, publish all videos, consume their messages and return a per-video summary of the table."""
    checkpoint = f"{work_dir}/checkpoint"
    reset_table(videos_df.sparkSession, table, checkpoint)
    topic.clear()
    publish_videos(videos_df, topic, f"{work_dir}/problems", settings)
    write_frame_counts(topic, table, checkpoint, BACKLOG_LIMITS)
    return monitor_counts(table.read())
