import base64
import hashlib
import json
import struct
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.domain import VEHICLE_TYPES
from tallyline.execution import session_defaults, get_shuffle_partitions
from tallyline.jobs.videos import VideoSettings, publish_videos, run_video_application
from tallyline.operators import clips, frames
from tallyline.plans import videos
from tallyline.plugins.images import encode_png
from tallyline.schemas import DECODED_FRAMES, FRAME_PAYLOAD, VEHICLE_COUNTS, VIDEO_FILES
from tallyline.sources.tables import FolderTable
from tallyline.sources.topics import TARGET_FILE_BYTES, FolderTopic
from tallyline.sources.uploads import read_videos
from tests import brute_force
from tests.awkward import encode_y4m
from tests.support import (
    START,
    assert_rows,
    make_df,
    read_folder_table,
    table_rows,
    collect_tuples,
)


def read_png(png_bytes: bytes) -> np.ndarray:
    assert png_bytes[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(png_bytes):
        end = offset + 8 + int.from_bytes(png_bytes[offset : offset + 4])
        assert zlib.crc32(png_bytes[offset + 4 : end]) == int.from_bytes(
            png_bytes[end : end + 4]
        )
        chunks[png_bytes[offset + 4 : offset + 8]], offset = (
            png_bytes[offset + 8 : end],
            end + 4,
        )
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    rows = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(height, -1)
    assert set(rows[:, 0]) == {2}
    return (
        rows[:, 1:].cumsum(axis=0, dtype=np.uint8).reshape(height, width, -1).squeeze()
    )


def test_frames_are_decoded_until_first_corrupt_frame(spark, any_data, out):
    reference_frames = brute_force.video_frames(any_data)
    decoded = [
        (video_id, frame_number, *image.shape, image.tobytes())
        for video_id, frame_number, image in reference_frames
    ]
    expected = [(*row[:4], hashlib.md5(row[4]).hexdigest()) for row in decoded]
    assert_rows(videos.extract_video_frames(spark, any_data, out), expected)
    assert_rows(FolderTable(spark, out, DECODED_FRAMES).read(), decoded)


def test_decode_report_lists_status_frame_counts_and_unread_bytes(spark, any_data, out):
    expected = []
    for file in table_rows(any_data, "video_files"):
        images, unread_bytes = brute_force.decode(file["file_bytes"])
        status = (
            "unreadable"
            if images is None
            else "damaged" if unread_bytes else "complete"
        )
        expected.append(
            (
                file["video_id"],
                status,
                len(images or []),
                len(images or []) // 5,
                unread_bytes,
            )
        )
    assert_rows(videos.video_decode_report(spark, any_data, out), expected)
    assert_rows(
        read_folder_table(spark, f"{out}/bad_files"),
        [row for row in expected if row[1] != "complete"],
    )


def test_every_marked_object_is_detected(spark, any_data):
    expected = [
        (video_id, frame_number, index, *detection)
        for video_id, frame_number, image in brute_force.video_frames(any_data)
        for index, detection in enumerate(brute_force.detect_objects(image))
    ]
    assert_rows(videos.detect_frame_objects(spark, any_data), expected)


def test_thumbnails_use_bilinear_resize_and_single_line_base64(spark, any_data, out):
    images = {
        (video_id, frame_number): image
        for video_id, frame_number, image in brute_force.video_frames(any_data, 5)
    }
    rows = collect_tuples(videos.frame_thumbnails(spark, any_data, out))
    assert sorted(row[:2] for row in rows) == sorted(images)
    encoded_thumbnails = {
        (row.video_id, row.frame_number): row.frame_base64
        for row in read_folder_table(spark, out).collect()
    }
    for video_id, frame_number, width, height, middle_row in rows:
        assert (height, width) == images[video_id, frame_number].shape
        assert (
            np.abs(
                middle_row
                - brute_force.compute_resized_row(images[video_id, frame_number], 120)
            ).max()
            <= 0.501
        )
        thumbnail = read_png(
            base64.b64decode(encoded_thumbnails[video_id, frame_number], validate=True)
        )
        assert thumbnail.shape == (240, 320)
        assert thumbnail[120].tolist() == middle_row


def test_every_fifth_frame_becomes_one_message(spark, any_data, out):
    expected = []
    for video_id, frame_number, image in brute_force.video_frames(any_data, 5):
        detections = brute_force.detect_vehicles(image)
        counts = Counter(vehicle["type"] for vehicle in detections)
        expected.append(
            (
                video_id,
                frame_number,
                *(counts[name] for name in VEHICLE_TYPES),
                len(detections),
                detections,
            )
        )
    assert_rows(videos.video_to_frame_messages(spark, any_data, out), expected)
    for message in FolderTopic(spark, f"{out}/topic").read().collect():
        payload = json.loads(message.payload)
        assert list(payload) == FRAME_PAYLOAD.names
        assert payload["timestamp"] == pytest.approx(time.time(), abs=600)


def test_rerun_overwrites_previous_output(spark, tiny, awkward, out):
    videos.video_run_end_to_end(spark, tiny, out)
    frame_counts = Counter()
    vehicle_counts = Counter()
    for video_id, _, image in brute_force.video_frames(awkward, 5):
        frame_counts[video_id] += 1
        vehicle_counts[video_id] += len(brute_force.detect_vehicles(image))
    expected = [
        (video_id, frame_counts[video_id], vehicle_counts[video_id])
        for video_id in frame_counts
    ]
    assert_rows(videos.video_run_end_to_end(spark, awkward, out), expected)


def test_run_without_videos_logs_warning(spark, empty, caplog):
    assert videos.video_run_end_to_end(spark, empty).isEmpty()
    assert "the counts table is empty" in caplog.text


def test_bad_files_and_oversized_messages_are_reported_and_skipped(spark, out, caplog):
    noise = np.random.default_rng(0).integers(0, 128, (5, 200, 200))
    files = {
        "plain": encode_y4m(np.zeros((5, 2, 2))),
        "noisy": encode_y4m(noise),
        "cut": encode_y4m(noise)[:99],
        "junk": b"junk",
    }
    topic = FolderTopic(spark, f"{out}/topic")
    uploads_df = make_df(
        spark, VIDEO_FILES, [(name, START, content) for name, content in files.items()]
    )
    problems_df = publish_videos(
        uploads_df, topic, f"{out}/report", VideoSettings(max_message_bytes=10_000)
    )
    assert_rows(
        problems_df,
        [
            ("noisy", 5, "too_large"),
            ("cut", None, "damaged"),
            ("junk", None, "unreadable"),
        ],
    )
    assert [json.loads(row.payload)["video_id"] for row in topic.read().collect()] == [
        "plain"
    ]
    assert "too_large" in caplog.text


def test_decoder_detector_codec_and_frame_step_are_configurable(spark, out):
    def decode_bytes_as_colour_frames(stream):
        return (np.full((2, 4, 3), intensity, np.uint8) for intensity in stream.read())

    def detect_one_bus_per_image(images):
        return np.array([[index, 5, 0.75, 0, 0, 4, 2] for index in range(len(images))])

    def encode_image_summary(image, quality):
        return f"{image.shape} {image.max()} {quality}".encode()

    topic = FolderTopic(spark, f"{out}/topic")
    settings = VideoSettings(
        decode_bytes_as_colour_frames,
        detect_one_bus_per_image,
        encode_image_summary,
        frame_step=2,
    )
    publish_videos(
        make_df(spark, VIDEO_FILES, [("v", START, bytes([7, 8, 9]))]),
        topic,
        f"{out}/report",
        settings,
    )
    [payload] = [json.loads(row.payload) for row in topic.read().collect()]
    assert (payload["frame_number"], payload["vehicle_counts"]["bus"]) == (2, 1)
    assert base64.b64decode(payload["frame_base64"]) == b"(240, 320, 3) 8 70"


def test_large_files_in_folder_are_read_by_path(spark, tmp_path):
    folder = tmp_path / "100% road footage"
    (folder / "cầu #2").mkdir(parents=True)
    (folder / "short.y4m").write_bytes(encode_y4m(np.zeros((2, 2, 2))))
    (folder / "cầu #2" / "long.day.y4m").write_bytes(
        encode_y4m(np.zeros((11, 9, 9))) + b"xy"
    )
    uploads_df = read_videos(spark, str(folder), max_inline_bytes=100)
    short_id, long_id = "short.y4m", "cầu #2/long.day.y4m"
    assert_rows(
        uploads_df.select("video_id", F.isnull("file_bytes")),
        [(short_id, False), (long_id, True)],
    )
    expected = [(short_id, "complete", 2, 0, 0), (long_id, "damaged", 11, 2, 2)]
    assert_rows(frames.inspect_videos(uploads_df), expected)
    assert_rows(
        read_videos(spark, str(folder / short_id)).select("video_id"), [(short_id,)]
    )


def test_every_file_in_folder_is_stored_or_reported(spark, tmp_path, out):
    folder = tmp_path / "footage"
    names = ["cam.001", "cam.002", "_DSC0001.y4m", ".card/clip.y4m"]
    (folder / ".card").mkdir(parents=True)
    (folder / "empty.y4m").touch()
    for name in names:
        (folder / name).write_bytes(encode_y4m(np.zeros((10, 2, 2))))
    topic = FolderTopic(spark, f"{out}/topic")
    table = FolderTable(spark, f"{out}/counts", VEHICLE_COUNTS)
    report_df = run_video_application(
        read_videos(spark, str(folder)), topic, table, out
    )
    assert_rows(report_df.select("video_id", "frames"), [(name, 2) for name in names])
    assert_rows(
        read_folder_table(spark, f"{out}/problems"), [("empty.y4m", None, "unreadable")]
    )


@pytest.mark.parametrize("max_inline_bytes", [0, 2**30])
def test_parallel_decode_stops_at_first_corrupt_frame(
    spark, tmp_path, monkeypatch, max_inline_bytes
):
    monkeypatch.setattr(clips, "CLIP_BYTES", 100)
    content = bytearray(encode_y4m(np.arange(200).repeat(4).reshape(200, 2, 2)))
    for frames_from_end in (77, 20):
        content[-10 * frames_from_end] = 0
    (tmp_path / "long").write_bytes(content)
    scanned_df = frames.scan_videos(read_videos(spark, str(tmp_path), max_inline_bytes))
    summary_row, *frame_rows = sorted(
        scanned_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: row[1] or 0,
    )
    assert [(row.frame_number, row.pixels) for row in frame_rows] == [
        (index + 1, bytes([index] * 4)) for index in range(123)
    ]
    assert (summary_row.status, summary_row.frames, summary_row.unread_bytes) == (
        "damaged",
        123,
        770,
    )
    assert len({row.task for row in frame_rows}) >= 4


def test_frames_are_timestamped_at_detection_time(spark, out):
    def detect_with_delay(images):
        time.sleep(0.3)
        return np.empty((0, 7))

    def decode_bytes_as_square_frames(stream):
        return (np.zeros((size, size), np.uint8) for size in stream.read())

    topic = FolderTopic(spark, f"{out}/topic")
    settings = VideoSettings(
        decode_bytes_as_square_frames, detect_with_delay, frame_step=1
    )
    frame_sizes = bytes(range(1, get_shuffle_partitions(spark) + 2))
    publish_videos(
        make_df(spark, VIDEO_FILES, [("v", START, frame_sizes)]),
        topic,
        f"{out}/report",
        settings,
    )
    timestamps = [
        json.loads(row.payload)["timestamp"] for row in topic.read().collect()
    ]
    assert max(timestamps) - min(timestamps) >= 0.3


def test_large_video_frames_are_distributed_across_partitions(spark):
    files = [
        ("long", START, encode_y4m(np.zeros((400, 200, 250)))),
        ("short", START, encode_y4m(np.zeros((3, 2, 2)))),
    ]
    frames_df = frames.extract_frames(make_df(spark, VIDEO_FILES, files))
    frames_per_partition = [
        row["count"]
        for row in frames_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(frames_per_partition) == 403
    assert max(frames_per_partition) < 150


def test_long_video_is_published_in_bounded_batches(spark, out):
    def detect_with_batch_size_as_width(images):
        return np.array(
            [[index, 2, 1, 0, 0, len(images), 1] for index in range(len(images))]
        )

    # Unset any limit left by an earlier test, which would be treated as an explicit session override.
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    topic = FolderTopic(spark, f"{out}/topic")
    original_conf = spark.conf.getAll
    settings = VideoSettings(detector=detect_with_batch_size_as_width, frame_step=1)
    publish_videos(
        make_df(spark, VIDEO_FILES, [("v", START, encode_y4m(np.zeros((900, 2, 2))))]),
        topic,
        f"{out}/bad",
        settings,
    )
    payloads = [json.loads(row.payload) for row in topic.read().collect()]
    assert sorted(payload["frame_number"] for payload in payloads) == list(
        range(1, 901)
    )
    assert max(payload["detections"][0]["bbox"][2] for payload in payloads) <= 256
    assert spark.conf.getAll == original_conf


def test_large_batch_is_split_into_size_limited_detector_batches(spark):
    def report_intensity_and_batch_bytes(images):
        return np.array(
            [
                [index, image[0, 0], 1, 0, 0, images.nbytes, 1]
                for index, image in enumerate(images)
            ]
        )

    decoded_df = make_df(
        spark,
        DECODED_FRAMES,
        [
            ("v", intensity, 500, 600, bytes([intensity]) * 300_000)
            for intensity in range(20)
        ],
    )
    boxes = frames.explode_boxes(
        frames.detect_objects(decoded_df.coalesce(1), report_intensity_and_batch_bytes)
    ).collect()
    assert sorted((box.frame_number, box.class_id) for box in boxes) == [
        (intensity, intensity) for intensity in range(20)
    ]
    assert max(box.x2 for box in boxes) <= 2 * 1024 * 1024


@pytest.mark.parametrize(
    "own_limits", [{}, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}]
)
def test_message_file_rolls_over_after_reaching_target_size(spark, out, own_limits):
    topic = FolderTopic(spark, out)
    line_bytes = TARGET_FILE_BYTES // 10
    with session_defaults(spark, own_limits):
        topic.publish(
            spark.range(25, numPartitions=1).select(
                F.rpad("id", line_bytes, " ").alias("payload")
            )
        )
    assert sorted(
        file.stat().st_size / (line_bytes + 1) for file in Path(out).rglob("*.txt")
    ) == [5, 10, 10]
    received_df = topic.read().selectExpr("trim(string(payload))", "length(payload)")
    assert_rows(
        received_df, [(str(message_id), line_bytes) for message_id in range(25)]
    )


def test_png_round_trips_colour_images():
    image = np.random.default_rng(0).integers(0, 256, (5, 7, 3), np.uint8)
    assert (read_png(encode_png(image, 70)) == image).all()
