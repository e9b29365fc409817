"""Decode video files into frames, run object detection and generate thumbnails."""

import io
import time
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.arrays import from_tensor, to_list_array
from tallyline.domain import FRAME_KEY, FRAME_STEP
from tallyline.execution import (
    BATCH_BYTES,
    flat_map_rows,
    one_cell_could_dominate,
    get_shuffle_partitions,
)
from tallyline.functions.payloads import encode_base64
from tallyline.operators.clips import cut_loaded_videos, cut_stored_videos, open_clip
from tallyline.plugins.decoders import VideoDecoder, decode_y4m
from tallyline.plugins.detectors import Detector, detect_grey_levels
from tallyline.plugins.images import ImageCodec, make_bilinear_resizer, encode_png
from tallyline.schemas import (
    BINARY,
    BOX,
    DECODED_FRAMES,
    DOUBLE,
    INT,
    LONG,
    STRING,
    make_schema,
)

THUMBNAIL_SIZE = (320, 240)
THUMBNAIL_QUALITY = 70

COMPLETE = "complete"
DAMAGED = "damaged"
UNREADABLE = "unreadable"

_SCAN_RESULT = make_schema(DECODED_FRAMES, status=STRING, frames=INT, unread_bytes=LONG)


def scan_videos(
    videos: DataFrame, decoder: VideoDecoder = decode_y4m, every: int | None = 1
) -> DataFrame:
    """Decode each video into one row for every nth frame, plus one summary row.

    Frames are numbered from 1 and decoding stops at the first corrupt one; ``every=None`` emits no frames. The
    summary row has a null frame number and holds the file's ``status``, ``frames`` count and ``unread_bytes``.

    A video is either loaded in ``file_bytes`` or stored at ``file_path``. Loaded videos in a large table are decoded
    without a shuffle. All others could cause straggler tasks, so they are split into clips that are decoded in
    parallel or, if the format is not splittable, their frames are repartitioned after decoding.
    """
    num_partitions = get_shuffle_partitions(videos.sparkSession)

    def decode(df: DataFrame) -> DataFrame:
        return flat_map_rows(df, partial(_scan_clip, decoder, every), _SCAN_RESULT)

    def decode_balanced(
        df: DataFrame, split_videos: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        if decoder is decode_y4m:
            return decode(split_videos(df, num_partitions))
        return decode(df.repartition(num_partitions, "video_id")).repartition(
            num_partitions, *FRAME_KEY
        )

    has_file_path = "file_path" in videos.columns
    loaded = (videos.filter("file_path IS NULL") if has_file_path else videos).select(
        "video_id", "file_bytes"
    )
    scanned = (
        decode_balanced(loaded, cut_loaded_videos)
        if every and one_cell_could_dominate(loaded)
        else decode(loaded)
    )
    if not has_file_path:
        return scanned
    stored = videos.filter("file_path IS NOT NULL").select("video_id", "file_path")
    return scanned.unionByName(decode_balanced(stored, cut_stored_videos))


def extract_frames(
    videos: DataFrame, decoder: VideoDecoder = decode_y4m, every: int = 1
) -> DataFrame:
    """Return every nth frame of each video with its dimensions and pixels. Unreadable files produce no rows."""
    return (
        scan_videos(videos, decoder, every)
        .filter("frame_number IS NOT NULL")
        .select(*DECODED_FRAMES.names)
    )


def inspect_videos(
    videos: DataFrame, decoder: VideoDecoder = decode_y4m, every: int = FRAME_STEP
) -> DataFrame:
    """Return each file's status (complete, damaged or unreadable), total and sampled frame counts, and unread bytes."""
    return scan_videos(videos, decoder, every=None).selectExpr(
        "video_id",
        "status",
        "frames",
        f"CAST(frames DIV {every} AS INT) AS sampled_frames",
        "unread_bytes",
    )


def detect_objects(
    frames: DataFrame, detector: Detector = detect_grey_levels
) -> DataFrame:
    """Add ``boxes``, all of the frame's detections in detector order, and ``detected_epoch``, the detection time."""

    @F.arrow_udf(make_schema(boxes=ArrayType(BOX), detected_epoch=DOUBLE))
    def detection_udf(
        heights: pa.Array, widths: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        detections = [np.empty((0, 1 + len(BOX)))]
        timestamps = np.full(len(pixels), time.time())
        for row_indices, batch in _batch_frames_by_shape(heights, widths, pixels):
            batch_boxes = detector(batch)
            timestamps[row_indices] = time.time()
            detections.append(
                np.column_stack(
                    [row_indices[batch_boxes[:, 0].astype(np.intp)], batch_boxes[:, 1:]]
                )
            )
        detections = np.concatenate(detections)
        row_indices, class_ids, *box_fields = detections[
            np.argsort(detections[:, 0], kind="stable")
        ].T
        box_structs = pa.StructArray.from_arrays(
            [class_ids.astype(np.int32), *box_fields], BOX.names
        )
        boxes = to_list_array(
            box_structs, np.bincount(row_indices.astype(np.intp), minlength=len(pixels))
        )
        return pa.StructArray.from_arrays(
            [boxes, timestamps], ["boxes", "detected_epoch"]
        )

    detected = frames.withColumn(
        "_detection", detection_udf("height", "width", "pixels")
    )
    return detected.select(*frames.columns, "_detection.*")


def explode_boxes(frames: DataFrame) -> DataFrame:
    """Return one row per bounding box, indexed from 0 within its frame."""
    boxes = frames.select(
        *FRAME_KEY, F.posexplode_outer("boxes").alias("box_index", "box")
    )
    # A non-outer explode would add a filter on empty arrays, which would evaluate the detector UDF a second time.
    return boxes.filter("box_index IS NOT NULL").select(
        *FRAME_KEY, "box_index", "box.*"
    )


def make_thumbnails(
    frames: DataFrame,
    codec: ImageCodec = encode_png,
    size: tuple[int, int] = THUMBNAIL_SIZE,
    quality: int = THUMBNAIL_QUALITY,
) -> DataFrame:
    """Add ``frame_base64``, the frame resized to ``size`` and encoded, and the thumbnail's greyscale ``middle_row``."""
    width, height = size

    @F.arrow_udf(make_schema(image=BINARY, middle_row=ArrayType(INT)))
    def thumbnail_udf(
        heights: pa.Array, widths: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        images = [None] * len(pixels)
        middle_rows = np.zeros((len(pixels), width), np.int32)
        for row_indices, batch in _batch_frames_by_shape(heights, widths, pixels):
            resize = make_bilinear_resizer(batch.shape[1:], width, height)
            for i, resized in zip(row_indices, map(resize, batch), strict=True):
                images[i] = codec(resized, quality)
                middle_rows[i] = (
                    resized[height // 2]
                    if resized.ndim == 2
                    else resized[height // 2].mean(axis=1)
                )
        columns = [pa.array(images, pa.binary()), from_tensor(middle_rows)]
        return pa.StructArray.from_arrays(columns, ["image", "middle_row"])

    thumbnails = frames.withColumn(
        "_thumbnail", thumbnail_udf("height", "width", "pixels")
    )
    new_cols = {
        "frame_base64": encode_base64(F.col("_thumbnail.image")),
        "middle_row": F.col("_thumbnail.middle_row"),
    }
    return thumbnails.withColumns(new_cols).drop("_thumbnail")


def _scan_clip(decoder: VideoDecoder, every: int | None, clip: dict) -> Iterator[dict]:
    """Yield the sampled frames of a clip or whole video, plus a summary row if the video's decoding ends here."""
    video_id = clip["video_id"]
    frame_number = clip.get("frames_before", 0)
    decode_failed = False
    with open_clip(clip) as stream:
        try:
            for frame_number, frame in enumerate(decoder(stream), frame_number + 1):
                if every and frame_number % every == 0:
                    values = (video_id, frame_number, *frame.shape[:2], frame.tobytes())
                    yield dict(zip(DECODED_FRAMES.names, values, strict=True))
        except ValueError:
            decode_failed = True
        unreadable = decode_failed and frame_number == 0
        bytes_read = 0 if unreadable else stream.tell()
        bytes_left = stream.seek(0, io.SEEK_END) - bytes_read
    bytes_after = clip.get("bytes_after", 0)
    if unreadable or bytes_left or not bytes_after:
        status = (
            UNREADABLE
            if unreadable
            else DAMAGED if decode_failed or bytes_left else COMPLETE
        )
        yield {
            "video_id": video_id,
            "status": status,
            "frames": frame_number,
            "unread_bytes": bytes_left + bytes_after,
        }


def _batch_frames_by_shape(
    heights: pa.Array, widths: pa.Array, pixels: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, frames) mini-batches of frames with the same shape. Rows without pixels are skipped."""
    dims = np.column_stack(
        [
            dim.fill_null(0).to_numpy()
            for dim in (heights, widths, pc.binary_length(pixels))
        ]
    )
    shapes, shape_ids = np.unique(dims, axis=0, return_inverse=True)
    for shape_id, (height, width, num_bytes) in enumerate(shapes.tolist()):
        if num_bytes:
            matching_indices = np.flatnonzero(shape_ids == shape_id)
            batch_size = max(BATCH_BYTES // num_bytes, 1)
            channels = (
                [] if num_bytes == height * width else [num_bytes // (height * width)]
            )
            for row_indices in np.split(
                matching_indices, range(batch_size, len(matching_indices), batch_size)
            ):
                data = np.frombuffer(
                    pixels.take(row_indices).buffers()[2],
                    np.uint8,
                    len(row_indices) * num_bytes,
                )
                yield row_indices, data.reshape(
                    len(row_indices), height, width, *channels
                )
