"""Split YUV4MPEG2 videos, which have fixed-size frames, into independently decodable clips.

A clip holds the video's ``header`` and a range of frames, either inline in ``file_bytes`` or as ``length`` bytes at
offset ``start`` in ``file_path``. ``frames_before`` and ``bytes_after`` give its position in the video. Clips after
the one containing a video's first corrupt frame are dropped.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.execution import flat_map_rows
from tallyline.plugins.decoders import Y4M_FRAME_LINE, read_y4m_header
from tallyline.schemas import BINARY, BOOLEAN, LONG, STRING, make_schema
from tallyline.sources.uploads import open_file

CLIP_BYTES = 4 * 1024 * 1024

_CLIP = make_schema(
    video_id=STRING, header=BINARY, frames_before=LONG, bytes_after=LONG
)
_LOADED_CLIP = make_schema(_CLIP, file_bytes=BINARY)
_STORED_CLIP = make_schema(
    _CLIP, file_path=STRING, start=LONG, length=LONG, frame_bytes=LONG, sound=BOOLEAN
)


def cut_loaded_videos(videos: DataFrame, tasks: int) -> DataFrame:
    """Split the videos in ``file_bytes`` into clips, distributed evenly across partitions."""

    def split_video(video: dict) -> Iterator[dict]:
        for clip in _plan_clips(video):
            frames = video["file_bytes"][clip["start"] : clip["start"] + clip["length"]]
            yield clip | {"file_bytes": frames}
            if not _has_valid_frame_markers(frames, clip["frame_bytes"]):
                return

    return flat_map_rows(videos, split_video, _LOADED_CLIP).repartition(tasks)


def cut_stored_videos(videos: DataFrame, tasks: int) -> DataFrame:
    """Split the videos at ``file_path`` into clips, distributed evenly across partitions.

    Frames are validated in parallel across all tasks, without shuffling pixel data.
    """

    def validate(clip: dict) -> list[dict]:
        return [
            clip
            | {
                "sound": _has_valid_frame_markers(
                    _read_clip_bytes(clip), clip["frame_bytes"]
                )
            }
        ]

    clips = flat_map_rows(
        flat_map_rows(videos, _plan_clips, _STORED_CLIP).repartition(tasks),
        validate,
        _STORED_CLIP,
    )
    first_bad = F.min(F.when(~F.col("sound"), F.col("start"))).over(
        Window.partitionBy("file_path")
    )
    return (
        clips.withColumn("first_bad", first_bad)
        .filter("start <= coalesce(first_bad, start)")
        .repartition(tasks)
    )


def open_clip(clip: dict) -> BinaryIO:
    """Open a clip as a standalone video stream, or open the whole video if the row has no ``header``."""
    if "file_bytes" in clip:
        return io.BytesIO(clip.get("header", b"") + clip["file_bytes"])
    return (
        io.BytesIO(clip["header"] + _read_clip_bytes(clip))
        if "header" in clip
        else open_file(clip["file_path"])
    )


def _plan_clips(video: dict) -> Iterator[dict]:
    """Yield metadata for each clip, at least one per file. A file with an invalid header yields one empty clip."""
    with open_clip(video) as stream:
        file_size = stream.seek(0, io.SEEK_END)
        stream.seek(0)
        try:
            header, width, height = read_y4m_header(stream)
        except ValueError:
            header, width, height = b"", 0, 0
    frame_bytes = min(len(Y4M_FRAME_LINE) + width * height, file_size + 1)
    frames_per_clip = max(CLIP_BYTES // frame_bytes, 1)
    end = file_size if header else 0
    for clip_index, start in enumerate(
        range(len(header), end, frames_per_clip * frame_bytes) or [end]
    ):
        length = min(frames_per_clip * frame_bytes, end - start)
        position = {
            "frames_before": clip_index * frames_per_clip,
            "bytes_after": file_size - start - length,
        }
        yield video | position | {
            "header": header,
            "start": start,
            "length": length,
            "frame_bytes": frame_bytes,
        }


def _read_clip_bytes(clip: dict) -> bytes:
    with open_file(clip["file_path"]) as stream:
        stream.seek(clip["start"])
        return stream.read(clip["length"])


def _has_valid_frame_markers(frames: bytes, frame_bytes: int) -> bool:
    return all(
        frames.startswith(Y4M_FRAME_LINE, offset)
        for offset in range(0, len(frames), frame_bytes)
    )
