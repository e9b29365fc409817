"""Video decoders.

A decoder takes a seekable binary stream and yields its frames as ``uint8`` arrays, grayscale (height,
width) or color (height, width, 3). It raises ``ValueError`` if the file is not a video, stops at the
first corrupt frame and leaves the stream positioned just after the successfully decoded data.
"""

import io
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np

VideoDecoder = Callable[[BinaryIO], Iterator[np.ndarray]]

_Y4M_HEADER = re.compile(rb"YUV4MPEG2 W0*([1-9][0-9]*) H0*([1-9][0-9]*)[^\n]*\n")
Y4M_FRAME_LINE = b"FRAME\n"


def read_y4m_header(stream: BinaryIO) -> tuple[bytes, int, int]:
    """Parse a YUV4MPEG2 header and return the raw header line, frame width and frame height."""
    header = _Y4M_HEADER.fullmatch(stream.readline())
    if not header:
        raise ValueError("not a YUV4MPEG2 file")
    return header[0], int(header[1]), int(header[2])


def decode_y4m(stream: BinaryIO) -> Iterator[np.ndarray]:
    """Decode an uncompressed grayscale YUV4MPEG2 stream into frames."""
    file_size = stream.seek(0, io.SEEK_END)
    stream.seek(0)
    _, width, height = read_y4m_header(stream)
    frame_size = len(Y4M_FRAME_LINE) + width * height
    for _ in range((file_size - stream.tell()) // frame_size):
        frame = stream.read(frame_size)
        if not frame.startswith(Y4M_FRAME_LINE):
            stream.seek(-frame_size, io.SEEK_CUR)
            return
        yield np.frombuffer(frame, np.uint8, offset=len(Y4M_FRAME_LINE)).reshape(
            height, width
        )


def decode_compressed(stream: BinaryIO) -> Iterator[np.ndarray]:
    """Decode MP4 or any other FFmpeg-supported format into RGB frames. Requires PyAV on the executors."""
    import av

    with av.open(stream, "r") as container:
        if not container.streams.video:
            raise ValueError("the file has no video track")
        for frame in container.decode(video=0):
            yield frame.to_ndarray(format="rgb24")
    stream.seek(0, io.SEEK_END)
