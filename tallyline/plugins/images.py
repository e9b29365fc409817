"""Image resizing and codecs. A codec takes a ``uint8`` image and a quality from 1 to 100 and returns encoded bytes."""

import io
import struct
import zlib
from collections.abc import Callable

import numpy as np

ImageCodec = Callable[[np.ndarray, int], bytes]


def make_bilinear_resizer(
    shape: tuple[int, ...], width: int, height: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a bilinear resize function for images of the given shape, using half-pixel centers and edge replication."""

    def compute_indices_and_weights(
        source_size: int, target_size: int, trailing_axes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        position = np.clip(
            (np.arange(target_size) + 0.5) * source_size / target_size - 0.5,
            0,
            source_size - 1,
        )
        lower_idx = position.astype(np.intp)
        weight = (
            (position - lower_idx).astype(np.float32).reshape(-1, *[1] * trailing_axes)
        )
        return lower_idx, np.minimum(lower_idx + 1, source_size - 1), weight

    top, bottom, y_weight = compute_indices_and_weights(
        shape[0], height, len(shape) - 1
    )
    left, right, x_weight = compute_indices_and_weights(shape[1], width, len(shape) - 2)

    def resize(picture: np.ndarray) -> np.ndarray:
        rows = picture.take(left, axis=1).astype(np.float32)
        rows += (picture.take(right, axis=1) - rows) * x_weight + 0.5
        top_rows, interpolated = rows[top], rows[bottom]
        interpolated -= top_rows
        interpolated *= y_weight
        interpolated += top_rows
        return interpolated.astype(np.uint8)

    return resize


def encode_png(picture: np.ndarray, quality: int) -> bytes:
    """Encode an image as PNG without an imaging library. PNG is lossless, so ``quality`` is ignored."""

    def build_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width = picture.shape[:2]
    rows = picture.reshape(height, -1)
    # Filter type 2 (Up) stores each row as its difference from the row above.
    filtered = np.full((height, rows.shape[1] + 1), 2, np.uint8)
    filtered[:, 1:] = rows
    filtered[1:, 1:] -= rows[:-1]
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    header = struct.pack(
        ">IIBBBBB", width, height, 8, 0 if picture.ndim == 2 else 2, 0, 0, 0
    )
    body = compressor.compress(filtered) + compressor.flush()
    return (
        b"\x89PNG\r\n\x1a\n"
        + build_chunk(b"IHDR", header)
        + build_chunk(b"IDAT", body)
        + build_chunk(b"IEND", b"")
    )


def encode_jpeg(picture: np.ndarray, quality: int) -> bytes:
    """Encode an image as JPEG. Requires Pillow on the executors."""
    from PIL import Image

    buffer = io.BytesIO()
    Image.fromarray(picture).save(buffer, "JPEG", quality=quality)
    return buffer.getvalue()
