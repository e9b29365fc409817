"""Object detectors.

A detector takes a batch of equally sized images and returns one row per object: image index, class,
confidence, x1, y1, x2, y2. Row order within each image is detector-specific.
"""

from collections.abc import Callable

import numpy as np

from tallyline.plugins.images import make_bilinear_resizer
from tallyline.plugins.networks import OnnxNetwork

Detector = Callable[[np.ndarray], np.ndarray]

# In marked footage, each gray level at or above this threshold encodes one object of class ``level % 8``.
_FIRST_OBJECT_LEVEL = 128
_MARKED_CLASSES = 8

# Letterbox padding value that single-shot detectors are trained with.
_LETTERBOX_GREY = 114


def detect_grey_levels(pictures: np.ndarray) -> np.ndarray:
    """Detect objects encoded as gray levels, sorted by level. Confidence is the object's area divided by its box area."""
    image_idx, y, x = np.unravel_index(
        np.flatnonzero(pictures >= _FIRST_OBJECT_LEVEL), pictures.shape
    )
    pixel_object_ids = image_idx * 256 + pictures[image_idx, y, x]
    order = np.argsort(pixel_object_ids, kind="stable")
    group_starts = np.flatnonzero(np.diff(pixel_object_ids[order], prepend=-1))
    object_ids = pixel_object_ids[order[group_starts]]
    areas = np.diff(group_starts, append=len(order))
    x1, y1 = (np.minimum.reduceat(coords[order], group_starts) for coords in (x, y))
    x2, y2 = (np.maximum.reduceat(coords[order], group_starts) + 1 for coords in (x, y))
    confidence = areas / ((x2 - x1) * (y2 - y1))
    return np.column_stack(
        [object_ids // 256, object_ids % _MARKED_CLASSES, confidence, x1, y1, x2, y2]
    )


class NeuralDetector:
    """Single-shot detector backed by an ONNX file, which must be accessible from every executor.

    The model takes one square RGB image normalized to 0..1 and outputs a box center, box size and
    per-class scores for each anchor, with shape (1, 4 + classes, anchors).
    """

    def __init__(
        self,
        path: str,
        input_size: int = 640,
        min_confidence: float = 0.25,
        iou_threshold: float = 0.7,
    ):
        self._network = OnnxNetwork(path)
        self._side = input_size
        self._min_confidence = min_confidence
        self._max_overlap = iou_threshold

    def __call__(self, pictures: np.ndarray) -> np.ndarray:
        source_size = np.array([pictures.shape[2], pictures.shape[1]])
        scaled_size = np.maximum(
            np.rint(source_size * self._side / source_size.max()).astype(int), 1
        )
        padding = (self._side - scaled_size) // 2
        resize = make_bilinear_resizer(pictures.shape[1:], *scaled_size)
        canvas = np.full((self._side, self._side, 3), _LETTERBOX_GREY, np.float32)
        image_region = canvas[
            padding[1] : padding[1] + scaled_size[1],
            padding[0] : padding[0] + scaled_size[0],
        ]

        detections = []
        for image_idx, image in enumerate(pictures):
            image_region[:] = np.atleast_3d(resize(image))
            anchors = self._network.run(canvas.transpose(2, 0, 1)[None] / 255)[0].T
            classes, confidences, corners = self._best_boxes(anchors)
            corners = np.clip(
                (corners - padding) * source_size / scaled_size, 0, source_size
            ).reshape(-1, 4)
            detections.append(
                np.column_stack(
                    [np.full(len(classes), image_idx), classes, confidences, corners]
                )
            )
        return np.concatenate(detections)

    def _best_boxes(
        self, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the confidence threshold and per-class non-maximum suppression. Return boxes by descending confidence."""
        classes = anchors[:, 4:].argmax(axis=1)
        confidences = anchors[:, 4:].max(axis=1)
        xy_min = anchors[:, :2] - anchors[:, 2:4] / 2
        xy_max = anchors[:, :2] + anchors[:, 2:4] / 2
        areas = anchors[:, 2] * anchors[:, 3]
        candidates = np.flatnonzero(confidences > self._min_confidence)
        candidates = candidates[np.argsort(-confidences[candidates], kind="stable")]
        keep = []
        while len(candidates):
            best, rest = candidates[0], candidates[1:]
            keep.append(best)
            intersection = (
                (
                    np.minimum(xy_max[best], xy_max[rest])
                    - np.maximum(xy_min[best], xy_min[rest])
                )
                .clip(0)
                .prod(axis=1)
            )
            exceeds_iou = intersection > self._max_overlap * (
                areas[best] + areas[rest] - intersection
            )
            candidates = rest[~(exceeds_iou & (classes[rest] == classes[best]))]
        return (
            classes[keep],
            confidences[keep],
            np.stack([xy_min[keep], xy_max[keep]], axis=1),
        )
