"""Brute-force, single-process reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import math
import re
from collections import defaultdict
from itertools import product

import numpy as np
import regex

from tallyline.domain import ASPECTS, VEHICLE_CLASSES
from tallyline.sources.csv_files import MISSING_MARKERS
from tests.support import table_rows


def decode(content: bytes) -> tuple[list[np.ndarray] | None, int]:
    """Return a Y4M video's frames (None if unreadable) and the number of undecoded bytes."""
    header, line_end, remaining = content.partition(b"\n")
    size_match = re.match(rb"YUV4MPEG2 W(\d+) H(\d+)", header)
    width, height = map(int, size_match.groups()) if size_match and line_end else (0, 0)
    if not width or not height:
        return None, len(content)
    frames = []
    while remaining.startswith(b"FRAME\n") and len(remaining) >= 6 + width * height:
        frames.append(
            np.frombuffer(remaining[6 : 6 + width * height], np.uint8).reshape(
                height, width
            )
        )
        remaining = remaining[6 + width * height :]
    return frames, len(remaining)


def video_frames(data_dir: str, stride: int = 1) -> list[tuple[str, int, np.ndarray]]:
    return [
        (file["video_id"], frame_number, frame)
        for file in table_rows(data_dir, "video_files")
        for frame_number, frame in enumerate(decode(file["file_bytes"])[0] or [], 1)
        if frame_number % stride == 0
    ]


def detect_objects(frame: np.ndarray) -> list[tuple]:
    """Return the class ID, confidence and bounding box of each object marked in the frame."""
    detections = []
    for intensity in sorted(set(frame[frame >= 128].tolist())):
        ys, xs = (axis.tolist() for axis in np.nonzero(frame == intensity))
        x1, y1, x2, y2 = map(float, (min(xs), min(ys), max(xs) + 1, max(ys) + 1))
        detections.append(
            (intensity % 8, len(xs) / ((x2 - x1) * (y2 - y1)), x1, y1, x2, y2)
        )
    return detections


def detect_vehicles(frame: np.ndarray) -> list[dict]:
    return [
        {"type": VEHICLE_CLASSES[class_id], "confidence": confidence, "bbox": bbox}
        for class_id, confidence, *bbox in detect_objects(frame)
        if class_id in VEHICLE_CLASSES
    ]


def compute_resized_row(
    frame: np.ndarray, row: int, width: int = 320, height: int = 240
) -> np.ndarray:
    y = (row + 0.5) * frame.shape[0] / height - 0.5
    scanline = [np.interp(y, range(len(column)), column) for column in frame.T]
    return np.interp(
        (np.arange(width) + 0.5) * len(scanline) / width - 0.5,
        range(len(scanline)),
        scanline,
    )


def build_tracks(rows: list[tuple]) -> list[tuple]:
    """Build tracks from ``detector_boxes`` rows by pairwise IoU comparison of boxes in nearby frames."""
    boxes_by_frame = defaultdict(dict)
    for video_id, frame, index, class_id, _, *box in rows:
        is_finite = all(coord is not None and math.isfinite(coord) for coord in box)
        if (
            class_id in VEHICLE_CLASSES
            and is_finite
            and box[2] > box[0]
            and box[3] > box[1]
        ):
            boxes_by_frame[video_id, class_id, frame][index] = box

    def meets_iou_threshold(a, b) -> bool:
        intersection = max(min(a[2], b[2]) - max(a[0], b[0]), 0) * max(
            min(a[3], b[3]) - max(a[1], b[1]), 0
        )
        return (
            intersection
            >= (
                (a[2] - a[0]) * (a[3] - a[1])
                + (b[2] - b[0]) * (b[3] - b[1])
                - intersection
            )
            / 2
        )

    tracks = []
    for video_id, class_id, start_frame in list(boxes_by_frame):
        while boxes_by_frame[video_id, class_id, start_frame]:
            members = [
                (
                    start_frame,
                    *boxes_by_frame[video_id, class_id, start_frame].popitem(),
                )
            ]
            for frame, _, box in members:
                for neighbor in (frame - 2, frame - 1, frame + 1, frame + 2):
                    candidates = boxes_by_frame[video_id, class_id, neighbor]
                    members += [
                        (neighbor, i, candidates.pop(i))
                        for i in list(candidates)
                        if meets_iou_threshold(box, candidates[i])
                    ]
            tracks.append(
                (
                    video_id,
                    *min(members)[:2],
                    VEHICLE_CLASSES[class_id],
                    max(members)[0],
                    len(members),
                )
            )
    return tracks


def parse_csv_records(content: bytes) -> tuple[list[str], list[dict]]:
    """Return a CSV file's header and records, omitting fields with missing values."""
    csv.field_size_limit(2**31 - 1)
    header, *records = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ] or [[]]
    cells = (zip(header, record, strict=False) for record in records)
    return header, [
        {name: cell for name, cell in pairs if cell not in MISSING_MARKERS}
        for pairs in cells
    ]


def parse_csv_reviews(files: list[dict]) -> list[tuple]:
    reviews = []
    for file in files:
        header, records = parse_csv_records(file["file_bytes"])
        for position, record in enumerate(records):
            reviews.append(
                (
                    file["file_name"],
                    position,
                    record.get("text" if "text" in header else header[0]),
                )
            )
    return reviews


def get_token_counts_and_embeddings(
    data_dir: str, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text token counts and the token embeddings, both ordered by ascending token ID."""
    vocabulary = sorted(
        table_rows(data_dir, "token_vectors"), key=lambda row: row["token_id"]
    )
    token_index = {row["token"]: i for i, row in enumerate(vocabulary)}
    counts = np.zeros((len(texts), len(vocabulary)))
    for row, text in enumerate(texts):
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text)[:64]:
            counts[row, token_index.get(word, token_index["<unk>"])] += 1
    return counts, np.array([row["embedding"] for row in vocabulary])


def compute_features(data_dir: str, texts: list[str]) -> np.ndarray:
    return np.matmul(*get_token_counts_and_embeddings(data_dir, texts))


def samples(data_dir: str, dataset: str) -> tuple[list[int], list[str], np.ndarray]:
    """Return the review IDs, texts and class labels of a dataset's valid samples."""
    rows = [
        row
        for row in table_rows(data_dir, "labeled_reviews")
        if row["dataset"] == dataset
        and (row["review"] or "").strip()
        and all(
            row[aspect] is not None and math.isfinite(row[aspect]) for aspect in ASPECTS
        )
    ]
    labels = [
        [{-1: 0, 1: 2, 2: 2}.get(int(row[aspect]), 1) for aspect in ASPECTS]
        for row in rows
    ]
    return (
        [row["review_id"] for row in rows],
        [row["review"].strip() for row in rows],
        np.array(labels),
    )


def compute_logits(head: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return (inputs @ head[:, :-1].T + head[:, -1]).reshape(len(inputs), 8, 3)


def compute_loss_and_gradient(
    head: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    logits = compute_logits(head, inputs)
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=2, keepdims=True)
    one_hot = np.eye(3)[labels]
    errors = (np.exp(log_probabilities) - one_hot).reshape(
        len(inputs), 24
    ) / labels.size
    return -(log_probabilities * one_hot).sum() / labels.size, np.column_stack(
        [errors.T @ inputs, errors.sum(axis=0)]
    )


def run_adamw(
    head: np.ndarray, inputs: np.ndarray, labels: np.ndarray, rate: float, steps: int
) -> list[np.ndarray]:
    """Return the initial head weights, followed by the weights after each full-batch AdamW step."""
    heads, first_moment, second_moment = [head], 0, 0
    for step in range(1, steps + 1):
        gradient = compute_loss_and_gradient(heads[-1], inputs, labels)[1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        heads.append(heads[-1] - rate * 0.01 * heads[-1] - rate * update)
    return heads


def macro_f1(labels: np.ndarray, predicted: np.ndarray) -> float:
    confusion_matrix = {
        (a, b): int(((labels == a) & (predicted == b)).sum())
        for a, b in product(range(3), repeat=2)
    }
    scores = []
    for c in set(np.unique(labels)) | set(np.unique(predicted)):
        misclassified = sum(
            count for (a, b), count in confusion_matrix.items() if (a == c) != (b == c)
        )
        scores.append(
            2 * confusion_matrix[c, c] / (2 * confusion_matrix[c, c] + misclassified)
        )
    return sum(scores) / len(scores)
