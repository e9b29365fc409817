"""Span-based track linking, which shuffles the boxes once regardless of track length.

Each video and class is partitioned into spans of frames, and a task finds the *tracklets* (partial
tracks) within its spans. Boxes in a span's first frames are replicated to the previous span. These
*boundary boxes* (the ``joints`` column) identify tracklets that belong to the same track. Tracklets with
boundary boxes are then merged over progressively wider spans, with far fewer rows in each pass.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.arrays import to_list_array
from tallyline.domain import MAX_FRAME_GAP
from tallyline.execution import materialize, get_shuffle_partitions
from tallyline.schemas import BOOLEAN, INT, LONG, STRING, make_schema

# Offset frame numbers so that they are non-negative and frames 0 and 1 contain no boundary boxes.
_FRAME_SHIFT = 2**31 + MAX_FRAME_GAP

# Maximum number of candidate pairs a task holds in memory at a time.
_CANDIDATE_BATCH_SIZE = 1 << 20

_SPAN_KEY = ("video_id", "class_id", "span")

_TRACKS = make_schema(
    video_id=STRING, class_id=INT, first_box=LONG, last_frame=LONG, boxes=LONG
)
_TRACKLETS = make_schema(_TRACKS, span=LONG, joints=ArrayType(LONG), complete=BOOLEAN)


def span_number(span_frames: int) -> Column:
    return F.expr(f"(frame_number + {_FRAME_SHIFT}) DIV {span_frames}")


def link_tracks_by_span(boxes: DataFrame, span_frames: int, fan_in: int) -> DataFrame:
    """Link boxes into tracks, merging ``fan_in`` spans at a time. Boxes must have IDs and may include duplicates."""
    own_span = span_number(span_frames)
    is_boundary = (F.col("frame_number") + _FRAME_SHIFT) % span_frames < MAX_FRAME_GAP
    spans = F.explode(
        F.when(is_boundary, F.array(own_span, own_span - 1)).otherwise(
            F.array(own_span)
        )
    )
    span_boxes = boxes.withColumn("span", spans).drop("frame_number")
    span_boxes = span_boxes.repartition(
        get_shuffle_partitions(boxes.sparkSession), *_SPAN_KEY
    )
    tracklets = _partition_and_sort_by_span(span_boxes).mapInArrow(
        partial(_find_tracklets, span_frames), _TRACKLETS
    )

    complete_dfs = []
    while True:
        tracklets = materialize(tracklets, "track-pieces")
        complete_dfs.append(tracklets.filter("complete").select(*_TRACKS.names))
        incomplete = tracklets.filter("NOT complete")
        if incomplete.isEmpty():
            return reduce(DataFrame.unionByName, complete_dfs)
        span_frames *= fan_in
        widened = incomplete.withColumn(
            "span", F.expr(f"span DIV {fan_in}")
        ).repartition(*_SPAN_KEY)
        tracklets = _partition_and_sort_by_span(widened).mapInArrow(
            partial(_merge_tracklets, span_frames), _TRACKLETS
        )


def _partition_and_sort_by_span(df: DataFrame) -> DataFrame:
    """Sort each partition by span key hash. This is much faster than sorting by the key; collisions are harmless."""
    return df.withColumn("bundle", F.hash(*_SPAN_KEY)).sortWithinPartitions("bundle")


def _rebatch_by_span(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no span is split, yielding each table with a table-local span ID per row."""

    def concat_with_span_ids(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(chunks).combine_chunks()
        span_ids = np.zeros(len(table), np.int64)
        for name in _SPAN_KEY:
            span_ids = _dictionary_encode(
                pa.array(
                    span_ids * len(table) + _dictionary_encode(table[name].chunk(0))
                )
            )
        return table, span_ids

    buffer = []
    for batch in batches:
        hashes = batch["bundle"].to_numpy()
        last_hash_start = int(np.searchsorted(hashes, hashes[-1]))
        if last_hash_start or (
            buffer and buffer[-1]["bundle"][0] != batch["bundle"][0]
        ):
            yield concat_with_span_ids([*buffer, batch[:last_hash_start]])
            buffer = []
        buffer.append(batch[last_hash_start:])
    if buffer:
        yield concat_with_span_ids(buffer)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_tracklets(
    span_frames: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, span_ids in _rebatch_by_span(batches):
        _, unique_rows = np.unique(
            span_ids * len(table) + _dictionary_encode(table["box"].chunk(0)),
            return_index=True,
        )
        table, span_ids = table.take(unique_rows), span_ids[unique_rows]
        box_ids = table["box"].to_numpy()
        frame_in_span = (
            (box_ids >> 32) + _FRAME_SHIFT - table["span"].to_numpy() * span_frames
        )
        frame_keys = span_ids * (span_frames + 2 * MAX_FRAME_GAP) + frame_in_span
        labels = _link_boxes(
            frame_keys, *(table[name].to_numpy() for name in ("x1", "y1", "x2", "y2"))
        )

        # Boxes replicated from the next span are counted there; keep them only if linked to a box in this span.
        in_span = frame_in_span < span_frames
        keep_rows = np.flatnonzero(np.bincount(labels, in_span, len(box_ids))[labels])
        box_ids = box_ids[keep_rows]
        in_span = in_span[keep_rows]
        yield _aggregate_tracklets(
            table,
            labels[keep_rows],
            box_ids,
            box_ids >> 32,
            in_span,
            box_ids,
            np.arange(len(box_ids)),
            span_frames,
        )


def _merge_tracklets(
    span_frames: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, span_ids in _rebatch_by_span(batches):
        boundary_lists = table["joints"].combine_chunks()
        box_ids = boundary_lists.flatten().to_numpy()
        parent_rows = boundary_lists.value_parent_indices().to_numpy()
        order = np.lexsort((box_ids, span_ids[parent_rows]))
        box_ids = box_ids[order]
        parent_rows = parent_rows[order]
        is_shared = (box_ids[1:] == box_ids[:-1]) & (
            span_ids[parent_rows[1:]] == span_ids[parent_rows[:-1]]
        )
        labels = _union_components(
            np.arange(len(span_ids)),
            parent_rows[1:][is_shared],
            parent_rows[:-1][is_shared],
        )
        columns = (
            table[name].to_numpy() for name in ("first_box", "last_frame", "boxes")
        )
        yield _aggregate_tracklets(
            table, labels, *columns, box_ids, parent_rows, span_frames
        )


def _link_boxes(
    frame_keys: np.ndarray,
    x1: np.ndarray,
    y1: np.ndarray,
    x2: np.ndarray,
    y2: np.ndarray,
) -> np.ndarray:
    """Label each box with a representative row of its tracklet. ``frame_keys`` preserves frame gaps within a span.

    Boxes with the same frame and coordinates have the same links, so they are deduplicated before linking.
    """
    order = np.lexsort((y2, y1, x1, x1 / 2 + x2 / 2, frame_keys))
    columns = np.stack([frame_keys, x1, y1, x2, y2])[:, order]
    is_group_start = np.concatenate(
        [[True], (columns[:, 1:] != columns[:, :-1]).any(axis=0)]
    )
    group_labels = _link_sorted_boxes(*columns[:, is_group_start])
    sorted_labels = group_labels[np.cumsum(is_group_start) - 1]
    labels = np.empty_like(order)
    labels[order] = np.where(
        np.bincount(group_labels)[sorted_labels] > 1,
        order[is_group_start][sorted_labels],
        order,
    )
    return labels


def _link_sorted_boxes(
    frame_keys: np.ndarray,
    x1: np.ndarray,
    y1: np.ndarray,
    x2: np.ndarray,
    y2: np.ndarray,
) -> np.ndarray:
    """Link boxes sorted by frame key and x centre, using binary search to find the candidates in each later frame."""

    def make_sort_keys(frames: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Pack (frame, position) pairs into complex numbers, which NumPy orders by real and then imaginary part."""
        return np.stack([frames, positions], axis=1).view(np.complex128).ravel()

    centre_keys = make_sort_keys(frame_keys, x1 / 2 + x2 / 2)
    area = (x2 - x1) * (y2 - y1)
    margin = (x2 - x1) / 1024
    labels = np.arange(len(frame_keys))
    for gap in range(1, MAX_FRAME_GAP + 1):
        starts = np.searchsorted(
            centre_keys, make_sort_keys(frame_keys + gap, x1 - margin), "left"
        )
        counts = (
            np.searchsorted(
                centre_keys, make_sort_keys(frame_keys + gap, x2 + margin), "right"
            )
            - starts
        )
        ends = np.cumsum(counts)
        offsets = starts + counts - ends
        for batch_start in range(0, ends[-1], _CANDIDATE_BATCH_SIZE):
            candidates = np.arange(
                batch_start, min(batch_start + _CANDIDATE_BATCH_SIZE, ends[-1])
            )
            a = np.searchsorted(ends, candidates, "right")
            b = candidates + offsets[a]
            y_overlap = np.minimum(y2[a], y2[b]) - np.maximum(y1[a], y1[b])
            has_y_overlap = y_overlap > 0
            a = a[has_y_overlap]
            b = b[has_y_overlap]
            y_overlap = y_overlap[has_y_overlap]
            intersection = (
                np.minimum(x2[a], x2[b]) - np.maximum(x1[a], x1[b])
            ) * y_overlap
            is_linked = 2 * intersection >= area[a] + area[b] - intersection
            labels = _union_components(labels, a[is_linked], b[is_linked])
    return labels


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of rows ``a`` and ``b`` pairwise. Input and output labels are each component's lowest row."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _aggregate_tracklets(
    table: pa.Table,
    labels: np.ndarray,
    first_box: np.ndarray,
    last_frame: np.ndarray,
    box_counts: np.ndarray,
    box_ids: np.ndarray,
    parent_rows: np.ndarray,
    span_frames: int,
) -> pa.RecordBatch:
    """Aggregate to one row per tracklet, keeping only the ``box_ids`` on a span boundary as its ``joints``."""
    order = np.argsort(labels, kind="stable")
    root_rows, starts = np.unique(labels[order], return_index=True)
    is_boundary = ((box_ids >> 32) + _FRAME_SHIFT) % span_frames < MAX_FRAME_GAP
    tracklet_indices = np.searchsorted(root_rows, labels[parent_rows[is_boundary]])
    boundary_counts = np.bincount(tracklet_indices, minlength=len(root_rows))
    columns = {
        **{name: table[name].take(root_rows).combine_chunks() for name in _SPAN_KEY},
        "first_box": np.minimum.reduceat(first_box[order], starts),
        "last_frame": np.maximum.reduceat(last_frame[order], starts),
        "boxes": np.add.reduceat(box_counts[order].astype(np.int64), starts),
        "joints": to_list_array(
            box_ids[is_boundary][np.argsort(tracklet_indices, kind="stable")],
            boundary_counts,
        ),
        "complete": boundary_counts == 0,
    }
    return pa.record_batch(columns).select(_TRACKLETS.names)
