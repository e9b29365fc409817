"""Vehicle tracking. A track is a connected component of boxes that overlap across frames.

Two boxes of the same video and class are linked if they are one or two frames apart and their intersection
over union (IoU) is at least 0.5. Such boxes contain each other's centre and differ in size by at most a factor
of two, which lets both the span-based and join-based methods avoid an all-pairs comparison between frames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.domain import MAX_FRAME_GAP
from tallyline.execution import materialize
from tallyline.functions.numbers import all_finite
from tallyline.operators.components import find_connected_components
from tallyline.operators.detections import filter_vehicles, vehicle_type
from tallyline.operators.track_spans import span_number, link_tracks_by_span

# Maximum number of boxes a task links in memory: about 800 per frame for one class over 128 frames.
MAX_SPAN_BOXES = 100_000

_SPAN_SHRINK_FACTOR = 16
_CORNERS = ("x1", "y1", "x2", "y2")
_SERIES_KEY = ("video_id", "class_id")

# Pack the frame number into the high bits and the box index into the low bits, so a track's first box has its lowest ID.
_BOX_ID_SQL = "shiftleft(CAST(frame_number AS BIGINT), 32) + (box_index + 2147483648)"


def link_tracks(
    boxes: DataFrame,
    span_frames: int = 128,
    fan_in: int = 256,
    max_span_boxes: int = MAX_SPAN_BOXES,
) -> DataFrame:
    """Return one row per track, with its first box, vehicle type, last frame and box count.

    Boxes without a finite, positive area are dropped and duplicates count once. No task processes a whole
    video: tracks are linked within spans of frames and then merged. A video and class that is too dense
    uses shorter spans, then falls back to join-based linking. The tuning parameters do not affect the result.
    """
    if span_frames <= MAX_FRAME_GAP or fan_in < 2:
        raise ValueError(
            f"span_frames must exceed {MAX_FRAME_GAP} and fan_in must be at least 2"
        )
    tracks = _link_tracks_by_density(
        filter_vehicles(boxes), span_frames, fan_in, max_span_boxes
    )
    return tracks.select(
        "video_id",
        F.expr("CAST(shiftright(first_box, 32) AS INT) AS first_frame"),
        F.expr("CAST((first_box & 4294967295) - 2147483648 AS INT) AS first_box_index"),
        vehicle_type(F.col("class_id")).alias("vehicle_type"),
        F.col("last_frame").cast("int"),
        "boxes",
    )


def _link_tracks_by_density(
    vehicles: DataFrame, span_frames: int, fan_in: int, max_span_boxes: int
) -> DataFrame:
    if span_frames <= MAX_FRAME_GAP:
        return _link_tracks_by_join(_assign_box_ids(vehicles).distinct())

    # Duplicates inflate a span's row count, so cap it at the number of frames times the range of box indices.
    box_bound = F.expr(
        f"least(count(*), {span_frames} * (1L + max(box_index) - min(box_index))) AS boxes"
    )
    spans = vehicles.groupBy(*_SERIES_KEY, span_number(span_frames)).agg(
        F.expr("count(*) AS rows"), box_bound
    )
    max_counts = spans.selectExpr(
        "coalesce(max(rows), 0) AS rows", "coalesce(max(boxes), 0) AS boxes"
    ).first()

    def link_by_span(df: DataFrame) -> DataFrame:
        # Tasks deduplicate locally, so the extra shuffle is only worthwhile if a span has too many rows for one task.
        boxes = (
            _assign_box_ids(df).distinct()
            if max_counts.rows > max_span_boxes
            else _assign_box_ids(df)
        )
        return link_tracks_by_span(boxes, span_frames, fan_in)

    if max_counts.boxes <= max_span_boxes:
        return link_by_span(vehicles)
    dense_keys = materialize(
        spans.filter(F.col("boxes") > max_span_boxes).select(*_SERIES_KEY).distinct(),
        "crowded",
    )
    sparse, dense = (
        vehicles.join(dense_keys, list(_SERIES_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    reduced_params = (
        span_frames // _SPAN_SHRINK_FACTOR,
        max(fan_in // _SPAN_SHRINK_FACTOR, 2),
    )
    return link_by_span(sparse).unionByName(
        _link_tracks_by_density(dense, *reduced_params, max_span_boxes)
    )


def _assign_box_ids(vehicles: DataFrame) -> DataFrame:
    valid_boxes = vehicles.filter(all_finite(*_CORNERS) & F.expr("x2 > x1 AND y2 > y1"))
    return valid_boxes.selectExpr(
        *_SERIES_KEY, "CAST(frame_number AS BIGINT)", f"{_BOX_ID_SQL} AS box", *_CORNERS
    )


def _link_tracks_by_join(boxes: DataFrame) -> DataFrame:
    """Link tracks using joins. Slower than span-based linking, but has no limit on boxes per frame.

    Boxes with the same frame and coordinates have the same links, so they are collapsed into one graph node.
    """
    node_key = [*_SERIES_KEY, "frame_number", *_CORNERS]
    boxes = materialize(boxes, "crowded-boxes")
    nodes = boxes.groupBy(*node_key).agg(
        F.min("box").alias("first_box"), F.count("*").alias("boxes")
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "spots"
    )
    nodes = materialize(
        nodes.join(
            find_connected_components(_find_linked_pairs(nodes)), "node", "left"
        ),
        "spots",
    )

    linked = nodes.filter("root IS NOT NULL").groupBy(*_SERIES_KEY, "root")
    linked = linked.agg(
        F.min("first_box").alias("first_box"),
        F.max("frame_number").alias("last_frame"),
        F.sum("boxes").alias("boxes"),
    )
    unlinked = boxes.join(nodes.filter("root IS NULL"), node_key, "left_semi")
    unlinked = unlinked.selectExpr(
        *_SERIES_KEY, "box AS first_box", "frame_number AS last_frame", "1L AS boxes"
    )
    return linked.drop("root").unionByName(unlinked)


def _find_linked_pairs(nodes: DataFrame) -> DataFrame:
    """Find linked node pairs with an equi-join on grid cells.

    There is one grid level per power of three in box size. Each box is indexed by the cell containing
    its centre at its own level, and probes the cells it covers at that level and the two adjacent ones.
    """

    def build_cell_sql(position: str) -> str:
        return f"floor(({position}) / pow(3, grid + 1))"

    with_grid = nodes.withColumn(
        "grid", F.expr("floor(log(3, least(greatest(x2 - x1, y2 - y1), 1e300)))")
    )
    box_struct = f"struct(node, {', '.join(_CORNERS)}, (x2 - x1) * (y2 - y1) AS area)"
    centre_cell = (
        f"{build_cell_sql(f'{axis}1 / 2 + {axis}2 / 2')} AS {axis}" for axis in "xy"
    )
    indexed = with_grid.selectExpr(
        *_SERIES_KEY, "frame_number", "grid", *centre_cell, f"{box_struct} AS b"
    )
    probes = (
        with_grid.withColumn(
            "frame_number",
            F.expr(
                f"explode(sequence(frame_number + 1, frame_number + {MAX_FRAME_GAP}))"
            ),
        )
        .withColumn("grid", F.expr("explode(sequence(grid - 1, grid + 1))"))
        .withColumn(
            "x",
            F.expr(
                f"explode(sequence({build_cell_sql('x1')}, {build_cell_sql('x2')}))"
            ),
        )
        .withColumn(
            "y",
            F.expr(
                f"explode(sequence({build_cell_sql('y1')}, {build_cell_sql('y2')}))"
            ),
        )
        .selectExpr(*indexed.columns[:-1], f"{box_struct} AS a")
    )
    intersection = " * ".join(
        f"greatest(least(a.{axis}2, b.{axis}2) - greatest(a.{axis}1, b.{axis}1), 0)"
        for axis in "xy"
    )
    candidates = probes.join(indexed, indexed.columns[:-1])
    return candidates.filter(
        f"2 * {intersection} >= a.area + b.area - {intersection}"
    ).select("a.node", "b.node")
