import random
from itertools import pairwise

import pytest

from tallyline.operators.components import find_connected_components
from tallyline.operators.tracking import link_tracks
from tallyline.plans.videos import track_vehicles
from tallyline.schemas import DETECTOR_BOXES, LONG, make_schema
from tests import brute_force
from tests.support import assert_rows, make_df, session_setting, table_rows


def make_car_box(frame_number, box_index, x, width=10.0, video_id="v"):
    return (
        video_id,
        frame_number,
        box_index,
        2,
        0.5,
        float(x),
        0.0,
        float(x + width),
        10.0,
    )


def test_tracks_match_brute_force_reference(spark, any_data):
    boxes = [tuple(row.values()) for row in table_rows(any_data, "detector_boxes")]
    assert_rows(track_vehicles(spark, any_data), brute_force.build_tracks(boxes))


def test_link_requires_iou_of_at_least_half_and_gap_of_one_or_two_frames(spark):
    boxes = [
        make_car_box(1, 0, 0),
        make_car_box(3, 0, 0, 20.0),
        make_car_box(6, 0, 0, 20.0),
        make_car_box(7, 0, 0, 9.99),
        make_car_box(20, 0, 0),
        make_car_box(20, 1, 0),
    ]
    single_box_tracks = [
        ("v", frame, index, "car", frame, 1)
        for frame, index in ((6, 0), (7, 0), (20, 0), (20, 1))
    ]
    assert_rows(
        link_tracks(make_df(spark, DETECTOR_BOXES, boxes)),
        [("v", 1, 0, "car", 3, 2), *single_box_tracks],
    )


@pytest.mark.parametrize("data", ["tiny", "awkward"])
def test_join_fallback_for_dense_videos_matches_reference(spark, request, data):
    boxes = [
        tuple(row.values())
        for row in table_rows(request.getfixturevalue(data), "detector_boxes")
    ]
    assert_rows(
        link_tracks(make_df(spark, DETECTOR_BOXES, boxes), max_span_boxes=1),
        brute_force.build_tracks(boxes),
    )


@pytest.mark.parametrize("count", [90_000, 240_000])
def test_identical_boxes_are_not_compared_pairwise(spark, count):
    corners = ("0D AS x1", "0D AS y1", "9D AS x2", "9D AS y2")
    boxes_df = spark.range(count).selectExpr(
        "'v' AS video_id",
        "int(id % 2 + 1) AS frame_number",
        "int(id) AS box_index",
        "2 AS class_id",
        *corners,
    )
    assert_rows(link_tracks(boxes_df), [("v", 1, 0, "car", 2, count)])


@pytest.mark.parametrize(
    ("span_frames", "fan_in", "max_span_boxes"),
    [(3, 4, 999), (4, 2, 999), (128, 256, 100), (17, 256, 0)],
)
def test_overlapping_tracks_are_independent_of_partitioning(
    spark, span_frames, fan_in, max_span_boxes
):
    rng = random.Random(span_frames)
    boxes = [
        make_car_box(
            frame_number,
            box_index,
            rng.randrange(70),
            rng.choice([6.0, 10.0, 14.0]),
            video_id,
        )
        for video_id in "ab"
        for frame_number in range(1, 60)
        for box_index in range(rng.randrange(9))
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        tracks_df = link_tracks(
            make_df(spark, DETECTOR_BOXES, boxes + boxes[::3]),
            span_frames,
            fan_in,
            max_span_boxes,
        )
    assert_rows(tracks_df, brute_force.build_tracks(boxes))


def test_stationary_vehicle_forms_single_track_regardless_of_duration(spark):
    corners = ("0D AS x1", "0D AS y1", "9D AS x2", "9D AS y2")
    boxes_df = spark.range(-9, 200_000, 2).selectExpr(
        "'v' AS video_id",
        "int(id) AS frame_number",
        "3 AS box_index",
        "7 AS class_id",
        *corners,
    )
    assert_rows(link_tracks(boxes_df), [("v", -9, 3, "truck", 199_999, 100_005)])


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 999)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -3),
    ]
    roots = {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys(range(500, 1_000), 500),
        **dict.fromkeys((-1, -2, -3), -3),
    }
    assert_rows(
        find_connected_components(
            make_df(spark, make_schema(one=LONG, other=LONG), edges)
        ),
        roots.items(),
    )


def test_rejects_spans_too_short_to_contain_link(spark):
    with pytest.raises(ValueError, match="span_frames"):
        link_tracks(make_df(spark, DETECTOR_BOXES, []), span_frames=2)
