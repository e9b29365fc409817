"""Physical plan checks that guard against performance regressions on large tables."""

import re
from types import SimpleNamespace

import pytest

from tallyline.execution import get_shared_folder
from tallyline.operators import frames as frame_operators
from tallyline.operators import ordering
from tallyline.operators.counts import dedup_frames
from tallyline.operators.messages import flatten_counts, has_frame_key
from tallyline.operators.reviews import parse_review_csv
from tallyline.plans import counts, datasets, frames, models, reviews, videos
from tallyline.sources.catalog import load_table
from tests.support import get_physical_plan

# Expected (shuffle count, Python evaluation node count) in each query's final plan.
EXPECTED_PLAN_COSTS = {
    frames.parse_frame_messages: (0, 0),
    frames.unpack_message_detections: (0, 0),
    reviews.parse_review_messages: (0, 0),
    reviews.encode_reviews: (0, 1),
    reviews.sentiment_probabilities: (0, 1),
    reviews.mention_logits: (0, 1),
    reviews.candidate_label_changes: (2, 1),
    reviews.complaint_words: (2, 0),
    reviews.sentiment_share: (1, 0),
    datasets.sample_training_rows: (0, 0),
    datasets.tokenize_reviews: (0, 1),
    models.confusion_counts: (2, 1),
    models.validation_loss: (2, 1),
    models.metric_changes_by_aspect: (0, 0),
    videos.detect_frame_objects: (1, 3),
    videos.count_vehicles_per_frame: (2, 0),
    videos.collect_frame_detections: (1, 0),
    counts.vehicle_distribution: (1, 0),
    counts.latest_vehicle_rows: (0, 0),
    counts.missing_frame_gaps: (2, 0),
}


@pytest.mark.parametrize("query", EXPECTED_PLAN_COSTS)
def test_no_redundant_shuffles_or_python_evaluations(spark, tiny, capsys, query):
    plan = get_physical_plan(query(spark, tiny), capsys)
    assert (
        plan.count("- Exchange"),
        len(re.findall("ArrowEvalPython|MapInArrow", plan)),
    ) == EXPECTED_PLAN_COSTS[query]
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_timeline_sort_uses_single_range_shuffle(spark, tiny, capsys, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordering, "materialize", lambda df, _: materialized_dfs.append(df) or df
    )
    counts.vehicle_timeline(spark, tiny)
    assert re.findall(
        r"Exchange (\w+)", get_physical_plan(*materialized_dfs, capsys)
    ) == ["rangepartitioning"]


def test_csv_parsing_avoids_shuffles_and_python_udfs(spark, tiny, capsys):
    plan = get_physical_plan(
        parse_review_csv(load_table(spark, tiny, "review_files")), capsys
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_large_video_table_is_scanned_once_without_shuffle(
    spark, tiny, capsys, monkeypatch
):
    monkeypatch.setattr(frame_operators, "one_cell_could_dominate", lambda _: False)
    plan = get_physical_plan(videos.detect_frame_objects(spark, tiny), capsys)
    assert re.findall("Exchange|ArrowEvalPython|MapInArrow|Scan", plan) == [
        "ArrowEvalPython",
        "MapInArrow",
        "Scan",
    ]


def test_filter_on_parsed_fields_does_not_reparse_json(spark, tiny, capsys):
    filtered_df = (
        flatten_counts(load_table(spark, tiny, "frame_messages"))
        .filter(has_frame_key())
        .filter("shard = 1")
    )
    plan = get_physical_plan(filtered_df, capsys)
    assert plan.count("from_json") == 1
    assert "EqualTo(shard,1)" in plan


def test_dedup_and_busiest_minutes_apply_window_group_limit_before_shuffle(
    spark, tiny, capsys
):
    deduped_df = dedup_frames(load_table(spark, tiny, "vehicle_counts"))
    for ranked_df in (deduped_df, counts.busiest_minutes_per_video(spark, tiny)):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(ranked_df, capsys),
        )


@pytest.mark.parametrize("query", [counts.vehicle_timeline, frames.out_of_order_frames])
def test_block_bounds_are_constants_and_not_parsed_per_row(spark, tiny, capsys, query):
    assert not re.search(
        "from_json|sort_array", get_physical_plan(query(spark, tiny), capsys)
    )


def test_vehicle_count_pushes_down_class_filter_and_prunes_bbox_columns(
    spark, tiny, capsys
):
    plan = get_physical_plan(videos.count_vehicles_per_frame(spark, tiny), capsys)
    assert "In(class_id, [2,3,5,7])" in plan
    assert "x1#" not in plan


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_spark)
