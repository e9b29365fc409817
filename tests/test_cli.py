import json

import pytest

from tallyline.cli import COMMANDS, main
from tallyline.domain import ASPECTS
from tallyline.models.store import ModelStore
from tallyline.operators.reviews import LABELED_HEADER
from tests import brute_force
from tests.support import assert_rows, read_folder_table, table_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        main(command_line.split())
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert "usage: tallyline" in capsys.readouterr().out


def test_video_pipeline_end_to_end(spark, run, awkward, out):
    expected = [row[:2] for row in brute_force.video_frames(awkward, 3)]
    stream_args = f"--table {out}/counts --checkpoint {out}/checkpoint"
    video_args = (
        f"--videos {awkward}/video_files.parquet --topic {out}/topic --frame-step 3"
    )
    assert "unreadable" in run(f"publish-videos {video_args} --out {out}/problems")
    run(
        f"consume-frames --topic {out}/topic {stream_args} --trigger-seconds 0.1 --idle-seconds 1"
    )
    assert json.loads(run(f"reset {stream_args} --kind counts")) == {
        "rows_removed": len(expected)
    }
    run(f"consume-frames --topic {out}/topic {stream_args} --backlog")
    assert_rows(
        read_folder_table(spark, f"{out}/counts").select("video_id", "frame_number"),
        expected,
    )
    assert f"|{len(expected)} " in run(
        f"vehicle-dashboard --table {out}/counts --out {out}/dashboard"
    )
    assert "|4 " in run(
        f"vehicle-dashboard --table {out}/counts --out {out}/dashboard --latest 4"
    )
    run(
        f"follow-counts --table {out}/counts --out {out}/live --checkpoint {out}/live-checkpoint --backlog"
    )
    assert max(
        row.records
        for row in read_folder_table(spark, f"{out}/live/refreshes").collect()
    ) == len(expected)


def test_run_videos_writes_to_jdbc_table(run, awkward, out):
    table_args = "--table jdbc:derby:memory:cli;create=true#vehicle_counts --sql-option batchsize=2"
    report = run(
        f"run-videos --videos {awkward}/video_files.parquet --topic {out}/topic {table_args} --out {out}"
    )
    assert "one pixel" in report
    assert sorted(run(f"monitor {table_args}").splitlines()) == sorted(
        report.splitlines()
    )
    assert "|2 " in run(
        f"vehicle-dashboard {table_args} --out {out}/dashboard --latest 2"
    )


def test_review_pipeline_end_to_end(spark, run, awkward, out):
    expected = [
        (text or "",)
        for _, row_index, text in brute_force.parse_csv_reviews(
            table_rows(awkward, "review_files")
        )
        if row_index < 2
    ]
    store_args, table_args = (
        f"--data {awkward} --models {out}/models",
        "--table jdbc:derby:memory:cli;create=true#results",
    )
    run(
        f"publish-reviews --files {awkward}/review_files.parquet --topic {out}/topic --first-rows 2"
    )
    run(
        f"consume-reviews --topic {out}/topic {store_args} {table_args} --checkpoint {out}/checkpoint --backlog"
    )
    assert "NEG" in run(
        f"sentiment-dashboard {table_args} --out {out}/dashboard --sample 5"
    )
    run(f"rescore {table_args} {store_args} --out {out}/rescored")
    assert_rows(
        read_folder_table(spark, f"{out}/rescored")
        .filter("changed_labels = 0")
        .select("text"),
        expected,
    )


def test_retraining_from_csv_end_to_end(spark, run, awkward, tmp_path, out):
    # The labeled reviews are synthetic test data.
    (tmp_path / "labeled.csv").write_text(
        ",".join(LABELED_HEADER) + "\ngiá rẻ,1,0,0,0,0,0,0,0" * 20
    )
    csv_args = f"--train-csv {tmp_path}/labeled.csv --val-csv {tmp_path}/labeled.csv"
    manifest = json.loads(run(f"prepare {csv_args} --rate 0.5 --out {out}/data"))
    assert (manifest["train_samples"], manifest["val_samples"]) == (10, 20)

    store_args = f"--data {awkward} --models {out}/models"
    sample_args = f"--samples {out}/data"
    summary = json.loads(run(f"train {store_args} {sample_args} --batch-size 4"))
    assert (summary["model_id"], summary["train_samples"]) == (13, 10)
    assert "overall" in run(
        f"evaluate {store_args} {sample_args} --model 13 --out {out}/metrics"
    )
    assert "UPDATED" in run(f"check-candidate {store_args} {sample_args}")
    assert ModelStore(spark, awkward, f"{out}/models").current().model_id == 13
    assert "|2 " in run(
        f"retrain {store_args} {csv_args} --batch-size 2 --encoder-rate 0.001"
    )


def test_evaluates_model_on_json_array_file(run, awkward, tmp_path, out):
    (tmp_path / "val.json").write_text(
        json.dumps([{"text": "x", **dict.fromkeys(ASPECTS, 1)}] * 3)
    )
    sample_args = f"--samples {tmp_path}/val.json --layout array"
    assert "|24 " in run(
        f"evaluate --data {awkward} --models {out}/models {sample_args} --out {out}/metrics"
    )


def test_saves_named_query_result_as_table(spark, run, awkward, out):
    assert "Motorbikes" in run(
        f"query counts.vehicle_distribution --data {awkward} --out {out}"
    )
    assert read_folder_table(spark, out).count() == 4
    with pytest.raises(SystemExit, match="no query"):
        run(f"query counts.bicycles --data {awkward} --out {out}")


def test_compares_past_retraining_cycles(run, awkward, out):
    assert "SKIPPED_WORSE|3" in run(f"compare --data {awkward} --out {out}")
