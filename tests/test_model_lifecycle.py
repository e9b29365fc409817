import json
from pathlib import Path

import pytest

from tallyline.domain import ASPECTS
from tallyline.jobs import evaluation, retraining
from tallyline.models.store import ModelError, ModelStore
from tallyline.operators.versions import classify_versions
from tallyline.plans import models, training
from tallyline.plans.reviews import candidate_label_changes, mention_logits
from tallyline.sources.folders import VersionedFolder
from tests.awkward import make_model_row
from tests.support import (
    START,
    assert_rows,
    read_folder_table,
    table_rows,
    collect_tuples,
    write_tables,
)


def make_metrics(f1: float) -> dict:
    return {"overall": {"accuracy": 0.5, "f1": f1}}


def read_history_records(out: str) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(out).glob("history/*/*/*.json")
        for line in file.read_text().splitlines()
    ]


def copy_tables_with_overrides(target_dir, source_dir: str, **overrides) -> str:
    table_names = (
        "token_vectors",
        "model_versions",
        "labeled_reviews",
        "review_messages",
        "metric_files",
    )
    return write_tables(
        target_dir,
        **{name: table_rows(source_dir, name) for name in table_names} | overrides,
    )


def refuse(*_):
    raise OSError("this step must fail")


@pytest.mark.parametrize(
    ("model_id", "complaint"),
    [(6, "broken"), (9, "broken"), (12, "broken"), (99, "no model")],
)
def test_loading_invalid_or_missing_model_raises(spark, awkward, model_id, complaint):
    with pytest.raises(ModelError, match=complaint):
        ModelStore(spark, awkward).load(model_id)


def test_single_model_without_mention_head_returns_null_scores_and_no_comparisons(
    spark, awkward, tmp_path
):
    data_dir = copy_tables_with_overrides(
        tmp_path,
        awkward,
        model_versions=[make_model_row(1, 0, 1, mention_bias=[0.0] * 7)],
    )
    assert set(collect_tuples(mention_logits(spark, data_dir).drop("message_id"))) == {
        (None,) * 8
    }
    for query in (
        models.candidate_promotion_check,
        models.f1_gain_interval,
        candidate_label_changes,
    ):
        assert query(spark, data_dir).isEmpty()


def test_promotes_only_strictly_better_model_and_logs_every_decision(
    spark, awkward, out
):
    store = ModelStore(spark, awkward, out)
    non_improving_cases = [
        (make_metrics(0.5), 0.4),
        (make_metrics(0.5), 0.5),
        (None, 0.0),
    ]
    assert {
        store.decide(7, old, make_metrics(new)).status
        for old, new in non_improving_cases
    } == {"SKIPPED_WORSE"}
    assert store.current().model_id == 4

    entry = store.decide(8, make_metrics(0.5), make_metrics(0.6))
    assert (entry.cycle_id, entry.status, entry.backup_number) == (4, "UPDATED", 1)
    assert store.current().model_id == 8
    backups = (
        store.versions()
        .filter("backup_name IS NOT NULL")
        .select("model_id", "backup_name")
    )
    assert_rows(backups, [(4, entry.backup_name)])
    assert store.versions().count() == len(table_rows(awkward, "model_versions"))
    with pytest.raises(ModelError, match="overall F1"):
        store.decide(7, make_metrics(0.5), {})
    assert len(read_history_records(out)) == 4


def test_interrupted_promotion_leaves_one_current_model_and_completes_on_resume(
    spark, awkward, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="must fail"):
        patch.setattr(ModelStore, "_write_versions", refuse)
        ModelStore(spark, awkward, out).decide(8, make_metrics(0.5), make_metrics(0.6))
    store = ModelStore(spark, awkward, out)
    assert_rows(
        classify_versions(store.versions())
        .filter("state = 'current'")
        .select("model_id"),
        [(4,)],
    )
    assert store.resume() == 1
    assert store.current().model_id == 8


def test_promotion_takes_effect_when_previous_promotion_is_future_dated(
    spark, awkward, tmp_path
):
    store = ModelStore(
        spark,
        copy_tables_with_overrides(
            tmp_path,
            awkward,
            model_versions=[make_model_row(2, 0, 9e9), make_model_row(1, 0)],
        ),
    )
    store.decide(1, None, make_metrics(0.1))
    assert store.current().model_id == 1


def test_cached_metrics_are_reused_only_for_same_validation_set(
    spark, awkward, tmp_path, out, monkeypatch, caplog
):
    queries = (models.evaluate_current_model, models.evaluate_pending_models)
    initial_results = [collect_tuples(query(spark, awkward, out)) for query in queries]
    assert "skipping broken models [6, 9, 10, 11, 12]" in caplog.text
    saved_metrics = (
        VersionedFolder(spark, f"{out}/current_metrics")
        .current()
        .read_json("metrics.json")
    )
    assert saved_metrics == {
        aspect: {"accuracy": accuracy, "f1": f1}
        for aspect, _, _, accuracy, f1 in initial_results[0]
    }

    monkeypatch.setattr(evaluation, "measure", refuse)
    labeled = table_rows(awkward, "labeled_reviews")
    for query, rows in zip(queries, initial_results, strict=True):
        reordered_dir = copy_tables_with_overrides(
            tmp_path / "reordered", awkward, labeled_reviews=labeled[::-1]
        )
        assert_rows(query(spark, reordered_dir, out), rows)
        with pytest.raises(OSError, match="must fail"):
            query(
                spark,
                copy_tables_with_overrides(
                    tmp_path / "shorter", awkward, labeled_reviews=labeled[1:]
                ),
                out,
            )


def test_compare_and_promote_logs_each_cycle_once_and_tracks_deployments(
    spark, awkward, tmp_path, out
):
    partial_dir = write_tables(
        tmp_path, metric_files=table_rows(awkward, "metric_files")[1:6]
    )
    models.compare_and_promote(spark, partial_dir, out)
    decisions = {
        row.cycle_id: row
        for row in models.compare_and_promote(spark, awkward, out).collect()
    }
    models.compare_and_promote(spark, awkward, out)

    records = read_history_records(out)
    assert sorted(record["cycle_id"] for record in records) == sorted(decisions)
    for record in records:
        assert ("backup_name" in record) == (record["status"] == "UPDATED")
        assert record.get("backup_name") == decisions[record["cycle_id"]].backup_name
        assert "price" in record["new_metrics_summary"]
        assert (
            "overall"
            not in record["old_metrics_summary"] | record["new_metrics_summary"]
        )
    deployments = read_folder_table(spark, f"{out}/deployments").selectExpr(
        "deployment", "model_id", "metrics.overall.f1"
    )
    assert_rows(deployments, [("north", 1, 0.6), ("south", 2, 0.7)])
    failure_counts = (
        read_folder_table(spark, f"{out}/failed_cycles").groupBy("failure").count()
    )
    assert_rows(failure_counts, [("new_metrics", 4), ("old_metrics", 2)])


def test_promotion_history_includes_metric_summaries(spark, tmp_path):
    metrics_json = (
        '{"size": {"f1": 0.25, "accuracy": "x"}, "overall": {"f1": 0.5}, "Price": 3}'
    )
    cycles = [
        (1, "shop", START, 1, None, metrics_json),
        (2, "shop", START, 2, metrics_json, '{"overall": {"f1": 0.5}}'),
    ]
    summary = [
        {"aspect": "Price", "accuracy": None, "f1": None},
        {"aspect": "size", "accuracy": None, "f1": 0.25},
    ]
    expected = [
        (
            1,
            "shop",
            "20250310_070000",
            0.0,
            0.5,
            0.5,
            "UPDATED",
            "shop_20250310_070000_01",
            [],
            summary,
        ),
        (
            2,
            "shop",
            "20250310_070000",
            0.5,
            0.5,
            0.0,
            "SKIPPED_WORSE",
            None,
            summary,
            [],
        ),
    ]
    assert_rows(
        models.promotion_history(spark, write_tables(tmp_path, metric_files=cycles)),
        expected,
    )


def test_retrain_cycle_promotes_better_model_and_writes_reports(spark, small, out):
    baseline = (
        models.evaluate_current_model(spark, small).filter("aspect = 'overall'").first()
    )
    result = training.retrain_cycle(spark, small, out).first()
    assert (result.val_samples, result.old_f1) == (
        baseline.pairs // len(ASPECTS),
        baseline.f1,
    )
    assert (result.status, result.improvement) == (
        "UPDATED",
        result.new_f1 - result.old_f1,
    )

    store = ModelStore(spark, small, out)
    serving_id = store.current().model_id
    assert (
        store.reports("evaluation", serving_id)
        .current()
        .read_json("metrics.json")["overall"]["f1"]
        == result.new_f1
    )
    summary = store.reports("training", serving_id).current().read_json("summary.json")
    assert summary["train_samples"] == result.train_samples
    assert store.load(baseline.model_id)


def test_interrupted_retraining_resumes_and_f1_never_regresses(
    spark, tiny, out, monkeypatch
):
    first_cycle = training.repeated_retraining(spark, tiny, out, cycles=1).first()
    store = ModelStore(spark, tiny, out)
    serving_id = store.current().model_id
    with monkeypatch.context() as patch, pytest.raises(OSError, match="must fail"):
        patch.setattr(retraining, "challenge", refuse)
        training.repeated_retraining(spark, tiny, out)
    assert store.current().model_id == serving_id

    cycles = training.repeated_retraining(spark, tiny, out).collect()
    assert [row.cycle for row in cycles] == [1, 2, 3]
    assert cycles[0] == first_cycle
    assert [row.old_f1 for row in cycles[1:]] == [
        max(row.old_f1, row.new_f1) for row in cycles[:2]
    ]
    backup_suffixes = sorted(
        row.backup_name[-2:]
        for row in store.versions().filter("backup_name IS NOT NULL").collect()
    )
    assert backup_suffixes == [
        f"{index + 1:02d}"
        for index in range(sum(row.status == "UPDATED" for row in cycles))
    ]
    training_sets = {
        file.read_text()
        for file in Path(out).glob("data/*/*/samples/dataset=train/part-*")
    }
    assert len(training_sets) == len(read_history_records(out)) == 3
