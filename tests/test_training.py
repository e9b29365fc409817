import math
import random
from dataclasses import replace

import numpy as np
import pytest

from tallyline.models.gradients import deal_batches
from tallyline.models.store import ModelStore
from tallyline.models.training import (
    FINE_TUNING_SETTINGS,
    NoSamplesError,
    TrainingSettings,
    fit_model,
)
from tallyline.models.tuning import to_dense_gradient
from tallyline.plans import training
from tallyline.plans.datasets import load_samples
from tallyline.plugins.encoders import EmbeddingEncoder, load_encoder
from tallyline.sources.catalog import load_table
from tests import brute_force
from tests.awkward import make_edge_case_tables, make_model_row
from tests.support import assert_rows, get_data_dir, collect_tuples, write_tables


def load_training_set(
    data_dir: str, dataset: str = "train"
) -> tuple[np.ndarray, np.ndarray]:
    _, texts, labels = brute_force.samples(data_dir, dataset)
    return brute_force.compute_features(data_dir, texts), labels


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_loss_curve_matches_single_process_adamw(spark, request, out, data):
    data_dir = request.getfixturevalue(data)
    store = ModelStore(spark, data_dir, out)
    samples = load_training_set(data_dir)
    heads = brute_force.run_adamw(
        store.current().sentiment.matrix, *samples, rate=0.05, steps=20
    )
    losses = [
        float(brute_force.compute_loss_and_gradient(head, *samples)[0])
        for head in heads
    ]
    expected = [
        (step, losses[step], float(np.linalg.norm(head)))
        for step, head in enumerate(heads)
    ]
    assert_rows(
        training.train_head_full_batch(spark, data_dir, out), expected, tolerance=1e-7
    )

    candidate = store.candidate()
    assert candidate.sentiment.matrix == pytest.approx(heads[-1], abs=1e-6)
    assert store.reports("training", candidate.model_id).current().read_json(
        "summary.json"
    ) == {
        "epochs": 20,
        "batch_size": len(samples[1]),
        "learning_rate": 0.05,
        "train_samples": len(samples[1]),
        "avg_loss": pytest.approx(np.mean(losses[:-1])),
    }


def test_learning_rate_search_saves_head_with_lowest_validation_loss(spark, small, out):
    store = ModelStore(spark, small, out)
    splits = [load_training_set(small, name) for name in ("train", "val")]
    learning_rates = (0.00002, 0.002, 0.02, 0.2)
    heads = [
        brute_force.run_adamw(store.current().sentiment.matrix, *splits[0], lr, 10)[-1]
        for lr in learning_rates
    ]
    losses = [
        [
            float(brute_force.compute_loss_and_gradient(head, *samples)[0])
            for samples in splits
        ]
        for head in heads
    ]
    best_index = int(np.argmin(losses, axis=0)[1])
    expected = [
        (i + 1, lr, *losses[i], i == best_index) for i, lr in enumerate(learning_rates)
    ]
    assert_rows(
        training.learning_rate_search(spark, small, out), expected, tolerance=1e-7
    )
    assert store.candidate().sentiment.matrix == pytest.approx(
        heads[best_index], abs=1e-6
    )


@pytest.mark.parametrize("max_collected_bytes", [0, 2**30])
def test_gradients_match_finite_differences(spark, awkward, max_collected_bytes):
    model = ModelStore(spark, awkward).current()
    _, texts, labels = brute_force.samples(awkward, "train")
    counts, vectors = brute_force.get_token_counts_and_embeddings(awkward, texts)
    with deal_batches(
        load_samples(spark, awkward, "train").repartition(3),
        model.encoder,
        as_tokens=True,
    ) as batches:
        result = batches.gradients(
            [model.sentiment],
            encoder=model.encoder,
            max_collected_bytes=max_collected_bytes,
        )
    embedding_grad = to_dense_gradient(model.encoder, result.embeddings)
    assert (
        result.embeddings["token_id"].to_pylist()
        == model.encoder.ids[counts.any(axis=0)].tolist()
    )

    def loss(head_delta, embedding_delta) -> float:
        head = model.sentiment.matrix + head_delta
        features = counts @ (vectors + embedding_delta)
        return brute_force.compute_loss_and_gradient(head, features, labels)[0]

    assert (result.samples, result.losses[0]) == (
        len(labels),
        pytest.approx(loss(0, 0)),
    )
    rng = np.random.default_rng(0)
    for _ in range(5):
        d_head = rng.normal(0, 1e-7, (24, 33))
        d_emb = rng.normal(0, 1e-7, vectors.shape)
        assert (result.heads[0] * d_head).sum() == pytest.approx(
            (loss(d_head, 0) - loss(-d_head, 0)) / 2, rel=1e-5
        )
        assert (embedding_grad * d_emb).sum() == pytest.approx(
            (loss(0, d_emb) - loss(0, -d_emb)) / 2, rel=1e-5
        )


def test_gradients_match_finite_differences_with_fixed_dropout_mask(spark, awkward):
    model = ModelStore(spark, awkward).current()
    vectors = model.encoder.vectors
    delta = np.random.default_rng(0).normal(0, 1e-7, vectors.shape)
    perturbed_encoders = (
        EmbeddingEncoder(spark, None, model.encoder.ids, vectors + k * delta)
        for k in (-1, 0, 1)
    )
    with deal_batches(
        load_samples(spark, awkward, "train"), model.encoder, as_tokens=True
    ) as batches:
        no_dropout = batches.gradients([model.sentiment], encoder=model.encoder)
        minus, center, plus = (
            batches.gradients([model.sentiment], 0, encoder, 0.1)
            for encoder in perturbed_encoders
        )
    assert center.losses[0] != no_dropout.losses[0]
    directional_derivative = (
        to_dense_gradient(model.encoder, center.embeddings) * delta
    ).sum()
    assert directional_derivative == pytest.approx(
        (plus.losses[0] - minus.losses[0]) / 2, rel=1e-5
    )


def test_training_uses_each_sample_once_per_epoch_and_is_independent_of_partitioning(
    spark, awkward
):
    initial_model = ModelStore(spark, awkward).current()
    samples_df = load_samples(spark, awkward, "train")
    settings = replace(FINE_TUNING_SETTINGS, epochs=2, steps_per_epoch=3)
    serial_run, parallel_run = (
        fit_model(samples_df.repartition(n), initial_model, settings) for n in (1, 40)
    )
    batch_sizes = [
        [step.samples for step in serial_run.steps if step.epoch == epoch]
        for epoch in (1, 2)
    ]
    assert [sum(epoch_sizes) for epoch_sizes in batch_sizes] == [samples_df.count()] * 2
    assert len(batch_sizes[0]) == 3
    assert batch_sizes[0] != batch_sizes[1]
    assert serial_run.model.sentiment.matrix == pytest.approx(
        parallel_run.model.sentiment.matrix, abs=1e-6
    )
    assert serial_run.model.encoder.vectors == pytest.approx(
        parallel_run.model.encoder.vectors, abs=1e-6
    )


def test_fine_tuning_gives_same_weights_with_and_without_broadcast(
    spark, awkward, tmp_path
):
    vectors_df = load_table(spark, awkward, "token_vectors")
    settings = replace(FINE_TUNING_SETTINGS, steps_per_epoch=3)
    results, candidates = [], []
    for broadcast_limit in (0, 2**30):
        encoder = load_encoder(vectors_df, max_broadcast_bytes=broadcast_limit)
        out = f"{tmp_path}/{broadcast_limit}"
        results.append(
            training.train_sentiment_model(spark, awkward, out, settings, encoder)
        )
        candidates.append(ModelStore(spark, awkward, out).candidate())
        with pytest.raises(ValueError, match="31 values"):
            load_encoder(vectors_df, width=31, max_broadcast_bytes=broadcast_limit)
    assert_rows(*results)
    assert candidates[0].sentiment.matrix == pytest.approx(
        candidates[1].sentiment.matrix, abs=1e-6
    )
    assert candidates[0].encoder.vectors == pytest.approx(
        candidates[1].encoder.vectors, abs=1e-6
    )


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_training_summary_reports_batches_and_losses(spark, request, out, data):
    data_dir = request.getfixturevalue(data)
    summary = training.training_summary(spark, data_dir, out).first()
    _, texts, labels = brute_force.samples(data_dir, "train")
    assert summary[:4] == (1, math.ceil(len(texts) / 12), 0.2, len(texts))
    assert summary.avg_loss == pytest.approx(np.mean(summary.step_losses))

    store, (counts, _) = ModelStore(
        spark, data_dir, out
    ), brute_force.get_token_counts_and_embeddings(data_dir, texts)
    for model, loss in (
        (store.current(), summary.start_loss),
        (store.candidate(), summary.end_loss),
    ):
        features = counts @ model.encoder.vectors
        assert loss == pytest.approx(
            brute_force.compute_loss_and_gradient(
                model.sentiment.matrix, features, labels
            )[0]
        )
    assert len(texts) < 1_000 or summary.end_loss <= 0.75 * summary.start_loss
    *full_sizes, last_size = (
        step["samples"]
        for step in store.reports("training", model.model_id)
        .open()
        .read_json("steps.json")
    )
    assert set(full_sizes) == {summary.batch_size} and sum(
        full_sizes
    ) + last_size == len(texts)
    assert len(summary.step_losses) == math.ceil(len(texts) / summary.batch_size)


def test_retraining_on_1000_samples_meets_f1_threshold(spark, out):
    data_dir = get_data_dir("sf0.1")
    cycle = training.retrain_cycle(spark, data_dir, out).first()
    assert cycle.train_samples >= 1_000 and cycle.new_f1 >= 0.8
    assert (
        max(
            row.new_f1
            for row in training.repeated_retraining(
                spark, data_dir, out, cycles=2
            ).collect()
        )
        >= 0.8
    )


def test_fine_tuning_meets_validation_f1_threshold_and_saved_model_reproduces_predictions(
    spark, small, out
):
    ids, texts, labels = brute_force.samples(small, "val")
    counts, vectors = brute_force.get_token_counts_and_embeddings(small, texts)
    predictions_by_id = {
        row[0]: row[1:]
        for row in collect_tuples(training.train_sentiment_model(spark, small, out))
    }
    predicted = np.array([predictions_by_id.pop(review_id) for review_id in ids])
    assert not predictions_by_id

    store = ModelStore(spark, small, out)
    current = store.current()
    candidate = store.candidate()
    baseline_f1 = brute_force.macro_f1(
        labels,
        brute_force.compute_logits(current.sentiment.matrix, counts @ vectors).argmax(
            2
        ),
    )
    assert brute_force.macro_f1(labels, predicted) >= 0.8 > baseline_f1
    assert (
        brute_force.compute_logits(
            candidate.sentiment.matrix, counts @ candidate.encoder.vectors
        ).argmax(2)
        == predicted
    ).all()
    assert np.abs(candidate.encoder.vectors - vectors).max() > 0.01
    assert (current.encoder.vectors == vectors).all()
    assert current.model_id == ModelStore(spark, small).current().model_id


def test_head_retraining_meets_validation_f1_threshold_and_keeps_other_weights_frozen(
    spark, small, out
):
    result = training.train_sentiment_head(spark, small, out).toArrow()
    labels, predicted, probabilities = (
        column.to_numpy() for column in result.columns[2:]
    )
    assert sorted(labels) == sorted(brute_force.samples(small, "val")[2].ravel())
    assert brute_force.macro_f1(labels, predicted) >= 0.8
    assert 1 / 3 <= probabilities.min() <= probabilities.max() <= 1

    store = ModelStore(spark, small, out)
    current = store.current()
    candidate = store.candidate()
    assert candidate.encoder is current.encoder
    assert (candidate.mention.matrix == current.mention.matrix).all()


def write_learnable_tables(data_dir, mislabel_validation: bool = False) -> str:
    """Write synthetic reviews whose labels depend on three keywords, plus edge cases and a zeroed sentiment head."""
    rng, rows = random.Random(0), []
    for review_id in range(1_500):
        keywords = [word for word in ("giao", "Giá", "10") if rng.random() < 0.5]
        labels = [
            -float("giao" in keywords),
            1.9 * ("Giá" in keywords),
            2.0 * ("10" in keywords),
            7.0,
        ] * 2
        dataset = "val" if review_id % 5 == 0 else "train"
        rows.append((review_id, dataset, f" 😀{', '.join(keywords)}\n", *labels))
        if dataset == "val" and mislabel_validation:
            rows[-1] = (*rows[-1][:3], *[1.0] * 8)
    rows += [(-1, "val", None, *[0.0] * 8), (-2, "train", "giao", *[math.nan] * 8)]
    untrained_model = make_model_row(
        1, 0, 1, sentiment_weight=[[0.0] * 32] * 24, sentiment_bias=[0.0] * 24
    )
    vectors = make_edge_case_tables()["token_vectors"]
    return write_tables(
        data_dir,
        labeled_reviews=rows,
        model_versions=[untrained_model],
        token_vectors=vectors,
    )


def test_learns_simple_rule_without_validation_label_leakage(spark, tmp_path):
    data_dir = write_learnable_tables(tmp_path / "right")
    mislabeled_dir = write_learnable_tables(tmp_path / "wrong", True)
    ids, _, labels = brute_force.samples(data_dir, "val")
    expected = [
        (review_id, *classes)
        for review_id, classes in zip(ids, labels.tolist(), strict=True)
    ]
    assert_rows(training.train_sentiment_model(spark, mislabeled_dir), expected)
    assert (
        training.train_sentiment_head(spark, data_dir)
        .filter("label_class = predicted_class")
        .count()
        == labels.size
    )
    cycle = training.retrain_cycle(spark, data_dir).first()
    assert (cycle.train_samples, cycle.val_samples, cycle.status) == (
        120,
        300,
        "UPDATED",
    )
    assert cycle.new_f1 >= 0.9


@pytest.mark.parametrize(
    "query",
    [
        training.train_sentiment_model,
        training.training_summary,
        training.train_sentiment_head,
        training.train_head_full_batch,
        training.learning_rate_search,
        training.retrain_cycle,
        training.repeated_retraining,
    ],
)
def test_training_raises_without_samples(spark, empty, query):
    with pytest.raises(NoSamplesError):
        query(spark, empty)


@pytest.mark.parametrize("settings", [{"epochs": 0}, {"batch_size": 0}, {"dropout": 1}])
def test_rejects_invalid_training_settings(settings):
    with pytest.raises(ValueError, match="must be"):
        TrainingSettings(**settings)
