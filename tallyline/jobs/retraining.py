"""Retraining jobs: data preparation, training, evaluation and promotion."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyline.domain import SAMPLE_RATE
from tallyline.execution import create_small_df
from tallyline.jobs.datasets import prepare_data
from tallyline.jobs.promotion import challenge
from tallyline.models.store import ModelStore
from tallyline.models.training import (
    FINE_TUNING_SETTINGS,
    HEAD_ONLY_SETTINGS,
    NoSamplesError,
    TrainingSettings,
    fit_full_batch,
    fit_model,
    compute_mean_losses,
)
from tallyline.operators.reviews import TRAIN, VALIDATION, filter_by_dataset
from tallyline.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, VECTOR, make_schema
from tallyline.sources.folders import VersionedFolder

LEARNING_RATE_GRID = (0.00002, 0.002, 0.02, 0.2)

_CYCLE_REPORT_SCHEMA = make_schema(
    cycle=INT,
    train_samples=LONG,
    val_samples=LONG,
    old_f1=DOUBLE,
    new_f1=DOUBLE,
    improvement=DOUBLE,
    status=STRING,
)
_RUN_REPORT_SCHEMA = make_schema(
    make_schema(epochs=INT, batch_size=LONG, learning_rate=DOUBLE, train_samples=LONG),
    make_schema(
        avg_loss=DOUBLE, step_losses=VECTOR, start_loss=DOUBLE, end_loss=DOUBLE
    ),
)
_TRIAL_REPORT_SCHEMA = make_schema(
    trial=INT, learning_rate=DOUBLE, train_loss=DOUBLE, val_loss=DOUBLE, chosen=BOOLEAN
)


def run_cycle(
    store: ModelStore,
    labeled: DataFrame,
    rate: float = SAMPLE_RATE,
    settings: TrainingSettings = HEAD_ONLY_SETTINGS,
) -> int:
    """Retrain the serving model on a new sample, promote the result if it is better and return the cycle number.

    A failure in any step aborts the cycle. Only the final step can change the serving model.
    """
    cycle = store.resume() + 1
    seed = settings.seed + cycle - 1
    data = prepare_data(labeled, _cycle_data_path(store, cycle), rate, seed)
    if not data.manifest["train_samples"] or not data.manifest["val_samples"]:
        raise NoSamplesError(
            f"a retraining cycle needs training and validation samples, but has {data.manifest}"
        )
    champion = store.current()
    challenger = store.save(
        fit_model(data.train, champion, replace(settings, seed=seed))
    )
    challenge(store, data.validation, champion, challenger)
    return cycle


def run_cycles(
    store: ModelStore,
    labeled: DataFrame,
    total: int,
    rate: float = SAMPLE_RATE,
    settings: TrainingSettings = HEAD_ONLY_SETTINGS,
) -> None:
    """Run cycles until the store has ``total`` of them. An interrupted run resumes at the first incomplete cycle."""
    completed_cycles = store.resume()
    while completed_cycles < total:
        completed_cycles = run_cycle(store, labeled, rate, settings)


def build_cycle_report(
    store: ModelStore, first_cycle: int, last_cycle: int
) -> DataFrame:
    """Return the sample counts, F1 scores and promotion status for an inclusive range of cycles."""
    rows = []
    for entry in (
        store.history.read()
        .filter(f"cycle_id BETWEEN {first_cycle} AND {last_cycle}")
        .collect()
    ):
        data_dir = VersionedFolder(
            store.spark, _cycle_data_path(store, entry.cycle_id)
        ).current()
        rows.append(
            {
                "cycle": entry.cycle_id,
                **entry.asDict(),
                **(data_dir.read_json("manifest.json") if data_dir else {}),
            }
        )
    return create_small_df(
        store.spark, sorted(rows, key=lambda row: row["cycle"]), _CYCLE_REPORT_SCHEMA
    )


def train_with_report(
    store: ModelStore,
    samples: DataFrame,
    settings: TrainingSettings = FINE_TUNING_SETTINGS,
) -> DataFrame:
    """Retrain the serving model with a fixed batch size and save the result without promoting it.

    Returns the saved summary and per-step losses, plus the mean loss over all samples before and after training.
    """
    batch_size = settings.batch_size or max(
        math.ceil(samples.count() / settings.steps_per_epoch), 1
    )
    run = fit_model(samples, store.current(), replace(settings, batch_size=batch_size))
    report_dir = store.reports("training", store.save(run).model_id).current()
    losses = {
        "step_losses": [step["loss"] for step in report_dir.read_json("steps.json")],
        "start_loss": compute_mean_losses(samples, [run.start])[0],
        "end_loss": compute_mean_losses(samples, [run.model])[0],
    }
    return create_small_df(
        store.spark, [report_dir.read_json("summary.json") | losses], _RUN_REPORT_SCHEMA
    )


def search_learning_rate(
    store: ModelStore,
    samples: DataFrame,
    learning_rates: Sequence[float] = LEARNING_RATE_GRID,
    steps: int = 10,
) -> DataFrame:
    """Grid-search learning rates for the current head, save the best model by validation loss and report all trials."""
    trials = fit_full_batch(
        filter_by_dataset(samples, TRAIN), store.current(), learning_rates, steps
    )
    val_losses = compute_mean_losses(
        filter_by_dataset(samples, VALIDATION), [run.model for run, _ in trials]
    )
    best_idx = val_losses.index(min(val_losses))
    store.save(trials[best_idx][0])
    rows = (
        {
            "trial": trial_idx + 1,
            "learning_rate": run.learning_rate,
            "train_loss": final_state.loss,
            "val_loss": val_losses[trial_idx],
            "chosen": trial_idx == best_idx,
        }
        for trial_idx, (run, final_state) in enumerate(trials)
    )
    return create_small_df(store.spark, rows, _TRIAL_REPORT_SCHEMA)


def _cycle_data_path(store: ModelStore, cycle: int) -> str:
    return f"{store.path}/data/cycle-{cycle}"
