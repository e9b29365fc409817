"""Warm-start training with AdamW, minimizing cross-entropy averaged over samples and aspects."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame

from tallyline.domain import SEED
from tallyline.models.gradients import deal_batches
from tallyline.models.model import LinearHead, SentimentModel
from tallyline.models.optimizer import AdamW
from tallyline.models.tuning import create_tuner

log = logging.getLogger(__name__)


class NoSamplesError(ValueError):
    """Raised when a required dataset is empty."""


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Each step is a Spark job, so by default the steps per epoch are fixed and the batch size scales with the data.
    Set ``batch_size`` to use fixed-size batches instead; the last one may be smaller. A positive ``encoder_rate``
    fine-tunes the token embeddings along with the head, regardless of vocabulary size.
    """

    epochs: int = 1
    steps_per_epoch: int = 12
    batch_size: int | None = None
    learning_rate: float = 0.3
    encoder_rate: float = 0.0
    dropout: float = 0.1
    seed: int = SEED

    def __post_init__(self):
        if (
            min(
                self.epochs,
                self.steps_per_epoch,
                1 if self.batch_size is None else self.batch_size,
            )
            < 1
        ):
            raise ValueError("epochs, steps per epoch and batch size must be positive")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")


HEAD_ONLY_SETTINGS = TrainingSettings()

# Embedding values are about 50x smaller than the head's weights, so their learning rate is scaled to match.
FINE_TUNING_SETTINGS = TrainingSettings(learning_rate=0.2, encoder_rate=0.004)


@dataclass(frozen=True)
class StepMetrics:
    """Batch loss and head weight norm at one training step."""

    epoch: int
    samples: int
    loss: float
    weight_norm: float


@dataclass(frozen=True, eq=False)
class TrainingRun:
    start: SentimentModel
    model: SentimentModel
    learning_rate: float
    steps: list[StepMetrics]
    batch_size: int | None = None

    def summary(self) -> dict:
        """Return the run's settings and ``avg_loss``, the mean step loss per epoch averaged over epochs.

        If no batch size was set, the mean batch size is reported.
        """
        epochs = [
            list(steps) for _, steps in groupby(self.steps, key=lambda step: step.epoch)
        ]
        num_samples = sum(step.samples for step in epochs[0])
        return {
            "epochs": len(epochs),
            "batch_size": self.batch_size or math.ceil(num_samples / len(epochs[0])),
            "learning_rate": self.learning_rate,
            "train_samples": num_samples,
            "avg_loss": fmean(fmean(step.loss for step in steps) for steps in epochs),
        }


def fit_model(
    samples: DataFrame,
    base_model: SentimentModel,
    settings: TrainingSettings = HEAD_ONLY_SETTINGS,
) -> TrainingRun:
    """Train a copy of ``base_model`` on shuffled mini-batches, keeping the mention head frozen."""
    tuner = (
        create_tuner(samples.sparkSession, base_model.encoder, settings.encoder_rate)
        if settings.encoder_rate > 0
        else None
    )
    head = base_model.sentiment
    optimizer = AdamW(settings.learning_rate)
    steps = []
    for epoch in range(1, settings.epochs + 1):
        batch_args = (
            settings.steps_per_epoch,
            settings.seed,
            epoch,
            tuner is not None,
            settings.batch_size,
        )
        with deal_batches(samples, base_model.encoder, *batch_args) as batches:
            for step in range(batches.steps):
                result = batches.gradients(
                    [head], step, tuner and tuner.encoder, settings.dropout
                )
                if not result.samples:
                    continue
                steps.append(
                    _build_step_metrics(epoch, result.samples, result.losses[0], head)
                )
                log.info(
                    "epoch %d, step %d of %d: loss %.4f",
                    epoch,
                    step + 1,
                    batches.steps,
                    steps[-1].loss,
                )
                head = LinearHead(optimizer.step(head.matrix, result.heads[0]))
                if tuner:
                    tuner.step(result.embeddings)
        if not steps:
            raise NoSamplesError("there are no training samples")
    trained = replace(
        base_model,
        model_id=None,
        encoder=tuner.encoder if tuner else base_model.encoder,
        sentiment=head,
    )
    return TrainingRun(
        base_model, trained, settings.learning_rate, steps, settings.batch_size
    )


def fit_full_batch(
    samples: DataFrame,
    base_model: SentimentModel,
    learning_rates: Sequence[float],
    num_steps: int,
) -> list[tuple[TrainingRun, StepMetrics]]:
    """Train one head per learning rate on full-batch gradients, sharing each pass over the samples.

    Return each run with the loss and weight norm of its final head.
    """
    heads = [base_model.sentiment] * len(learning_rates)
    optimizers = [AdamW(rate) for rate in learning_rates]
    loss_curves = [[] for _ in learning_rates]
    with deal_batches(samples, base_model.encoder) as batches:
        for step in range(num_steps + 1):
            result = batches.gradients(heads)
            if not result.samples:
                raise NoSamplesError("there are no training samples")
            log.info("after %d of %d steps: loss %s", step, num_steps, result.losses)
            for i, optimizer in enumerate(optimizers):
                loss_curves[i].append(
                    _build_step_metrics(
                        step + 1, result.samples, result.losses[i], heads[i]
                    )
                )
                if step < num_steps:
                    heads[i] = LinearHead(
                        optimizer.step(heads[i].matrix, result.heads[i])
                    )
    return [
        (
            TrainingRun(
                base_model,
                replace(base_model, model_id=None, sentiment=head),
                rate,
                curve[:-1],
            ),
            curve[-1],
        )
        for head, rate, curve in zip(heads, learning_rates, loss_curves, strict=True)
    ]


def compute_mean_losses(
    samples: DataFrame, models: Sequence[SentimentModel]
) -> list[float]:
    """Compute each model's mean loss in a single pass, without dropout. The models must share an encoder."""
    with deal_batches(samples, models[0].encoder) as batches:
        result = batches.gradients([model.sentiment for model in models])
    if not result.samples:
        raise NoSamplesError("there are no samples to measure the loss on")
    return result.losses.tolist()


def _build_step_metrics(
    epoch: int, num_samples: int, loss: float, head: LinearHead
) -> StepMetrics:
    return StepMetrics(
        epoch, num_samples, float(loss), float(np.linalg.norm(head.matrix))
    )
