"""Keep a running stream's models in sync with the model store."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.models.model import SentimentModel
from tallyline.models.store import ModelError, ModelStore
from tallyline.operators.scoring import label_by_model_index, label_reviews

log = logging.getLogger(__name__)

_MODELS_PER_LOAD = 64


@dataclass(frozen=True)
class _ServingPeriod:
    """A model that is active after ``since``, in epoch microseconds, until the next period begins."""

    since: int
    model: SentimentModel


class ServingModels:
    """Labels reviews, refreshing the models for each batch. Uses the cached models while the store is unavailable."""

    def __init__(self, store: ModelStore):
        self._store = store
        self._terms: list[_ServingPeriod] = []

    def label_now(self, reviews_df: DataFrame) -> DataFrame:
        """Label all rows with the currently active model."""
        self._refresh(lambda: [_ServingPeriod(0, self._store.current())])
        return label_reviews(reviews_df, self._terms[-1].model)

    def label_as_of(
        self, reviews_df: DataFrame, time_col: str, min_micros: int, max_micros: int
    ) -> DataFrame:
        """Label each row with the model last promoted before its ``time_col``, or the first one if there was none yet.

        ``min_micros`` and ``max_micros`` bound that column in epoch microseconds. This point-in-time lookup
        gives a backlog or a replay the same labels that a live consumer would have produced.
        """
        self._refresh(lambda: self._terms_between(min_micros, max_micros))
        started_flags_sql = ", ".join(
            f"unix_micros({time_col}) > {period.since}L" for period in self._terms[1:]
        )
        model_index = F.expr(
            f"array_size(array_remove(array({started_flags_sql or 'false'}), false))"
        )
        return label_by_model_index(
            reviews_df, [period.model for period in self._terms], model_index
        )

    def _refresh(self, fetch_periods: Callable[[], list[_ServingPeriod]]) -> None:
        try:
            self._terms = fetch_periods()
        except Exception as error:
            if not self._terms:
                raise
            log.warning(
                "the model store is unavailable, keeping model %d: %s",
                self._terms[-1].model.model_id,
                error,
            )

    def _terms_between(self, min_micros: int, max_micros: int) -> list[_ServingPeriod]:
        promoted_df = self._store.usable_versions(promoted=True)
        # Collects only one (timestamp, ID) pair per promotion. On timestamp ties, the dict keeps the highest ID.
        promotions = list(
            dict(
                sorted(
                    promoted_df.select(
                        F.unix_micros("promoted_at"), "model_id"
                    ).collect()
                )
            ).items()
        )
        if not promotions:
            raise ModelError("no usable model has been promoted")
        first_idx, last_idx = (
            max(sum(since < bound for since, _ in promotions) - 1, 0)
            for bound in (min_micros, max_micros)
        )
        active_promotions = promotions[first_idx : last_idx + 1]

        models_by_id = {period.model.model_id: period.model for period in self._terms}
        if missing_ids := [
            model_id
            for _, model_id in active_promotions
            if model_id not in models_by_id
        ]:
            for group in self._store.load_in_groups(
                promoted_df.filter(F.col("model_id").isin(missing_ids)),
                _MODELS_PER_LOAD,
            ):
                models_by_id.update((model.model_id, model) for model in group)
        return [
            _ServingPeriod(since, models_by_id[model_id])
            for since, model_id in active_promotions
        ]
