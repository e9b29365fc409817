"""Model registry: saved versions, the current production model, metrics and promotion history."""

import logging
from collections.abc import Iterator
from dataclasses import asdict, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyline.domain import FEATURE_WIDTH, PROMOTED
from tallyline.execution import make_run_path, create_small_df
from tallyline.models.model import LinearHead, SentimentModel
from tallyline.models.training import TrainingRun
from tallyline.operators.promotion import (
    HISTORY,
    decide,
    build_history_entries,
    is_promotion,
)
from tallyline.operators.versions import has_mention_head, is_usable, newest_first
from tallyline.plugins.encoders import Encoder, load_encoder
from tallyline.schemas import (
    BOOLEAN,
    CYCLE,
    DOUBLE,
    LONG,
    METRICS_BY_ASPECT,
    MODEL_VERSIONS,
    STRING,
    TOKEN_VECTORS,
    make_schema,
    select_fields,
)
from tallyline.sources.catalog import load_table
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.tables import FolderTable

log = logging.getLogger(__name__)

# ``encoder_id`` is the model version that trained the embeddings; null means the pretrained encoder.
STORED_VERSIONS = make_schema(MODEL_VERSIONS, encoder_id=LONG, backup_name=STRING)
STORED_METRICS = make_schema(
    model_id=LONG,
    dataset_id=STRING,
    aspect=STRING,
    pairs=LONG,
    accuracy=DOUBLE,
    f1=DOUBLE,
)

_MAX_RETAINED_ENCODERS = 3
_COMPARISON = make_schema(
    CYCLE,
    had_old=BOOLEAN,
    old=METRICS_BY_ASPECT,
    new=METRICS_BY_ASPECT,
    earlier_promotions=LONG,
)


class ModelError(ValueError):
    """Raised when the requested model does not exist or is unusable."""


class ModelStore:
    """Versioned model store, seeded from ``model_versions`` and ``token_vectors`` in ``data_dir``.

    Changes are persisted under ``path``. Each one rewrites the small versions table in full, so readers always
    see exactly one current model. Concurrent readers are supported, but only one writer at a time. Pass ``encoder``
    to override the tokenizer or encoder defined by ``token_vectors``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        path: str | None = None,
        encoder: Encoder | None = None,
        deployment: str = "sentiment",
    ):
        self.spark = spark
        self.path = path = path or make_run_path(spark, "models")
        self.width = encoder.width if encoder else FEATURE_WIDTH
        self.metrics = FolderTable(spark, f"{path}/metrics", STORED_METRICS)
        self.history = FolderTable(spark, f"{path}/history", HISTORY, "json")
        self._data_dir = data_dir
        self._deployment = deployment
        self._versions = FolderTable(spark, f"{path}/versions", STORED_VERSIONS)
        self._has_own_versions = False
        self._encoders: dict[int | None, Encoder] = {None: encoder} if encoder else {}

    def versions(self) -> DataFrame:
        if self._versions.exists():
            self._has_own_versions = True
            return self._versions.read()
        if self._has_own_versions:
            raise ModelError(f"the model store at {self.path} has disappeared")
        return load_table(self.spark, self._data_dir, "model_versions").to(
            STORED_VERSIONS
        )

    def usable_versions(self, promoted: bool) -> DataFrame:
        return self.versions().filter(
            (F.isnotnull("promoted_at") == promoted) & is_usable(self.width)
        )

    def current(self) -> SentimentModel:
        """Return the most recently promoted usable model."""
        model = self._newest(self.usable_versions(promoted=True))
        if model is None:
            raise ModelError("no usable model has been promoted")
        return model

    def candidate(self) -> SentimentModel | None:
        """Return the most recently saved usable model that has never been promoted, if any."""
        return self._newest(self.usable_versions(promoted=False))

    def load(self, model_id: int) -> SentimentModel:
        model = self._newest(self.versions().filter(F.col("model_id") == model_id))
        if model is None:
            raise ModelError(f"there is no model {model_id}")
        return model

    def load_in_groups(
        self, versions: DataFrame, group_size: int
    ) -> Iterator[list[SentimentModel]]:
        """Yield the models for a subset of ``versions()`` in ID order, loading at most ``group_size`` at a time."""
        remaining = versions
        while (
            rows := self._checked(remaining)
            .orderBy("model_id")
            .limit(group_size)
            .collect()
        ):
            yield [self._model(row) for row in rows]
            if len(rows) < group_size:
                return
            remaining = versions.filter(F.col("model_id") > rows[-1].model_id)

    def encoder(self, encoder_id: int | None = None) -> Encoder:
        if encoder_id not in self._encoders:
            if encoder_id is None:
                encoder = load_encoder(
                    load_table(self.spark, self._data_dir, "token_vectors")
                )
            else:
                encoder = load_encoder(
                    self._embeddings(encoder_id).read(),
                    self.encoder().tokenizer,
                    self.width,
                )
            self._remember(encoder_id, encoder)
        return self._encoders[encoder_id]

    def save(self, run: TrainingRun) -> SentimentModel:
        """Save a trained model as a new, unpromoted version, along with its training summary and step losses."""
        versions = self.versions()
        model = replace(
            run.model, model_id=versions.agg(F.max("model_id")).first()[0] + 1
        )
        updates = {
            "model_id": model.model_id,
            "saved_at": datetime.now(UTC),
            "promoted_at": None,
            "backup_name": None,
            "sentiment_weight": model.sentiment.weight.tolist(),
            "sentiment_bias": model.sentiment.bias.tolist(),
        }
        if model.encoder is not run.start.encoder:
            self._embeddings(model.model_id).replace(model.encoder.table())
            self._remember(model.model_id, model.encoder)
            updates["encoder_id"] = model.model_id
        with self.reports("training", model.model_id).new_version() as draft:
            draft.write_json("summary.json", run.summary())
            draft.write_json("steps.json", [asdict(step) for step in run.steps])

        parent = (
            versions.filter(F.col("model_id") == run.start.model_id).first().asDict()
        )
        self._write_versions(
            versions.unionByName(
                create_small_df(self.spark, [parent | updates], STORED_VERSIONS)
            )
        )
        return model

    def reports(self, report_type: str, model_id: int) -> VersionedFolder:
        """Return the folder for a model's ``training`` or ``evaluation`` reports."""
        return VersionedFolder(
            self.spark, f"{self.path}/{report_type}/model-{model_id}"
        )

    def decide(self, model_id: int, old_metrics: dict | None, new_metrics: dict) -> Row:
        """Record whether a saved model outperforms the current one, promote it if so, and return the history entry.

        The entry is written first, so ``resume`` can complete the promotion if the job is interrupted.
        """
        num_cycles, num_promotions = 0, 0
        if self.history.exists():
            num_cycles, num_promotions = (
                self.history.read()
                .agg(F.count("*"), F.count_if(is_promotion()))
                .first()
            )
        comparison = {
            "cycle_id": num_cycles + 1,
            "deployment": self._deployment,
            "compared_at": datetime.now(UTC),
            "model_id": model_id,
            "had_old": old_metrics is not None,
            "old": old_metrics,
            "new": new_metrics,
            "earlier_promotions": num_promotions,
        }
        entries = build_history_entries(
            decide(create_small_df(self.spark, [comparison], _COMPARISON))
        )
        entry = entries.first()
        if entry.status is None:
            raise ModelError(
                f"model {model_id} cannot be compared without an overall F1 on both sides"
            )
        self.history.append(entries, f"cycle-{entry.cycle_id}")
        log.info(
            "model %d: F1 %.4f against %.4f, %s",
            model_id,
            entry.new_f1,
            entry.old_f1,
            entry.status,
        )
        self._carry_out(entry)
        return entry

    def resume(self) -> int:
        """Apply the latest decision if it was interrupted, and return the number of recorded decisions."""
        entry = (
            self.history.read().orderBy(F.desc("cycle_id")).first()
            if self.history.exists()
            else None
        )
        if entry is None:
            return 0
        self._carry_out(entry)
        return entry.cycle_id

    def _carry_out(self, entry: Row) -> None:
        versions = self.versions()
        if entry.status == PROMOTED:
            promoted = self.usable_versions(promoted=True).orderBy(*newest_first())
            current_id, promoted_micros = promoted.select(
                "model_id", F.unix_micros("promoted_at")
            ).first() or (None, 0)
            if current_id != entry.model_id:
                # Guard against clock skew: the new model must have the latest promotion timestamp.
                timestamp_sql = f"greatest(current_timestamp(), timestamp_micros({promoted_micros + 1}L))"
                backup_name = F.when(F.col("model_id") == current_id, entry.backup_name)
                updates = {
                    "promoted_at": F.expr(
                        f"IF(model_id = {entry.model_id}L, {timestamp_sql}, promoted_at)"
                    ),
                    "backup_name": F.coalesce(backup_name, "backup_name"),
                }
                self._write_versions(versions.withColumns(updates))
        if not self._has_own_versions:
            self._write_versions(versions)

    def _write_versions(self, versions: DataFrame) -> None:
        self._versions.replace(versions.coalesce(1))
        self._has_own_versions = True

    def _newest(self, versions: DataFrame) -> SentimentModel | None:
        row = self._checked(versions.orderBy(*newest_first()).limit(1)).first()
        return row and self._model(row)

    def _checked(self, versions: DataFrame) -> DataFrame:
        return versions.withColumns(
            {
                "usable": is_usable(self.width),
                "has_mention": has_mention_head(self.width),
            }
        )

    def _model(self, row: Row) -> SentimentModel:
        if not row.usable:
            raise ModelError(
                f"model {row.model_id} is broken: its sentiment head needs, for every aspect and class,"
                f" {self.width} weights and a bias, all finite"
            )
        sentiment = LinearHead.of(row.sentiment_weight, row.sentiment_bias)
        mention = (
            LinearHead.of(row.mention_weight, row.mention_bias)
            if row.has_mention
            else None
        )
        return SentimentModel(
            row.model_id, self.encoder(row.encoder_id), sentiment, mention
        )

    def _embeddings(self, encoder_id: int) -> FolderTable:
        schema = select_fields(TOKEN_VECTORS, "token_id", "embedding")
        return FolderTable(
            self.spark, f"{self.path}/embeddings/model-{encoder_id}", schema
        )

    def _remember(self, encoder_id: int | None, encoder: Encoder) -> None:
        """Cache an encoder, evicting the oldest fine-tuned ones to bound memory use in long-running streams."""
        self._encoders[encoder_id] = encoder
        for stale_id in [key for key in self._encoders if key is not None][
            :-_MAX_RETAINED_ENCODERS
        ]:
            del self._encoders[stale_id]
