"""Jobs that promote candidate models when they outperform the serving model."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyline.domain import PROMOTED
from tallyline.execution import materialize, run_concurrently, create_small_df
from tallyline.jobs.evaluation import evaluate, build_metrics_documents, write_metrics
from tallyline.models.model import SentimentModel
from tallyline.models.store import ModelStore
from tallyline.operators import promotion
from tallyline.schemas import CYCLE, DOUBLE, LONG, STRING, make_schema
from tallyline.sources.tables import FolderTable, save_table

log = logging.getLogger(__name__)

_CANDIDATE_REPORT_SCHEMA = make_schema(
    aspect=STRING,
    old_f1=DOUBLE,
    new_f1=DOUBLE,
    improvement=DOUBLE,
    status=STRING,
    serving_model_id=LONG,
)


def promote_from_files(metric_files_df: DataFrame, out: str) -> DataFrame:
    """Make a promotion decision for each deployment cycle from its two metrics files and return their saved history.

    Under ``out``, new decisions are appended to ``history`` as JSON Lines, ``deployments`` holds the latest
    promoted model and its metrics per deployment, and ``failed_cycles`` lists cycles without usable metrics.
    """
    spark = metric_files_df.sparkSession
    cycles_df = materialize(
        promotion.decide(promotion.parse_metrics(metric_files_df)), "cycles"
    )
    entries_df = promotion.build_history_entries(
        promotion.count_earlier_promotions(cycles_df.filter("status IS NOT NULL"))
    )
    history = FolderTable(spark, f"{out}/history", promotion.HISTORY, "json")
    promoted_df = cycles_df.filter(promotion.is_promotion()).select(
        *CYCLE.names, F.col("new").alias("metrics")
    )
    deployments = FolderTable(spark, f"{out}/deployments", promoted_df.schema)
    failures_df = cycles_df.filter("status IS NULL").select(*CYCLE.names, "failure")
    failed_count, *_ = run_concurrently(
        spark,
        lambda: save_table(failures_df, f"{out}/failed_cycles").count(),
        lambda: history.append(
            entries_df.join(history.read(), "cycle_id", "left_anti")
        ),
        lambda: deployments.replace(
            promotion.latest_per_deployment(deployments.read().unionByName(promoted_df))
        ),
    )
    if failed_count:
        log.warning(
            "%d cycles have no usable metrics; they are listed in %s/failed_cycles",
            failed_count,
            out,
        )
    return history.read().join(cycles_df, "cycle_id", "left_semi")


def challenge(
    store: ModelStore,
    samples: DataFrame,
    champion: SentimentModel,
    challenger: SentimentModel,
) -> tuple[Row, dict, dict] | None:
    """Evaluate both models on the same samples and delegate the promotion decision to the store.

    Returns ``(history_entry, old_metrics, new_metrics)``, or ``None`` if there are no samples.
    """
    metrics_by_model = build_metrics_documents(
        evaluate(store, samples, [champion, challenger])
    )
    if not metrics_by_model:
        return None
    for model_id, metrics in metrics_by_model.items():
        write_metrics(metrics, store.reports("evaluation", model_id))
    old_metrics = metrics_by_model[champion.model_id]
    new_metrics = metrics_by_model[challenger.model_id]
    return (
        store.decide(challenger.model_id, old_metrics, new_metrics),
        old_metrics,
        new_metrics,
    )


def evaluate_candidate(store: ModelStore, samples: DataFrame) -> DataFrame:
    """Promote the pending candidate if it beats the current model, and report per-aspect and overall F1 for both."""
    store.resume()
    champion = store.current()
    candidate = store.candidate()
    outcome = candidate and challenge(store, samples, champion, candidate)
    if not outcome:
        return create_small_df(store.spark, [], _CANDIDATE_REPORT_SCHEMA)
    history_entry, old_metrics, new_metrics = outcome
    serving_model = candidate if history_entry.status == PROMOTED else champion
    rows = (
        {
            "aspect": aspect,
            "old_f1": old_metrics[aspect]["f1"],
            "new_f1": new_metrics[aspect]["f1"],
            "improvement": new_metrics[aspect]["f1"] - old_metrics[aspect]["f1"],
            "status": history_entry.status,
            "serving_model_id": serving_model.model_id,
        }
        for aspect in new_metrics
    )
    return create_small_df(store.spark, rows, _CANDIDATE_REPORT_SCHEMA)
