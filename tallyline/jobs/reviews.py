"""Review pipeline: publish CSV records as messages, score their sentiment and retrain the model."""

import logging

from pyspark.sql import DataFrame

from tallyline.jobs.retraining import run_cycle
from tallyline.jobs.upkeep import reset_table
from tallyline.models.store import ModelStore
from tallyline.models.training import NoSamplesError
from tallyline.operators.messages import to_review_messages
from tallyline.operators.reviews import parse_review_csv
from tallyline.operators.sentiment_reports import count_sentiments
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.tables import ResultTable
from tallyline.sources.topics import Topic
from tallyline.streaming.reviews import score_reviews
from tallyline.streaming.runner import BACKLOG_LIMITS

log = logging.getLogger(__name__)


def publish_reviews(
    files_df: DataFrame, topic: Topic, first_rows: int | None = None
) -> None:
    """Publish one message per CSV record, optionally limited to the first ``first_rows`` records of each file."""
    topic.publish(to_review_messages(parse_review_csv(files_df, first_rows)))


def run_review_application(
    files_df: DataFrame,
    labeled: DataFrame,
    store: ModelStore,
    topic: Topic,
    table: ResultTable,
    work_dir: str,
) -> DataFrame:
    """Reset the table, publish and score all reviews, run one retraining cycle and return the sentiment counts.

    ``retraining`` under ``work_dir`` records the cycle number, or the reason retraining was skipped.
    """
    checkpoint = f"{work_dir}/checkpoint"
    reset_table(store.spark, table, checkpoint)
    topic.clear()
    publish_reviews(files_df, topic)
    score_reviews(topic, store, table, checkpoint, BACKLOG_LIMITS)
    try:
        outcome = {"cycle": run_cycle(store, labeled)}
    except NoSamplesError as error:
        log.warning(
            "the reviews are stored, but the model was not retrained: %s", error
        )
        outcome = {"skipped": str(error)}
    with VersionedFolder(
        store.spark, f"{work_dir}/retraining"
    ).new_version() as staging_dir:
        staging_dir.write_json("outcome.json", outcome)
    return count_sentiments(table.read())
