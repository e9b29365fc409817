"""Queries over review files, review messages and the stored sentiment results.

The streaming queries replay archived messages through the live consumers until the backlog is drained
or ``limits`` stops the run. Rerunning with the same ``out`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS
from tallyline.execution import materialize, make_run_path
from tallyline.functions.numbers import decode_label
from tallyline.jobs.dashboards import refresh_sentiment_dashboard
from tallyline.jobs.reviews import run_review_application
from tallyline.models.store import ModelStore
from tallyline.operators import scoring, sentiment_reports
from tallyline.operators.messages import parse_reviews, to_review_messages
from tallyline.operators.metrics import confusion_matrix
from tallyline.operators.reviews import parse_review_csv
from tallyline.plugins.encoders import Encoder
from tallyline.schemas import SCORED_REVIEWS
from tallyline.sources.catalog import load_table, table_path
from tallyline.sources.tables import FolderTable, save_table
from tallyline.sources.topics import FolderTopic, MessageArchive
from tallyline.streaming import reviews
from tallyline.streaming.runner import BACKLOG_LIMITS, RunLimits


def review_csv_to_messages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_rows: int | None = None,
) -> DataFrame:
    """Publish a numbered message for every record of the uploaded CSV files, and return the records."""
    records_df = materialize(
        parse_review_csv(load_table(spark, data_dir, "review_files"), first_rows),
        "reviews",
    )
    FolderTopic(spark, out or make_run_path(spark, "review-topic")).publish(
        to_review_messages(records_df)
    )
    return records_df


def review_run_end_to_end(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the full review pipeline, including retraining, and return the results' sentiment counts per aspect."""
    out = out or make_run_path(spark, "review-run")
    return run_review_application(
        load_table(spark, data_dir, "review_files"),
        load_table(spark, data_dir, "labeled_reviews"),
        ModelStore(spark, data_dir, f"{out}/models"),
        FolderTopic(spark, f"{out}/topic"),
        FolderTable(spark, f"{out}/results", SCORED_REVIEWS),
        out,
    )


def parse_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ID and text of each message, keeping and flagging malformed messages."""
    return _load_parsed_reviews(spark, data_dir).select(
        "message_id", "readable", "id", "text"
    )


def review_stream_to_sentiment(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Score each streamed message on all eight aspects with the current model and return the results table."""
    out = out or make_run_path(spark, "review-sentiment")
    table = FolderTable(spark, f"{out}/results", SCORED_REVIEWS)
    store = ModelStore(spark, data_dir, f"{out}/models", encoder)
    reviews.score_reviews(
        _review_archive(spark, data_dir), store, table, f"{out}/checkpoint", limits
    )
    return table.read()


def review_stream_batch_log(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Populate the results table and return the batch log: rows received, rows written and a preview per 5 seconds."""
    out = out or make_run_path(spark, "review-batches")
    table = FolderTable(spark, f"{out}/results", SCORED_REVIEWS)
    batch_log = FolderTable(spark, f"{out}/batch_log", reviews.BATCH_LOG_SCHEMA)
    store = ModelStore(spark, data_dir, f"{out}/models")
    reviews.score_reviews(
        _review_archive(spark, data_dir),
        store,
        table,
        f"{out}/checkpoint",
        limits,
        batch_log=batch_log,
    )
    return reviews.read_batch_log(batch_log)


def review_stream_model_reload(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Score each message with the model that was serving at its arrival time."""
    out = out or make_run_path(spark, "review-reload")
    table = FolderTable(spark, f"{out}/results", reviews.TIMED_REVIEWS_SCHEMA)
    store = ModelStore(spark, data_dir, f"{out}/models")
    reviews.score_reviews_as_of_arrival(
        _review_archive(spark, data_dir), store, table, f"{out}/checkpoint", limits
    )
    return table.read().select("message_id", "batch_end", "model_id", *ASPECTS)


def review_stream_sentiment_trend(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RunLimits = BACKLOG_LIMITS,
) -> DataFrame:
    """Incrementally update sentiment counts per hour and aspect from the stream and return them."""
    out = out or make_run_path(spark, "review-trend")
    table = reviews.open_trend_table(spark, f"{out}/trend")
    store = ModelStore(spark, data_dir, f"{out}/models")
    reviews.update_trend(
        _review_archive(spark, data_dir), store, table, f"{out}/checkpoint", limits
    )
    return reviews.read_trend(table)


def review_stream_idle_stop(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    idle_seconds: int = reviews.IDLE_SECONDS,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Sessionize the stream; each session is what a consumer with an ``idle_seconds`` timeout handles in one run."""
    out = out or make_run_path(spark, "review-bursts")
    table = reviews.open_activity_table(spark, f"{out}/activity")
    limits = RunLimits(trigger_seconds, idle_seconds=idle_seconds)
    reviews.update_activity(
        _review_archive(spark, data_dir),
        table,
        f"{out}/checkpoint",
        limits,
        idle_seconds,
    )
    return reviews.read_sessions(table, idle_seconds)


def encode_reviews(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Return each message's feature vector, token count and unknown token count."""
    encoder = encoder or ModelStore(spark, data_dir).encoder()
    return scoring.encode_text(
        _load_parsed_reviews(spark, data_dir), encoder
    ).selectExpr(
        "message_id",
        "size(token_ids) AS tokens",
        f"size(token_ids) - size(array_remove(token_ids, {encoder.tokenizer.unknown_id}L)) AS unknown_tokens",
        "feature",
    )


def sentiment_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three class probabilities and the predicted sentiment for each message and aspect."""
    scored_df = scoring.aspect_probabilities(
        _load_parsed_reviews(spark, data_dir), ModelStore(spark, data_dir).current()
    )
    sentiment = decode_label(F.col("predicted_class")).alias("sentiment")
    return scored_df.select("message_id", "aspect", *scoring.PROBABILITIES, sentiment)


def mention_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention head's logit for each message and aspect."""
    model = ModelStore(spark, data_dir).current()
    return scoring.mention_scores(_load_parsed_reviews(spark, data_dir), model).select(
        "message_id", *ASPECTS
    )


def candidate_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the current and candidate models' labels on live reviews; empty if there is no candidate."""
    store = ModelStore(spark, data_dir)
    current = store.current()
    candidate = store.candidate()
    predictions_df = scoring.predict_classes(
        _load_parsed_reviews(spark, data_dir), [current, candidate or current]
    )
    matrix_df = confusion_matrix(
        predictions_df, F.col("predicted")[0], F.col("predicted")[1]
    )
    return (matrix_df if candidate else matrix_df.limit(0)).select(
        "aspect",
        decode_label(F.col("first_class")).alias("current_sentiment"),
        decode_label(F.col("second_class")).alias("candidate_sentiment"),
        F.col("rows").alias("reviews"),
    )


def rescore_stored_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rescore the stored results with the current model, then save and return them with changed label counts."""
    rescored_df = scoring.relabel_results(
        _load_sentiment_results(spark, data_dir), ModelStore(spark, data_dir).current()
    )
    return save_table(rescored_df, out or make_run_path(spark, "rescored"))


def sentiment_report_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the dashboard datasets and return sentiment counts per aspect. The input may lack some aspect columns."""
    path = table_path(data_dir, "sentiment_results")
    out = out or make_run_path(spark, "sentiment-dashboard")
    return refresh_sentiment_dashboard(
        spark, lambda: spark.read.parquet(path, mergeSchema=True), out
    )["grid"]


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of positive, neutral and negative labels across all aspects."""
    return sentiment_reports.compute_sentiment_shares(
        sentiment_reports.count_sentiments(_load_sentiment_results(spark, data_dir))
    )


def complaint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence of negative labels for pairs of aspects."""
    return sentiment_reports.compute_negative_cooccurrence(
        _load_sentiment_results(spark, data_dir)
    )


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive words in each aspect's negative reviews."""
    return sentiment_reports.find_top_negative_words(
        _load_sentiment_results(spark, data_dir)
    )


def random_result_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 300 stored results for manual inspection."""
    return sentiment_reports.sample_for_inspection(
        _load_sentiment_results(spark, data_dir)
    )


def sampled_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiments per aspect in a random sample of 300 stored results, matching the live dashboard's estimate."""
    return sentiment_reports.count_sampled_sentiments(
        _load_sentiment_results(spark, data_dir)
    )


def _review_archive(spark: SparkSession, data_dir: str) -> MessageArchive:
    return MessageArchive(spark, table_path(data_dir, "review_messages"))


def _load_parsed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reviews(load_table(spark, data_dir, "review_messages"))


def _load_sentiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sentiment_results")
