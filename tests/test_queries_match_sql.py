"""Check each SQL-expressible query against its reference SQL on sample, edge-case, random and empty datasets."""

from functools import partial

import pytest

from tallyline.execution import run_concurrently
from tallyline.plans import (
    counts,
    counts_sql,
    datasets,
    datasets_sql,
    frames,
    frames_sql,
    models,
    models_sql,
    reviews,
    reviews_sql,
    videos,
    videos_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    videos.detections_to_video_stats: videos_sql.SAMPLED_VIDEO_STATS_SQL,
    videos.count_vehicles_per_frame: videos_sql.VEHICLES_PER_FRAME_SQL,
    videos.collect_frame_detections: videos_sql.FRAME_DETECTIONS_SQL,
    videos.confidence_threshold_sweep: videos_sql.THRESHOLD_SWEEP_SQL,
    videos.frame_skip_comparison: videos_sql.FRAME_STEPS_SQL,
    frames.parse_frame_messages: frames_sql.PARSED_FRAMES_SQL,
    frames.unpack_message_detections: frames_sql.MESSAGE_DETECTIONS_SQL,
    frames.audit_frame_messages: frames_sql.MESSAGE_VALIDATION_SQL,
    frames.out_of_order_frames: frames_sql.OUT_OF_ORDER_MESSAGES_SQL,
    frames.frame_stream_to_counts: frames_sql.STREAMED_COUNTS_SQL,
    frames.frame_stream_batch_totals: frames_sql.BATCH_TOTALS_SQL,
    frames.frame_stream_dedup: frames_sql.FIRST_ARRIVALS_SQL,
    frames.frame_stream_restart: frames_sql.ALL_MESSAGES_SQL,
    frames.frame_stream_merge_sources: frames_sql.VIDEO_TOTALS_SQL,
    frames.frame_stream_minute_windows: frames_sql.MINUTE_TOTALS_SQL,
    frames.frame_stream_latest_per_video: frames_sql.LATEST_FRAMES_SQL,
    counts.vehicle_report_refresh: counts_sql.VIDEO_STATS_SQL,
    counts.vehicle_live_view_stream: counts_sql.REFRESH_TOTALS_SQL,
    counts.vehicle_table_monitor: counts_sql.TABLE_MONITOR_SQL,
    counts.vehicle_totals: counts_sql.OVERALL_TOTALS_SQL,
    counts.vehicle_distribution: counts_sql.TYPE_DISTRIBUTION_SQL,
    counts.counts_by_video_type: counts_sql.VIDEO_TYPE_COUNTS_SQL,
    counts.vehicle_timeline: counts_sql.TIMELINE_SQL,
    counts.latest_vehicle_rows: counts_sql.LATEST_ROWS_SQL,
    counts.recent_video_stats: counts_sql.LIVE_VIDEO_STATS_SQL,
    counts.recent_vehicle_totals: counts_sql.LIVE_TOTALS_SQL,
    counts.recent_vehicle_distribution: counts_sql.LIVE_DISTRIBUTION_SQL,
    counts.traffic_by_local_hour: counts_sql.HOURLY_TRAFFIC_SQL,
    counts.busiest_minutes_per_video: counts_sql.BUSIEST_MINUTES_SQL,
    counts.dedup_vehicle_counts: counts_sql.COMPACTED_COUNTS_SQL,
    counts.duplicate_frame_report: counts_sql.DUPLICATE_REPORT_SQL,
    counts.missing_frame_gaps: counts_sql.FRAME_GAPS_SQL,
    counts.merge_frames_into_counts: counts_sql.MERGED_COUNTS_SQL,
    reviews.parse_review_messages: reviews_sql.PARSED_REVIEWS_SQL,
    reviews.review_stream_to_sentiment: reviews_sql.LABELED_MESSAGES_SQL,
    reviews.review_stream_model_reload: reviews_sql.LABELS_AS_OF_ARRIVAL_SQL,
    reviews.review_stream_sentiment_trend: reviews_sql.HOURLY_SENTIMENT_SQL,
    reviews.review_stream_idle_stop: reviews_sql.BURSTS_SQL,
    reviews.review_stream_batch_log: reviews_sql.BATCH_LOG_SQL,
    reviews.encode_reviews: reviews_sql.FEATURES_SQL,
    reviews.sentiment_probabilities: reviews_sql.PROBABILITIES_SQL,
    reviews.mention_logits: reviews_sql.MENTION_SCORES_SQL,
    reviews.candidate_label_changes: reviews_sql.LABEL_CHANGES_SQL,
    reviews.rescore_stored_results: reviews_sql.RESCORED_RESULTS_SQL,
    reviews.sentiment_report_refresh: reviews_sql.SENTIMENT_COUNTS_SQL,
    reviews.sentiment_share: reviews_sql.SENTIMENT_SHARES_SQL,
    reviews.complaint_pairs: reviews_sql.NEGATIVE_COOCCURRENCE_SQL,
    reviews.complaint_words: reviews_sql.TOP_NEGATIVE_WORDS_SQL,
    datasets.clean_labeled_reviews: datasets_sql.SAMPLES_SQL,
    datasets.cleaning_report: datasets_sql.CLEANING_REPORT_SQL,
    datasets.prepare_training_data: datasets_sql.MANIFEST_SQL,
    datasets.samples_json_round_trip: datasets_sql.EXPORTED_SAMPLES_SQL,
    datasets.tokenize_reviews: datasets_sql.PADDED_TOKENS_SQL,
    models.validate_model_versions: models_sql.VERSION_STATES_SQL,
    models.evaluate_current_model: models_sql.CURRENT_METRICS_SQL,
    models.evaluate_pending_models: models_sql.PENDING_METRICS_SQL,
    models.confusion_counts: models_sql.CONFUSION_COUNTS_SQL,
    models.validation_loss: models_sql.LOSS_SQL,
    models.candidate_promotion_check: models_sql.CANDIDATE_COMPARISON_SQL,
    models.compare_and_promote: models_sql.DECISIONS_SQL,
    models.promotion_history: models_sql.HISTORY_SQL,
    models.metric_changes_by_aspect: models_sql.ASPECT_CHANGES_SQL,
    models.serving_model_periods: models_sql.SERVICE_PERIODS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small, awkward, scrambled, empty, query):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(
            query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query]
        )

    run_concurrently(
        spark,
        *(
            partial(check_dataset, data_dir)
            for data_dir in (small, awkward, scrambled, empty)
        )
    )
