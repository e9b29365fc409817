import logging
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.plans import frames as queries
from tallyline.plans import frames_sql
from tallyline.schemas import MESSAGES, VEHICLE_COUNTS
from tallyline.sources import topics
from tallyline.sources.tables import FolderTable
from tallyline.streaming import frames
from tallyline.streaming.runner import BACKLOG_LIMITS, RunLimits
from tallyline.streaming.sinks import recover_fallback
from tests.awkward import frame_payload
from tests.streams import (
    MessageFeed,
    FlakyTable,
    delete_last_commit,
    read_in_arrival_order,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    run_sql,
    read_folder_table,
)

CONSUMERS = {
    queries.frame_stream_to_counts: frames_sql.STREAMED_COUNTS_SQL,
    queries.frame_stream_batch_totals: frames_sql.BATCH_TOTALS_SQL,
    queries.frame_stream_dedup: frames_sql.FIRST_ARRIVALS_SQL,
    queries.frame_stream_merge_sources: frames_sql.VIDEO_TOTALS_SQL,
    queries.frame_stream_minute_windows: frames_sql.MINUTE_TOTALS_SQL,
    queries.frame_stream_latest_per_video: frames_sql.LATEST_FRAMES_SQL,
}
SINGLE_FILE_LIMITS = RunLimits(batch_limit=1)


@pytest.fixture
def feed(spark, tmp_path):
    return MessageFeed(spark, tmp_path / "data", "frame_messages")


@pytest.fixture
def backlog(feed, awkward):
    """Return an archive of the edge-case messages split across three files."""
    messages = read_in_arrival_order(awkward, "frame_messages")
    for batch in (messages[:10], messages[10:20], messages[20:]):
        feed.send(batch)
    return feed.archive


@pytest.mark.parametrize("query", CONSUMERS)
def test_results_are_unaffected_by_batch_boundaries_restarts_and_replays(
    spark, awkward, feed, out, query
):
    messages = read_in_arrival_order(awkward, "frame_messages")
    # The batch boundaries separate two messages for the same frame, and two malformed messages in the same interval.
    for batch in (messages[:1], messages[1:22], messages[22:]):
        feed.send(batch)
        query(spark, feed.data_dir, out)
        delete_last_commit(f"{out}/checkpoint")
    assert_matches_sql(query(spark, feed.data_dir, out), awkward, CONSUMERS[query])


@pytest.mark.parametrize(
    "query", list(CONSUMERS)[:3] + [queries.frame_stream_minute_windows]
)
def test_dedup_keeps_earliest_arrival_regardless_of_file_order(
    spark, awkward, feed, out, query
):
    messages = read_in_arrival_order(awkward, "frame_messages")
    for index, (arrival, cars) in enumerate([(3, 7), (2, 9), (1, 7)]):
        duplicate = (
            1000 + arrival,
            index % 2,
            timestamp_at(arrival),
            frame_payload("sent thrice", 5, cars=cars),
        )
        feed.send([*messages[2 - index :: 3], duplicate])
    query(spark, feed.data_dir, out, SINGLE_FILE_LIMITS)
    delete_last_commit(f"{out}/checkpoint")
    assert_matches_sql(
        query(spark, feed.data_dir, out), feed.data_dir, CONSUMERS[query]
    )


def test_backlog_is_processed_in_bounded_batches_by_default(
    spark, awkward, backlog, out, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    table = FolderTable(spark, f"{out}/frames", frames.RECEIVED_FRAMES_SCHEMA)
    assert (
        frames.write_all_messages(backlog, table, f"{out}/checkpoint", BACKLOG_LIMITS)
        == 3
    )
    assert_matches_sql(table.read(), awkward, frames_sql.ALL_MESSAGES_SQL)


def test_detects_duplicate_read_days_out_of_order(spark, feed, out):
    for message_id, arrival in ((1, 1), (2, 500_000), (3, 2)):
        feed.send(
            [
                (
                    message_id,
                    0,
                    timestamp_at(arrival),
                    frame_payload("a", 5, cars=message_id),
                )
            ]
        )
    feed.send([(4, 0, timestamp_at(3), frame_payload("a", 10, cars=4))])
    table = FolderTable(spark, f"{out}/counts", VEHICLE_COUNTS)
    frames.write_frame_counts(
        feed.archive, table, f"{out}/checkpoint", SINGLE_FILE_LIMITS
    )
    assert_rows(
        table.read().select("car_count", "processed_at"),
        [(1, timestamp_at(10)), (2, timestamp_at(500_010)), (4, timestamp_at(10))],
    )


def test_each_write_logs_totals_before_deduplication(spark, feed, caplog):
    feed.send(
        [
            (message_id, 0, timestamp_at(1), frame_payload("a", 5, cars=2))
            for message_id in (1, 2)
        ]
    )
    with caplog.at_level(logging.INFO, "tallyline"):
        queries.frame_stream_to_counts(spark, feed.data_dir)
    assert "'cars': 4" in caplog.text
    assert "1 repeats removed" in caplog.text


def test_crash_between_log_and_table_writes_does_not_double_count(
    spark, awkward, backlog, out
):
    table = FlakyTable(spark, f"{out}/counts", VEHICLE_COUNTS, failing={2})
    batch_log = FolderTable(spark, f"{out}/log", frames.BATCH_LOG_SCHEMA)
    with pytest.raises(StreamingQueryException):
        frames.write_frame_counts(
            backlog, table, f"{out}/checkpoint", SINGLE_FILE_LIMITS, batch_log
        )
    frames.write_frame_counts(
        backlog, table, f"{out}/checkpoint", SINGLE_FILE_LIMITS, batch_log
    )
    assert_matches_sql(table.read(), awkward, frames_sql.STREAMED_COUNTS_SQL)
    assert_matches_sql(
        frames.read_batch_totals(batch_log), awkward, frames_sql.BATCH_TOTALS_SQL
    )


def test_null_key_and_late_messages_are_quarantined(spark, awkward, out):
    has_key = "video_id IS NOT NULL AND frame_number IS NOT NULL"
    queries.frame_stream_dedup(spark, awkward, f"{out}/dedup")
    null_key_sql = f"SELECT * FROM frame_messages WHERE message_id IN (SELECT message_id FROM frames WHERE NOT ({has_key}))"
    quarantine = FolderTable(spark, f"{out}/dedup/quarantine", MESSAGES)
    assert_rows(
        quarantine.read(), run_sql(awkward, frames_sql.WITH_FRAMES + null_key_sql)
    )

    queries.frame_stream_minute_windows(spark, awkward, f"{out}/minutes")
    assert_rows(
        read_folder_table(spark, f"{out}/minutes/late").select("arrived_at"),
        [(timestamp_at(600.000001),), (timestamp_at(90_000),)],
    )


def test_dedup_state_stores_only_frame_key_and_arrival_metadata(spark, awkward, out):
    frame_count = queries.frame_stream_dedup(spark, awkward, out).count()
    dedup_state = read_folder_table(
        spark, str(next(Path(out).glob("checkpoint/*/arrivals")))
    )
    assert dedup_state.columns == [
        "video_id",
        "frame_number",
        "arrived_at",
        "message_id",
        "load",
    ]
    assert dedup_state.count() == frame_count


def test_large_state_uses_rocksdb_without_changing_session_conf(spark, awkward, out):
    original_conf = spark.conf.getAll
    queries.frame_stream_latest_per_video(spark, awkward, out)
    assert "RocksDB" in next(Path(out).glob("checkpoint/*/*/offsets/0")).read_text()
    assert spark.conf.getAll == original_conf


def test_stream_stops_gracefully_with_backlog_and_resumes(spark, awkward, backlog, out):
    table = FolderTable(spark, f"{out}/frames", frames.RECEIVED_FRAMES_SCHEMA)
    checkpoint = f"{out}/checkpoint"
    assert (
        frames.write_all_messages(
            backlog, table, checkpoint, RunLimits(batch_limit=1, max_batches=1)
        )
        == 1
    )
    assert table.read().count() == 10
    assert (
        frames.write_all_messages(backlog, table, checkpoint, SINGLE_FILE_LIMITS) == 2
    )
    assert frames.write_all_messages(backlog, table, checkpoint, BACKLOG_LIMITS) == 0
    assert_matches_sql(table.read(), awkward, frames_sql.ALL_MESSAGES_SQL)


def test_failed_write_goes_to_fallback_and_is_recovered_exactly_once(
    spark, awkward, backlog, out, caplog
):
    table = FlakyTable(
        spark, f"{out}/frames", frames.RECEIVED_FRAMES_SCHEMA, failing={2}
    )
    fallback = FolderTable(spark, f"{out}/fallback", frames.RECEIVED_FRAMES_SCHEMA)
    assert (
        frames.write_all_messages(
            backlog, table, f"{out}/checkpoint", SINGLE_FILE_LIMITS, fallback
        )
        == 3
    )
    assert "could not be written" in caplog.text
    assert table.read().count() == backlog.read().count() - 10

    recovered = recover_fallback(fallback, table.append)
    assert recover_fallback(fallback, table.append).isEmpty()
    assert_matches_sql(table.read(), awkward, frames_sql.ALL_MESSAGES_SQL)
    assert (
        sum(
            row.recovered
            for row in frames.build_recovery_report(table, recovered).collect()
        )
        == 10
    )


def test_counts_consumer_recovers_failed_write_on_next_run(
    spark, awkward, backlog, out
):
    table = FlakyTable(spark, f"{out}/counts", VEHICLE_COUNTS, failing={3})
    fallback = FolderTable(spark, f"{out}/fallback", MESSAGES)
    for expected_batches in (3, 0):
        assert (
            frames.write_frame_counts(
                backlog, table, f"{out}/checkpoint", SINGLE_FILE_LIMITS, None, fallback
            )
            == expected_batches
        )
    assert_matches_sql(table.read(), awkward, frames_sql.STREAMED_COUNTS_SQL)


def test_failed_write_without_fallback_fails_stream_with_no_data_loss(
    spark, awkward, backlog, out
):
    table = FlakyTable(
        spark, f"{out}/frames", frames.RECEIVED_FRAMES_SCHEMA, failing={2}
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        frames.write_all_messages(
            backlog, table, f"{out}/checkpoint", SINGLE_FILE_LIMITS
        )
    frames.write_all_messages(backlog, table, f"{out}/checkpoint", SINGLE_FILE_LIMITS)
    assert_matches_sql(table.read(), awkward, frames_sql.ALL_MESSAGES_SQL)
