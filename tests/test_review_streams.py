import logging
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS
from tallyline.models.store import ModelStore
from tallyline.operators.messages import parse_reviews
from tallyline.operators.scoring import label_by_model_index, label_reviews
from tallyline.plans import reviews as queries
from tallyline.plans import reviews_sql
from tallyline.plugins.encoders import EmbeddingEncoder
from tallyline.schemas import MESSAGES, SCORED_REVIEWS
from tallyline.sources.catalog import load_table
from tallyline.sources.tables import FolderTable
from tallyline.streaming import reviews
from tallyline.streaming.runner import (
    BACKLOG_LIMITS,
    RunLimits,
    begin_reset,
    run_stream,
)
from tests.awkward import make_review_payload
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
    table_rows,
    write_tables,
)

CONSUMERS = {
    queries.review_stream_to_sentiment: reviews_sql.LABELED_MESSAGES_SQL,
    queries.review_stream_batch_log: reviews_sql.BATCH_LOG_SQL,
    queries.review_stream_model_reload: reviews_sql.LABELS_AS_OF_ARRIVAL_SQL,
    queries.review_stream_sentiment_trend: reviews_sql.HOURLY_SENTIMENT_SQL,
    queries.review_stream_idle_stop: reviews_sql.BURSTS_SQL,
}


def make_message_rows(message_id: int, seconds: float = 0) -> list[tuple]:
    # The review text is synthetic.
    return [(message_id, timestamp_at(seconds), make_review_payload("giá rẻ"))]


@pytest.fixture
def feed(spark, tmp_path, awkward):
    tables = {
        name: table_rows(awkward, name) for name in ("token_vectors", "model_versions")
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    return MessageFeed(spark, data_dir, "review_messages")


@pytest.mark.parametrize("query", CONSUMERS)
def test_results_are_unaffected_by_batching_restarts_and_replays(
    spark, awkward, feed, out, query
):
    messages = read_in_arrival_order(awkward, "review_messages")
    for batch in (messages[:2], messages[2:21], messages[21:]):
        feed.send(batch)
        query(spark, feed.data_dir, out)
        delete_last_commit(f"{out}/checkpoint")
    assert_matches_sql(query(spark, feed.data_dir, out), awkward, CONSUMERS[query])


@pytest.mark.parametrize(
    "consume", [reviews.score_reviews, reviews.score_reviews_as_of_arrival]
)
def test_running_stream_loads_promoted_model_and_survives_store_outage(
    spark, feed, tmp_path, out, caplog, consume
):
    store_path = tmp_path / "models"
    post_append_hooks = [
        lambda: ModelStore(spark, feed.data_dir, str(store_path)).decide(
            8, None, {"overall": {"f1": 0.9}}
        ),
        lambda: store_path.rename(tmp_path / "unmounted"),
        lambda: None,
    ]

    class TableWithHooks(FolderTable):
        def append(self, *args):
            super().append(*args)
            post_append_hooks.pop(0)()

    for message_id in range(3):
        feed.send(make_message_rows(message_id, seconds=100 * 365 * 86_400))
    table = TableWithHooks(spark, f"{out}/results", SCORED_REVIEWS)
    store = ModelStore(spark, feed.data_dir, str(store_path))
    consume(feed.archive, store, table, f"{out}/checkpoint", RunLimits(batch_limit=1))
    assert_rows(table.read().select("message_id", "model_id"), [(0, 4), (1, 8), (2, 8)])
    assert "keeping model 8" in caplog.text


def test_each_row_is_labeled_by_its_assigned_head_and_encoder(spark, awkward):
    store = ModelStore(spark, awkward)
    current = store.current()
    encoder = store.encoder()
    negated_encoder = EmbeddingEncoder(
        spark, encoder.tokenizer, encoder.ids, -encoder.vectors
    )
    models = [
        current,
        replace(current, model_id=99, encoder=negated_encoder),
        store.candidate(),
    ]
    df = parse_reviews(load_table(spark, awkward, "review_messages"))
    model_index = F.expr("int(pmod(message_id, 3))")
    columns = ("message_id", "model_id", *ASPECTS)
    per_model_dfs = (
        label_reviews(df.filter(model_index == i), model)
        for i, model in enumerate(models)
    )
    expected = [
        row
        for labeled_df in per_model_dfs
        for row in labeled_df.select(*columns).collect()
    ]
    assert_rows(
        label_by_model_index(df, models, model_index).select(*columns), expected
    )


def test_rows_are_logged_as_written_only_after_successful_write(
    spark, feed, out, caplog
):
    feed.send(make_message_rows(1) + make_message_rows(2))
    table = FlakyTable(spark, f"{out}/results", SCORED_REVIEWS, failing={1})
    fallback = FolderTable(spark, f"{out}/fallback", MESSAGES)
    batch_log = FolderTable(spark, f"{out}/log", reviews.BATCH_LOG_SCHEMA)
    store = ModelStore(spark, feed.data_dir)
    for expected_written in (0, 2):
        with caplog.at_level(logging.INFO, "tallyline"):
            reviews.score_reviews(
                feed.archive,
                store,
                table,
                f"{out}/checkpoint",
                BACKLOG_LIMITS,
                fallback,
                batch_log,
            )
        [entry] = reviews.read_batch_log(batch_log).collect()
        assert (entry.rows_received, entry.rows_written, len(entry.preview)) == (
            2,
            expected_written,
            expected_written,
        )
        assert "2 rows received" in caplog.text
        assert ("2 rows written" in caplog.text) == bool(expected_written)


def test_idle_timeout_excludes_batch_processing_time(feed, out):
    load_names = []

    def slow_sink(batch_df, load_name):
        load_names.append(load_name)
        if len(load_names) == 1:
            time.sleep(3.5)
            feed.send(make_message_rows(2))

    feed.send(make_message_rows(1))
    start_time = time.monotonic()
    limits = RunLimits(trigger_seconds=0.1, idle_seconds=3, deadline_seconds=60)
    assert run_stream(feed.archive.stream(), slow_sink, out, limits) == 2
    assert 6.5 <= time.monotonic() - start_time < 60


def test_stream_skips_empty_batches_and_waits_until_deadline_for_first_message(
    spark, feed, out
):
    feed.send([])
    load_names, start_time = [], time.monotonic()
    limits = RunLimits(trigger_seconds=0.1, idle_seconds=0.2, deadline_seconds=3)
    assert (
        run_stream(
            feed.archive.stream(),
            lambda _, load_name: load_names.append(load_name),
            out,
            limits,
        )
        == 0
    )
    assert time.monotonic() - start_time >= 3
    assert not load_names
    assert not spark.streams.active


def test_stream_reads_backdated_archive_file(feed, out):
    for offset_seconds in (1, -30 * 86_400):
        feed.send(make_message_rows(1), offset_seconds)
        assert (
            run_stream(feed.archive.stream(), lambda *_: None, out, BACKLOG_LIMITS) == 1
        )


def test_checkpoint_reset_reprocesses_input_with_new_load_names(spark, feed, out):
    feed.send(make_message_rows(1))
    load_names = []
    for _ in range(2):
        run_stream(
            feed.archive.stream(),
            lambda _, load_name: load_names.append(load_name),
            out,
            BACKLOG_LIMITS,
        )
        begin_reset(spark, out)
    assert len(set(load_names)) == 2
