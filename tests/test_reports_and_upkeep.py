from pathlib import Path

import pytest

from tallyline.jobs.dashboards import (
    refresh_sentiment_dashboard,
    refresh_vehicle_dashboard,
)
from tallyline.jobs.upkeep import audit_messages, upsert_messages
from tallyline.operators.counts import dedup_frames
from tallyline.operators.vehicle_reports import (
    get_latest_rows_per_interval,
    compute_totals_per_refresh,
)
from tallyline.plans import counts_sql, reviews_sql
from tallyline.plans.counts import vehicle_live_view_stream, vehicle_table_monitor
from tallyline.plans.reviews import sentiment_report_refresh
from tallyline.schemas import SENTIMENT_RESULTS, STRING, VEHICLE_COUNTS, make_schema
from tallyline.sources.catalog import load_table, table_path
from tallyline.sources.folders import VersionedFolder
from tests.streams import MessageFeed, delete_last_commit
from tests.support import (
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    make_df,
    table_rows,
    write_parquet,
)


def test_vehicle_dashboard_contains_all_datasets(spark, tiny, out):
    datasets = refresh_vehicle_dashboard(load_table(spark, tiny, "vehicle_counts"), out)
    expected = {
        "totals": counts_sql.OVERALL_TOTALS_SQL,
        "distribution": counts_sql.TYPE_DISTRIBUTION_SQL,
        "timeline": "SELECT processed_at, car_count, bus_count, truck_count, motorbike_count FROM vehicle_counts",
        "videos": counts_sql.VIDEO_STATS_SQL,
        "latest": f"SELECT * FROM ({counts_sql.LATEST_ROWS_SQL}) WHERE position <= 100",
    }
    assert datasets.keys() == expected.keys()
    for name, sql in expected.items():
        assert_matches_sql(datasets[name], tiny, sql)


def test_sentiment_dashboard_contains_all_datasets(spark, tiny, out):
    datasets = refresh_sentiment_dashboard(
        spark, lambda: load_table(spark, tiny, "sentiment_results"), out
    )
    assert_matches_sql(datasets["shares"], tiny, reviews_sql.SENTIMENT_SHARES_SQL)
    assert datasets["preview"].count() == 10


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        ("size", [("size", "POS", 1), ("size", "NEU", 0), ("size", "NEG", 0)]),
        ("note", []),
    ],
)
def test_missing_aspect_columns_are_skipped(spark, tmp_path, column, expected):
    write_parquet(
        table_path(tmp_path, "sentiment_results"),
        make_schema(**{column: STRING}),
        [("POS",)],
    )
    assert_rows(sentiment_report_refresh(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("content", [None, b"deliberately not a Parquet file"])
def test_missing_or_unreadable_results_produce_empty_report_and_warning(
    spark, tmp_path, caplog, content
):
    if content:
        Path(table_path(tmp_path, "sentiment_results")).write_bytes(content)
    report = sentiment_report_refresh(spark, str(tmp_path))
    assert (report.columns, report.count()) == (["aspect", "sentiment", "reviews"], 0)
    assert "cannot be read" in caplog.text


def test_report_includes_files_with_different_aspect_columns(spark, tmp_path):
    table_dir = table_path(tmp_path, "sentiment_results")
    write_parquet(f"{table_dir}/a.parquet", make_schema(size=STRING), [("POS",)])
    write_parquet(f"{table_dir}/b.parquet", SENTIMENT_RESULTS, [("text", *["POS"] * 8)])
    review_counts = {
        row[:2]: row.reviews
        for row in sentiment_report_refresh(spark, str(tmp_path)).collect()
    }
    assert (
        len(review_counts),
        review_counts["size", "POS"],
        review_counts["price", "POS"],
    ) == (24, 2, 1)


def test_failed_refresh_keeps_previous_dashboard_version(spark, tiny, out):
    results = load_table(spark, tiny, "sentiment_results")
    refresh_sentiment_dashboard(spark, lambda: results, out)
    with pytest.raises(Exception, match="executor lost"):
        refresh_sentiment_dashboard(
            spark,
            lambda: results.filter("assert_true(false, 'executor lost') IS NULL"),
            out,
        )
    assert VersionedFolder(spark, out).superseded() == []


def test_live_view_is_unaffected_by_batch_boundaries_restarts_and_replays(
    spark, tiny, tmp_path, out
):
    rows = sorted(
        table_rows(tiny, "vehicle_counts"), key=lambda row: row["processed_at"]
    )
    feed = MessageFeed(spark, tmp_path, "vehicle_counts")
    for batch in (rows[:3], rows[3:701], rows[701:]):
        feed.send(batch)
        refreshes = vehicle_live_view_stream(spark, feed.data_dir, out)
        delete_last_commit(f"{out}/checkpoint")
    assert_matches_sql(refreshes, tiny, counts_sql.REFRESH_TOTALS_SQL)
    dashboard = VersionedFolder(spark, f"{out}/dashboard").current()
    assert {"totals", "distribution", "timeline", "videos", "latest"} < set(
        dashboard.names()
    )
    assert_matches_sql(
        spark.read.parquet(f"{dashboard.path}/totals"), tiny, counts_sql.LIVE_TOTALS_SQL
    )


def test_refresh_totals_handle_block_boundaries_and_intervals_over_row_limit(spark):
    seconds = [second for second in range(0, 2_000, 5) for _ in range(second % 7)]
    counts = make_df(
        spark,
        VEHICLE_COUNTS,
        [
            {"car_count": n, "processed_at": timestamp_at(s)}
            for n, s in enumerate(seconds)
        ],
    )
    latest_first = sorted(range(len(seconds)), key=lambda n: -seconds[n])
    expected = [
        (timestamp_at(now + 5), sum([n for n in latest_first if seconds[n] <= now][:4]))
        for now in set(seconds)
    ]
    assert_rows(
        compute_totals_per_refresh(
            get_latest_rows_per_interval(counts, 5, 4), 4
        ).select("refreshed_at", "car_count"),
        expected,
    )


def test_live_view_warns_on_empty_table(spark, empty, caplog):
    assert vehicle_live_view_stream(spark, empty).isEmpty()
    assert "is empty" in caplog.text


def test_monitor_warns_on_missing_table(spark, tmp_path, caplog):
    assert vehicle_table_monitor(spark, str(tmp_path)).isEmpty()
    assert "is missing" in caplog.text


def test_dedup_frames_is_idempotent(spark, awkward):
    deduplicated = dedup_frames(load_table(spark, awkward, "vehicle_counts"))
    assert_rows(dedup_frames(deduplicated.repartition(3)), deduplicated)


def test_upsert_messages_is_idempotent(spark, awkward, out):
    messages = load_table(spark, awkward, "frame_messages")
    upserted = upsert_messages(
        load_table(spark, awkward, "vehicle_counts"), messages, out
    ).drop("action")
    assert spark.read.parquet(f"{out}/keyless_rows/*/*").count() == 4
    assert (
        spark.read.parquet(f"{out}/keyless_messages/*/*").intersect(messages).count()
        == 16
    )
    assert_rows(upsert_messages(upserted, messages, out).drop("action"), upserted)


def test_audit_routes_each_message_to_exactly_one_table(spark, awkward, out):
    messages = load_table(spark, awkward, "frame_messages")
    valid, quarantined = audit_messages(messages, out)
    assert not valid.isEmpty()
    assert_rows(valid.unionByName(quarantined.drop("problems")), messages)
