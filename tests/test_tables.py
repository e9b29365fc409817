"""Tests for result tables and topics. SQL tests use Derby embedded in the Spark process, so no server is needed."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyline.execution import run_concurrently
from tallyline.jobs.upkeep import reset_table
from tallyline.plans import frames_sql
from tallyline.schemas import (
    BINARY,
    INT,
    LONG,
    MESSAGES,
    STRING,
    TIMESTAMP,
    VEHICLE_COUNTS,
    make_schema,
)
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.tables import FolderTable, SqlTable, open_table
from tallyline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    MessageArchive,
    open_source,
    open_topic,
)
from tallyline.streaming.frames import write_frame_counts
from tallyline.streaming.runner import BACKLOG_LIMITS, begin_reset, prepare_table
from tallyline.streaming.sinks import CounterTable, UpsertTable
from tests.streams import MessageFeed, delete_last_commit, read_in_arrival_order
from tests.support import (
    START,
    assert_matches_sql,
    assert_rows,
    make_df,
    session_setting,
)

PAIRS_SCHEMA = make_schema(name=STRING, amount=LONG)
ROWS = [("giá", 1), ("giá", 1), (None, None)]


def make_jdbc_url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "sql"])
def table(request, spark, out):
    return open_table(
        spark,
        out if request.param == "folder" else f"{make_jdbc_url()}#results",
        PAIRS_SCHEMA,
    )


def test_missing_table_reads_as_empty_and_create_is_idempotent(spark, table):
    assert not table.exists()
    assert table.read().isEmpty()
    table.create()
    assert table.exists()
    assert table.read().dtypes == [("name", "string"), ("amount", "bigint")]
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS))
    table.create()
    assert_rows(table.read(), ROWS)


def test_append_is_idempotent_per_load_and_preserves_duplicate_rows(spark, table):
    for load_name in ("first", "second", "first"):
        table.append(make_df(spark, PAIRS_SCHEMA, ROWS), load_name)
    assert_rows(table.read(), ROWS * 2)


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS))
    table.replace(table.read().distinct())
    assert_rows(table.read(), set(ROWS))


def test_reset_truncates_table_and_allows_reusing_load_names(spark, table, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    assert reset_table(spark, table, checkpoint) == 0
    assert table.exists()
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS), "first")
    assert [reset_table(spark, table, checkpoint) for _ in range(2)] == [3, 0]
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS), "first")
    assert_rows(table.read(), ROWS)


def test_prepare_table_completes_interrupted_reset(spark, table, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    begin_reset(spark, checkpoint)
    for expected in ([], ROWS):
        table.append(make_df(spark, PAIRS_SCHEMA, ROWS))
        prepare_table(table, checkpoint)
        assert_rows(table.read(), expected)


def test_latest_correction_replaces_all_rows_for_key(spark, table):
    table.append(make_df(spark, PAIRS_SCHEMA, [*ROWS, ("other", 5)]))
    for corrections in ([("giá", 2), (None, 3)], [("giá", 1)]):
        table.correct(make_df(spark, PAIRS_SCHEMA, corrections), ["name"])
    assert_rows(table.read(), [("giá", 1), (None, 3), ("other", 5)])


def test_sql_read_latest_includes_ties(spark):
    table = SqlTable(spark, make_jdbc_url(), "results", PAIRS_SCHEMA)
    table.append(make_df(spark, PAIRS_SCHEMA, [("a", 1), ("b", 2), ("c", 2), ("d", 3)]))
    assert_rows(table.read_latest("amount", 2), [("b", 2), ("c", 2), ("d", 3)])


def test_files_are_written_in_place_and_visible_only_with_commit_marker(spark, out):
    table = FolderTable(spark, out, PAIRS_SCHEMA)
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS), "first")
    # Delete the commit marker to simulate a writer killed just before committing the load.
    next(Path(out).glob("*/_load-first*")).unlink()
    assert table.read().isEmpty()
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS), "first")
    assert_rows(table.read(), ROWS)
    with VersionedFolder(spark, out).new_version() as staged_version:
        assert_rows(table.read(), ROWS)
    assert VersionedFolder(spark, out).current().path == staged_version.path


def test_retry_completes_partial_sql_load(spark):
    table = SqlTable(spark, make_jdbc_url(), "results", PAIRS_SCHEMA)
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS[:1]), "first")
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS), "first")
    assert_rows(table.read(), ROWS)


def test_replayed_sql_load_is_deduplicated_by_row_key(spark):
    table = SqlTable(spark, make_jdbc_url(), "results", PAIRS_SCHEMA, row_key="amount")
    table.append(make_df(spark, PAIRS_SCHEMA, [("old model", 1)]), "first")
    table.append(
        make_df(spark, PAIRS_SCHEMA, [("new model", 1), ("new model", 2)]), "first"
    )
    assert_rows(table.read(), [("old model", 1), ("new model", 2)])


def test_existing_sql_table_with_fewer_columns_is_not_altered(spark):
    url = make_jdbc_url()
    SqlTable(spark, url, "results", make_schema(name=STRING), load_column=None).append(
        make_df(spark, PAIRS_SCHEMA, ROWS)
    )
    table = SqlTable(spark, url, "results", PAIRS_SCHEMA)
    table.clear()
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS[:1]), "first")
    assert_rows(table.read(), [("giá", None)])


def test_read_raises_when_database_is_unreachable(spark):
    with pytest.raises(Exception, match="not found|connect"):
        SqlTable(spark, "jdbc:derby:memory:absent", "results", PAIRS_SCHEMA).read()


def test_frame_stream_writes_exactly_once_to_sql_table_without_load_column(
    spark, awkward, tmp_path, out
):
    feed = MessageFeed(spark, tmp_path, "frame_messages")
    messages = read_in_arrival_order(awkward, "frame_messages")
    table = SqlTable(
        spark, make_jdbc_url(), "vehicle_counts", VEHICLE_COUNTS, load_column=None
    )
    for batch in (messages[:1], messages[1:]):
        feed.send(batch)
        write_frame_counts(feed.archive, table, out, BACKLOG_LIMITS)
        delete_last_commit(out)
    assert_matches_sql(table.read(), awkward, frames_sql.STREAMED_COUNTS_SQL)
    assert table.read().rdd.getNumPartitions() > 1


@pytest.mark.parametrize("change", [FolderTable.append, FolderTable.replace])
def test_failed_write_leaves_folder_table_unchanged(spark, out, change):
    table = FolderTable(spark, out, PAIRS_SCHEMA)
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS))
    with pytest.raises(Exception, match="disk full"):
        change(
            table,
            spark.range(8).selectExpr(
                "IF(id = 7, raise_error('disk full'), 'x') AS name", "id AS amount"
            ),
        )
    assert_rows(table.read(), ROWS)


def test_clearing_folder_table_preserves_schema(spark, out):
    with pytest.raises(FileNotFoundError):
        FolderTable.existing(spark, out)
    FolderTable(spark, out, PAIRS_SCHEMA, "json").append(
        make_df(spark, PAIRS_SCHEMA, ROWS)
    )
    assert_rows(FolderTable.existing(spark, out).read(), ROWS)
    FolderTable.existing(spark, out).clear()
    cleared_df = FolderTable.existing(spark, out).read()
    assert (cleared_df.schema, cleared_df.count()) == (PAIRS_SCHEMA, 0)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out):
    table = FolderTable(spark, out, PAIRS_SCHEMA)
    table.append(make_df(spark, PAIRS_SCHEMA, ROWS))
    snapshot_df = table.read()
    table.clear()
    assert_rows(snapshot_df, ROWS)
    [superseded] = VersionedFolder(spark, out).superseded()
    assert superseded.startswith(f"{out}/v000001") and all(
        superseded in file for file in snapshot_df.inputFiles()
    )


def test_read_since_skips_files_from_older_loads(spark, out):
    table = FolderTable(spark, out, PAIRS_SCHEMA)
    for load_name, max_timestamp in (("old", 3_599), ("new", 7_200), ("undated", None)):
        table.append(
            make_df(spark, PAIRS_SCHEMA, [(load_name, 1)]), load_name, max_timestamp
        )
    assert_rows(table.read(since=7_200), [("new", 1), ("undated", 1)])
    assert table.read().count() == 3


def test_rejects_path_traversal_in_load_name(spark, out):
    with pytest.raises(ValueError, match="load name"):
        FolderTable(spark, out, PAIRS_SCHEMA).append(
            make_df(spark, PAIRS_SCHEMA, ROWS), "../elsewhere"
        )


@pytest.mark.parametrize(("kind", "expected"), [(UpsertTable, 5), (CounterTable, 15)])
def test_keyed_tables_survive_replays_and_compaction(spark, out, kind, expected):
    table = kind(spark, out, PAIRS_SCHEMA, ["name"], compact_after=2)
    table.write(make_df(spark, PAIRS_SCHEMA, [("quiet", 7)]), "load0")
    for batch_id in (1, 1, 2, 2, 3, 4, 4, 5):
        table.write(
            make_df(spark, PAIRS_SCHEMA, [("busy", batch_id)]), f"load{batch_id}"
        )
    assert_rows(table.read(), [("quiet", 7), ("busy", expected)])
    assert len(VersionedFolder(spark, out).superseded()) == 2


def test_folder_topic_returns_only_messages_published_after_clear(spark, out):
    topic = FolderTopic(spark, out)
    topic.publish(spark.range(1).select(F.lit("stale").alias("payload")))
    topic.clear()
    for _ in range(2):
        topic.publish(
            spark.range(1).select(F.lit('{"review": "giá 😀"}').alias("payload"))
        )
    assert topic.read().schema.simpleString() == MESSAGES.simpleString()
    assert_rows(
        topic.read().select("payload"), [('{"review": "giá 😀"}'.encode(),)] * 2
    )


def test_concurrent_opens_resolve_to_same_folder_version(spark, out):
    opened_paths = run_concurrently(
        spark, *[lambda: VersionedFolder(spark, out).open().path] * 6
    )
    assert set(opened_paths) == {VersionedFolder(spark, out).current().path}


def test_folder_topic_assigns_unique_stable_ids_to_duplicate_payloads(spark, out):
    topic = FolderTopic(spark, out)
    topic.publish(
        spark.range(3_000, numPartitions=2).select(F.lit("{}").alias("payload"))
    )
    ids = topic.read().select("message_id").distinct().collect()
    assert len(ids) == 3_000
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert_rows(topic.read().select("message_id"), ids)


def test_uri_determines_topic_type_and_options(spark, out):
    assert isinstance(open_source(spark, out), FolderTopic)
    assert isinstance(open_source(spark, f"{out}.parquet"), MessageArchive)
    topic = open_topic(spark, "kafka://one:9092,two:9092/frames?failOnDataLoss=false")
    assert topic.reader_options(50) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "frames",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "failOnDataLoss": "false",
    }
    assert "maxOffsetsPerTrigger" in topic.reader_options()
    assert topic.writer_options()["kafka.acks"] == "all"
    topic.clear()
    assert "startingOffsets" not in topic.reader_options()
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_message_ids_are_unique_across_partitions(spark):
    schema = make_schema(value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP)
    kafka_df = make_df(
        spark,
        schema,
        [
            (b"{}", partition, offset, START)
            for partition in (0, 1)
            for offset in (0, 1)
        ],
    )
    messages_df = KafkaTopic.as_messages(kafka_df)
    assert messages_df.schema.simpleString() == MESSAGES.simpleString()
    assert messages_df.select("message_id").distinct().count() == 4
