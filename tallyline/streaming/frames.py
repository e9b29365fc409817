"""Consumers of the frame stream.

None of them uses a watermark. A watermark drops rows based on the event time of *other* rows, so one
camera with a fast clock, or one partition read ahead of another, would cause silent data loss.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.domain import ALL_COUNT_COLUMNS, ARRIVAL_ORDER, FRAME_KEY
from tallyline.execution import cached, run_concurrently
from tallyline.functions.numbers import sums_or_zero
from tallyline.functions.times import (
    MINUTE,
    interval_end,
    interval_start,
    seconds_between,
)
from tallyline.operators.messages import flatten_counts, has_frame_key
from tallyline.schemas import (
    COUNT_SUMS,
    FRAME_COUNTS,
    FRAME_ID,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    VEHICLE_COUNTS,
    make_schema,
    select_fields,
)
from tallyline.sources.tables import FolderTable, ResultTable
from tallyline.sources.topics import MessageSource
from tallyline.streaming.arrivals import FirstArrivalStore
from tallyline.streaming.runner import RunLimits, prepare_table, run_stream
from tallyline.streaming.sinks import CounterTable, UpsertTable, with_fallback

log = logging.getLogger(__name__)

BATCH_SECONDS = 10
LATE_THRESHOLD_SECONDS = 600
LIVE_LIMITS = RunLimits(trigger_seconds=BATCH_SECONDS, deadline_seconds=120)

# Maps each batch log column to the count column it sums.
_BATCH_LOG_SUM_COLUMNS = {
    "total": "total_vehicles",
    "cars": "car_count",
    "buses": "bus_count",
    "trucks": "truck_count",
    "motorbikes": "motorbike_count",
}
_FRAME_VALUE_COLUMNS = ("capture_time", *ALL_COUNT_COLUMNS)

BATCH_LOG_SCHEMA = make_schema(
    batch_end=TIMESTAMP,
    rows_received=LONG,
    rows_unique=LONG,
    **dict.fromkeys(_BATCH_LOG_SUM_COLUMNS, LONG),
)
RECEIVED_FRAMES_SCHEMA = make_schema(make_schema(message_id=LONG), FRAME_COUNTS)
DISTINCT_FRAMES_SCHEMA = make_schema(FRAME_COUNTS, message_id=LONG)
LATE_FRAMES_SCHEMA = make_schema(RECEIVED_FRAMES_SCHEMA, arrived_at=TIMESTAMP)


def write_frame_counts(
    source: MessageSource,
    table: ResultTable,
    checkpoint: str,
    limits: RunLimits = LIVE_LIMITS,
    batch_log: ResultTable | None = None,
    fallback: FolderTable | None = None,
) -> int:
    """Append the first arrival of each frame per ten-second arrival window to the counts table.

    ``processed_at`` is the window end. When a window spans several micro-batches, each one is deduplicated against
    the table's rows for that window, and an earlier arrival that is read later corrects the stored row.
    If a batch cannot be written, its messages go to the optional ``fallback`` table.
    """
    prepare_table(table, checkpoint)
    arrival_store = FirstArrivalStore(
        table.spark,
        checkpoint,
        select_fields(VEHICLE_COUNTS, "processed_at", *FRAME_KEY),
    )
    sum_aggs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("rows_received", *_BATCH_LOG_SUM_COLUMNS)
    ]
    metric_aggs = [*sum_aggs, F.expr("count_if(is_new) AS rows_unique")]

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        windowed_df = batch_df.withColumn(
            "processed_at", interval_end(F.col("arrived_at"), BATCH_SECONDS)
        )
        first_arrivals_df = (
            flatten_counts(windowed_df)
            .groupBy(*arrival_store.keys)
            .agg(
                _first_arrival_agg(),
                F.expr("count(*) AS rows_received"),
                *(
                    F.expr(f"sum({count_col}) AS {name}")
                    for name, count_col in _BATCH_LOG_SUM_COLUMNS.items()
                ),
            )
        )
        with arrival_store.comparing(first_arrivals_df, load_id) as comparison:
            join_key = F.struct(*arrival_store.keys)
            stored_keys_df = (
                table.read(since=comparison.oldest)
                .filter(comparison.span)
                .select(join_key.alias("stored"))
                .distinct()
            )
            frames_df = comparison.rows.join(
                stored_keys_df, join_key == F.col("stored"), "left"
            )
            frames_df = frames_df.withColumn(
                "is_new", F.expr("stored IS NULL AND previous IS NULL")
            )
            totals = (
                frames_df.agg(
                    *metric_aggs, F.count_if("supersedes").alias("rows_corrected")
                )
                .first()
                .asDict()
            )
            log.info(
                "load %s: %s, %d repeats removed",
                load_id,
                totals,
                totals["rows_received"] - totals["rows_unique"],
            )
            # Write the batch log first: once the rows are stored, a replay can no longer tell which were new.
            if batch_log:
                batch_log.append(
                    frames_df.groupBy(F.col("processed_at").alias("batch_end")).agg(
                        *metric_aggs
                    ),
                    load_id,
                )
            if totals["rows_corrected"]:
                table.correct(
                    comparison.rows.filter("supersedes").select(
                        *arrival_store.keys, "first.*"
                    ),
                    arrival_store.keys,
                )
            table.append(
                frames_df.filter("is_new").select(*arrival_store.keys, "first.*"),
                load_id,
                comparison.newest,
            )

    return run_stream(
        source.stream(limits.batch_limit),
        with_fallback(write_batch, fallback),
        checkpoint,
        limits,
    )


def read_batch_totals(batch_log: ResultTable) -> DataFrame:
    """Aggregate the ``write_frame_counts`` log to one row per ten-second window. The sums include duplicates."""
    return (
        batch_log.read()
        .groupBy("batch_end")
        .agg(
            F.expr("sum(rows_received) AS rows_received"),
            F.expr("sum(rows_unique) AS rows_unique"),
            F.expr("sum(rows_received - rows_unique) AS rows_removed"),
            *(F.expr(f"sum({name}) AS {name}") for name in _BATCH_LOG_SUM_COLUMNS),
        )
    )


def write_all_messages(
    source: MessageSource,
    table: ResultTable,
    checkpoint: str,
    limits: RunLimits = LIVE_LIMITS,
    fallback: FolderTable | None = None,
) -> int:
    """Append one row per message. A failed write fails the stream, unless the batch can go to a ``fallback`` table."""
    prepare_table(table, checkpoint)
    frames_df = flatten_counts(source.stream(limits.batch_limit)).select(
        *RECEIVED_FRAMES_SCHEMA.names
    )
    return run_stream(
        frames_df, with_fallback(table.append, fallback), checkpoint, limits
    )


def build_recovery_report(table: ResultTable, recovered_df: DataFrame) -> DataFrame:
    """Return the stored message count, vehicle total and recovered message count for each video."""
    stored_df = table.read().selectExpr(
        "video_id", "total_vehicles", "false AS diverted"
    )
    diverted_df = recovered_df.selectExpr("video_id", "true AS diverted")
    by_video = stored_df.unionByName(diverted_df, allowMissingColumns=True).groupBy(
        "video_id"
    )
    return by_video.agg(
        F.expr("count_if(NOT diverted) AS messages"),
        F.expr("sum(total_vehicles) AS total_vehicles"),
        F.expr("count_if(diverted) AS recovered"),
    )


def write_distinct_frames(
    source: MessageSource,
    table: ResultTable,
    quarantine: ResultTable,
    checkpoint: str,
    limits: RunLimits = LIVE_LIMITS,
) -> int:
    """Append video frames, deduplicated by first arrival, and quarantine messages with an incomplete key.

    A duplicate may arrive at any time, so each frame's key and arrival are retained indefinitely. An earlier arrival
    that is read later corrects the stored row.
    """
    prepare_table(table, checkpoint)
    arrival_store = FirstArrivalStore(table.spark, checkpoint, FRAME_ID)

    def upsert_frames(frames_df: DataFrame, load_id: str) -> None:
        with arrival_store.comparing(
            frames_df.groupBy(*FRAME_KEY).agg(_first_arrival_agg()), load_id
        ) as comparison:
            corrections_df = comparison.rows.filter("supersedes").select(
                *FRAME_KEY, "first.*"
            )
            if not corrections_df.isEmpty():
                table.correct(corrections_df, FRAME_KEY)
            table.append(
                comparison.rows.filter("previous IS NULL").select(
                    *FRAME_KEY, "first.*"
                ),
                load_id,
            )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        quarantine_payload = F.when(~has_frame_key(), F.col("payload"))
        with cached(
            flatten_counts(batch_df).withColumn("payload", quarantine_payload)
        ) as messages_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: upsert_frames(messages_df.filter(has_frame_key()), load_id),
                lambda: quarantine.append(
                    messages_df.filter(~has_frame_key()), load_id
                ),
            )

    return run_stream(
        source.stream(limits.batch_limit), write_batch, checkpoint, limits
    )


def open_video_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = make_schema(
        make_schema(video_id=STRING, sources=INT, messages=LONG), COUNT_SUMS
    )
    return UpsertTable(spark, path, schema, ["video_id"])


def update_video_totals(
    streams: Sequence[DataFrame],
    table: UpsertTable,
    checkpoint: str,
    limits: RunLimits = LIVE_LIMITS,
) -> int:
    """Union the streams and upsert each video's vehicle totals, message count and number of distinct sources."""
    tagged_streams = (
        stream.withColumn("source", F.lit(index))
        for index, stream in enumerate(streams)
    )
    frames_df = flatten_counts(reduce(DataFrame.unionByName, tagged_streams)).filter(
        "video_id IS NOT NULL"
    )
    source_count_sql = " + ".join(
        f"max(int(source = {index}))" for index in range(len(streams))
    )
    totals_df = frames_df.groupBy("video_id").agg(
        F.expr(f"{source_count_sql} AS sources"),
        F.expr("count(*) AS messages"),
        *sums_or_zero(ALL_COUNT_COLUMNS),
    )
    return run_stream(totals_df, table.write, checkpoint, limits, stateful=True)


def open_latest_frames_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark,
        path,
        make_schema(DISTINCT_FRAMES_SCHEMA, frame_base64=STRING),
        ["video_id"],
    )


def upsert_latest_frames(
    source: MessageSource,
    table: UpsertTable,
    checkpoint: str,
    limits: RunLimits = LIVE_LIMITS,
) -> int:
    """Upsert the last arrival of each video's highest-numbered frame, regardless of read order."""
    frames_df = flatten_counts(
        source.stream(limits.batch_limit), with_image=True
    ).filter(has_frame_key())
    latest_frame = F.max(
        F.struct("frame_number", *ARRIVAL_ORDER, *_FRAME_VALUE_COLUMNS, "frame_base64")
    )
    latest_df = (
        frames_df.groupBy("video_id")
        .agg(latest_frame.alias("latest"))
        .select("video_id", "latest.*")
    )
    return run_stream(
        latest_df, table.write, checkpoint, limits, stateful=True, large_state=True
    )


class MinuteTables:
    """Output tables of ``aggregate_counts_by_minute``: per-minute ``totals`` and ``late`` messages."""

    def __init__(self, spark: SparkSession, path: str):
        totals_schema = make_schema(
            make_schema(video_id=STRING, minute_start=TIMESTAMP, frames=LONG),
            COUNT_SUMS,
        )
        self.totals = CounterTable(
            spark, f"{path}/minutes", totals_schema, ["video_id", "minute_start"]
        )
        self.late = FolderTable(spark, f"{path}/late", LATE_FRAMES_SCHEMA)


def aggregate_counts_by_minute(
    source: MessageSource,
    tables: MinuteTables,
    checkpoint: str,
    limits: RunLimits = LIVE_LIMITS,
    late_threshold_seconds: int = LATE_THRESHOLD_SECONDS,
) -> int:
    """Sum vehicle counts by video and capture minute, deduplicating frames within each minute.

    A message that arrives more than ``late_threshold_seconds`` after its own capture time goes to the late table.
    An earlier arrival that is read later adjusts the totals by the difference in counts.
    """
    key_schema = make_schema(make_schema(minute_start=TIMESTAMP), FRAME_ID)
    arrival_store = FirstArrivalStore(
        tables.late.spark,
        checkpoint,
        key_schema,
        select_fields(FRAME_COUNTS, *ALL_COUNT_COLUMNS),
    )
    delta_aggs = [
        F.expr(f"sum(nvl(first.{name}, 0L) - nvl(previous.{name}, 0L)) AS {name}")
        for name in ALL_COUNT_COLUMNS
    ]
    timing_columns = {
        "minute_start": interval_start(F.col("capture_time"), MINUTE),
        "late": seconds_between(F.col("capture_time"), F.col("arrived_at"))
        > late_threshold_seconds,
    }
    frames_df = flatten_counts(source.stream(limits.batch_limit)).filter(
        has_frame_key() & F.isnotnull("capture_time")
    )

    def update_totals(on_time_df: DataFrame, load_id: str) -> None:
        with arrival_store.comparing(
            on_time_df.groupBy(*arrival_store.keys).agg(_first_arrival_agg()), load_id
        ) as comparison:
            by_minute = comparison.rows.filter(
                "previous IS NULL OR supersedes"
            ).groupBy("video_id", "minute_start")
            tables.totals.write(
                by_minute.agg(
                    F.expr("count_if(previous IS NULL) AS frames"), *delta_aggs
                ),
                load_id,
            )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: update_totals(batch_df.filter("NOT late"), load_id),
                lambda: tables.late.append(batch_df.filter("late"), load_id),
            )

    return run_stream(
        frames_df.select(*LATE_FRAMES_SCHEMA.names).withColumns(timing_columns),
        write_batch,
        checkpoint,
        limits,
    )


def _first_arrival_agg() -> Column:
    return F.min(F.struct(*ARRIVAL_ORDER, *_FRAME_VALUE_COLUMNS)).alias("first")
