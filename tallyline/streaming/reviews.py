"""Consumers of the review stream. Scoring runs on the executors; no review text is collected to the driver."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.domain import ARRIVAL_ORDER, ASPECTS, SENTIMENTS
from tallyline.execution import cached
from tallyline.functions.numbers import sums_or_zero
from tallyline.functions.times import HOUR, interval_end, interval_start
from tallyline.models.store import ModelStore
from tallyline.operators.messages import parse_reviews
from tallyline.schemas import LONG, SCORED_REVIEWS, STRING, TIMESTAMP, make_schema
from tallyline.sources.tables import FolderTable, ResultTable
from tallyline.sources.topics import MessageSource
from tallyline.streaming.runner import RunLimits, prepare_table, run_stream
from tallyline.streaming.serving import ServingModels
from tallyline.streaming.sinks import CounterTable, UpsertTable, with_fallback

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
BATCH_SECONDS = 5
IDLE_SECONDS = 120
LIVE = RunLimits(trigger_seconds=BATCH_SECONDS, idle_seconds=IDLE_SECONDS)

TIMED_REVIEWS_SCHEMA = make_schema(SCORED_REVIEWS, batch_end=TIMESTAMP)

_PREVIEW_ENTRY_SCHEMA = make_schema(
    arrived_at=TIMESTAMP, message_id=LONG, text=STRING, labels=ArrayType(STRING)
)
BATCH_LOG_SCHEMA = make_schema(
    batch_end=TIMESTAMP,
    rows_received=LONG,
    rows_written=LONG,
    preview=ArrayType(_PREVIEW_ENTRY_SCHEMA),
)

_TREND_COLUMNS = dict(zip(SENTIMENTS, ("negative", "neutral", "positive"), strict=True))


def score_reviews(
    source: MessageSource,
    store: ModelStore,
    table: ResultTable,
    checkpoint: str,
    limits: RunLimits = LIVE,
    fallback: FolderTable | None = None,
    batch_log: FolderTable | None = None,
) -> int:
    """Label every message with the model active at the start of its batch and append it to the results table.

    If a batch cannot be written, its messages go to the optional ``fallback`` table. The optional ``batch_log``
    records the rows received before each write, and the rows written only after it succeeds.
    """
    models = ServingModels(store)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        row_count = batch_df.count()
        log.info("load %s: %d rows received", load_id, row_count)
        windowed_df = batch_df.withColumn(
            "batch_end", interval_end(F.col("arrived_at"), BATCH_SECONDS)
        )
        scored_df = models.label_now(parse_reviews(windowed_df)).drop("payload")
        if batch_log is None:
            table.append(scored_df, load_id)
        else:
            received_df = windowed_df.groupBy("batch_end").agg(
                F.expr("count(*) AS rows_received")
            )
            batch_log.append(received_df.to(BATCH_LOG_SCHEMA), f"{load_id}-received")
            with cached(scored_df):
                table.append(scored_df, load_id)
                batch_log.append(
                    _summarize_written_batches(scored_df).to(BATCH_LOG_SCHEMA),
                    f"{load_id}-written",
                )
        log.info("load %s: %d rows written", load_id, row_count)

    prepare_table(table, checkpoint)
    return run_stream(
        source.stream(limits.batch_limit),
        with_fallback(write_batch, fallback),
        checkpoint,
        limits,
    )


def read_batch_log(batch_log: FolderTable) -> DataFrame:
    """Aggregate the ``score_reviews`` log across micro-batches to one row per five-second arrival window."""
    first_arrivals = F.slice(
        F.sort_array(F.flatten(F.collect_list("preview"))), 1, PREVIEW_ROWS
    )
    preview = F.transform(
        first_arrivals, lambda entry: entry.dropFields("arrived_at")
    ).alias("preview")
    return (
        batch_log.read()
        .groupBy("batch_end")
        .agg(*sums_or_zero(["rows_received", "rows_written"]), preview)
    )


def score_reviews_as_of_arrival(
    source: MessageSource,
    store: ModelStore,
    table: ResultTable,
    checkpoint: str,
    limits: RunLimits = LIVE,
) -> int:
    """Like ``score_reviews``, but use the model active at ``batch_end``, the end of a message's five-second window."""
    models = ServingModels(store)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        windowed_df = batch_df.withColumn(
            "batch_end", interval_end(F.col("arrived_at"), BATCH_SECONDS)
        )
        time_range = windowed_df.selectExpr(
            "unix_micros(min(batch_end))", "unix_micros(max(batch_end))"
        ).first()
        table.append(
            models.label_as_of(parse_reviews(windowed_df), "batch_end", *time_range),
            load_id,
        )

    prepare_table(table, checkpoint)
    return run_stream(
        source.stream(limits.batch_limit), write_batch, checkpoint, limits
    )


def open_trend_table(spark: SparkSession, path: str) -> CounterTable:
    schema = make_schema(
        hour_start=TIMESTAMP, aspect=STRING, positive=LONG, neutral=LONG, negative=LONG
    )
    return CounterTable(spark, path, schema, ["hour_start", "aspect"])


def update_trend(
    source: MessageSource,
    store: ModelStore,
    table: CounterTable,
    checkpoint: str,
    limits: RunLimits = LIVE,
) -> int:
    """Label every message with the active model and increment the sentiment counts by arrival hour and aspect."""
    models = ServingModels(store)

    def build_counts_sql(aspect: str) -> str:
        return ", ".join(
            f"count_if({aspect} = '{label}') AS {name}"
            for label, name in _TREND_COLUMNS.items()
        )

    aspect_structs_sql = ", ".join(
        f"struct('{aspect}' AS aspect, {build_counts_sql(aspect)})"
        for aspect in ASPECTS
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        labeled_df = models.label_now(parse_reviews(batch_df))
        by_hour = labeled_df.groupBy(
            interval_start(F.col("arrived_at"), HOUR).alias("hour_start")
        )
        table.write(
            by_hour.agg(F.expr(f"array({aspect_structs_sql}) AS cells")).select(
                "hour_start", F.inline("cells")
            ),
            load_id,
        )

    return run_stream(
        source.stream(limits.batch_limit), write_batch, checkpoint, limits
    )


def read_trend(table: CounterTable) -> DataFrame:
    return table.read().withColumn(
        "negative_share", F.expr("negative / (positive + neutral + negative)")
    )


def open_activity_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = make_schema(
        slot=TIMESTAMP,
        first_arrival=TIMESTAMP,
        last_arrival=TIMESTAMP,
        messages=LONG,
        empty_texts=LONG,
    )
    return UpsertTable(spark, path, schema, ["slot"])


def update_activity(
    source: MessageSource,
    table: UpsertTable,
    checkpoint: str,
    limits: RunLimits = LIVE,
    gap_seconds: int = IDLE_SECONDS,
) -> int:
    """Upsert the first arrival, last arrival and message counts per slot, a tumbling window of ``gap_seconds``."""
    reviews_df = parse_reviews(source.stream(limits.batch_limit))
    slots_df = reviews_df.groupBy(
        interval_start(F.col("arrived_at"), gap_seconds).alias("slot")
    ).agg(
        F.expr("min(arrived_at) AS first_arrival"),
        F.expr("max(arrived_at) AS last_arrival"),
        F.expr("count(*) AS messages"),
        F.expr("count_if(text = '') AS empty_texts"),
    )
    return run_stream(slots_df, table.write, checkpoint, limits, stateful=True)


def read_sessions(table: UpsertTable, gap_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Group messages into sessions separated by more than ``gap_seconds`` of inactivity.

    A gap that long cannot occur within a slot, so sessionization needs only each slot's first and last arrival:
    a few hundred rows per day, regardless of message volume.
    """
    slot_bounds_df = table.read().selectExpr(
        "stack(2, first_arrival, messages, empty_texts, last_arrival, 0L, 0L) AS (time, messages, empty_texts)"
    )
    sessions_df = slot_bounds_df.groupBy(
        F.session_window("time", f"{gap_seconds} seconds")
    ).agg(
        F.expr("min(time) AS first_arrival"),
        F.expr("max(time) AS last_arrival"),
        F.expr("sum(messages) AS messages"),
        F.expr("sum(empty_texts) AS empty_texts"),
    )
    return sessions_df.drop("session_window")


def _summarize_written_batches(scored_df: DataFrame) -> DataFrame:
    arrival_rank = F.row_number().over(
        Window.partitionBy("batch_end").orderBy(*ARRIVAL_ORDER)
    )
    first_arrivals_df = scored_df.withColumn("place", arrival_rank).filter(
        F.col("place") <= PREVIEW_ROWS
    )
    preview_entry = F.struct(*ARRIVAL_ORDER, "text", F.array(*ASPECTS).alias("labels"))
    previews_df = first_arrivals_df.groupBy("batch_end").agg(
        F.collect_list(preview_entry).alias("preview")
    )
    return (
        scored_df.groupBy("batch_end")
        .agg(F.expr("count(*) AS rows_written"))
        .join(previews_df, "batch_end")
    )
