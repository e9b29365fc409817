"""Counts table maintenance: deduplication, upserts, gap detection and ingestion lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.domain import ALL_COUNT_COLUMNS, FRAME_KEY, FRAME_STEP
from tallyline.execution import (
    has_many_partitions,
    merge_group_id,
    get_shuffle_partitions,
)
from tallyline.functions.times import local_date, seconds_between
from tallyline.operators.ordering import first_per_key, nulls_last
from tallyline.schemas import VEHICLE_COUNTS

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


def dedup_frames(counts: DataFrame) -> DataFrame:
    """Keep the earliest row per video frame, by capture time and then processing time. Null keys compare equal."""
    return first_per_key(
        counts,
        FRAME_KEY,
        nulls_last("capture_time", "processed_at", *ALL_COUNT_COLUMNS),
    )


def summarize_duplicates(counts: DataFrame) -> DataFrame:
    """Count the rows, distinct frames, duplicates and frames with conflicting counts for each video."""
    # A column has conflicting values iff min <> max. Nulls map to a sentinel outside the INT range.
    values = (f"coalesce({name}, 4294967296L)" for name in ALL_COUNT_COLUMNS)
    conflict_sql = " OR ".join(f"min({value}) <> max({value})" for value in values)
    frames = counts.groupBy(*FRAME_KEY).agg(
        F.expr("count(*) AS copies"), F.expr(f"{conflict_sql} AS conflict")
    )
    return frames.groupBy("video_id").agg(
        F.expr("sum(copies) AS rows_received"),
        F.expr("count(*) AS rows_unique"),
        F.expr("sum(copies) - count(*) AS rows_removed"),
        F.expr("count_if(conflict) AS conflicting_frames"),
    )


def summarize_batches(counts: DataFrame) -> DataFrame:
    """Return row, video and vehicle totals per written batch, for reconciliation against the source."""
    return counts.groupBy("processed_at").agg(
        F.expr("count(*) AS stored_rows"),
        F.expr("count(DISTINCT video_id) AS videos"),
        F.expr("sum(total_vehicles) AS total_vehicles"),
    )


def upsert_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert flattened messages into existing counts, returning one row per frame with the ``action`` taken.

    The latest update replaces the whole row; frames with no update keep their latest existing row. Both inputs
    must have non-null keys. They share one shuffle, after partial aggregation to one row per frame per partition.
    """
    combined = existing.withColumn("arrived", F.lit(False)).unionByName(
        updates.withColumns(
            {"processed_at": F.col("arrived_at"), "arrived": F.lit(True)}
        ),
        allowMissingColumns=True,
    )
    tiebreakers = ", ".join(
        f"{name} IS NULL, {name}" for name in ("capture_time", *ALL_COUNT_COLUMNS)
    )
    sort_key = f"struct(NOT arrived, -unix_micros(processed_at), ~message_id, {tiebreakers}, processed_at)"
    frames = combined.groupBy(*FRAME_KEY).agg(
        F.expr(f"min({sort_key}) AS winner"),
        F.expr(
            "CASE WHEN min(arrived) THEN 'inserted' WHEN max(arrived) THEN 'updated' ELSE 'kept' END AS action"
        ),
    )
    return frames.select(
        *(
            name if name in FRAME_KEY else f"winner.{name}"
            for name in VEHICLE_COUNTS.names
        ),
        "action",
    )


def find_frame_gaps(counts: DataFrame, frame_step: int = FRAME_STEP) -> DataFrame:
    """Find ranges of missing sampled frames below each video's highest stored frame.

    Stored frames are first packed into 64-bit bitmasks. This deduplicates them before the shuffle and caps
    each video, regardless of length, at the 2**25 rows needed to cover all possible frame numbers.
    """
    slots = counts.filter(
        f"video_id IS NOT NULL AND frame_number > 0 AND frame_number % {frame_step} = 0"
    ).selectExpr("video_id", f"CAST(frame_number DIV {frame_step} AS INT) AS slot")
    masks = slots.groupBy("video_id", F.expr("slot & -64").alias("base")).agg(
        F.expr("bit_or(shiftleft(1L, slot & 63)) AS stored"),
        F.expr("max(slot) AS highest"),
    )
    masks = masks.withColumn(
        "before",
        F.lag("highest", 1, 0).over(Window.partitionBy("video_id").orderBy("base")),
    )
    stored_slots_sql = (
        "filter(sequence(base, highest), slot -> getbit(stored, slot - base) = 1)"
    )
    adjacent_pairs_sql = "transform(slice(slots, 2, 64), (slot, at) -> struct(slots[at] AS low, slot AS high))"
    return (
        masks.filter("bit_count(stored) < highest - before")
        .selectExpr(
            "video_id",
            f"explode(array(array_prepend({stored_slots_sql}, before))) AS slots",
        )
        .selectExpr(
            "video_id",
            f"inline(filter({adjacent_pairs_sql}, pair -> pair.high - pair.low > 1))",
        )
        .selectExpr(
            "video_id",
            f"(low + 1) * {frame_step} AS first_missing",
            f"(high - 1) * {frame_step} AS last_missing",
            "high - low - 1 AS missing_frames",
        )
    )


def ingest_lag(counts: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute the maximum and approximate quantiles of capture-to-storage lag, in seconds, per UTC day.

    The quantiles have a relative rank error of 1/accuracy.
    """
    lag = seconds_between(F.col("capture_time"), F.col("processed_at"))
    day = local_date(F.col("processed_at"))
    lags = counts.filter("capture_time IS NOT NULL").select(
        day.alias("processed_date"), lag.alias("lag")
    )
    # Percentile sketches cannot be merged in stages, so for large scans shuffle the two columns into fewer partitions.
    if has_many_partitions(counts):
        lags = lags.repartition(
            get_shuffle_partitions(counts.sparkSession),
            merge_group_id(counts.sparkSession),
        )
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        lags.groupBy("processed_date")
        .agg(
            F.count("*").alias("frames"),
            F.max("lag").alias("max_lag"),
            quantiles.alias("q"),
        )
        .selectExpr(
            "processed_date",
            "frames",
            "max_lag",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
        )
    )


def estimate_distinct(counts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct videos and frames, per UTC day and overall (period ``all``).

    The table is scanned once: all estimates come from merging HyperLogLog sketches, one per day and task group.
    """
    frame_hash_sql = "IF(video_id IS NULL OR frame_number IS NULL, NULL, xxhash64(video_id, frame_number))"
    with_group_id = counts.withColumn("tasks", merge_group_id(counts.sparkSession))
    daily_sketches = with_group_id.groupBy(
        local_date(F.col("processed_at")).alias("day"), "tasks"
    ).agg(
        F.expr("count(*) AS stored_rows"),
        F.expr(
            f"hll_sketch_agg(IF(video_id IS NULL, NULL, xxhash64(video_id)), {_SKETCH_BITS}) AS videos"
        ),
        F.expr(f"hll_sketch_agg({frame_hash_sql}, {_SKETCH_BITS}) AS frames"),
    )
    period_sketches = daily_sketches.withColumn(
        "period", F.expr("explode(array(CAST(day AS STRING), 'all'))")
    )
    default_total = counts.sparkSession.sql("SELECT 'all' AS period, 0L AS stored_rows")
    return (
        period_sketches.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.expr("sum(stored_rows) AS stored_rows"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in ("videos", "frames")
            ),
        )
    )
