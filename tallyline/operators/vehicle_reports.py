"""Reports on the counts table. Input rows are used as given, without deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.domain import (
    ALL_COUNT_COLUMNS,
    LOCAL_UTC_OFFSET_HOURS,
    TYPE_COUNT_COLUMNS,
    VEHICLE_TYPES,
)
from tallyline.functions.numbers import sums_or_zero
from tallyline.functions.times import (
    MINUTE,
    local_date,
    local_hour,
    interval_end,
    interval_start,
)
from tallyline.operators.ordering import (
    nulls_last,
    assign_row_numbers,
    sort_with_salt,
    top_rows,
)
from tallyline.schemas import FRAME_COUNTS

# Number of most recent rows included in the live view.
LIVE_ROWS = 500

_VIEWS_PER_BLOCK = 100
_CHART_NAMES = tuple(VEHICLE_TYPES.values())


def compute_overall_totals(counts: DataFrame) -> DataFrame:
    """Return one row with the sums of the five count columns, the number of ``records`` and ``last_update``."""
    return counts.agg(
        *sums_or_zero(ALL_COUNT_COLUMNS), F.expr("count(*) AS records"), _last_update()
    )


def type_distribution(counts: DataFrame) -> DataFrame:
    """Return each vehicle type's total and its share of all four types combined."""
    totals = counts.agg(*sums_or_zero(TYPE_COUNT_COLUMNS))
    by_type = totals.select(
        _unpivot_type_counts(_CHART_NAMES),
        F.expr(" + ".join(TYPE_COUNT_COLUMNS)).alias("all_types"),
    )
    return by_type.select(
        "vehicle_type", "vehicles", F.try_divide("vehicles", "all_types").alias("share")
    )


def video_stats(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Per non-null video ID, return the five count sums, the number of rows with a frame number and ``extra_aggs``."""
    by_video = counts.filter("video_id IS NOT NULL").groupBy("video_id")
    return by_video.agg(
        *sums_or_zero(ALL_COUNT_COLUMNS),
        F.expr("count(frame_number) AS frames_processed"),
        *extra_aggs,
    )


def video_subtotals(counts: DataFrame) -> DataFrame:
    """Pre-aggregate by video ID, including null, for the overall totals, type distribution and ``video_stats``."""
    aggs = (
        F.expr("count(frame_number) AS frames_processed"),
        F.expr("count(*) AS records"),
        _last_update(),
    )
    return counts.groupBy("video_id").agg(*sums_or_zero(ALL_COUNT_COLUMNS), *aggs)


def sum_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up ``video_subtotals`` into the same result as ``compute_overall_totals``."""
    return subtotals.agg(
        *sums_or_zero([*ALL_COUNT_COLUMNS, "records"]),
        F.expr("max(last_update) AS last_update"),
    )


def count_by_video_and_type(counts: DataFrame) -> DataFrame:
    """Count vehicles per non-null video ID and vehicle type, in long format."""
    return video_stats(counts).select(
        "video_id", _unpivot_type_counts(TYPE_COUNT_COLUMNS)
    )


def video_summary(counts: DataFrame) -> DataFrame:
    """Count rows and vehicles per video. Unlike ``video_stats``, this preserves null video IDs and null sums."""
    return counts.groupBy("video_id").agg(
        F.expr("count(*) AS frames"), F.expr("sum(total_vehicles) AS total_vehicles")
    )


def count_series(counts: DataFrame) -> DataFrame:
    """Return the four type counts in wide format for a line chart, ordered by processing time."""
    points = counts.select("processed_at", *TYPE_COUNT_COLUMNS)
    return sort_with_salt(points, ["processed_at"])


def build_timeline(counts: DataFrame) -> DataFrame:
    """Return the four count series with one point per stored row, numbered in processing order."""
    points = assign_row_numbers(
        counts,
        nulls_last("processed_at", *FRAME_COUNTS.names),
        ["processed_at", *TYPE_COUNT_COLUMNS],
    )
    series = points.select(
        "position", "processed_at", _unpivot_type_counts(_CHART_NAMES)
    )
    return series.select("position", "vehicle_type", "processed_at", "vehicles")


def get_latest_rows(counts: DataFrame, limit: int = LIVE_ROWS) -> DataFrame:
    """Return the latest rows with row numbers. Rows in a batch share a timestamp, so column values break ties."""
    return top_rows(counts, _latest_first(), limit)


def get_latest_rows_per_interval(
    counts: DataFrame, interval_seconds: int, limit: int = LIVE_ROWS
) -> DataFrame:
    """Return the latest ``limit`` rows per processing-time interval. No refresh can show an interval's older rows."""
    bucketed = counts.withColumn(
        "refreshed_at", interval_end(F.col("processed_at"), interval_seconds)
    )
    rank = F.row_number().over(
        Window.partitionBy("refreshed_at").orderBy(*_latest_first())
    )
    return (
        bucketed.withColumn("place", rank).filter(F.col("place") <= limit).drop("place")
    )


def compute_totals_per_refresh(
    latest_rows: DataFrame, limit: int = LIVE_ROWS
) -> DataFrame:
    """For each ``refreshed_at``, return ``compute_overall_totals`` over the latest ``limit`` rows before it.

    In ``get_latest_rows`` order, a refresh covers a window starting at the first row of its interval. The numbered
    rows are partitioned into overlapping blocks, where each window's total is the difference of two running sums.
    """
    numbered = assign_row_numbers(
        latest_rows,
        _latest_first(),
        ["refreshed_at", "processed_at", *ALL_COUNT_COLUMNS],
    )
    block_size = _VIEWS_PER_BLOCK * limit
    blocks = F.expr(
        f"sequence(greatest(position - {limit}, 0) DIV {block_size}, position DIV {block_size})"
    )
    exploded = (
        numbered.fillna(0, list(ALL_COUNT_COLUMNS))
        .withColumn("records", F.lit(1))
        .withColumn("block", F.explode(blocks))
    )

    metrics = [*ALL_COUNT_COLUMNS, "records"]
    oldest_first = Window.partitionBy("block").orderBy(F.desc("position"))
    running = exploded.withColumns(
        {name: F.sum(name).over(oldest_first) for name in metrics}
    )
    windowed = running.withColumns(
        {
            name: F.col(name) - F.lag(name, limit, 0).over(oldest_first)
            for name in metrics
        }
    )
    by_refresh = windowed.filter(f"block = position DIV {block_size}").groupBy(
        "refreshed_at"
    )
    return by_refresh.agg(
        *(F.min_by(name, "position").alias(name) for name in metrics), _last_update()
    )


def live_video_stats(counts: DataFrame, limit: int = LIVE_ROWS) -> DataFrame:
    """Return ``video_stats`` over the most recently stored rows, with each video's ``last_update``."""
    return video_stats(get_latest_rows(counts, limit), _last_update())


def aggregate_hourly_traffic(
    counts: DataFrame, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Count frames, videos and vehicles per local capture date and hour."""
    captured_at = F.col("capture_time")
    date = local_date(captured_at, utc_offset_hours)
    hour = local_hour(captured_at, utc_offset_hours)
    by_hour = counts.filter(captured_at.isNotNull()).groupBy(
        date.alias("local_date"), hour.alias("local_hour")
    )
    return by_hour.agg(
        F.expr("count(*) AS frames"),
        F.expr("count(DISTINCT video_id) AS videos"),
        *sums_or_zero(ALL_COUNT_COLUMNS),
        F.expr("avg(total_vehicles) AS vehicles_per_frame"),
    )


def find_busiest_minutes(counts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each video's ``top_n`` minutes by vehicles per frame, breaking ties by earliest minute."""
    by_minute = (
        counts.filter(
            "video_id IS NOT NULL AND capture_time IS NOT NULL AND total_vehicles IS NOT NULL"
        )
        .groupBy(
            "video_id",
            interval_start(F.col("capture_time"), MINUTE).alias("minute_start"),
        )
        .agg(
            F.expr("count(*) AS frames"),
            F.expr("sum(total_vehicles) / count(*) AS vehicles_per_frame"),
            F.expr("max(total_vehicles) AS peak_vehicles"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("video_id").orderBy(
            F.desc("vehicles_per_frame"), "minute_start"
        )
    )
    return by_minute.select(
        "video_id", rank.alias("place"), *by_minute.columns[1:]
    ).filter(F.col("place") <= top_n)


def _unpivot_type_counts(type_names: Sequence[str]) -> Column:
    pairs = ", ".join(
        f"'{name}', {column}"
        for name, column in zip(type_names, TYPE_COUNT_COLUMNS, strict=True)
    )
    return F.expr(
        f"stack({len(TYPE_COUNT_COLUMNS)}, {pairs}) AS (vehicle_type, vehicles)"
    )


def _latest_first() -> list[Column]:
    return [F.desc("processed_at"), *nulls_last(*FRAME_COUNTS.names)]


def _last_update() -> Column:
    return F.expr("max(processed_at) AS last_update")
