"""DuckDB reference SQL for the stored vehicle count queries. DuckDB sorts nulls last by default."""

from tallyline.plans.frames_sql import COUNT_SUMS, COUNT_COLUMNS, WITH_FRAMES

_FRAME_COUNT_COLUMNS = f"video_id, frame_number, capture_time, {COUNT_COLUMNS}"
_CHART_NAMES = "['Cars', 'Buses', 'Trucks', 'Motorbikes']"
_TYPE_COUNTS = "[car_count, bus_count, truck_count, motorbike_count]"

VIDEO_STATS_SQL = f"""
SELECT video_id, {COUNT_SUMS}, count(frame_number) AS frames_processed
FROM vehicle_counts WHERE video_id IS NOT NULL GROUP BY video_id
"""

TABLE_MONITOR_SQL = """
SELECT video_id, count(*) AS frames, sum(total_vehicles)::BIGINT AS total_vehicles,
       (SELECT count(*) FROM vehicle_counts) AS table_rows
FROM vehicle_counts GROUP BY video_id
"""

OVERALL_TOTALS_SQL = f"SELECT {COUNT_SUMS}, count(*) AS records, max(processed_at) AS last_update FROM vehicle_counts"

TYPE_DISTRIBUTION_SQL = f"""
SELECT *, vehicles / nullif(sum(vehicles) OVER (), 0) AS share
FROM (SELECT unnest({_CHART_NAMES}) AS vehicle_type, unnest({_TYPE_COUNTS}) AS vehicles FROM ({OVERALL_TOTALS_SQL}))
"""

VIDEO_TYPE_COUNTS_SQL = f"""
SELECT video_id, unnest(['car_count', 'bus_count', 'truck_count', 'motorbike_count']) AS vehicle_type,
       unnest({_TYPE_COUNTS}) AS vehicles
FROM ({VIDEO_STATS_SQL})
"""

TIMELINE_SQL = f"""
SELECT position, unnest({_CHART_NAMES}) AS vehicle_type, processed_at, unnest({_TYPE_COUNTS}) AS vehicles
FROM (SELECT *, row_number() OVER (ORDER BY processed_at, {_FRAME_COUNT_COLUMNS}) AS position FROM vehicle_counts)
"""

LATEST_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY processed_at DESC, {_FRAME_COUNT_COLUMNS}))::INTEGER AS position, {_FRAME_COUNT_COLUMNS}, processed_at
FROM vehicle_counts QUALIFY position <= 500
"""

LIVE_VIDEO_STATS_SQL = f"""
SELECT video_id, {COUNT_SUMS}, count(frame_number) AS frames_processed, max(processed_at) AS last_update
FROM ({LATEST_ROWS_SQL}) WHERE video_id IS NOT NULL GROUP BY video_id
"""

LIVE_TOTALS_SQL = OVERALL_TOTALS_SQL.replace("vehicle_counts", f"({LATEST_ROWS_SQL})")

LIVE_DISTRIBUTION_SQL = TYPE_DISTRIBUTION_SQL.replace(
    "vehicle_counts", f"({LATEST_ROWS_SQL})"
)

HOURLY_TRAFFIC_SQL = f"""
SELECT clock::DATE AS local_date, hour(clock)::INTEGER AS local_hour, count(*) AS frames,
       count(DISTINCT video_id) AS videos, {COUNT_SUMS}, avg(total_vehicles) AS vehicles_per_frame
FROM (SELECT *, make_timestamp(epoch_us(capture_time)) + INTERVAL 7 HOUR AS clock FROM vehicle_counts)
WHERE clock IS NOT NULL GROUP BY local_date, local_hour
"""

BUSIEST_MINUTES_SQL = """
WITH minutes AS (
  SELECT video_id, to_timestamp(floor(epoch(capture_time) / 60) * 60) AS minute_start, count(*) AS frames,
         sum(total_vehicles) / count(*) AS vehicles_per_frame, max(total_vehicles) AS peak_vehicles
  FROM vehicle_counts WHERE video_id IS NOT NULL AND capture_time IS NOT NULL AND total_vehicles IS NOT NULL
  GROUP BY video_id, minute_start)
SELECT video_id,
       (row_number() OVER (PARTITION BY video_id ORDER BY vehicles_per_frame DESC, minute_start))::INTEGER AS place,
       minute_start, frames, vehicles_per_frame, peak_vehicles
FROM minutes QUALIFY place <= 3
"""

COMPACTED_COUNTS_SQL = f"""
SELECT {_FRAME_COUNT_COLUMNS}, processed_at FROM vehicle_counts
QUALIFY row_number() OVER (PARTITION BY video_id, frame_number ORDER BY capture_time, processed_at, {COUNT_COLUMNS}) = 1
"""

DUPLICATE_REPORT_SQL = f"""
WITH frames AS (
  SELECT video_id, count(*) AS copies, count(DISTINCT [{COUNT_COLUMNS}]) AS variants
  FROM vehicle_counts GROUP BY video_id, frame_number)
SELECT video_id, sum(copies)::BIGINT AS rows_received, count(*) AS rows_unique,
       rows_received - rows_unique AS rows_removed, count(*) FILTER (variants > 1) AS conflicting_frames
FROM frames GROUP BY video_id
"""

FRAME_GAPS_SQL = """
WITH frames AS (
  SELECT *, lag(frame_number, 1, 0) OVER (PARTITION BY video_id ORDER BY frame_number) AS previous
  FROM vehicle_counts WHERE video_id IS NOT NULL AND frame_number > 0 AND frame_number % 5 = 0)
SELECT video_id, previous + 5 AS first_missing, frame_number - 5 AS last_missing,
       (frame_number - previous) // 5 - 1 AS missing_frames
FROM frames WHERE frame_number - previous > 5
"""

MERGED_COUNTS_SQL = f"""{WITH_FRAMES},
arrived AS (
  SELECT {_FRAME_COUNT_COLUMNS}, arrived_at AS processed_at FROM frames WHERE video_id IS NOT NULL AND frame_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, frame_number ORDER BY arrived_at DESC, message_id DESC) = 1),
kept AS (
  SELECT {_FRAME_COUNT_COLUMNS}, processed_at FROM vehicle_counts WHERE video_id IS NOT NULL AND frame_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, frame_number ORDER BY processed_at DESC, {_FRAME_COUNT_COLUMNS}) = 1)
SELECT *, 'updated' AS action FROM arrived SEMI JOIN kept USING (video_id, frame_number)
UNION ALL SELECT *, 'inserted' FROM arrived ANTI JOIN kept USING (video_id, frame_number)
UNION ALL SELECT *, 'kept' FROM kept ANTI JOIN arrived USING (video_id, frame_number)
"""

# A row can appear in a refresh's snapshot only if fewer than 500 rows were processed between it and the refresh.
REFRESH_TOTALS_SQL = f"""
WITH timed AS (SELECT *, to_timestamp(floor(epoch_us(processed_at) / 5000000) * 5 + 5) AS until FROM vehicle_counts),
intervals AS (SELECT until, sum(count(*)) OVER (ORDER BY until) AS so_far FROM timed GROUP BY until),
views AS (
  SELECT now.until AS refreshed_at, timed.*
  FROM intervals now JOIN intervals own ON own.so_far BETWEEN now.so_far - 499 AND now.so_far
  JOIN timed ON timed.until = own.until
  QUALIFY row_number() OVER (PARTITION BY refreshed_at ORDER BY processed_at DESC, {_FRAME_COUNT_COLUMNS}) <= 500)
SELECT refreshed_at, {COUNT_SUMS}, count(*) AS records, max(processed_at) AS last_update
FROM views GROUP BY refreshed_at
"""
