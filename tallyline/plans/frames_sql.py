"""DuckDB reference SQL for the frame message queries."""


def json_object(text_expr: str) -> str:
    """Build SQL that parses text as one complete JSON object, or yields null. Unquoted NaN values become null."""
    cleaned_expr = rf"""regexp_replace({text_expr}, '([^\\]":\s*)NaN', '\1null', 'g')"""
    return f"CASE WHEN json_type(TRY_CAST({cleaned_expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({cleaned_expr} AS JSON) END"


def json_value(json_expr: str, path: str, sql_type: str) -> str:
    """Build SQL that extracts the value at a JSON path as INTEGER, DOUBLE or VARCHAR, or null if incompatible."""
    extra_json_types = {
        "INTEGER": "",
        "DOUBLE": ", 'DOUBLE'",
        "VARCHAR": ", 'DOUBLE', 'VARCHAR'",
    }[sql_type]
    value_expr = f"TRY_CAST(json_extract_string({json_expr}, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT'{extra_json_types}) THEN {value_expr} END"


COUNT_COLUMNS = "car_count, bus_count, truck_count, motorbike_count, total_vehicles"
COUNT_SUMS = ", ".join(
    f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in COUNT_COLUMNS.split(", ")
)

WITH_FRAMES = f"""
WITH bodies AS MATERIALIZED (SELECT *, {json_object("decode(payload)")} AS body FROM frame_messages),
frames AS MATERIALIZED (
  SELECT message_id, shard, arrived_at, body IS NOT NULL AS readable,
         to_timestamp(epoch_us(arrived_at) // 10000000 * 10 + 10) AS batch_end,
         {json_value("body", "$.video_id", "VARCHAR")} AS video_id,
         {json_value("body", "$.frame_number", "INTEGER")} AS frame_number,
         {json_value("body", "$.timestamp", "DOUBLE")} AS epoch_seconds,
         CASE WHEN epoch_seconds BETWEEN epoch(DATE '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')
              THEN to_timestamp(trunc(epoch_seconds)) END AS capture_time,
         {json_value("body", "$.vehicle_counts.car", "INTEGER")} AS car_count,
         {json_value("body", "$.vehicle_counts.bus", "INTEGER")} AS bus_count,
         {json_value("body", "$.vehicle_counts.truck", "INTEGER")} AS truck_count,
         {json_value("body", "$.vehicle_counts.motorbike", "INTEGER")} AS motorbike_count,
         {json_value("body", "$.total_vehicles", "INTEGER")} AS total_vehicles,
         {json_value("body", "$.frame_base64", "VARCHAR")} AS frame_base64,
         CASE WHEN json_type(body, '$.vehicle_counts') = 'OBJECT' THEN json_keys(body, '$.vehicle_counts') END AS types,
         CASE WHEN types IS NOT NULL THEN coalesce(list_sum(
           [{json_value("n", "$", "INTEGER")} FOR n IN json_extract(body, '$.vehicle_counts.*')]), 0)::BIGINT
         END AS map_total,
         if(json_type(body, '$.detections') = 'ARRAY', json_extract(body, '$.detections[*]'), NULL) AS detections
  FROM bodies)
"""

PARSED_FRAMES_SQL = f"""{WITH_FRAMES}
SELECT message_id, readable, video_id, frame_number, epoch_seconds, total_vehicles, map_total,
       len(detections)::INTEGER AS detection_count, frame_base64
FROM frames
"""

MESSAGE_DETECTIONS_SQL = f"""{WITH_FRAMES},
entries AS (SELECT *, unnest(detections) AS entry, generate_subscripts(detections, 1) - 1 AS place FROM frames),
boxes AS (
  SELECT *, [{json_value("n", "$", "DOUBLE")} FOR n IN json_extract(entry, '$.bbox[*]')] AS numbers,
         CASE WHEN len(numbers) = 4 AND list_count(numbers) = 4 THEN numbers END AS box
  FROM entries)
SELECT message_id, place::INTEGER AS position, video_id, frame_number,
       {json_value("entry", "$.type", "VARCHAR")} AS vehicle_type,
       {json_value("entry", "$.confidence", "DOUBLE")} AS confidence,
       box[1] AS x1, box[2] AS y1, box[3] AS x2, box[4] AS y2
FROM boxes
"""

MESSAGE_VALIDATION_SQL = f"""{WITH_FRAMES},
checks AS (
  SELECT message_id, unnest(CASE WHEN NOT readable THEN ['unreadable'] ELSE [
    CASE WHEN video_id IS NULL OR frame_number IS NULL THEN 'no_key' END,
    CASE WHEN epoch_seconds IS NULL THEN 'no_time' END,
    CASE WHEN list_count([car_count, bus_count, truck_count, motorbike_count]) < 4 THEN 'missing_count' END,
    CASE WHEN NOT list_has_all(['car', 'bus', 'truck', 'motorbike'], types) THEN 'unknown_type' END,
    CASE WHEN types IS NOT NULL AND total_vehicles IS DISTINCT FROM map_total THEN 'wrong_total' END,
    CASE WHEN types IS NOT NULL AND len(detections) IS DISTINCT FROM map_total THEN 'wrong_detections' END
  ] END) AS problem FROM frames)
SELECT * FROM checks WHERE problem IS NOT NULL
"""

OUT_OF_ORDER_MESSAGES_SQL = f"""{WITH_FRAMES},
distances AS (
  SELECT video_id,
         max(frame_number::BIGINT) OVER (PARTITION BY video_id ORDER BY arrived_at, message_id)
           - frame_number AS distance
  FROM frames WHERE video_id IS NOT NULL AND frame_number IS NOT NULL)
SELECT video_id, count(*) AS messages, count(*) FILTER (distance > 0) AS behind, max(distance) AS max_distance
FROM distances GROUP BY video_id
"""

STREAMED_COUNTS_SQL = f"""{WITH_FRAMES}
SELECT video_id, frame_number, capture_time, {COUNT_COLUMNS}, batch_end AS processed_at FROM frames
QUALIFY row_number() OVER (PARTITION BY batch_end, video_id, frame_number ORDER BY arrived_at, message_id) = 1
"""

BATCH_TOTALS_SQL = f"""{WITH_FRAMES}
SELECT batch_end, count(*) AS rows_received, count(DISTINCT [video_id, frame_number::VARCHAR]) AS rows_unique,
       rows_received - rows_unique AS rows_removed, sum(total_vehicles)::BIGINT AS total,
       sum(car_count)::BIGINT AS cars, sum(bus_count)::BIGINT AS buses, sum(truck_count)::BIGINT AS trucks,
       sum(motorbike_count)::BIGINT AS motorbikes
FROM frames GROUP BY batch_end
"""

FIRST_ARRIVALS_SQL = f"""{WITH_FRAMES}
SELECT video_id, frame_number, capture_time, {COUNT_COLUMNS}, message_id FROM frames
WHERE video_id IS NOT NULL AND frame_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, frame_number ORDER BY arrived_at, message_id) = 1
"""

ALL_MESSAGES_SQL = f"{WITH_FRAMES} SELECT message_id, video_id, frame_number, capture_time, {COUNT_COLUMNS} FROM frames"

VIDEO_TOTALS_SQL = f"""{WITH_FRAMES}
SELECT video_id, count(DISTINCT shard = 0)::INTEGER AS sources, count(*) AS messages, {COUNT_SUMS}
FROM frames WHERE video_id IS NOT NULL GROUP BY video_id
"""

MINUTE_TOTALS_SQL = f"""{WITH_FRAMES},
counted AS (
  SELECT *, to_timestamp(floor(epoch(capture_time) / 60) * 60) AS minute_start FROM frames
  WHERE video_id IS NOT NULL AND frame_number IS NOT NULL AND epoch_us(arrived_at) - epoch_us(capture_time) <= 600000000
  QUALIFY row_number() OVER (PARTITION BY video_id, frame_number, minute_start ORDER BY arrived_at, message_id) = 1)
SELECT video_id, minute_start, count(*) AS frames, {COUNT_SUMS} FROM counted GROUP BY video_id, minute_start
"""

LATEST_FRAMES_SQL = f"""{WITH_FRAMES}
SELECT video_id, frame_number, capture_time, {COUNT_COLUMNS}, message_id, frame_base64 FROM frames
WHERE video_id IS NOT NULL AND frame_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY frame_number DESC, arrived_at DESC, message_id DESC) = 1
"""
