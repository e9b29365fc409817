"""Expected results of the queries over detector frames and bounding boxes, expressed in DuckDB SQL."""

from tallyline.plans.frames_sql import COUNT_SUMS

WITH_VEHICLES = """
WITH vehicles AS (
  SELECT DISTINCT *, MAP {2: 'car', 3: 'motorbike', 5: 'bus', 7: 'truck'}[class_id] AS vehicle_type
  FROM detector_boxes WHERE class_id IN (2, 3, 5, 7)),
frames AS (SELECT video_id, frame_number, min(detected_epoch) AS detected_epoch FROM video_frames GROUP BY ALL)
"""

VEHICLES_PER_FRAME_SQL = f"""{WITH_VEHICLES}
SELECT video_id, frame_number,
       (count(*) FILTER (class_id = 2))::INTEGER AS car_count,
       (count(*) FILTER (class_id = 5))::INTEGER AS bus_count,
       (count(*) FILTER (class_id = 7))::INTEGER AS truck_count,
       (count(*) FILTER (class_id = 3))::INTEGER AS motorbike_count,
       count(class_id)::INTEGER AS total_vehicles
FROM frames LEFT JOIN vehicles USING (video_id, frame_number) GROUP BY video_id, frame_number
"""

SAMPLED_VIDEO_STATS_SQL = f"""
SELECT video_id, {COUNT_SUMS}, count(*) AS frames_processed
FROM ({VEHICLES_PER_FRAME_SQL}) WHERE frame_number % 5 = 0 GROUP BY video_id
"""

FRAME_DETECTIONS_SQL = f"""{WITH_VEHICLES},
lists AS (
  SELECT video_id, frame_number,
         list(struct_pack(type := vehicle_type, confidence, bbox := [x1, y1, x2, y2]) ORDER BY box_index) AS found
  FROM vehicles GROUP BY video_id, frame_number)
SELECT video_id, frame_number, detected_epoch, coalesce(found, []) AS detections
FROM frames LEFT JOIN lists USING (video_id, frame_number) WHERE frame_number % 5 = 0
"""

THRESHOLD_SWEEP_SQL = f"""{WITH_VEHICLES},
cells AS (
  SELECT vehicle_type, unnest(range(25, 100, 5))::INTEGER AS threshold_percent
  FROM (SELECT unnest(['car', 'motorbike', 'bus', 'truck']) AS vehicle_type)),
judged AS (
  SELECT *, confidence >= threshold_percent / 100 AND NOT isnan(confidence) AS kept
  FROM cells LEFT JOIN vehicles USING (vehicle_type))
SELECT vehicle_type, threshold_percent, count(*) FILTER (kept) AS boxes,
       count(DISTINCT (video_id, frame_number)) FILTER (kept) AS frames,
       boxes / nullif(count(class_id), 0) AS kept_share
FROM judged GROUP BY vehicle_type, threshold_percent
"""

FRAME_STEPS_SQL = f"""
WITH steps AS (
  SELECT video_id, frame_step, count(*) FILTER (frame_number % frame_step = 0) AS frames,
         coalesce(sum(total_vehicles) FILTER (frame_number % frame_step = 0), 0)::BIGINT AS vehicles,
         vehicles / nullif(frames, 0) AS vehicles_per_frame
  FROM (SELECT *, unnest([1, 5, 10, 25]) AS frame_step FROM ({VEHICLES_PER_FRAME_SQL})) GROUP BY video_id, frame_step)
SELECT *, vehicles_per_frame
          / nullif(first(vehicles_per_frame) OVER (PARTITION BY video_id ORDER BY frame_step), 0) AS ratio_to_all
FROM steps
"""
