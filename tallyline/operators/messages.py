"""Build, parse and validate frame and review messages. Operators are stateless and support streaming unless noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyline.domain import ARRIVAL_ORDER, FRAME_KEY, VEHICLE_TYPES
from tallyline.execution import materialize
from tallyline.functions.payloads import encode_json, sum_map_values, parse_json
from tallyline.functions.text import text_or_empty
from tallyline.functions.times import epoch_to_timestamp
from tallyline.operators.ordering import aggregate_preceding
from tallyline.schemas import (
    DOUBLE,
    FRAME_ID,
    FRAME_PAYLOAD,
    INT,
    REVIEW_PAYLOAD,
    STRING,
    make_schema,
    select_fields,
)

# Each schema lists only the fields its reader needs, since the parser skips the rest without deserializing them.
_COUNT_FIELDS = make_schema(
    FRAME_ID,
    timestamp=DOUBLE,
    vehicle_counts=make_schema(**dict.fromkeys(VEHICLE_TYPES, INT)),
    total_vehicles=INT,
)
_SUMMARY_FIELDS = make_schema(
    select_fields(
        FRAME_PAYLOAD, *FRAME_KEY, "timestamp", "vehicle_counts", "total_vehicles"
    ),
    detections=ArrayType(make_schema()),
)


def has_frame_key() -> Column:
    return F.expr("video_id IS NOT NULL AND frame_number IS NOT NULL")


def parse_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON payload into ``body`` using ``schema``; ``body`` is null if the payload is malformed."""
    return parse_json(messages, "payload", schema, "body")


def to_frame_messages(frames: DataFrame, timestamp: Column) -> DataFrame:
    """Serialize each frame with its counts, ``detections`` and optional ``frame_base64`` into a JSON ``payload``."""
    counts = F.expr(
        "map({})".format(
            ", ".join(f"'{vehicle}', {vehicle}_count" for vehicle in VEHICLE_TYPES)
        )
    )
    image = (
        F.col("frame_base64")
        if "frame_base64" in frames.columns
        else F.lit(None).cast("string")
    )
    body = F.struct(
        *FRAME_KEY,
        timestamp.alias("timestamp"),
        counts.alias("vehicle_counts"),
        "total_vehicles",
        "detections",
        image.alias("frame_base64"),
    )
    return frames.withColumn("payload", encode_json(body))


def flatten_counts(messages: DataFrame, with_image: bool = False) -> DataFrame:
    """Add the frame key, capture time and five count columns, matching the counts table schema.

    A vehicle type missing from the message gets a null count, not 0. The total is not validated.
    """
    image_field = {"frame_base64": STRING} if with_image else {}
    return parse_payload(messages, make_schema(_COUNT_FIELDS, **image_field)).select(
        *messages.columns,
        "body.video_id",
        "body.frame_number",
        epoch_to_timestamp(F.col("body.timestamp")).alias("capture_time"),
        *(
            F.expr(f"body.vehicle_counts.{vehicle} AS {vehicle}_count")
            for vehicle in VEHICLE_TYPES
        ),
        *(f"body.{name}" for name in ("total_vehicles", *image_field)),
    )


def summarize_frames(messages: DataFrame) -> DataFrame:
    """Return each frame message's typed fields, the sum of its vehicle counts and its number of detections."""
    return parse_payload(
        messages, make_schema(_SUMMARY_FIELDS, frame_base64=STRING)
    ).select(
        "message_id",
        F.isnotnull("body").alias("readable"),
        "body.video_id",
        "body.frame_number",
        F.col("body.timestamp").alias("epoch_seconds"),
        "body.total_vehicles",
        sum_map_values(F.col("body.vehicle_counts")).alias("map_total"),
        F.array_size("body.detections").alias("detection_count"),
        "body.frame_base64",
    )


def explode_detections(messages: DataFrame) -> DataFrame:
    """Return one row per detection. Coordinates are null unless the bounding box has exactly four numbers."""
    detections = parse_payload(
        messages, select_fields(FRAME_PAYLOAD, *FRAME_KEY, "detections")
    ).select(
        "message_id",
        "body.video_id",
        "body.frame_number",
        F.posexplode("body.detections").alias("position", "entry"),
    )
    valid_bbox = "array_size(entry.bbox) = 4 AND " + " AND ".join(
        f"entry.bbox[{i}] IS NOT NULL" for i in range(4)
    )
    return detections.selectExpr(
        "message_id",
        "position",
        *FRAME_KEY,
        "entry.type AS vehicle_type",
        "entry.confidence",
        *(
            f"IF({valid_bbox}, entry.bbox[{i}], NULL) AS {coord}"
            for i, coord in enumerate(("x1", "y1", "x2", "y2"))
        ),
    )


def validate_frame_messages(messages: DataFrame) -> DataFrame:
    """Add ``problems``: the names of the validation rules each frame message fails, empty if it is valid."""
    known_types = ", ".join(f"'{vehicle}'" for vehicle in VEHICLE_TYPES)
    rules = {
        "no_key": "body.video_id IS NULL OR body.frame_number IS NULL",
        "no_time": "body.timestamp IS NULL",
        "missing_count": " OR ".join(
            f"body.vehicle_counts['{vehicle}'] IS NULL" for vehicle in VEHICLE_TYPES
        ),
        "unknown_type": f"exists(map_keys(body.vehicle_counts), name -> name NOT IN ({known_types}))",
        "wrong_total": "counted IS NOT NULL AND NOT (counted <=> body.total_vehicles)",
        "wrong_detections": "counted IS NOT NULL AND NOT (counted <=> array_size(body.detections))",
    }
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    problems = F.expr(
        f"IF(body IS NULL, array('unreadable'), array_compact(array({checks_sql})))"
    )
    parsed = parse_payload(messages, _SUMMARY_FIELDS).withColumn(
        "counted", sum_map_values(F.col("body.vehicle_counts"))
    )
    return parsed.select(*messages.columns, problems.alias("problems"))


def summarize_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Count each video's total and out-of-order messages, and find the maximum lag in frames. Batch only."""
    frames = (
        parse_payload(messages, FRAME_ID)
        .select("body.*", *ARRIVAL_ORDER)
        .filter(has_frame_key())
    )
    frames = materialize(frames, "arrivals")
    with_running_max = aggregate_preceding(
        frames, ["video_id"], ARRIVAL_ORDER, "max", F.col("frame_number"), "highest"
    )
    lag = F.expr("greatest(CAST(highest AS BIGINT) - frame_number, 0)")
    return with_running_max.groupBy("video_id").agg(
        F.count("*").alias("messages"),
        F.count_if(lag > 0).alias("behind"),
        F.max(lag).alias("max_distance"),
    )


def to_review_messages(reviews: DataFrame) -> DataFrame:
    """Serialize ``id`` and ``review`` into a JSON ``payload`` column."""
    return reviews.withColumn("payload", encode_json(F.struct("id", "review")))


def parse_reviews(messages: DataFrame) -> DataFrame:
    """Add ``readable``, ``id`` and ``text``. Messages without a usable review are kept, with empty text."""
    return parse_payload(messages, REVIEW_PAYLOAD).select(
        *messages.columns,
        F.isnotnull("body").alias("readable"),
        "body.id",
        text_or_empty(F.col("body.review")).alias("text"),
    )
