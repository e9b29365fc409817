"""Explicit schemas for the input tables, message payloads and main result tables.

Schemas are never inferred: an explicit schema avoids an extra scan and also works for empty tables.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyline.domain import ALL_COUNT_COLUMNS, ASPECTS

BINARY = BinaryType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
VECTOR = ArrayType(DOUBLE)
MATRIX = ArrayType(VECTOR)


def make_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating ``base_schemas`` and appending ``fields`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


MESSAGES = make_schema(message_id=LONG, shard=INT, arrived_at=TIMESTAMP, payload=BINARY)

VIDEO_FILES = make_schema(video_id=STRING, modified_at=TIMESTAMP, file_bytes=BINARY)
FRAME_ID = make_schema(video_id=STRING, frame_number=INT)
DECODED_FRAMES = make_schema(FRAME_ID, height=INT, width=INT, pixels=BINARY)
VIDEO_FRAMES = make_schema(FRAME_ID, height=INT, width=INT, detected_epoch=DOUBLE)
BOX = make_schema(
    class_id=INT, confidence=DOUBLE, x1=DOUBLE, y1=DOUBLE, x2=DOUBLE, y2=DOUBLE
)
DETECTOR_BOXES = make_schema(FRAME_ID, make_schema(box_index=INT), BOX)
FRAME_PAYLOAD = make_schema(
    FRAME_ID,
    timestamp=DOUBLE,
    vehicle_counts=MapType(STRING, INT),
    total_vehicles=INT,
    detections=ArrayType(make_schema(type=STRING, confidence=DOUBLE, bbox=VECTOR)),
    frame_base64=STRING,
)
FRAME_COUNTS = make_schema(
    FRAME_ID, capture_time=TIMESTAMP, **dict.fromkeys(ALL_COUNT_COLUMNS, INT)
)
VEHICLE_COUNTS = make_schema(FRAME_COUNTS, processed_at=TIMESTAMP)
COUNT_SUMS = make_schema(**dict.fromkeys(ALL_COUNT_COLUMNS, LONG))

REVIEW_FILES = make_schema(file_name=STRING, modified_at=TIMESTAMP, file_bytes=BINARY)
REVIEW_PAYLOAD = make_schema(id=STRING, review=STRING)
RAW_LABELS = make_schema(**dict.fromkeys(ASPECTS, DOUBLE))
LABELED_REVIEWS = make_schema(
    make_schema(review_id=LONG, dataset=STRING, review=STRING), RAW_LABELS
)
SAMPLES = make_schema(text=STRING, **dict.fromkeys(ASPECTS, INT))
SENTIMENT_RESULTS = make_schema(text=STRING, **dict.fromkeys(ASPECTS, STRING))
SCORED_REVIEWS = make_schema(
    make_schema(message_id=LONG, model_id=LONG), SENTIMENT_RESULTS
)

TOKEN_VECTORS = make_schema(token=STRING, token_id=LONG, embedding=VECTOR)
MODEL_VERSIONS = make_schema(
    model_id=LONG,
    saved_at=TIMESTAMP,
    promoted_at=TIMESTAMP,
    sentiment_weight=MATRIX,
    sentiment_bias=VECTOR,
    mention_weight=MATRIX,
    mention_bias=VECTOR,
)
METRICS_BY_ASPECT = MapType(STRING, make_schema(accuracy=DOUBLE, f1=DOUBLE))
CYCLE = make_schema(
    cycle_id=LONG, deployment=STRING, compared_at=TIMESTAMP, model_id=LONG
)
METRIC_FILES = make_schema(CYCLE, old_metrics=STRING, new_metrics=STRING)

INPUT_TABLES = {
    "video_files": VIDEO_FILES,
    "video_frames": VIDEO_FRAMES,
    "detector_boxes": DETECTOR_BOXES,
    "frame_messages": MESSAGES,
    "vehicle_counts": VEHICLE_COUNTS,
    "review_files": REVIEW_FILES,
    "review_messages": select_fields(MESSAGES, "message_id", "arrived_at", "payload"),
    "labeled_reviews": LABELED_REVIEWS,
    "sentiment_results": SENTIMENT_RESULTS,
    "token_vectors": TOKEN_VECTORS,
    "model_versions": MODEL_VERSIONS,
    "metric_files": METRIC_FILES,
}
