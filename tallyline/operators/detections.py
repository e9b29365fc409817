"""Aggregate detector bounding boxes into per-frame vehicle detections and counts.

A box is keyed by its frame and ``box_index``; duplicate boxes are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.domain import (
    FRAME_KEY,
    FRAME_STEP,
    TYPE_COUNT_COLUMNS,
    VEHICLE_CLASSES,
    VEHICLE_TYPES,
)
from tallyline.functions.numbers import all_finite

THRESHOLD_PERCENTS = tuple(range(25, 100, 5))
COMPARED_FRAME_STEPS = (1, 5, 10, 25)

_IN_BITMASK_RANGE = "box_index >= 0 AND box_index < 64"
_CLASS_ID_BY_VEHICLE = {
    vehicle: class_id for class_id, vehicle in VEHICLE_CLASSES.items()
}


def vehicle_type(class_id: Column) -> Column:
    """Map a detector class ID to its vehicle type, or null for non-vehicle classes."""
    return F.expr(
        "map({})".format(
            ", ".join(f"{key}, '{name}'" for key, name in VEHICLE_CLASSES.items())
        )
    )[class_id]


def sample_frames(rows: DataFrame, every: int = FRAME_STEP) -> DataFrame:
    """Keep the rows of every nth frame, preserving the original frame numbers."""
    return rows.filter(F.col("frame_number") % every == 0)


def filter_vehicles(boxes: DataFrame) -> DataFrame:
    """Filter to vehicle boxes, regardless of confidence, and add ``vehicle_type``."""
    class_id = F.col("class_id")
    return boxes.filter(class_id.isin(*VEHICLE_CLASSES)).withColumn(
        "vehicle_type", vehicle_type(class_id)
    )


def count_per_frame(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return per-type and total vehicle counts for each distinct frame.

    Frames with no vehicles get zero counts. Boxes with no matching frame are ignored.
    """

    def count_by_type(vehicle: str) -> Column:
        type_filter = f"class_id = {_CLASS_ID_BY_VEHICLE[vehicle]}"
        count_sql = f"{_bitmask_count_sql(type_filter)} + count_if({type_filter} AND NOT ({_IN_BITMASK_RANGE}))"
        return F.expr(f"CAST({count_sql} AS INT) AS {vehicle}_count")

    vehicles = filter_vehicles(boxes).select(*FRAME_KEY, "box_index", "class_id")
    countable = vehicles.filter(_IN_BITMASK_RANGE).unionByName(
        _get_overflow_boxes(vehicles)
    )
    return _with_total(
        _aggregate_per_frame(
            frames.select(*FRAME_KEY), countable, *map(count_by_type, VEHICLE_TYPES)
        )
    )


def collect_detections(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each distinct frame with its earliest ``detected_epoch`` and its vehicles ordered by ``box_index``."""
    box = F.struct("box_index", "class_id", "confidence", "x1", "y1", "x2", "y2")
    per_frame = _aggregate_per_frame(
        frames.select(*FRAME_KEY, "detected_epoch"),
        filter_vehicles(boxes).select(*FRAME_KEY, box.alias("box")),
        F.min("detected_epoch").alias("detected_epoch"),
        F.sort_array(F.collect_set("box")).alias("boxes"),
    )
    return per_frame.select(
        *FRAME_KEY,
        "detected_epoch",
        vehicle_detections(F.col("boxes")).alias("detections"),
    )


def vehicle_detections(boxes: Column) -> Column:
    """Filter an array of boxes to vehicles and convert them to the detection structs used in frame messages."""

    def to_detection(box: Column) -> Column:
        bbox = F.array(box.x1, box.y1, box.x2, box.y2)
        type_name = vehicle_type(box.class_id)
        return F.struct(
            type_name.alias("type"),
            box.confidence.alias("confidence"),
            bbox.alias("bbox"),
        )

    return F.transform(
        F.filter(boxes, lambda box: box.class_id.isin(*VEHICLE_CLASSES)), to_detection
    )


def count_detections(frames: DataFrame) -> DataFrame:
    """Add per-type and total vehicle counts from each frame's ``detections`` array, without a shuffle."""
    counts = {
        f"{vehicle}_count": F.expr(
            f"array_size(filter(detections, entry -> entry.type = '{vehicle}'))"
        )
        for vehicle in VEHICLE_TYPES
    }
    return _with_total(frames.withColumns(counts))


def sweep_thresholds(
    boxes: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Return the box count, frame count and share of boxes retained per vehicle type and confidence threshold."""
    # Spark orders NaN above every number, so convert it to null to keep it from passing any threshold.
    score = F.nanvl("confidence", F.lit(None)).alias("score")
    vehicles = filter_vehicles(boxes).select(*FRAME_KEY, "box_index", "class_id", score)
    comparisons = {pct: f">= {pct / 100!r}D" for pct in percents}
    filters = {
        "seen": "true",
        **{f"boxes_{pct}": f"score {cond}" for pct, cond in comparisons.items()},
    }
    per_frame = vehicles.groupBy("class_id", *FRAME_KEY).agg(
        F.max("score").alias("best"),
        *(
            F.expr(f"{_bitmask_count_sql(cond)} AS {name}")
            for name, cond in filters.items()
        ),
    )
    overflow = _get_overflow_boxes(vehicles).selectExpr(
        "class_id", *(f"int({cond}) AS {name}" for name, cond in filters.items())
    )
    all_classes = boxes.sparkSession.sql(
        f"SELECT explode(array{tuple(VEHICLE_CLASSES)}) AS class_id"
    )
    structs_sql = ", ".join(
        f"struct({pct} AS threshold_percent, coalesce(sum(boxes_{pct}), 0) AS boxes, count_if(best {cond}) AS frames)"
        for pct, cond in comparisons.items()
    )
    return (
        per_frame.unionByName(overflow, allowMissingColumns=True)
        .unionByName(all_classes, allowMissingColumns=True)
        .groupBy("class_id")
        .agg(F.expr("sum(seen) AS seen"), F.expr(f"array({structs_sql}) AS cells"))
        .select(
            vehicle_type(F.col("class_id")).alias("vehicle_type"),
            F.inline("cells"),
            "seen",
        )
        .withColumn("kept_share", F.try_divide("boxes", "seen"))
        .drop("seen")
    )


def compare_frame_steps(
    frame_counts: DataFrame, frame_steps: Sequence[int] = COMPARED_FRAME_STEPS
) -> DataFrame:
    """Compute mean vehicles per sampled frame and its ratio to the all-frames mean, per video and frame step."""
    structs_sql = ", ".join(
        f"struct({step} AS frame_step, count_if(frame_number % {step} = 0) AS frames,"
        f" sum(IF(frame_number % {step} = 0, total_vehicles, 0)) AS vehicles)"
        for step in frame_steps
    )
    return (
        frame_counts.groupBy("video_id")
        .agg(
            F.expr("sum(total_vehicles) / count(*) AS overall"),
            F.expr(f"array({structs_sql}) AS cells"),
        )
        .select("video_id", F.inline("cells"), "overall")
        .withColumn("vehicles_per_frame", F.try_divide("vehicles", "frames"))
        .withColumn("ratio_to_all", F.try_divide("vehicles_per_frame", "overall"))
        .drop("overall")
    )


def compute_confidence_quantiles(boxes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the box count and approximate p05, p50 and p95 confidence per video and vehicle type.

    The quantiles have a relative rank error of 1/accuracy.
    """
    valid_boxes = filter_vehicles(boxes).filter(all_finite("confidence"))
    quantiles = F.percentile_approx("confidence", [0.05, 0.5, 0.95], accuracy)
    return (
        valid_boxes.select(*FRAME_KEY, "box_index", "class_id", "confidence")
        .distinct()
        .groupBy("video_id", "class_id")
        .agg(F.count("*").alias("boxes"), quantiles.alias("q"))
        .withColumn("vehicle_type", vehicle_type(F.col("class_id")))
        .selectExpr(
            "video_id",
            "vehicle_type",
            "boxes",
            "q[0] AS p05",
            "q[1] AS p50",
            "q[2] AS p95",
        )
    )


def _bitmask_count_sql(condition: str) -> str:
    """Build a SQL aggregate that counts how many of a frame's first 64 boxes match ``condition``.

    Each box sets one bit in a bitmask, so the bitwise OR deduplicates boxes before the shuffle.
    """
    return f"bit_count(bit_or(IF({_IN_BITMASK_RANGE} AND {condition}, shiftleft(1L, box_index), 0L)))"


def _get_overflow_boxes(boxes: DataFrame) -> DataFrame:
    """Return the distinct boxes outside the range covered by ``_bitmask_count_sql``.

    These are rare, so the scan skips nearly all of the table.
    """
    return boxes.filter(f"NOT ({_IN_BITMASK_RANGE})").distinct()


def _aggregate_per_frame(
    frames: DataFrame, details: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate frames with their detail rows. One shuffle of the union replaces a distinct, a groupBy and a join."""
    combined = frames.withColumn("logged", F.lit(True)).unionByName(
        details, allowMissingColumns=True
    )
    return (
        combined.groupBy(*FRAME_KEY)
        .agg(F.max("logged").alias("logged"), *aggregates)
        .filter("logged")
        .drop("logged")
    )


def _with_total(frames: DataFrame) -> DataFrame:
    return frames.withColumn("total_vehicles", F.expr(" + ".join(TYPE_COUNT_COLUMNS)))
