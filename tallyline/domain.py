"""Domain constants and defaults shared by all jobs."""

# Review aspects, in the same order as the label columns and model outputs.
ASPECTS = (
    "price",
    "shipping",
    "outlook",
    "quality",
    "size",
    "shop_service",
    "general",
    "others",
)

# Key for metrics aggregated across all aspects.
OVERALL = "overall"

# Sentiment names, indexed by class ID.
SENTIMENTS = ("NEG", "NEU", "POS")

# Maps annotation labels to class IDs. Unknown labels are treated as neutral.
LABEL_CLASSES = {-1: 0, 0: 1, 1: 2, 2: 2}
NEUTRAL_CLASS = 1

# Maps the detector's COCO class IDs to vehicle types.
VEHICLE_CLASSES = {2: "car", 3: "motorbike", 5: "bus", 7: "truck"}

# Maps vehicle types to chart labels, in the same order as the count columns.
VEHICLE_TYPES = {
    "car": "Cars",
    "bus": "Buses",
    "truck": "Trucks",
    "motorbike": "Motorbikes",
}

TYPE_COUNT_COLUMNS = tuple(f"{vehicle}_count" for vehicle in VEHICLE_TYPES)
ALL_COUNT_COLUMNS = (*TYPE_COUNT_COLUMNS, "total_vehicles")

FRAME_KEY = ("video_id", "frame_number")
ARRIVAL_ORDER = ("arrived_at", "message_id")

# Sample every fifth frame of a video.
FRAME_STEP = 5

# Maximum gap, in frames, between consecutive detections of a tracked vehicle.
MAX_FRAME_GAP = 2

# Local time at the deployment sites is UTC+7.
LOCAL_UTC_OFFSET_HOURS = 7

# The text model encodes up to 64 tokens as a 32-dimensional feature vector.
MAX_TOKENS = 64
FEATURE_WIDTH = 32

# Each retraining cycle samples 10% of the training set.
SAMPLE_RATE = 0.1
SEED = 42

# Outcomes of comparing a candidate with the production model.
PROMOTED = "UPDATED"
NOT_PROMOTED = "SKIPPED_WORSE"
