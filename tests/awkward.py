"""Small edge-case input tables. All reviews, payloads and files are synthetic, and any corruption is intentional."""

import json
import math
import random
import unicodedata

import numpy as np

from tests.support import START, timestamp_at

NAN, INF = math.nan, math.inf
NO_BREAK, ZERO_WIDTH, LINE_SEPARATOR, BYTE_ORDER_MARK = map(
    chr, (0xA0, 0x200B, 0x2028, 0xFEFF)
)

TOKENS = [
    "<pad>",
    "<unk>",
    "giá",
    "rẻ",
    "giao",
    "chậm",
    "Giá",
    "tốt",
    "10",
    unicodedata.normalize("NFD", "giá"),
]

TEXTS = [
    "giá rẻ",
    "giá rẻ",
    "Giá RẺ!!!",
    unicodedata.normalize("NFD", "giá rẻ"),
    f"{NO_BREAK}\x1c giao\tchậm\x85",
    ZERO_WIDTH,
    f'"tốt", 10/10 \\ 😀\r\nlắm{LINE_SEPARATOR}luôn',
    " ".join(["tốt"] * 63 + ["rẻ", "chậm", "chậm"]),
    "...",
    "{giá} NaN",
    "true",
    " \n",
    "",
    None,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"[]",
    b"17",
    b"null",
    b'{"id": 1',
    b'{"id": 1} {}',
    b'[{"id": 1}]',
    b"{'id': 1}",
]


def encode_y4m(frames: np.ndarray) -> bytes:
    header = f"YUV4MPEG2 W{frames.shape[2]} H{frames.shape[1]} F25:1 Ip A1:1 Cmono\n".encode()
    return header + b"".join(
        b"FRAME\n" + frame.astype(np.uint8).tobytes() for frame in frames
    )


def frame_payload(video, frame_num, offset_seconds=0.0, cars=1, **overrides) -> bytes:
    body = {
        "video_id": video,
        "frame_number": frame_num,
        "timestamp": START.timestamp() + offset_seconds,
        "vehicle_counts": {"car": cars, "bus": 0, "truck": 0, "motorbike": 0},
        "total_vehicles": cars,
        "detections": [{"type": "car", "confidence": 0.5, "bbox": [1, 2.5, 41, 32.5]}]
        * cars,
        "frame_base64": "AAAA",
    }
    return json.dumps(body | overrides).encode()


def make_review_payload(review, review_id=0, escaped=False) -> bytes:
    return json.dumps(
        {"id": review_id, "review": review}, ensure_ascii=escaped
    ).encode()


def make_metrics_json(f1, **aspects) -> str:
    return json.dumps(
        {
            "price": {"accuracy": 0.5, "f1": 0.25},
            **aspects,
            "overall": {"accuracy": 0.5, "f1": f1},
        }
    )


def make_model_row(
    model_id: int,
    saved_offset: float,
    promoted_offset: float | None = None,
    **overrides,
) -> dict:
    rng = np.random.default_rng(model_id)
    shapes = {
        "sentiment_weight": (24, 32),
        "sentiment_bias": 24,
        "mention_weight": (8, 32),
        "mention_bias": 8,
    }
    weights = {
        name: (rng.integers(-64, 65, shape) / 64).tolist()
        for name, shape in shapes.items()
    }
    promoted_at = None if promoted_offset is None else timestamp_at(promoted_offset)
    return {
        "model_id": model_id,
        "saved_at": timestamp_at(saved_offset),
        "promoted_at": promoted_at,
        **weights,
        **overrides,
    }


def make_edge_case_tables() -> dict[str, list]:
    vectors = np.random.default_rng(0).integers(-64, 65, (len(TOKENS), 32)) / 64
    return {
        "video_files": _make_video_files(),
        "video_frames": _make_video_frames(),
        "detector_boxes": _make_detector_boxes(),
        "frame_messages": _make_frame_messages(),
        "vehicle_counts": _make_vehicle_counts(),
        "review_files": _make_review_files(),
        "review_messages": _make_review_messages(),
        "labeled_reviews": _make_labeled_reviews(),
        "sentiment_results": _make_sentiment_results(),
        "token_vectors": [
            (token, 900 - 7 * i, vectors[i].tolist()) for i, token in enumerate(TOKENS)
        ],
        "model_versions": _make_model_versions(),
        "metric_files": _make_metric_files(),
    }


def _make_video_files() -> list:
    frames = np.random.default_rng(1).choice(
        [0, 60, 127, 128, 130, 131, 133, 135, 138, 255], (12, 3, 4)
    )
    valid_video = encode_y4m(frames)
    files = {
        "good": valid_video,
        "copy": valid_video,
        "cut": valid_video[:-1],
        "tail": valid_video + b"FRA",
        "no marker": encode_y4m(frames[:6])
        + b"FRAMX\n"
        + bytes(12)
        + (b"FRAME\n" + bytes(12)) * 5,
        "one pixel": encode_y4m(np.full((5, 1, 1), 130)),
        "bare road": encode_y4m(np.zeros((10, 300, 400))),
        "no frames": encode_y4m(frames[:0]),
        "zero width": b"YUV4MPEG2 W0 H3\nFRAME\n",
        "enormous": b"YUV4MPEG2 W99999999999 H99999999999\nFRAME\n",
        "junk": bytes(range(256)),
        "empty": b"",
    }
    return [(name, START, content) for name, content in files.items()]


def _make_video_frames() -> list:
    frame_times = [
        ("a", 5, 7.5),
        ("a", 5, 3.25),
        ("a", 5, None),
        ("a", 6, 1.0),
        ("a", 10, None),
        ("a", 10, None),
    ]
    frame_times += [
        ("a", 25, 1e300),
        ("A", 5, 2.0),
        ("short", 3, 2.0),
        ("bare", 5, 1.0),
        ("crowd", 5, 1.0),
    ]
    return [
        (video_id, frame_number, 48, 64, epoch)
        for video_id, frame_number, epoch in frame_times
    ]


def _make_detector_boxes() -> list:
    rows = [("a", 5, 1, 2, 0.35, 0.0, 0.0, 2.0, 1.0)] * 3
    rows += [
        ("a", 5, 0, 7, None, None, 1.0, 2.0, None),
        ("a", 5, 2, None, 0.9, 0.0, 0.0, 2.0, 1.0),
        ("a", 5, 3, 0, 0.9, 0.0, 0.0, 2.0, 1.0),
        ("a", 5, 65, 2, NAN, 0.0, 0.0, NAN, 1.0),
        ("a", 5, -63, 2, INF, 0.0, 0.0, INF, 1.0),
        ("a", 6, 0, 2, 0.95, 0.0, 0.0, 1.0, 1.0),
        ("a", 8, 0, 2, 0.1, 0.0, 0.0, 1.0, 1.0),
        ("a", 11, 0, 2, 0.25, 0.0, 0.0, 1.0, 1.0),
        ("a", 25, 0, 3, 0.55, 5.0, 5.0, 5.0, 9.0),
        ("A", 5, 0, 2, 0.7, 0.0, 0.0, 2.0, 1.0),
        ("short", 3, 0, 3, 0.3, 0.0, 0.0, 2.0, 1.0),
        ("unlogged", 2**31 - 1, 2**31 - 1, 7, 0.6, -4.0, -4.0, -1.0, -1.0),
        ("unlogged", 2**31 - 3, 0, 7, 0.6, -4.0, -4.0, -1.0, -1.0),
    ]
    return rows + [
        ("crowd", 5, index, 2, index / 200, 3.0 * index, 0.0, 3.0 * index + 2, 2.0)
        for index in range(200)
    ]


def _make_frame_messages() -> list:
    boxes = [
        {"type": "bus", "bbox": [1, 2]},
        None,
        5,
        {"type": 7, "confidence": "high", "bbox": [1, "2", 3, 4]},
    ]
    messages = [
        (0, frame_payload("a", 10, 0.9)),
        (0, frame_payload("a", 10, cars=2)),
        (9.999999, frame_payload("a", 5)),
        (10, frame_payload("a", 10, cars=3)),
        (70, frame_payload("a", 10, 61, cars=4)),
        (600, frame_payload("b", 5, 0.9)),
        (600.000001, frame_payload("b", 10, 0.9)),
        (90_000, frame_payload("b", 5, cars=5)),
        (20, frame_payload("fast clock", 5, 500_000)),
        (21, frame_payload("a", "15")),
        (22, frame_payload("a", 15.5, timestamp="noon")),
        (23, frame_payload("a", 2**31, total_vehicles=True)),
        (24, frame_payload(17, 5, timestamp=NAN)),
        (25, frame_payload({"name": "a"}, 5, frame_base64=False)),
        (26, frame_payload(None, 5)),
        (
            27,
            frame_payload(
                "c",
                5,
                vehicle_counts={"Car": 1, "bus": None, "truck": "2", "motorbike": 3},
            ),
        ),
        (28, frame_payload("c", 10, vehicle_counts={}, detections=[])),
        (29, frame_payload("c", 15, vehicle_counts=[1], detections={"type": "car"})),
        (
            30,
            frame_payload(
                "c",
                20,
                vehicle_counts={"car": 2**31 - 1, "van": 2**31 - 1},
                detections=boxes,
            ),
        ),
        (31, frame_payload("far", 2**31 - 1, sender="edge")),
        (32, frame_payload("far", -(2**31), timestamp=2**40)),
        (45, b"{}"),
        *((50 + i, payload) for i, payload in enumerate(MALFORMED_PAYLOADS)),
    ]
    return [
        (100 - i, i % 3, timestamp_at(time), payload)
        for i, (time, payload) in enumerate(messages)
    ]


def _make_vehicle_counts() -> list:
    rows = [("a", 5, timestamp_at(1), 1, 0, 0, 0, 1, timestamp_at(10))] * 2
    rows += [
        ("a", 5, None, 0, 0, 0, 0, 0, timestamp_at(5)),
        ("a", 20, timestamp_at(61), None, 1, 0, 0, 9, timestamp_at(70)),
        ("a", 20, timestamp_at(61), 3, 1, 0, 0, 4, timestamp_at(70)),
        (
            "a",
            22,
            timestamp_at(3_600 * 17),
            2**31 - 1,
            0,
            0,
            0,
            2**31 - 1,
            timestamp_at(70.5),
        ),
        ("a", None, timestamp_at(200), 2**31 - 1, 0, 0, 0, 1, timestamp_at(90_000)),
        (
            "a ",
            -5,
            timestamp_at(-86_400 + 5.5 * 3_600),
            1,
            1,
            1,
            1,
            4,
            timestamp_at(80),
        ),
        ("nulls", 15, None, None, None, None, None, None, timestamp_at(80)),
        (None, 5, timestamp_at(3), 1, 2, 3, 4, 10, timestamp_at(90_000)),
        (None, None, None, None, None, None, None, None, timestamp_at(90_000)),
        (None, None, None, None, None, None, None, None, timestamp_at(90_001)),
    ]
    sparse_frames = (0, 5, 310, 315, 320, 325, 635, 645, 10_000, 2**31 - 3)
    return rows + [
        ("sparse", frame_number, timestamp_at(60 * i), 1, 0, 0, 1, 2, timestamp_at(900))
        for i, frame_number in enumerate(sparse_frames)
    ]


def _make_review_files() -> list:
    labels = "Price,Shipping,Outlook,Quality,Size,Shop_Service,General,Others"
    files = {
        "plain.csv": 'stars,text\n5,giá rẻ\n\n4\n3,"NA"\n2,\n1, NA\n5,giá rẻ',
        "quoted.csv": f'{BYTE_ORDER_MARK}"text"\r\n"a ""b"", c\r\n\r\nd\\"\r\n\r\n""\r\n""""\r\n \r\n',
        "first.csv": f"\n\nText,text \ntốt{LINE_SEPARATOR}\x85,chậm\n,\n{BYTE_ORDER_MARK}x,y\n",
        "labeled.csv": f'{BYTE_ORDER_MARK}{labels},"a,\nb",Review\n'
        '1,-1, 2 ,+0.50,1e1,x,"1\n",NaN,,"giao\nchậm"\n"0",1.,.5\n',
        "lower.csv": f"review,{labels}\ntốt,1,1,1,1,1,1,1,1\n",
        "long.csv": 'text\n"' + 'rẻ ""x"",\n' * 30_000 + '"\n',
        "header.csv": f"Review,{labels}",
        "mark.csv": BYTE_ORDER_MARK,
        "empty.csv": "",
    }
    return [(name, START, content.encode()) for name, content in files.items()]


def _make_review_messages() -> list:
    payloads = [
        make_review_payload(text, i, escaped=i % 2 == 0) for i, text in enumerate(TEXTS)
    ]
    payloads += [
        make_review_payload(value, "r-1")
        for value in (NAN, 10, True, ["rẻ"], {"giá": 1})
    ]
    payloads += [b'{"Review": "giao", "id": NaN}', *MALFORMED_PAYLOADS]
    times = [0, 4.999999, 5, 9, 10, 14, 15, 135, 255.000001, 256, 3_599, 3_600, 7_200]
    return [
        (i, timestamp_at(times[i % len(times)]), payload)
        for i, payload in enumerate(payloads)
    ]


def _make_labeled_reviews() -> list:
    rng = random.Random(3)
    labels = [-1.0, -1.9, -0.5, 0.0, 0.0, 1.0, 1.9, 2.0, 2.5, 3.0, -2.0, 1e300]
    rows = [
        (i, "val" if i % 3 == 0 else "train", text, *rng.choices(labels, k=8))
        for i, text in enumerate(TEXTS * 4)
    ]
    rows += [
        (100 + i, "train", "tốt", label, *[0.0] * 7)
        for i, label in enumerate((None, NAN, INF, -INF))
    ]
    return rows + [
        (200, "val", " ", *[None] * 8),
        (201, "007 spare/set", "giao chậm", *[1.0] * 8),
    ]


def _make_sentiment_results() -> list:
    rng = random.Random(4)
    labels = ["POS", "NEU", "NEG", "NEG", "pos", "NEG ", None]
    rows = [(text, "NEG", "POS", *rng.choices(labels, k=6)) for text in TEXTS * 2]
    return rows + rows[:3] + [(None,) * 9]


def _make_model_versions() -> list:
    zeros = [[0.0] * 32] * 24
    return [
        make_model_row(
            1, -90, 10, sentiment_weight=zeros, sentiment_bias=[0.0, 1.0, 1.0] * 8
        ),
        make_model_row(2, -80, 15, mention_weight=None),
        make_model_row(3, -70, 15, mention_bias=[NAN] * 8),
        make_model_row(5, -60, 200),
        make_model_row(4, -50, 3_600),
        make_model_row(6, -40, 5_000, sentiment_bias=[INF] * 24),
        make_model_row(7, -30),
        make_model_row(8, -30),
        make_model_row(9, -20, sentiment_weight=zeros[:23] + [[0.0] * 31]),
        make_model_row(10, -20, sentiment_weight=zeros[:23] + [None]),
        make_model_row(11, -20, sentiment_bias=[None] * 24),
        make_model_row(12, -20, sentiment_weight=[], sentiment_bias=[]),
    ]


def _make_metric_files() -> list:
    valid_json = make_metrics_json(0.5)
    cycles = [
        (
            "north",
            30,
            valid_json,
            make_metrics_json(0.6, size={"f1": "high", "accuracy": 1}),
        ),
        ("north", 20, None, make_metrics_json(0.1)),
        ("north", 20, valid_json, make_metrics_json(1, Price={"f1": 0.5}, note=3)),
        ("north", 40, valid_json, valid_json),
        ("north", 50, valid_json, make_metrics_json(0.4)),
        ("south", -86_400 + 5.75 * 3_600, valid_json, make_metrics_json(0.7)),
        ("south", 0, None, make_metrics_json(0)),
        ("south", 1, valid_json, None),
        ("south", 2, valid_json[:-1], make_metrics_json(0.9)),
        ("south", 3, valid_json, make_metrics_json(NAN)),
        ("south", 4, valid_json, make_metrics_json("0.9")),
        ("west", 5, "", valid_json),
        ("west", 6, "{}", valid_json + valid_json),
    ]
    return [
        (90 - i, name, timestamp_at(time), i % 4 + 1, *files)
        for i, (name, time, *files) in enumerate(cycles)
    ]
