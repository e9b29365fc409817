"""Random low-cardinality input tables that exercise many combinations of ties, duplicates and invalid values.

All rows are synthetic, and the payloads are intentionally corrupted.
"""

import json
import random

from tests.awkward import INF, NAN, TOKENS, ZERO_WIDTH, make_edge_case_tables
from tests.support import START, timestamp_at

# Names that differ only in case or whitespace, plus two whose UTF-16 order differs from their code point order.
NAMES = ["a", "A", "a ", "", "😀", "\N{REPLACEMENT CHARACTER}", "hot", "hot", "hot"]
MISTYPED_VALUES = [None, "x", "7", 7, 1.5, 2**40, NAN, True, [], [1], {}, {"a": 1}]


class RandomDataGenerator(random.Random):
    def or_null(self, value, null_probability: float = 0.12):
        return None if self.random() < null_probability else value

    def name(self) -> str:
        return self.choice(NAMES)

    def time(self):
        wide_offset = self.randrange(100_000) + self.choice([0, 0.5, 0.999999])
        return timestamp_at(
            self.choice([5 * self.randrange(-20, 40), self.randrange(700), wide_offset])
        )

    def text(self) -> str | None:
        words = self.choices([*TOKENS, "xx", "ĐẸP"], k=self.choice([0, 1, 2, 5, 90]))
        return self.or_null(
            "".join(
                word + self.choice([" ", "", ", ", "\n", ZERO_WIDTH]) for word in words
            ),
            0.05,
        )

    def fields(self, **values) -> dict:
        """Shuffle the fields, occasionally dropping one or replacing its value with one of the wrong type."""
        names = [
            name
            for name in self.sample(list(values), len(values))
            if self.random() > 0.04
        ]
        return {
            name: self.choice(MISTYPED_VALUES) if self.random() < 0.08 else values[name]
            for name in names
        }

    def document(self, **values) -> str | None:
        text = json.dumps(
            self.fields(**values),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        split_pos = self.randrange(len(text))
        return self.choices(
            [
                text,
                None,
                text[:split_pos],
                text[split_pos:],
                text + self.choice("}],1"),
            ],
            [88, 2, 5, 3, 2],
        )[0]

    def payload(self, **values) -> bytes | None:
        text = self.document(**values)
        return None if text is None else text.encode()

    def frame_payload(self) -> bytes | None:
        bboxes = (
            self.choices([1, 2.5, 3, 4, 5, 6, None, "1"], k=self.choice([3, 4, 4, 5]))
            for _ in range(2)
        )
        detections = [
            self.fields(type="car", confidence=self.random(), bbox=bbox)
            for bbox in bboxes
        ]
        extra_fields = self.choice([{}, {}, {"Car": 1}])
        return self.payload(
            video_id=self.name(),
            frame_number=5 * self.randrange(12),
            timestamp=START.timestamp()
            + self.randrange(-100, 200)
            + self.choice([0, 0.9]),
            vehicle_counts=self.fields(
                car=self.randrange(2),
                bus=0,
                truck=0,
                motorbike=self.randrange(2),
                **extra_fields,
            ),
            total_vehicles=self.randrange(3),
            detections=detections[: self.randrange(3)],
            frame_base64=self.choice(["AA", "", "[x"]),
        )

    def metrics(self) -> str | None:
        names = ("price", "size", "overall", "Overall")
        return self.document(
            **{
                name: self.fields(accuracy=self.random(), f1=self.randrange(6) / 5)
                for name in names
            }
        )

    def stored_counts(self) -> tuple:
        frame_number = self.choice(
            [self.randrange(-10, 40), 5 * self.randrange(200), 5 * self.randrange(8)]
        )
        counts = (self.randrange(-1, 3) for _ in range(5))
        return (
            *map(self.or_null, (self.name(), frame_number, self.time(), *counts)),
            self.time(),
        )

    def boxes(self, count: int) -> list[tuple]:
        boxes = {}
        for _ in range(count):
            key = (
                self.name(),
                self.randrange(1, 40),
                self.choice([self.randrange(6), self.randrange(-70, 200)]),
            )
            confidence = self.choice(
                [self.randrange(101) / 100, self.random(), NAN, -INF]
            )
            boxes[key] = tuple(
                map(self.or_null, (self.randrange(9), confidence, 0.0, 1.0, 2.0, 3.0))
            )
        return [
            key + box
            for key, box in boxes.items()
            for _ in range(self.choice([1, 1, 3]))
        ]


def make_random_tables(seed: int = 1, num_rows: int = 800) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    ids = rng.sample(range(-num_rows, num_rows), num_rows)
    raw_labels = [-1.0, -1.2, 0.0, 0.0, 1.0, 2.0, 2.9, 7.0]
    stored_labels = ["POS", "NEG", "NEU", "neg", None]
    return make_edge_case_tables() | {
        "video_frames": [
            (rng.name(), rng.randrange(1, 35), 4, 4, rng.choice([1.5, -3.0, NAN, None]))
            for _ in ids
        ],
        "detector_boxes": rng.boxes(2 * num_rows),
        "vehicle_counts": rng.choices(
            [rng.stored_counts() for _ in ids], k=2 * num_rows
        ),
        "frame_messages": [
            (key, rng.randrange(3), rng.time(), rng.frame_payload()) for key in ids
        ],
        "review_messages": [
            (key, rng.time(), rng.payload(id=key, review=rng.text())) for key in ids
        ],
        "labeled_reviews": [
            (
                key,
                rng.choice(["train", "val"]),
                rng.text(),
                *rng.choices(raw_labels * 9 + [None], k=8),
            )
            for key in ids
        ],
        "sentiment_results": [
            (rng.text(), *rng.choices(stored_labels, k=8)) for _ in ids
        ],
        "metric_files": [
            (key, rng.name(), rng.time(), 1, rng.metrics(), rng.metrics())
            for key in ids
        ],
    }
