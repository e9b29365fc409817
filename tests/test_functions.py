import base64
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tallyline.domain import ASPECTS
from tallyline.functions.numbers import argmax, cross_entropy, decode_label, softmax
from tallyline.functions.payloads import encode_base64, parse_json
from tallyline.functions.text import WHITESPACE
from tallyline.functions.times import epoch_to_timestamp, format_version_name
from tallyline.operators.metrics import align_predictions, classification_metrics
from tallyline.operators.reviews import label_vector
from tallyline.schemas import DOUBLE, INT, LONG, STRING, VECTOR, make_schema
from tests.support import START, assert_rows, timestamp_at, make_df, collect_tuples

# Synthetic payloads, most deliberately malformed, mapped to their expected non-null fields (None if rejected).
PAYLOADS = {
    ' {"whole": 1, "other": [NaN]}\n': {"whole": 1},
    '{"Whole": 1}': {},
    '{"text": "a \\" NaN", "real": NaN, "whole": 3}': {"whole": 3, "text": 'a " NaN'},
    '{"whole": "5", "text": true, "real": "1.5"}': {},
    '{"whole": 5.5, "text": 5, "real": 1e3}': {"text": "5", "real": 1000.0},
    '{"whole": 99999999999, "real": "NaN", "text": {"a": 1}}': {},
    '{"text": "{x}", "list": [1, "a", NaN]}': {
        "text": "{x}",
        "list": [1.0, None, None],
    },
    '{"counts": {"x": 1, "y": "b"}, "list": {"a": 1}}': {
        "counts": [("x", 1), ("y", None)]
    },
    '{"text": 5.0}': {"text": "5.0"},
    '{"text": 5.0, "whole": "x"}': {"text": "5.0"},
    '{"text": -1.50e3, "real": -0.25}': {"text": "-1.50e3", "real": -0.25},
    '{"text": "1.50", "whole": -7}': {"text": "1.50", "whole": -7},
    '{"whole": 1}],"x":[1': None,
    '{"whole": 1}]},"parts":{"x":[{"whole": 2}': None,
    '{"whole": NaN}],"x":[1': None,
    '{"whole": NaN, 1: 2}': None,
    '{"whole": 01}': None,
    '{"whole": 1} x': None,
    '{"whole": 1},{"whole": 2}': None,
    '{"whole": tru, "text": "x"}': None,
    '{"whole": 1,}': None,
    '{"real": Infinity}': None,
    '""': None,
}


def test_parse_json_nulls_invalid_fields_and_requires_single_complete_object(spark):
    schema = make_schema(
        whole=INT, text=STRING, real=DOUBLE, list=VECTOR, counts=MapType(STRING, INT)
    )
    payloads = make_df(
        spark, make_schema(payload=STRING), [(payload,) for payload in PAYLOADS]
    )
    for payload, body in collect_tuples(
        parse_json(payloads, "payload", schema, "body")
    ):
        assert (
            body and {name: value for name, value in body.items() if value is not None}
        ) == PAYLOADS[payload]


def test_whitespace_matches_python_isspace():
    assert WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@pytest.mark.parametrize(
    ("logits", "probabilities", "loss_of_class_0", "best"),
    [
        ([1, 2, 3], [0.090031, 0.244728, 0.665241], 2.407606, 2),
        ([0, 0, 0], [1 / 3] * 3, 1.098612, 0),
        ([-5_000, 5_000, 5_000], [0.0, 0.5, 0.5], 10_000.693147, 1),
    ],
)
def test_softmax_cross_entropy_and_argmax(
    spark, logits, probabilities, loss_of_class_0, best
):
    columns = [F.lit(float(logit)) for logit in logits]
    scores = spark.range(1).select(
        *softmax(columns), cross_entropy(columns, F.lit(0)), argmax(columns)
    )
    assert_rows(
        scores.collect(), [(*probabilities, loss_of_class_0, best)], tolerance=1e-6
    )


def test_scalar_conversions(spark):
    expected = {
        START: epoch_to_timestamp(F.lit(START.timestamp() + 0.9)),
        None: epoch_to_timestamp(F.lit(1e300)),
        "shop_20250311_000001_07": format_version_name(
            F.lit("shop"), F.lit(timestamp_at(17 * 3_600 + 1.9)), F.lit(7)
        ),
        "shop_20250310_070000_100": format_version_name(
            F.lit("shop"), F.lit(START), F.lit(100)
        ),
        "NEG": decode_label(F.lit(0)),
        "POS": decode_label(F.lit(0), ("POS", "NEU", "NEG")),
        base64.b64encode(bytes(range(100))).decode(): encode_base64(
            F.lit(bytes(range(100)))
        ),
    }
    assert_rows(spark.range(1).select(*expected.values()), [expected])


def test_macro_f1_uses_observed_classes_and_overall_pools_all_aspects(spark):
    schema = make_schema(review_id=LONG, **dict.fromkeys(ASPECTS, INT))
    labels = make_df(
        spark, schema, [(1, 0, 1, 2), (2, 0, 1, 2), (3, 1, 1, 2), (4, 2, 1, 2)]
    )
    predictions = make_df(
        spark, schema, [(4, 2, 2, 2), (3, 1, 1, 2), (2, 1, 1, 2), (1, 0, 1, 2)]
    )
    first_three_aspects = (
        F.slice(classes, 1, 3) for classes in (label_vector(), "predicted")
    )
    assert_rows(
        classification_metrics(
            align_predictions(labels, predictions), *first_three_aspects
        ),
        [
            ("price", 4, 3 / 4, 7 / 9),
            ("shipping", 4, 3 / 4, 3 / 7),
            ("outlook", 4, 1, 1),
            ("overall", 12, 5 / 6, 392 / 495),
        ],
    )
