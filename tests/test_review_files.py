import csv
import io
import json
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.domain import ASPECTS, SENTIMENTS
from tallyline.jobs.reviews import publish_reviews
from tallyline.models.store import ModelStore
from tallyline.operators.reviews import (
    LABELED_HEADER,
    parse_review_csv,
    find_unlabeled_files,
)
from tallyline.plans.datasets import import_labeled_csv
from tallyline.plans.reviews import review_csv_to_messages, review_run_end_to_end
from tallyline.schemas import REVIEW_FILES
from tallyline.sources.csv_files import MISSING_MARKERS, split_large_files
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.topics import FolderTopic
from tallyline.sources.uploads import read_review_files
from tests import brute_force
from tests.support import (
    START,
    assert_rows,
    make_df,
    session_setting,
    read_folder_table,
    table_rows,
)

FIELD_STRATEGY = st.text(alphabet=',"\\\r\n NAé😀', max_size=6)


def test_csv_records_round_trip_through_messages(spark, any_data, out):
    expected = brute_force.parse_csv_reviews(table_rows(any_data, "review_files"))
    assert_rows(review_csv_to_messages(spark, any_data, out), expected)
    payloads = [
        json.loads(row.payload) for row in FolderTopic(spark, out).read().collect()
    ]
    assert_rows(
        [(payload["id"], payload["review"]) for payload in payloads],
        [row[1:] for row in expected],
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(FIELD_STRATEGY, FIELD_STRATEGY, FIELD_STRATEGY),
        min_size=20,
        max_size=40,
    )
)
def test_parses_arbitrary_csv_writer_output(spark, records):
    files = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(
            [("before", "text", "after"), *records]
        )
        files.append((str(quoting), START, buffer.getvalue().encode()))
    texts = [None if text in MISSING_MARKERS else text for _, text, _ in records]
    expected = [
        (name, *indexed_text)
        for name, _, _ in files
        for indexed_text in enumerate(texts)
    ]
    assert_rows(parse_review_csv(make_df(spark, REVIEW_FILES, files)), expected)


def test_split_large_files_preserves_records(spark, awkward):
    files = table_rows(awkward, "review_files")
    parts_df = split_large_files(
        make_df(spark, REVIEW_FILES, files), max_whole_bytes=10, part_records=2
    )
    assert parts_df.filter("file_name = 'plain.csv'").count() == 4
    assert_rows(parse_review_csv(parts_df), brute_force.parse_csv_reviews(files))
    assert_rows(
        find_unlabeled_files(parts_df),
        find_unlabeled_files(make_df(spark, REVIEW_FILES, files)),
    )


def test_parallel_read_of_large_file_preserves_records(spark, tmp_path):
    # Synthetic fields with quotes and line breaks on both sides of the split boundaries.
    rng = random.Random(0)
    fields = ["giá", "", '"', "a\r\n\r\nb", 'x,"y"\n', "long\n" * 300]
    buffer = io.StringIO()
    records = (rng.choices(fields, [9, 9, 9, 9, 9, 0.1], k=2) for _ in range(4_500))
    csv.writer(buffer).writerows([("text", "two\nlines"), *records])
    files = [
        {
            "file_name": "a+b 100%/giá.csv",
            "file_bytes": buffer.getvalue().encode("utf-8-sig"),
        },
        {
            "file_name": "gaps.csv",
            "file_bytes": b"\n\nstars,text\n" + b"1,one\n\n" * 400 + b"2,last",
        },
        {"file_name": "small.csv", "file_bytes": b"text\nsmall"},
    ]
    (tmp_path / "a+b 100%").mkdir()
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["file_bytes"])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        parts_df = read_review_files(spark, str(tmp_path), max_inline_bytes=100)
    assert parts_df.count() == 5
    assert_rows(parse_review_csv(parts_df), brute_force.parse_csv_reviews(files))


@pytest.mark.parametrize("route", ["whole", "cut", "split", "hidden"])
def test_all_read_paths_handle_bare_quotes_multiline_fields_and_blank_lines(
    spark, tmp_path, route
):
    # Synthetic records with quotes inside unquoted fields and lines that parse differently inside and outside quotes.
    records = [
        '6" tall,x',
        '"two\nlines",5"',
        '"a\n""\n,""b""\n",x',
        '"x","\n","\r\n\n"',
        "plain",
        "",
        '"",a"b"c"',
    ]
    content = (
        "\ufefftext,b,c\n"
        + "\r\n".join(random.Random(0).choices(records, k=5_000))
        + "\nlast\r"
    ).encode()
    name = "_export.csv" if route == "hidden" else "export.csv"
    (tmp_path / name).write_bytes(content)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        parts_df = read_review_files(
            spark,
            str(tmp_path),
            3_000 if route in ("split", "hidden") else len(content),
        )
    if route == "cut":
        parts_df = split_large_files(parts_df, max_whole_bytes=10)
    assert parts_df.count() == (1 if route == "whole" else 3)
    assert_rows(
        parse_review_csv(parts_df),
        brute_force.parse_csv_reviews([{"file_name": name, "file_bytes": content}]),
    )


def test_imports_labeled_files_and_reports_rejected_files(spark, any_data, out):
    def parse_number(field):
        return (
            float(field)
            if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", field or "")
            else None
        )

    expected, rejected = [], []
    for file in table_rows(any_data, "review_files"):
        header, records = brute_force.parse_csv_records(file["file_bytes"])
        if missing_columns := [name for name in LABELED_HEADER if name not in header]:
            rejected.append((file["file_name"], missing_columns))
            continue
        for position, record in enumerate(records):
            labels = (parse_number(record.get(name)) for name in LABELED_HEADER[1:])
            expected.append(
                (file["file_name"], position, record.get("Review"), *labels)
            )
    assert_rows(import_labeled_csv(spark, any_data, out), expected)
    assert_rows(read_folder_table(spark, f"{out}/rejected_files"), rejected)


def test_missing_input_returns_no_rows_and_logs_warning(spark, tmp_path, caplog):
    assert import_labeled_csv(spark, str(tmp_path)).isEmpty()
    assert parse_review_csv(
        read_review_files(spark, str(tmp_path / "absent.csv"))
    ).isEmpty()
    assert caplog.text.count("is missing") == 2


def test_header_and_row_limit_apply_per_file(spark, tmp_path, out):
    (tmp_path / "in" / "march").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_text('stars,text\n1,5" tall\n2,two\n3,three\n')
    (tmp_path / "in" / "march" / "a.csv").write_text("comment,stars\nfirst,1\n")
    files_df = read_review_files(spark, str(tmp_path / "in"))
    topic = FolderTopic(spark, out)
    expected = [
        ("a.csv", 0, '5" tall'),
        ("a.csv", 1, "two"),
        ("march/a.csv", 0, "first"),
    ]
    assert_rows(parse_review_csv(files_df, first_rows=2), expected)
    publish_reviews(files_df, topic, first_rows=2)
    assert_rows(
        [json.loads(row.payload).values() for row in topic.read().collect()],
        [row[1:] for row in expected],
    )


def test_failed_publish_raises_and_sends_no_messages(spark, out):
    files_df = spark.range(4).selectExpr(
        "string(id) AS file_name",
        r"binary(IF(id = 3, raise_error('lost upload'), 'text\nfine')) AS file_bytes",
    )
    with pytest.raises(Exception, match="lost upload"):
        publish_reviews(files_df, FolderTopic(spark, out))
    assert FolderTopic(spark, out).read().isEmpty()


def test_each_run_rescores_all_records_then_retrains(spark, awkward, out):
    texts = [
        review or ""
        for _, _, review in brute_force.parse_csv_reviews(
            table_rows(awkward, "review_files")
        )
    ]
    for run in (1, 2):
        store = ModelStore(spark, awkward, f"{out}/models")
        predicted = brute_force.compute_logits(
            store.current().sentiment.matrix,
            brute_force.compute_features(awkward, texts),
        ).argmax(2)
        counts = Counter(
            (ASPECTS[i], SENTIMENTS[class_id])
            for row in predicted
            for i, class_id in enumerate(row)
        )
        expected = [
            (aspect, sentiment, counts[aspect, sentiment])
            for aspect in ASPECTS
            for sentiment in SENTIMENTS
        ]
        assert_rows(review_run_end_to_end(spark, awkward, out), expected)
        assert store.history.read().count() == run


def test_run_on_empty_input_returns_no_rows_and_reports_skipped_retraining(
    spark, empty, out, caplog
):
    assert review_run_end_to_end(spark, empty, out).isEmpty()
    assert (
        "samples"
        in VersionedFolder(spark, f"{out}/retraining")
        .current()
        .read_json("outcome.json")["skipped"]
    )
    assert "not retrained" in caplog.text
