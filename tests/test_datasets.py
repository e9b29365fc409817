import json
import math
from pathlib import Path

import pytest

from tallyline.domain import ASPECTS
from tallyline.jobs.datasets import BadLabelError, clean_reviews, prepare_data
from tallyline.operators.reviews import to_samples
from tallyline.plans.datasets import load_samples
from tallyline.schemas import LABELED_REVIEWS
from tallyline.sources.catalog import load_table
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.samples import read_samples, write_samples
from tests.support import assert_rows, make_df, read_folder_table, collect_tuples

REJECTED_ROWS = [(100,), (101,), (102,), (103,)]


def test_labels_are_truncated_and_then_recoded(spark):
    labeled = make_df(
        spark,
        LABELED_REVIEWS,
        [(1, "train", " x ", -1.0, -1.9, -0.5, 0.0, 1.9, 2.0, 3.0, -math.pi)],
    )
    assert_rows(to_samples(labeled), [(1, "train", "x", 0, 0, 1, 1, 2, 2, 1, 1)])


def test_invalid_labels_are_quarantined_or_raise_in_strict_mode(spark, awkward, out):
    labeled = load_table(spark, awkward, "labeled_reviews")
    clean_reviews(labeled, out)
    assert_rows(read_folder_table(spark, out).select("review_id"), REJECTED_ROWS)
    for job in (clean_reviews, prepare_data):
        with pytest.raises(BadLabelError, match="review 10"):
            job(labeled, out, strict=True)
    assert (
        clean_reviews(labeled.filter("review_id >= 200"), out, strict=True).count() == 1
    )


def test_prepared_datasets_match_manifest_and_are_replaced_on_rerun(
    spark, awkward, out
):
    labeled = load_table(spark, awkward, "labeled_reviews")
    prepare_data(labeled, out, rate=1)
    data = prepare_data(labeled, out, rate=0.5)
    version = VersionedFolder(spark, out).current()
    assert version.read_json("manifest.json") == data.manifest
    written = read_samples(spark, f"{version.path}/samples")
    assert_rows(written, data.train.unionByName(data.validation).drop("review_id"))
    split_sizes = [
        (name, data.manifest[f"{name}_samples"]) for name in ("train", "val")
    ]
    assert_rows(written.groupBy("dataset").count(), split_sizes)
    assert_rows(
        spark.read.parquet(f"{version.path}/rejected").select("review_id"),
        REJECTED_ROWS,
    )

    assert_rows(prepare_data(labeled.repartition(3), out, rate=0.5).train, data.train)
    assert set(
        collect_tuples(prepare_data(labeled, out, rate=0.5, seed=1).train)
    ) != set(collect_tuples(data.train))


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_sample_files_are_plain_json_with_unescaped_unicode(
    spark, awkward, out, layout
):
    samples = load_samples(spark, awkward, "train")
    write_samples(samples, out, layout)
    [content] = [file.read_bytes() for file in Path(out).glob("dataset=train/part-*")]
    records = (
        json.loads(content)
        if layout == "array"
        else [json.loads(line) for line in content.splitlines()]
    )
    assert {tuple(sample) for sample in records} == {("text", *ASPECTS)}
    assert_rows(
        [sample.values() for sample in records], samples.select("text", *ASPECTS)
    )
    assert "giá".encode() in content
    assert "😀".encode() in content


def test_large_dataset_is_split_into_multiple_json_array_files(spark, out):
    labels = (f"1 AS {aspect}" for aspect in ASPECTS)
    ids = spark.range(25_000, numPartitions=1)
    samples = ids.selectExpr(
        "'train' AS dataset", "lpad(id, 900, 'x') AS text", *labels
    )
    write_samples(samples, out, "array")
    assert len(list(Path(out).glob("dataset=train/part-*"))) == 3
    assert read_samples(spark, out, "array").distinct().count() == 25_000


def test_reads_single_multiline_json_array_file(spark, tmp_path):
    (tmp_path / "train.json").write_text(
        json.dumps([{"text": "x", **dict.fromkeys(ASPECTS, 2)}] * 2, indent=2)
    )
    assert_rows(
        read_samples(spark, str(tmp_path / "train.json"), "array"),
        [(None, "x", *[2] * 8)] * 2,
    )
