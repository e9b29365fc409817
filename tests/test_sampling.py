import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS, SENTIMENTS
from tallyline.operators.sampling import sample_random_rows, sample_exact, sample_size
from tallyline.plans.datasets import sample_training_rows
from tallyline.plans.reviews import random_result_sample, sampled_sentiment_report
from tests import brute_force
from tests.support import assert_rows, table_rows, collect_tuples


@pytest.mark.parametrize(
    ("rows", "rate", "size"),
    [
        (0, 0.1, 0),
        (9, 0.1, 0),
        (10, 0.1, 1),
        (25, 0.1, 2),
        (100, 0.29, 29),
        (7, 1.5, 7),
    ],
)
def test_sample_exact_returns_expected_row_count(spark, rows, rate, size):
    assert sample_size(rows, rate) == size
    assert sample_exact(spark.range(rows), "id", rate).count() == size


@pytest.mark.parametrize("sortable_rows", [0, 100_000])
def test_sample_exact_selects_lowest_hashes_regardless_of_partitioning(
    spark, sortable_rows
):
    expected_df = spark.range(50_000).orderBy(F.xxhash64(F.lit(7), "id")).limit(5_000)
    assert_rows(
        sample_exact(spark.range(50_000).repartition(5), "id", 0.1, 7, sortable_rows),
        expected_df,
    )


def test_training_rows_are_sampled_uniformly(spark, any_data):
    ids, texts, _ = brute_force.samples(any_data, "train")
    sampled = dict(collect_tuples(sample_training_rows(spark, any_data)))
    assert len(sampled) == len(ids) // 10
    assert sampled.items() <= dict(zip(ids, texts, strict=True)).items()
    for decile in np.array_split(sorted(ids), 10):
        assert abs(
            len(sampled.keys() & set(decile)) - len(sampled) / 10
        ) <= 2 + 5 * math.sqrt(len(sampled) / 10)


def test_duplicate_rows_are_sampled_without_bias(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    sampled = collect_tuples(sample_random_rows(df, 900))
    assert sorted(position for position, _ in sampled) == list(range(1, 901))
    duplicate_positions = [position for position, value in sampled if value == -1]
    assert len(duplicate_positions) == pytest.approx(300, abs=55)
    assert np.mean(duplicate_positions) == pytest.approx(450, abs=55)
    assert_rows(sample_random_rows(df.repartition(3), 900), sampled)
    assert sorted(collect_tuples(sample_random_rows(df, 900, seed=1))) != sorted(
        sampled
    )


def test_splitting_sampled_buckets_returns_same_rows(spark):
    df = spark.range(200_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    assert_rows(
        sample_random_rows(df, 300, bucket_rows=1),
        collect_tuples(sample_random_rows(df, 300)),
    )


def test_rows_differing_only_in_null_position_remain_distinct(spark):
    df = spark.sql("VALUES ('a', NULL), (NULL, 'a'), (NULL, NULL), (NULL, NULL)")
    assert_rows(sample_random_rows(df, 10).drop("position"), df)


def test_result_sample_contains_stored_rows_and_previews_last_ten(spark, any_data):
    row_counts = Counter(
        tuple(row.values()) for row in table_rows(any_data, "sentiment_results")
    )
    sampled = collect_tuples(random_result_sample(spark, any_data))
    size = min(row_counts.total(), 300)
    assert sorted(row[:2] for row in sampled) == [
        (position, position > size - 10) for position in range(1, size + 1)
    ]
    assert Counter(row[2:] for row in sampled) <= row_counts


def test_sampled_sentiment_report_approximates_true_shares(spark, any_data):
    stored_rows = table_rows(any_data, "sentiment_results")
    report_rows = collect_tuples(sampled_sentiment_report(spark, any_data))
    assert len(report_rows) == (len(ASPECTS) * len(SENTIMENTS) if stored_rows else 0)
    for aspect, sentiment, sample_count, review_count, share in report_rows:
        assert (sample_count, share) == (
            min(len(stored_rows), 300),
            review_count / sample_count,
        )
        true_share = sum(row[aspect] == sentiment for row in stored_rows) / len(
            stored_rows
        )
        assert abs(share - true_share) <= (0.15 if len(stored_rows) > 300 else 0)
