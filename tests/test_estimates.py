"""Check that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tallyline.models.store import ModelStore
from tallyline.operators.counts import estimate_distinct, ingest_lag
from tallyline.plans.counts import distinct_frames_estimate, ingest_lag_quantiles
from tallyline.plans.models import f1_gain_interval
from tallyline.plans.videos import confidence_quantiles
from tallyline.plans.videos_sql import WITH_VEHICLES
from tallyline.sources.catalog import load_table
from tests import brute_force
from tests.support import assert_rows, run_sql, collect_tuples


def assert_quantiles(
    values: list[float], estimates: dict[float, float], rank_error: float
) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert any(
            abs(rank - quantile * len(values)) <= rank_error * len(values) + 1
            for rank in ranks
        )


def test_confidence_quantiles(spark, any_data):
    sql = """SELECT video_id, vehicle_type, list(confidence ORDER BY confidence)
             FROM vehicles WHERE isfinite(confidence) GROUP BY ALL"""
    groups = {
        row[:2]: row[2]
        for row in collect_tuples(run_sql(any_data, WITH_VEHICLES + sql))
    }
    rows = collect_tuples(confidence_quantiles(spark, any_data))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        assert_quantiles(
            groups[row[:2]], dict(zip((0.05, 0.5, 0.95), row[3:], strict=True)), 0.01
        )


def test_ingest_lag_quantiles(spark, any_data):
    sql = """SELECT processed_at::DATE, list_sort(list((epoch_us(processed_at) - epoch_us(capture_time)) / 1e6))
             FROM vehicle_counts WHERE capture_time IS NOT NULL GROUP BY ALL"""
    lags_by_day = dict(collect_tuples(run_sql(any_data, sql)))
    rows = collect_tuples(ingest_lag_quantiles(spark, any_data))
    assert sorted(row[:3] for row in rows) == sorted(
        (day, len(lags), lags[-1]) for day, lags in lags_by_day.items()
    )
    for row in rows:
        assert_quantiles(
            lags_by_day[row[0]],
            dict(zip((0.5, 0.95, 0.99), row[3:], strict=True)),
            0.002,
        )


def test_approx_distinct_video_and_frame_counts(spark, any_data):
    agg_sql = "count(*), count(DISTINCT video_id), count(DISTINCT frame_number || ' ' || video_id) FROM vehicle_counts"
    sql = f"SELECT processed_at::DATE::VARCHAR, {agg_sql} GROUP BY ALL UNION ALL SELECT 'all', {agg_sql}"
    estimates = sorted(collect_tuples(distinct_frames_estimate(spark, any_data)))
    for estimate, exact in zip(
        estimates, sorted(collect_tuples(run_sql(any_data, sql))), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("estimate", [ingest_lag, estimate_distinct])
def test_sketch_estimates_are_independent_of_partitioning(spark, awkward, estimate):
    counts = load_table(spark, awkward, "vehicle_counts")
    assert_rows(estimate(counts.repartition(200)), estimate(counts))


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_f1_gain_interval_matches_reference_bootstrap(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, texts, labels = brute_force.samples(data_dir, "val")
    store = ModelStore(spark, data_dir)
    features = brute_force.compute_features(data_dir, texts)
    heads = (model.sentiment.matrix for model in (store.current(), store.candidate()))
    old_preds, new_preds = (
        brute_force.compute_logits(head, features).argmax(2) for head in heads
    )

    def compute_f1_gain(idx) -> float:
        return brute_force.macro_f1(labels[idx], new_preds[idx]) - brute_force.macro_f1(
            labels[idx], old_preds[idx]
        )

    resample_indices = np.random.default_rng(0).integers(
        0, len(labels), (3_000, len(labels))
    )
    low, high = np.percentile(
        [compute_f1_gain(idx) for idx in resample_indices], [2.5, 97.5]
    )
    [result] = collect_tuples(f1_gain_interval(spark, data_dir))
    assert result[:2] == (
        len(labels),
        pytest.approx(compute_f1_gain(slice(None)), abs=1e-12),
    )
    assert result[2:] == pytest.approx((low, high), abs=(high - low) / 10)


def test_f1_gain_interval_is_empty_without_samples(spark, empty):
    assert f1_gain_interval(spark, empty).isEmpty()
