import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators.ordering import (
    aggregate_preceding,
    range_block_id,
    assign_row_numbers,
    sort_with_salt,
    top_rows,
)
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and timestamp, and some keys and values are null."""
    return spark.range(6_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 37) END AS key",
        "timestamp_micros(IF(id % 2 = 0, 1234567, id * 7919 % 1000)) AS time",
        "id",
        "nullif(id * 104729 % 11, 0) * id AS value",
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("how", ["min", "max", "sum"])
def test_blockwise_aggregates_match_window_function(skewed, how, descending):
    order = [F.desc(name) if descending else F.asc(name) for name in ("time", "id")]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "so_far", getattr(F, how)("value").over(preceding_window)
    )
    actual = aggregate_preceding(
        skewed, ["key"], ["time", "id"], how, F.col("value"), "so_far", descending
    )
    assert_rows(actual, expected)


def test_hot_key_is_split_across_blocks(skewed):
    block_sizes = skewed.groupBy(
        range_block_id(skewed, F.struct("key", "time", "id"))
    ).count()
    assert block_sizes.agg(F.max("count")).first()[0] < 900


def test_duplicate_rows_are_sorted_across_partitions_and_numbered_without_gaps(spark):
    df = spark.range(8_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 4005) AS value"
    )
    partition_sizes = (
        sort_with_salt(df, ["value"]).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 2_500
    numbered = assign_row_numbers(df, ["value"], ["value"])
    assert_rows(numbered, enumerate(sorted(row.value for row in df.collect()), 1))


def test_top_rows_uses_window_group_limit_without_coalescing_scan(spark, capsys):
    top_df = top_rows(spark.range(5_000, numPartitions=300), [F.desc("id")], 3)
    assert_rows(top_df, [(1, 4_999), (2, 4_998), (3, 4_997)])
    plan = get_physical_plan(top_df, capsys)
    assert "WindowGroupLimit" in plan and "Coalesce" not in plan
