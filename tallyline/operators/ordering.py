"""Order-dependent operators that stay parallel under key skew.

A regular window sends all rows of a key to one task. These operators instead range-partition the rows into
evenly sized blocks, process each block independently and carry a partial aggregate across blocks.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.domain import SEED
from tallyline.execution import (
    has_many_partitions,
    materialize,
    merge_group_id,
    get_shuffle_partitions,
)
from tallyline.functions.times import JSON_MICROSECONDS

# Cap on the target block count. Sampling may yield up to twice as many, which bounds the broadcast carry-over rows.
MAX_BLOCKS = 4096
_SAMPLED_ROWS_PER_BLOCK = 16

# ``monotonically_increasing_id`` stores the row number in these low bits and the partition ID above them.
_ROW_BITS = 33

# Each entry pairs an aggregate function with a null-safe function that merges two partial results.
_AGGREGATES: dict[
    str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]
] = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
}


def nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null keys are treated as equal.

    Spark also applies the rank limit before the shuffle, so at most one row per key and input partition is shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_rows(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each partition shuffles only its local top rows.

    Inputs with many partitions are first reduced in groups, which keeps the final task's input bounded.
    """
    if has_many_partitions(rows):
        rank = F.row_number().over(Window.partitionBy("_group").orderBy(*order_by))
        ranked = rows.withColumn(
            "_group", merge_group_id(rows.sparkSession)
        ).withColumn("_rank", rank)
        rows = ranked.filter(F.col("_rank") <= n).drop("_group", "_rank")
    top_n = rows.orderBy(*order_by).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def sort_with_salt(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, salting with the source partition ID so that tied sort keys do not cause skew."""
    salted = rows.withColumn("_origin", F.spark_partition_id())
    partitioned = salted.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order_by, "_origin"
    )
    return partitioned.sortWithinPartitions(*order_by).drop("_origin")


def assign_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Return a consecutive, 1-based ``position`` and the selected columns for every row.

    The sorted rows are materialized to shared storage first, so the numbering stays stable even if
    recomputing the sort would pick different range boundaries.
    """
    indexed = sort_with_salt(rows, order_by).select(
        F.monotonically_increasing_id().alias("_place"), *columns
    )
    indexed = materialize(indexed, "sorted")
    block_id = F.shiftright("_place", _ROW_BITS).cast("int")
    block_sizes = dict(indexed.groupBy(block_id).count().collect())
    offsets = accumulate(
        (block_sizes.get(i, 0) for i in range(max(block_sizes, default=0))), initial=1
    )
    block_offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), block_id
    )
    position = block_offset + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.select(position.alias("position"), *columns)


def aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregation: str,
    value: Column,
    name: str,
    descending: bool = False,
) -> DataFrame:
    """Add column ``name``: the ``min``, ``max`` or ``sum`` of ``value`` over the key's preceding rows, null if none.

    ``order_by`` must be unique within each key. The input is scanned several times, so materialize or cache
    it first if it is expensive to compute.
    """
    aggregate, combine = _AGGREGATES[aggregation]
    direction = F.desc if descending else F.asc

    def agg_over_window(
        column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return aggregate(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    blocks = rows.withColumns(
        {
            "_key": F.struct(*keys),
            "_block": range_block_id(rows, F.struct(*keys, *order_by)),
        }
    )
    # Only a key that spans a block boundary carries a value over, so this has at most one row per block.
    carry_over = (
        blocks.groupBy("_key", "_block")
        .agg(aggregate(value).alias("_own"))
        .select(
            "_key",
            "_block",
            agg_over_window(F.col("_own"), ["_key"], ["_block"]).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        blocks.withColumn(name, agg_over_window(value, [*keys, "_block"], order_by))
        .join(F.broadcast(carry_over), ["_key", "_block"], "left")
        .withColumn(name, combine(F.col(name), F.col("_carried")))
        .drop("_key", "_block", "_carried")
    )


def range_block_id(rows: DataFrame, sort_key: Column) -> Column:
    """Return the ID of the range containing each sort key. Bounds are computed eagerly, so IDs match across scans."""
    num_blocks = min(2 * get_shuffle_partitions(rows.sparkSession), MAX_BLOCKS)
    target = num_blocks * _SAMPLED_ROWS_PER_BLOCK
    sample = (
        rows.select(sort_key.alias("key"))
        .sample(target / max(rows.count(), target), SEED)
        .limit(2 * target)
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("key")),
        lambda _, i: i % _SAMPLED_ROWS_PER_BLOCK == 0,
    )
    bounds_json = sample.agg(F.to_json(quantiles, JSON_MICROSECONDS)).first()[0]
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(sample.schema["key"].dataType))
    )

    def bisect(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    strides = [1 << power for power in reversed(range((2 * num_blocks).bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), bisect)
