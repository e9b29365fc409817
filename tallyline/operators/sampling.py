"""Exact-size random sampling that depends only on the data and the seed, not on row order or partitioning."""

import math
import random
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.domain import SAMPLE_RATE, SEED
from tallyline.execution import create_small_df
from tallyline.schemas import INT, LONG, make_schema

# Each search pass splits a hash range into 2**12 buckets, until the cutoff bucket is small enough to sort.
_BUCKET_BITS = 12
_MAX_SORT_ROWS = 100_000

# ``sample_random_rows`` needs one counting pass for up to 160 million rows, and two for up to 160 billion.
_DRAW_BUCKET_BITS = 14
_DRAW_SPLIT_BITS = 10
_DRAW_BUCKET_ROWS = 10_000


def sample_size(num_rows: int, rate: float) -> int:
    """Return ``num_rows * rate`` rounded down and capped at ``num_rows``, treating the rate as an exact decimal."""
    if rate < 0:
        raise ValueError(f"the sampling rate must not be negative: {rate}")
    return min(num_rows, math.floor(num_rows * Fraction(str(rate))))


def sample_exact(
    df: DataFrame,
    key: str,
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    max_sort_rows: int = _MAX_SORT_ROWS,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement; a rate of 1 or more keeps all. ``key`` must be unique.

    Selects the rows with the lowest seeded hash of their key. Counting hashes per bucket finds the
    cutoff without a global sort, so the result is a simple filter and needs no shuffle.
    """
    if rate >= 1:
        return df
    key_hash = F.xxhash64(F.lit(seed), key)
    candidates = df.select(key_hash.alias("draw"), key)
    shift, remaining = 64, None
    while True:
        shift = max(shift - _BUCKET_BITS, 0)
        bucket = F.shiftright("draw", shift)
        bucket_sizes = sorted(candidates.groupBy(bucket).count().collect())
        if remaining is None:
            remaining = sample_size(sum(size for _, size in bucket_sizes), rate)
            if remaining == 0:
                return df.limit(0)
        for cutoff_bucket, size in bucket_sizes:
            if remaining <= size:
                break
            remaining -= size
        candidates = candidates.filter(bucket == cutoff_bucket)
        if size <= max_sort_rows or shift == 0:
            break
    max_hash, max_key = (
        candidates.orderBy("draw", key)
        .limit(remaining)
        .agg(F.max(F.struct("draw", key)))
        .first()[0]
    )
    return df.filter(
        (key_hash < max_hash) | ((key_hash == max_hash) & (F.col(key) <= max_key))
    )


def sample_random_rows(
    df: DataFrame, n: int, seed: int = SEED, bucket_rows: int = _DRAW_BUCKET_ROWS
) -> DataFrame:
    """Sample ``n`` rows uniformly, or all if there are fewer, with their ``position`` in random order.

    No key is required: ranks are sampled from the rows' implicit ordering by row hash. Counting hashes per bucket
    locates the buckets containing those ranks, which are then split until they average at most ``bucket_rows``
    distinct rows. Only rows in those buckets are shuffled, with duplicates collapsed into one row. The result
    does not depend on ``bucket_rows``.
    """
    null_mask = F.expr(
        "array({})".format(", ".join(f"`{name}` IS NULL" for name in df.columns))
    )
    hashed = df.select(
        F.struct("*").alias("row"), F.xxhash64(null_mask, *df.columns).alias("print")
    )
    bits, total = 0, None
    while total is None or total >> bits > bucket_rows:
        new_bits = _DRAW_SPLIT_BITS if bits else _DRAW_BUCKET_BITS
        bits += new_bits
        hashed = hashed.withColumn("bucket", F.shiftrightunsigned("print", 64 - bits))
        buckets, sizes = (
            hashed.groupBy("bucket")
            .count()
            .toArrow()
            .sort_by("bucket")
            .to_pydict()
            .values()
        )
        if total is None:
            total = sum(sizes)
            ranks = random.Random(seed).sample(range(total), min(n, total))
            draws = [
                {"position": position, "bucket": 0, "rank": rank}
                for position, rank in enumerate(ranks, 1)
            ]
        draws = list(_refine_buckets(draws, buckets, sizes, new_bits))
        draws_df = F.broadcast(
            create_small_df(
                df.sparkSession,
                draws,
                make_schema(position=INT, bucket=LONG, rank=LONG),
            )
        )
        hashed = hashed.join(draws_df, "bucket", "left_semi")

    deduplicated = hashed.groupBy("bucket", "print").agg(
        F.first("row").alias("row"), F.count("*").alias("copies")
    )
    ranked = deduplicated.withColumn(
        "end", F.sum("copies").over(Window.partitionBy("bucket").orderBy("print"))
    )
    return (
        ranked.join(draws_df, "bucket")
        .filter("rank BETWEEN end - copies AND end - 1")
        .select("position", "row.*")
    )


def _refine_buckets(
    draws: list[dict], buckets: list[int], sizes: list[int], new_bits: int
) -> Iterator[dict]:
    """Map each draw to the child ``bucket`` containing it and its ``rank`` there. ``buckets`` must be sorted."""
    offsets = list(accumulate(sizes, initial=0))
    for draw in draws:
        rank = offsets[bisect_left(buckets, draw["bucket"] << new_bits)] + draw["rank"]
        index = bisect_right(offsets, rank) - 1
        yield draw | {"bucket": buckets[index], "rank": rank - offsets[index]}
