"""Helpers for adding computed and lookup columns to a text DataFrame, regardless of its other columns."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyline.execution import materialize

# Maximum number of entries to broadcast, assuming a few dozen bytes per entry.
MAX_BROADCAST_ENTRIES = 500_000

# Limit how much text a task processes at once to keep its arrays small. An oversized text gets its own slice.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 512


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into contiguous slices bounded by byte size and row count."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_idx = int(
            np.searchsorted(
                end_offsets, (end_offsets[start - 1] if start else 0) + SLICE_BYTES
            )
        )
        stop = min(max(byte_limit_idx, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_slices(
    func: Callable[..., Mapping], schema_ddl: str, text_col: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to Arrow slices of the given columns and return a struct column matching ``schema_ddl``.

    ``func`` takes one Arrow array per column and returns a mapping from field name to values.
    """
    schema = StructType.fromDDL(schema_ddl)
    result_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                values = func(*batch[row_slice].flatten())
                columns = [
                    pa.array(values[field.name], field.type) for field in result_type
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(result_type))

    inputs = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate((text_col, *extra_cols)))
    )
    # Mark the UDF as nondeterministic so that filtering on an output field does not make Spark evaluate it twice.
    return apply_to_slices.asNondeterministic()(inputs)


def cache_per_worker(
    spark: SparkSession, factory: Callable, *args: Any
) -> Callable[[], Any]:
    """Return a getter for use in tasks that lazily computes ``factory(*args)`` once per Python worker.

    ``args`` is broadcast, so the caller is responsible for keeping it small enough.
    """
    broadcast_var = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Any:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any existing columns with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def prepare_join_side(
    table: DataFrame, max_broadcast: int, entries_per_row: Column | None = None
) -> DataFrame:
    """Materialize a narrow table for joining to a much larger one.

    A table with at most ``max_broadcast`` entries is broadcast to avoid shuffling the large side. Otherwise it uses
    a shuffle join, where adaptive query execution can split skewed keys because the table is a plain scan.
    ``entries_per_row`` gives the number of entries in each row when row sizes vary.
    """
    return broadcast_if_small(
        materialize(table, "join-side"), max_broadcast, entries_per_row
    )


def broadcast_if_small(
    df: DataFrame, max_broadcast: int, entries_per_row: Column | None = None
) -> DataFrame:
    """Like ``prepare_join_side``, but for a DataFrame that is already materialized."""
    entry_count = (
        df.count()
        if entries_per_row is None
        else df.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return F.broadcast(df) if entry_count <= max_broadcast else df


class LookupTable:
    """A two-column lookup table (unique key, value), prepared for joins with ``prepare_join_side``."""

    def __init__(
        self,
        table: DataFrame,
        max_broadcast: int,
        entries_per_row: Column | None = None,
    ):
        self._table = prepare_join_side(table, max_broadcast, entries_per_row)

    def attach(self, df: DataFrame, join_key: Column) -> tuple[DataFrame, str]:
        """Left-join the lookup value (null if unmatched) and return the result and the new column's name."""
        key_name = unique_column_name(df, "key")
        value_name = unique_column_name(df, "value")
        # Compute the join key as a column first, so the text is only shuffled if it is needed downstream.
        joined_df = df.withColumn(key_name, join_key).join(
            self._table.toDF(key_name, value_name), key_name, "left"
        )
        return joined_df.drop(key_name), value_name
