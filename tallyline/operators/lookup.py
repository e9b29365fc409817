"""Look up the elements of an array column in a table that is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.execution import materialize


def lookup_array_values(
    df: DataFrame, keys: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the value of each element of ``keys`` in a key-value table, or null if unmatched.

    Only keys, their positions and row IDs enter the join, and the result is regrouped by row ID, so
    adaptive query execution can split the partitions of skewed keys.
    """
    indexed = materialize(
        df.withColumns({"_row": F.monotonically_increasing_id(), "_keys": keys}),
        "lookup",
    )
    exploded = indexed.select("_row", F.posexplode("_keys").alias("place", "key"))
    joined = exploded.join(lookup_df.toDF("key", "value"), "key", "left")
    grouped = joined.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("_found")
    )
    values = F.coalesce(F.col("_found.value"), F.array())
    return (
        indexed.join(grouped, "_row", "left")
        .withColumn(output_col, values)
        .drop("_row", "_keys", "_found")
    )
