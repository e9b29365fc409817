"""Parse CSV files that each have their own header.

Spark's CSV source applies one header to all files, does not track record positions, and reads each
file in a single task when fields may contain line breaks. This module therefore parses the files
with built-in expressions, following RFC 4180.

A large file is first split into *parts*: small files with the same name and header, whose
``first_position`` is the offset of their first record in the original file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.execution import (
    materialize,
    one_cell_could_dominate,
    repartition_for_parallelism,
    get_shuffle_partitions,
)

# Missing-value markers written by spreadsheets and pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MAX_WHOLE_FILE_BYTES = 4 * 1024 * 1024
PART_RECORDS = 2_000

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 1024 * 1024

# Only a leading quote opens a quoted field. Possessive quantifiers keep matching linear in the file length.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD_LIST_PATTERN = rf"(?!\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_RECORD_PREFIX_PATTERN = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"
_RECORD_PATTERN = rf"\G{_RECORD_PREFIX_PATTERN}({_FIELD_LIST_PATTERN})"
_DELIMITED_FIELD_PATTERN = rf"((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+),"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def with_header(files_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``first_position``, the text ``content`` and the ``header`` as an array of column names."""
    content = F.col("file_bytes").cast("string")
    header = F.transform(
        _extract_raw_fields(F.regexp_extract(content, _RECORD_PATTERN, 1)),
        _unquote_field,
    )
    return _as_parts(files_df).select(
        "file_name", "first_position", content.alias("content"), header.alias("header")
    )


def find_column_index(column_name: str) -> Column:
    """Return the zero-based index of an exact name match in the header, or null if there is none."""
    return (F.nullif(F.array_position("header", column_name), F.lit(0)) - 1).cast("int")


def read_columns(
    files_df: DataFrame, column_names: Sequence[str], column_indices: Sequence[Column]
) -> DataFrame:
    """Parse the output of ``with_header`` into one row per data record.

    Each row has ``file_name``, a zero-based ``position`` and the selected columns. ``column_indices`` gives
    each column's field index per file. Missing values become null, all other text is unchanged, and empty
    lines are skipped.
    """
    records = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 1)
    records_df = (
        files_df.withColumn("numbers", F.array(*column_indices))
        .select(
            "file_name",
            "first_position",
            "numbers",
            F.posexplode(records).alias("line", "record"),
        )
        .where("line > 0")
        .withColumn("cells", _extract_raw_fields(F.col("record")))
        .selectExpr(
            "file_name",
            "first_position + line - 1 AS position",
            *(
                f"get(cells, numbers[{index}]) AS `{name}`"
                for index, name in enumerate(column_names)
            ),
        )
    )
    records_df = records_df.withColumns(
        {name: _unquote_field(F.col(name)) for name in column_names}
    )
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return records_df.withColumns(
        {
            name: F.expr(f"IF(`{name}` IN ({markers}), NULL, `{name}`)")
            for name in column_names
        }
    )


def split_large_files(
    files_df: DataFrame,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    part_records: int = PART_RECORDS,
) -> DataFrame:
    """Split large loaded files into parts and repartition to balance the data across the cluster."""
    files_df, file_size = _as_parts(files_df), F.length("file_bytes")
    if not one_cell_could_dominate(files_df):
        return files_df
    total_size, max_size = (
        value or 0 for value in files_df.agg(F.sum(file_size), F.max(file_size)).first()
    )
    small_df = (
        files_df
        if max_size <= max_whole_bytes
        else files_df.where(file_size <= max_whole_bytes)
    )
    small_df = repartition_for_parallelism(
        small_df, total_size // _MIN_TASK_BYTES, "file_name", "first_position"
    )
    if max_size <= max_whole_bytes:
        return small_df
    content = F.col("file_bytes").cast("string")
    chunks = F.regexp_extract_all(
        content,
        F.lit(
            rf"\G(?:{_RECORD_PREFIX_PATTERN}{_FIELD_LIST_PATTERN}){{1,{part_records}}}+"
        ),
        0,
    )
    chunks_df = (
        files_df.where(file_size > max_whole_bytes)
        .withColumn("heading", F.regexp_extract(content, _RECORD_PATTERN, 0))
        .select(
            "file_name",
            "first_position",
            "heading",
            F.posexplode(chunks).alias("part", "text"),
        )
        .repartition(
            get_shuffle_partitions(files_df.sparkSession),
            "file_name",
            "first_position",
            "part",
        )
    )
    return small_df.unionByName(_build_parts_with_header(chunks_df, part_records))


def build_parts_from_lines(
    lines_df: DataFrame, part_records: int = PART_RECORDS
) -> DataFrame:
    """Build parts for files of any size from lines that were read in parallel.

    ``lines_df`` has ``file_name``, the input ``split`` a task read, ``place`` as the sort key within that
    split, and the ``line`` without its line feed. A line starts a record unless it starts inside a quoted
    field. Records in each split are counted for both initial quote states, and the actual state is then
    resolved from one summary row per split. Everything after an unclosed quote stays in one part.
    """
    split_key = ["file_name", "split"]
    end_states = {
        "from_outside": F.col("line").rlike(_UNCLOSED_QUOTE_PATTERN),
        "from_inside": F.concat(F.lit('"'), "line").rlike(_UNCLOSED_QUOTE_PATTERN),
    }
    running_window = (
        Window.partitionBy(*split_key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_nonempty = ~F.col("line").isin("", "\r")
    record_counts = {
        f"records_{case}": F.count_if(is_nonempty & ~F.col(f"quoted_{case}")).over(
            running_window
        )
        for case in end_states
    }
    counted_df = _with_quote_states(
        lines_df.withColumns(end_states), split_key, "place"
    ).withColumns(record_counts)
    counted_df = materialize(counted_df, "csv-lines")

    splits_df = counted_df.groupBy(*split_key).agg(
        *(
            F.expr(
                f"max_by(IF(quoted_{case}, from_inside, from_outside), place) AS {case}"
            )
            for case in end_states
        ),
        *(F.max(name).alias(name) for name in record_counts),
    )
    count_sql = "IF(quoted, records_from_inside, records_from_outside)"
    window_sql = "OVER (PARTITION BY file_name ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    splits_df = _with_quote_states(splits_df, ["file_name"], "split").withColumnRenamed(
        "quoted_from_outside", "quoted"
    )
    splits_df = splits_df.selectExpr(
        *split_key, "quoted", f"coalesce(sum({count_sql}) {window_sql}, 0) AS before"
    )
    indexed_df = counted_df.join(splits_df, split_key).withColumn(
        "record", F.expr(f"before + {count_sql} - 1")
    )
    text = F.expr(
        r"concat('\n', array_join(sort_array(collect_list(struct(split, place, line))).line, '\n'), '\n')"
    )
    headers_df = (
        indexed_df.where("record = 0").groupBy("file_name").agg(text.alias("heading"))
    )
    chunks_df = indexed_df.groupBy(
        "file_name", F.expr(f"record DIV {part_records} AS part")
    ).agg(text.alias("text"))
    # Including the part in the join key avoids shuffling all parts of a file back into one partition.
    last_parts_df = indexed_df.groupBy("file_name").agg(
        F.expr(f"max(record) DIV {part_records} AS last_part")
    )
    part_headers_df = headers_df.join(last_parts_df, "file_name").withColumn(
        "part", F.expr("explode(sequence(0L, last_part))")
    )
    parts_df = _build_parts_with_header(
        chunks_df.join(part_headers_df, ["file_name", "part"]).withColumn(
            "first_position", F.lit(0)
        ),
        part_records,
    )
    return materialize(parts_df, "csv-parts")


def _with_quote_states(
    segments_df: DataFrame, partition_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Flag whether each text segment starts inside quotes, for both initial states of its window partition.

    ``from_outside`` and ``from_inside`` indicate whether a segment ends inside quotes when it starts outside or
    inside them. Each segment therefore preserves, toggles or sets the state, and its starting state is the last
    one set with all subsequent toggles applied. Adds ``quoted_from_outside`` and ``quoted_from_inside``.
    """
    preceding_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(preceding_window)
        % 2
        == 1
    )
    last_set = F.last(
        F.expr("IF(from_outside = from_inside, from_outside != flipped, NULL)"), True
    ).over(preceding_window)
    start_states = {
        "quoted_from_outside": F.expr("coalesce(last_set, false) != flipped"),
        "quoted_from_inside": F.expr("coalesce(last_set, true) != flipped"),
    }
    flagged_df = segments_df.withColumn("flipped", flipped).withColumn(
        "last_set", last_set
    )
    return flagged_df.withColumns(start_states).drop("flipped", "last_set")


def _as_parts(files_df: DataFrame) -> DataFrame:
    first_position = (
        F.col("first_position") if "first_position" in files_df.columns else F.lit(0)
    )
    return files_df.select(
        "file_name", first_position.cast("long").alias("first_position"), "file_bytes"
    )


def _build_parts_with_header(chunks_df: DataFrame, part_records: int) -> DataFrame:
    """Convert chunks to parts, prepending the header to all but part 0, where it is already the first record."""
    return chunks_df.selectExpr(
        "file_name",
        f"first_position + greatest(part * {part_records}L - 1, 0) AS first_position",
        "CAST(IF(part = 0, text, concat(heading, text)) AS BINARY) AS file_bytes",
    )


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_DELIMITED_FIELD_PATTERN), 1
    )


def _unquote_field(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'\A"|"\z', "")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
