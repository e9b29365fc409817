"""Read uploaded files from a folder or from a Parquet table with one file per row.

Folders are read recursively and each file is identified by its relative path. Spark's readers skip empty files and
names that start with ``_`` or ``.``, so these are listed separately and opened directly in the tasks.
"""

import codecs
import io
import logging
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.execution import flat_map_rows, get_shuffle_partitions, create_small_df
from tallyline.schemas import (
    BINARY,
    LONG,
    REVIEW_FILES,
    STRING,
    VIDEO_FILES,
    make_schema,
)
from tallyline.sources.csv_files import build_parts_from_lines
from tallyline.sources.folders import Folder

log = logging.getLogger(__name__)

# Larger files are not inlined in a column: videos are decoded from their path and CSV files are read in splits.
MAX_INLINE_BYTES = 64 * 1024 * 1024

_BUFFER_BYTES = 1024 * 1024
_HIDDEN_PATH_PATTERN = r"(?:^|/)[_.]|\._COPYING_(?:/|$)"
_FILE_LISTING_SCHEMA = make_schema(
    name=STRING, path=STRING, length=LONG, content=BINARY
)
_LINES_SCHEMA = make_schema(file_name=STRING, split=LONG, place=LONG, line=BINARY)


def read_videos(
    spark: SparkSession, source: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Return one row per video, with ``video_id`` and either ``file_bytes`` or ``file_path``."""
    if _is_parquet_path(source):
        return spark.read.schema(VIDEO_FILES).parquet(source)
    visible_df, skipped_df = _list_files(Folder(spark, source))
    small_df = visible_df.filter(F.col("length") <= max_inline_bytes).unionByName(
        skipped_df.filter("length = 0")
    )
    by_path_df = visible_df.filter(F.col("length") > max_inline_bytes).unionByName(
        skipped_df.filter("length > 0")
    )
    inline_df = small_df.selectExpr("name AS video_id", "content AS file_bytes")
    return inline_df.unionByName(
        by_path_df.selectExpr("name AS video_id", "path AS file_path"),
        allowMissingColumns=True,
    )


def read_review_files(
    spark: SparkSession, source: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Return one row per CSV file, or one row per part for large files."""
    folder = Folder(spark, source)
    if _is_parquet_path(source) and folder.exists():
        return spark.read.schema(REVIEW_FILES).parquet(source)
    visible_df, skipped_df = _list_files(folder)
    small_df = visible_df.filter(F.col("length") <= max_inline_bytes).unionByName(
        skipped_df.filter("length = 0")
    )
    parts_df = small_df.selectExpr(
        "name AS file_name", "0L AS first_position", "content AS file_bytes"
    )
    if visible_df.filter(F.col("length") > max_inline_bytes).count():
        parts_df = parts_df.unionByName(
            build_parts_from_lines(_read_large_file_lines(folder, max_inline_bytes))
        )
    if not (hidden_df := skipped_df.filter("length > 0")).isEmpty():
        parts_df = parts_df.unionByName(
            build_parts_from_lines(
                _read_lines_by_path(hidden_df, max(max_inline_bytes, 1))
            )
        )
    return parts_df


def open_file(uri: str) -> BinaryIO:
    """Open a file inside a task, on any file system that Arrow supports."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(quote(uri, safe="/:@"))
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _is_parquet_path(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _list_files(source: Folder) -> tuple[DataFrame, DataFrame]:
    """Return the files Spark reads and, without content, those it skips.

    If the source is missing, log a warning and return two empty DataFrames.
    """
    spark = source.spark
    visible_df = create_small_df(spark, [], _FILE_LISTING_SCHEMA)
    skipped_files = []
    if not source.exists():
        log.warning("input %s is missing", source.path)
        return visible_df, visible_df
    path_offset = _get_relative_path_offset(source)
    has_visible_files = False
    for path, length in source.files():
        if length and not re.search(_HIDDEN_PATH_PATTERN, path[path_offset:]):
            has_visible_files = True
        else:
            skipped_files.append(
                {
                    "name": path[path_offset:],
                    "path": path,
                    "length": length,
                    "content": b"",
                }
            )
    if has_visible_files:
        files_df = spark.read.load(
            source.path, "binaryFile", recursiveFileLookup=True
        ).filter("length > 0")
        named_df = files_df.withColumn("name", F.substr("path", F.lit(path_offset + 1)))
        visible_df = named_df.filter(~F.col("name").rlike(_HIDDEN_PATH_PATTERN)).select(
            *_FILE_LISTING_SCHEMA.names
        )
    return visible_df, create_small_df(spark, skipped_files, _FILE_LISTING_SCHEMA)


def _get_relative_path_offset(source: Folder) -> int:
    """Return the index in a file's URI at which its path relative to the source starts."""
    return (
        len(
            source.address().rpartition("/")[0]
            if source.is_file()
            else source.address()
        )
        + 1
    )


def _read_large_file_lines(source: Folder, max_inline_bytes: int) -> DataFrame:
    text_df = source.spark.read.text(
        source.path, lineSep="\n", recursiveFileLookup=True
    )
    # The metadata path is a URI, so escape plus signs to keep url_decode from turning them into spaces.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines_df = text_df.filter(F.col("_metadata.file_size") > max_inline_bytes).select(
        F.substr(path, F.lit(_get_relative_path_offset(source) + 1)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    return lines_df.filter(~F.col("file_name").rlike(_HIDDEN_PATH_PATTERN))


def _read_lines_by_path(files_df: DataFrame, split_bytes: int) -> DataFrame:
    def read_split_lines(split: dict) -> Iterator[dict]:
        with open_file(split["path"]) as stream:
            if start := split["start"]:
                stream.seek(start - 1)
                stream.readline()
            offset = stream.tell()
            while offset < start + split_bytes and (line := stream.readline()):
                text = (
                    line if offset else line.removeprefix(codecs.BOM_UTF8)
                ).removesuffix(b"\n")
                yield {
                    "file_name": split["name"],
                    "split": start,
                    "place": offset,
                    "line": text,
                }
                offset += len(line)

    splits_df = files_df.withColumn(
        "start", F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)"))
    )
    lines_df = flat_map_rows(
        splits_df.repartition(get_shuffle_partitions(files_df.sparkSession)),
        read_split_lines,
        _LINES_SCHEMA,
    )
    return lines_df.withColumn("line", F.col("line").cast("string"))
