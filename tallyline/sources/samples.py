"""Read and write training samples as UTF-8 JSON files: one object per line, or one array per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.payloads import encode_json
from tallyline.schemas import SAMPLES, STRING, make_schema

LAYOUTS = ("array", "lines")

# JSON array files are not splittable, so roll over to a new file at about this size.
MAX_ARRAY_FILE_BYTES = 8 * 1024 * 1024


def write_samples(samples: DataFrame, path: str, layout: str = "lines") -> None:
    """Write each sample's text and classes to a new folder, partitioned into ``dataset=<name>`` subfolders."""
    _validate_layout(layout)
    lines_df = samples.select(
        "dataset", encode_json(F.struct(*SAMPLES.names)).alias("json")
    )
    if layout == "lines":
        lines_df.write.partitionBy("dataset").text(path)
    else:
        arrays_df = lines_df.mapInArrow(_pack_arrays, lines_df.schema)
        arrays_df.write.partitionBy("dataset").option("maxRecordsPerFile", 1).text(path)


def read_samples(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Read ``dataset``, text and classes. ``dataset`` is null for files outside a ``dataset=<name>`` partition."""
    _validate_layout(layout)
    options = {"multiLine": True, "encoding": "UTF-8"} if layout == "array" else {}
    samples_df = spark.read.json(
        path, make_schema(SAMPLES, dataset=STRING), mode="FAILFAST", **options
    )
    return samples_df.select("dataset", *SAMPLES.names)


def _validate_layout(layout: str) -> None:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


def _pack_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's JSON objects into size-limited arrays, one row per array, without a shuffle."""

    def build_json_arrays(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        grouped = (
            pa.Table.from_batches(buffer)
            .group_by("dataset", use_threads=False)
            .aggregate([("json", "list")])
        )
        documents = [
            "[" + ",\n".join(objects) + "]"
            for objects in grouped["json_list"].to_pylist()
        ]
        return pa.record_batch(
            {
                "dataset": grouped["dataset"].combine_chunks(),
                "json": pa.array(documents, pa.string()),
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(buffered_batch.nbytes for buffered_batch in buffer)
            >= MAX_ARRAY_FILE_BYTES
        ):
            yield build_json_arrays(buffer)
            buffer = []
    if buffer:
        yield build_json_arrays(buffer)
