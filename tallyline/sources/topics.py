"""Message sources: a Kafka topic, a folder of JSON Lines files or a Parquet archive of received messages.

All three are read as ``message_id, shard, arrived_at, payload``, in batch or as a stream from the earliest
message. Kafka and folder topics can also publish a DataFrame's ``payload`` column, and raise on failure.
"""

import math
import time
import uuid
from collections.abc import Iterator, Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyline.execution import limit_batch_size
from tallyline.schemas import MESSAGES
from tallyline.sources.catalog import stream_parquet
from tallyline.sources.folders import VersionedFolder

MAX_MESSAGE_BYTES = 10 * 1024 * 1024

# A folder topic rolls over to a new file at about this size.
TARGET_FILE_BYTES = 16 * 1024 * 1024

# Default per-core limits, sized so that a micro-batch finishes within seconds.
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
BATCH_MESSAGES_PER_CORE = 10_000

# A Kafka message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


class MessageSource(Protocol):
    def read(self) -> DataFrame:
        """Read all currently available messages."""

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream micro-batches of at most ``batch_limit`` files or Kafka messages, sized to the cluster by default."""


class Topic(MessageSource, Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Send one unkeyed message per row."""

    def clear(self) -> None:
        """Reset the topic so that readers with a new checkpoint see only messages published after this call."""


class FolderTopic:
    """A topic backed by a folder of text files with one message per line.

    ``arrived_at`` is the file's modification time, and ``message_id`` is a hash of the file path and line number.
    Numbering the lines requires one task to read the whole file, so this and any other producer must keep files small.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionedFolder(spark, path)

    def publish(self, messages: DataFrame) -> None:
        lines_df = messages.select(F.col("payload").cast("string")).dropna()
        files_df = lines_df.mapInArrow(_pack_lines_into_files, lines_df.schema)
        with limit_batch_size(self.spark):
            files_df.write.option("maxRecordsPerFile", 1).text(
                f"{self._versions.open().path}/sent-{uuid.uuid4().hex}"
            )

    def clear(self) -> None:
        self._versions.start_afresh()

    def read(self) -> DataFrame:
        return self._messages_from(self.spark.read)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        return self._messages_from(
            self.spark.readStream.options(
                **_get_file_limit_options(self.spark, batch_limit)
            )
        )

    def _messages_from(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files_df = reader.text(
            self._versions.open().path, wholetext=True, recursiveFileLookup=True
        )
        numbered_lines = F.posexplode(F.split("value", "\n")).alias("number", "line")
        lines_df = files_df.select(
            "_metadata.file_path", "_metadata.file_modification_time", numbered_lines
        )
        return lines_df.filter("line != ''").selectExpr(
            "xxhash64(file_path, number) AS message_id",
            "0 AS shard",
            "file_modification_time AS arrived_at",
            "CAST(line AS BINARY) AS payload",
        )


class MessageArchive:
    """A Parquet file or folder of received messages, with their IDs and arrival times.

    Files are streamed in place, in the order they were written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES).parquet(self.path)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        return stream_parquet(
            self.spark,
            self.path,
            MESSAGES,
            **_get_file_limit_options(self.spark, batch_limit),
        )

    def in_batches(
        self, batches: int, staging_path: str
    ) -> tuple["MessageArchive", int]:
        """Return an archive and a batch limit that stream these messages in about ``batches`` micro-batches.

        A micro-batch reads at least one file, so an archive with too few files is first rewritten as
        smaller files at ``staging_path``.
        """
        archive, messages_df = self, self.read()
        if len(messages_df.inputFiles()) < batches:
            staging_folder = VersionedFolder(self.spark, staging_path)
            if not staging_folder.current():
                with staging_folder.new_version() as pending_version:
                    records_per_file = math.ceil(messages_df.count() / batches)
                    messages_df.write.option(
                        "maxRecordsPerFile", records_per_file
                    ).parquet(pending_version.path, "append")
            archive = MessageArchive(self.spark, staging_folder.current().path)
        return archive, max(math.ceil(len(archive.read().inputFiles()) / batches), 1)


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed to it unchanged."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self._start = {"startingOffsets": "earliest"}

    def reader_options(self, batch_limit: int | None = None) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        rate_limit = {
            "maxOffsetsPerTrigger": str(batch_limit or BATCH_MESSAGES_PER_CORE * cores)
        }
        # Without minPartitions, each Kafka partition would be read and scored by a single task.
        return {
            "subscribe": self.name,
            **self._start,
            **rate_limit,
            "minPartitions": str(cores),
            **self._options,
        }

    def writer_options(self) -> dict[str, str]:
        producer_options = {
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
        }
        return {"topic": self.name, **producer_options, **self._options}

    def publish(self, messages: DataFrame) -> None:
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def clear(self) -> None:
        """Skip earlier messages in reads through this instance. Deleting them is left to the broker."""
        now_ms = time.time_ns() // 1_000_000
        self._start = {
            "startingTimestamp": str(now_ms),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def read(self) -> DataFrame:
        return self.as_messages(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(batch_limit)
        )
        return self.as_messages(reader.load())

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            f"shiftleft(`offset`, {_PARTITION_BITS}) + `partition` AS message_id",
            "`partition` AS shard",
            "`timestamp` AS arrived_at",
            "value AS payload",
        )


def _get_file_limit_options(
    spark: SparkSession, batch_limit: int | None
) -> dict[str, int]:
    if batch_limit:
        return {"maxFilesPerTrigger": batch_limit}
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def _pack_lines_into_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's lines into one row per file, rolling over after the line that reaches the target size."""

    def build_file_batch(buffer: list[pa.Array]) -> pa.RecordBatch:
        lines = pa.concat_arrays(buffer)
        content = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines),
            pa.scalar("\n", lines.type),
        )
        return pa.record_batch({"payload": content})

    buffer, buffered_bytes = [], 0
    for batch in batches:
        lines = batch["payload"]
        while len(lines):
            cumulative_bytes = buffered_bytes + np.cumsum(
                pc.binary_length(lines).to_numpy() + 1
            )
            num_lines = min(
                int(np.searchsorted(cumulative_bytes, TARGET_FILE_BYTES)) + 1,
                len(lines),
            )
            buffer.append(lines[:num_lines])
            lines, buffered_bytes = lines[num_lines:], cumulative_bytes[num_lines - 1]
            if buffered_bytes >= TARGET_FILE_BYTES:
                yield build_file_batch(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield build_file_batch(buffer)


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``kafka://<servers>/<topic>[?option=value&...]``, or a folder topic for any other address."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    parsed_url = urlsplit(address)
    if not parsed_url.netloc or not parsed_url.path.strip("/"):
        raise ValueError("a Kafka address has the form kafka://<servers>/<topic>")
    return KafkaTopic(
        spark,
        parsed_url.netloc,
        parsed_url.path.strip("/"),
        dict(parse_qsl(parsed_url.query)),
    )


def open_source(spark: SparkSession, address: str) -> MessageSource:
    """Open an archive if the path ends in ``.parquet``; otherwise delegate to ``open_topic``."""
    is_archive = address.rstrip("/").endswith(".parquet")
    return MessageArchive(spark, address) if is_archive else open_topic(spark, address)
