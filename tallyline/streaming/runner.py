"""Run a streaming query into a sink until its backlog is processed or a limit is reached."""

import threading
import time
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyline.execution import (
    SHUFFLE_SETTING,
    cached,
    session_defaults,
    get_shuffle_partitions,
)
from tallyline.sources.folders import Folder, VersionedFolder
from tallyline.sources.tables import ResultTable

# A sink receives each non-empty batch and its load ID, which is stable across replays.
Sink = Callable[[DataFrame, str], None]

_RESET_BEGUN = "reset-begun"
_RESET_DONE = "reset-done"

_POLL_SECONDS = 0.1
_STOP_GRACE_MILLIS = 3000

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class RunLimits:
    """Trigger settings and stop conditions for a stream. It stops only between batches and can resume from there.

    Without ``trigger_seconds`` it processes the available messages and terminates. ``batch_limit`` caps the files
    or broker messages per batch; if unset, a topic reads as much as the cluster can process in seconds.
    ``idle_seconds`` is measured from the end of the last non-empty batch, so a stream that has not yet received
    any data keeps waiting.
    """

    trigger_seconds: float | None = None
    batch_limit: int | None = None
    deadline_seconds: float | None = None
    idle_seconds: float | None = None
    max_batches: int | None = None


BACKLOG_LIMITS = RunLimits()


def run_stream(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    limits: RunLimits,
    stateful: bool = False,
    large_state: bool = False,
) -> int:
    """Write a stream's non-empty batches to a sink, await termination and return the number of batches written.

    The stream resumes from ``checkpoint``, or starts at the earliest message if the checkpoint is new. A
    ``stateful`` stream emits the aggregate rows updated by each batch; ``large_state`` keeps its state on disk
    in RocksDB. If the sink raises, the stream fails and the batch is replayed on restart.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = VersionedFolder(spark, checkpoint).open()
    stream_name = _get_stream_name(checkpoint_dir)
    run_state = _StreamRunState(limits)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not run_state.begin_batch():
            _abort_batch(spark)
        # Spark commits state only if the whole batch is computed. Cache it to avoid computing it twice.
        with cached(batch_df) if stateful else nullcontext():
            has_rows = batch_df.count() > 0 if stateful else not batch_df.isEmpty()
            if has_rows:
                sink(batch_df, f"{stream_name}-{batch_id}")
        run_state.end_batch(has_rows)

    trigger = {"availableNow": True}
    if limits.trigger_seconds is not None:
        trigger = {
            "processingTime": f"{int(limits.trigger_seconds * 1000)} milliseconds"
        }
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update" if stateful else "append")
        .trigger(**trigger)
    )
    state_store_conf = {_STATE_STORE_SETTING: _DISK_STATE_STORE} if large_state else {}
    with session_defaults(
        spark, {SHUFFLE_SETTING: str(get_shuffle_partitions(spark)), **state_store_conf}
    ):
        query = writer.start(checkpointLocation=f"{checkpoint_dir.path}/{stream_name}")
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            # Let Spark commit the last batch: stop only once it starts the next one or no trigger is active.
            if run_state.time_to_stop() and (
                run_state.declined or not query.status["isTriggerActive"]
            ):
                break
    except StreamingQueryException:
        if not run_state.declined:
            raise
    finally:
        query.stop()
    return run_state.batches


def begin_reset(spark: SparkSession, checkpoint: str) -> None:
    """Make the next run of a stream start from the earliest message, with no state and an empty table."""
    with VersionedFolder(spark, checkpoint).new_version() as version:
        version.child(_RESET_BEGUN).make()


def prepare_table(table: ResultTable, checkpoint: str) -> None:
    """Create a stream's table if it is missing, and truncate it if a reset is pending."""
    version = VersionedFolder(table.spark, checkpoint).open()
    if version.child(_RESET_BEGUN).exists() and not version.child(_RESET_DONE).exists():
        table.clear()
        version.child(_RESET_DONE).make()
    table.create()


class _StreamRunState:
    """State shared between the batch-processing thread and the thread awaiting termination."""

    def __init__(self, limits: RunLimits):
        self.batches = 0
        self.declined = False
        self._limits = limits
        self._lock = threading.RLock()
        self._started = time.monotonic()
        self._last_work: float | None = None
        self._busy = False
        self._stopping = False

    def begin_batch(self) -> bool:
        with self._lock:
            self._stopping = self._stopping or self._has_done_enough()
            self.declined, self._busy = self._stopping, not self._stopping
            return self._busy

    def end_batch(self, had_rows: bool) -> None:
        with self._lock:
            self._busy = False
            if had_rows:
                self.batches += 1
                self._last_work = time.monotonic()

    def time_to_stop(self) -> bool:
        with self._lock:
            if not self._busy and (
                self._has_done_enough()
                or _has_elapsed(self._last_work, self._limits.idle_seconds)
            ):
                self._stopping = True
            return self._stopping

    def _has_done_enough(self) -> bool:
        return self.batches == self._limits.max_batches or _has_elapsed(
            self._started, self._limits.deadline_seconds
        )


def _has_elapsed(start_time: float | None, seconds: float | None) -> bool:
    return (
        start_time is not None
        and seconds is not None
        and time.monotonic() - start_time >= seconds
    )


def _get_stream_name(checkpoint: Folder) -> str:
    """Return a stream name that is stable for the lifetime of the checkpoint.

    Batch IDs restart with a new checkpoint, so a unique load ID needs both the stream name and the batch ID.
    """
    names = [name for name in checkpoint.names() if name.startswith("stream")]
    return names[0] if names else f"stream{uuid.uuid4().hex[:16]}"


def _abort_batch(spark: SparkSession) -> None:
    """Abort the batch so that the next run replays it. Returning normally would commit it.

    Stopping a query interrupts its JVM thread. Sleeping in the JVM until then ends the query
    without an error; the exception is raised in case the interrupt is lost.
    """
    spark._jvm.java.lang.Thread.sleep(_STOP_GRACE_MILLIS)
    raise InterruptedError("the stream has reached its limit")
