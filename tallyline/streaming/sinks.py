"""Streaming sinks for tables with one row per key, and a fallback for failed writes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.numbers import sums_or_zero
from tallyline.operators.ordering import first_per_key
from tallyline.schemas import INT, make_schema
from tallyline.sources.tables import FolderTable
from tallyline.streaming.runner import Sink

log = logging.getLogger(__name__)


class KeyedTable(ABC):
    """A merge-on-read table with one row per key.

    A batch writes only the keys it changes and readers merge the loads, so write cost is independent
    of table size. Every ``compact_after`` loads, the merged rows are compacted into a new base.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 64,
    ):
        self.schema = schema
        self._keys = list(keys)
        self._compact_after = compact_after
        self._changes = FolderTable(spark, path, make_schema(schema, revision=INT))

    def write(self, df: DataFrame, load_id: str) -> None:
        """Apply the next load of a stream. Replaying the last applied load is a no-op."""
        load_ids = self._changes.loads()
        if load_id in load_ids:
            return
        # A new load means the earlier ones will not be replayed, so compaction can safely discard their IDs.
        if len(load_ids) >= self._compact_after:
            self._changes.replace(self.read().withColumn("revision", F.lit(0)))
            load_ids = []
        self._changes.append(
            df.withColumn("revision", F.lit(len(load_ids) + 1)), load_id
        )

    def read(self) -> DataFrame:
        return self._merge(self._changes.read()).select(*self.schema.names)

    @abstractmethod
    def _merge(self, changes_df: DataFrame) -> DataFrame: ...


class UpsertTable(KeyedTable):
    """A keyed table that keeps the most recently written row for each key."""

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(changes_df, self._keys, [F.desc("revision")])


class CounterTable(KeyedTable):
    """A keyed table that sums all rows written for each key."""

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self._keys]
        return changes_df.groupBy(*self._keys).agg(*sums_or_zero(value_columns))


def with_fallback(sink: Sink, fallback: FolderTable | None) -> Sink:
    """Wrap a sink so that failed batches go to a fallback table and the stream continues.

    Batches left there by earlier runs are replayed first. Without a fallback table, a failed write fails the stream.
    """
    if fallback is None:
        return sink
    recover_fallback(fallback, sink)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        try:
            sink(batch_df, load_id)
        except Exception as error:
            log.error(
                "load %s could not be written and goes to the fallback table: %s",
                load_id,
                error,
            )
            fallback.append(batch_df, load_id)

    return write_batch


def recover_fallback(fallback: FolderTable, sink: Sink) -> DataFrame:
    """Replay a fallback table's loads into the sink, clear the table and return the recovered rows.

    The loads keep their IDs, so rerunning an interrupted recovery does not write duplicates.
    """
    recovered_df = fallback.read()
    load_ids = fallback.loads()
    # Load IDs end in the batch number, so sort by length first to get numeric order.
    for load_id in sorted(load_ids, key=lambda name: (len(name), name)):
        sink(fallback.read_load(load_id), load_id)
    if load_ids:
        fallback.clear()
        log.info("recovered %d loads from the fallback table", len(load_ids))
    return recovered_df
