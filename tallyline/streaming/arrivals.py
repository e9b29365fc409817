"""Deduplicate messages across micro-batches by earliest arrival per key, regardless of read order."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.domain import ARRIVAL_ORDER
from tallyline.execution import cached
from tallyline.schemas import MESSAGES, STRING, TIMESTAMP, make_schema, select_fields
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.tables import FolderTable

_COMPACT_AFTER_LOADS = 256


@dataclass(frozen=True)
class ArrivalComparison:
    """The result of comparing a micro-batch with the stored first arrivals.

    In ``rows``, ``previous`` holds each key's stored first arrival and ``supersedes`` is true if the batch's arrival
    is earlier. ``span`` is a range filter on the batch's leading key. If that key is a timestamp, ``oldest`` and
    ``newest`` are its bounds in epoch seconds.
    """

    rows: DataFrame
    span: Column
    oldest: int | None
    newest: int | None


class FirstArrivalStore:
    """Stores the earliest arrival of each key, with optional ``values`` columns, for the lifetime of the checkpoint.

    A micro-batch scans only the entries within the range of its leading key. If that key is a timestamp, older files
    are not even listed; otherwise periodic compaction sorts the entries so that file statistics prune most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        keys: StructType,
        values: StructType = StructType(),
    ):
        self.keys = keys.names
        self._timed = keys[0].dataType == TIMESTAMP
        self._entry = make_schema(select_fields(MESSAGES, *ARRIVAL_ORDER), values)
        path = VersionedFolder(spark, checkpoint).open().child("arrivals").path
        self._table = FolderTable(
            spark, path, make_schema(keys, self._entry, load=STRING)
        )

    @contextmanager
    def comparing(
        self, arrivals_df: DataFrame, load_id: str
    ) -> Iterator[ArrivalComparison]:
        """Compare each key's ``first`` arrival with other loads, saving new or earlier ones if the block succeeds.

        The load's own entries are excluded, so a replay sees the same state as the first attempt.
        """
        with cached(arrivals_df):
            range_filter, min_epoch, max_epoch = self._span(arrivals_df)
            entries_df = self._table.read(since=min_epoch).filter(
                range_filter & (F.col("load") != load_id)
            )
            earliest_arrival = F.min(F.struct(*self._entry.names)).alias("previous")
            previous_df = entries_df.groupBy(F.struct(*self.keys).alias("known")).agg(
                earliest_arrival
            )
            current, previous = (
                F.struct(*(f"{side}.{name}" for name in ARRIVAL_ORDER))
                for side in ("first", "previous")
            )
            joined_df = arrivals_df.join(
                previous_df, F.struct(*self.keys) == F.col("known"), "left"
            )
            joined_df = joined_df.withColumn("supersedes", current < previous)
            yield ArrivalComparison(joined_df, range_filter, min_epoch, max_epoch)

            updates_df = joined_df.filter("previous IS NULL OR supersedes").select(
                *self.keys, "first.*"
            )
            self._table.append(
                updates_df.withColumn("load", F.lit(load_id)), load_id, max_epoch
            )
        if len(self._table.loads()) >= _COMPACT_AFTER_LOADS:
            self._table.replace(self._table.read().orderBy(*self.keys))

    def _span(self, arrivals_df: DataFrame) -> tuple[Column, int | None, int | None]:
        leading_key = F.col(self.keys[0])
        if not self._timed:
            return (
                leading_key.between(
                    *arrivals_df.agg(F.min(leading_key), F.max(leading_key)).first()
                ),
                None,
                None,
            )
        seconds = F.unix_seconds(leading_key)
        min_epoch, max_epoch = (
            value or 0
            for value in arrivals_df.agg(F.min(seconds), F.max(seconds)).first()
        )
        return (
            leading_key.between(
                F.timestamp_seconds(F.lit(min_epoch)),
                F.timestamp_seconds(F.lit(max_epoch)),
            ),
            min_epoch,
            max_epoch,
        )
