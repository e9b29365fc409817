"""The live vehicle dashboard, refreshed incrementally from the latest rows of a counts table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyline.execution import cached
from tallyline.jobs.dashboards import write_vehicle_datasets
from tallyline.operators.vehicle_reports import (
    LIVE_ROWS,
    get_latest_rows,
    get_latest_rows_per_interval,
    compute_totals_per_refresh,
)
from tallyline.schemas import COUNT_SUMS, LONG, TIMESTAMP, VEHICLE_COUNTS, make_schema
from tallyline.sources.catalog import stream_parquet
from tallyline.sources.folders import VersionedFolder
from tallyline.streaming.runner import RunLimits, run_stream
from tallyline.streaming.sinks import UpsertTable

log = logging.getLogger(__name__)

REFRESH_SECONDS = 5
LIVE = RunLimits(trigger_seconds=REFRESH_SECONDS)

REFRESH_LOG_SCHEMA = make_schema(
    make_schema(refreshed_at=TIMESTAMP), COUNT_SUMS, records=LONG, last_update=TIMESTAMP
)


class LiveView:
    """A materialized view in which each ``dashboard`` version holds the latest ``rows`` and their derived datasets.

    ``refreshes`` holds the summary totals at the end of each non-empty five-second processing-time window.
    """

    def __init__(self, spark: SparkSession, path: str, rows: int = LIVE_ROWS):
        self.dashboard = VersionedFolder(spark, f"{path}/dashboard")
        self.refreshes = UpsertTable(
            spark, f"{path}/refreshes", REFRESH_LOG_SCHEMA, ["refreshed_at"]
        )
        self._spark = spark
        self._rows = rows

    def follow(
        self, source_path: str, checkpoint: str, limits: RunLimits = LIVE
    ) -> int:
        """Refresh the view incrementally from its previous version and new Parquet files, subject to ``limits``.

        Files may be out of order, so without a batch limit each micro-batch reads all new files. A row that is read
        after a later window has been refreshed affects only the latest refresh.
        """
        options = (
            {"maxFilesPerTrigger": limits.batch_limit} if limits.batch_limit else {}
        )
        batch_count = run_stream(
            stream_parquet(self._spark, source_path, VEHICLE_COUNTS, **options),
            self._add,
            checkpoint,
            limits,
        )
        if not self.dashboard.current():
            log.warning("the counts table is empty")
        return batch_count

    def _add(self, counts_df: DataFrame, load_id: str) -> None:
        previous_update = None
        if current_version := self.dashboard.current():
            state = current_version.read_json("state.json")
            if state["load"] == load_id:
                return
            counts_df = counts_df.unionByName(self._rows_of(current_version.path))
            previous_update = state["last_update"]

        with cached(
            get_latest_rows_per_interval(counts_df, REFRESH_SECONDS, self._rows)
        ) as latest_df:
            totals_df = compute_totals_per_refresh(latest_df, self._rows)
            if previous_update is not None:
                totals_df = totals_df.filter(
                    f"unix_micros(refreshed_at) > {previous_update}"
                )
            self.refreshes.write(totals_df, load_id)
            with self.dashboard.new_version() as new_version:
                get_latest_rows(latest_df, self._rows).select(
                    *VEHICLE_COUNTS.names
                ).write.parquet(f"{new_version.path}/rows")
                summary_df = write_vehicle_datasets(
                    self._rows_of(new_version.path), new_version
                )["totals"]
                last_update = summary_df.selectExpr("unix_micros(last_update)").first()[
                    0
                ]
                new_version.write_json(
                    "state.json", {"load": load_id, "last_update": last_update}
                )

    def _rows_of(self, version_path: str) -> DataFrame:
        return self._spark.read.schema(VEHICLE_COUNTS).parquet(f"{version_path}/rows")
