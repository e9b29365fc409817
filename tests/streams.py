"""Streaming test helpers for feeding messages one file at a time and injecting failures."""

import os
import time
from pathlib import Path

from tallyline.schemas import INPUT_TABLES
from tallyline.sources.catalog import table_path
from tallyline.sources.tables import FolderTable
from tallyline.sources.topics import MessageArchive
from tests.support import table_rows, write_parquet


class MessageFeed:
    """A file-based message source that adds one Parquet file per `send` call."""

    def __init__(self, spark, data_dir, name: str):
        self.data_dir = str(data_dir)
        self.archive = MessageArchive(spark, table_path(data_dir, name))
        self._schema = INPUT_TABLES[name]
        self._clock = time.time() - 1000
        os.makedirs(self.archive.path)

    def send(self, messages, advance_seconds: float = 1) -> None:
        self._clock += advance_seconds
        staging_path = f"{self.archive.path}/_next"
        write_parquet(staging_path, self._schema, messages)
        os.utime(staging_path, (self._clock, self._clock))
        os.rename(staging_path, f"{self.archive.path}/{self._clock}.parquet")


class FlakyTable(FolderTable):
    """A table that raises OSError on the append calls listed in `failing` (1-based)."""

    def __init__(self, *args, failing: set[int]):
        super().__init__(*args)
        self._failing = failing
        self._appends = 0

    def append(self, df, load=None, newest=None) -> None:
        self._appends += 1
        if self._appends in self._failing:
            raise OSError("the table is out of order")
        super().append(df, load, newest)


def read_in_arrival_order(data_dir: str, name: str) -> list[dict]:
    return sorted(
        table_rows(data_dir, name),
        key=lambda message: (message["arrived_at"], message["message_id"]),
    )


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(checkpoint_dir).glob("*/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
