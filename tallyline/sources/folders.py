"""Folder operations and atomic publishing on any file system that Spark supports.

Output is written directly to its own folder and committed by an empty marker file next to it, so readers and
restarted jobs never see partial output. This avoids renames, which object stores implement as copies.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

# Commit marker for the folder ``<name>~<attempt>``. Spark's readers ignore names that start with an underscore.
_MARKER_PATTERN = re.compile(r"_((.+)~[0-9a-f]+)")


class Folder:
    """A Hadoop file system path, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the qualified path and size of every file, including hidden and empty files."""
        listing = self._files.listFiles(self._location, True)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().toString(), status.getLen()

    def published(self) -> dict[str, "Folder"]:
        """Return the committed subfolders, keyed by published name."""
        markers = filter(None, map(_MARKER_PATTERN.fullmatch, self.names()))
        return {marker[2]: self.child(marker[1]) for marker in markers}

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a new subfolder to write to, and commit it under ``name`` if the block succeeds."""
        attempt_name = f"{name}~{uuid.uuid4().hex[:12]}"
        pending_folder = self.child(attempt_name)
        try:
            pending_folder.make()
            yield pending_folder
            if name in self.published():
                raise FileExistsError(
                    f"another writer has published {name} in {self.path}"
                )
        except BaseException:
            self._files.delete(pending_folder._location, True)
            raise
        self._mark(attempt_name)

    def publish_empty(self, name: str) -> "Folder":
        """Publish an empty subfolder. Concurrent callers all get the same folder."""
        folder = self.child(f"{name}~0")
        folder.make()
        self._mark(f"{name}~0")
        return folder

    def make_scratch(self, prefix: str) -> "Folder":
        """Create a uniquely named temporary subfolder that is deleted when the Spark application exits."""
        temp_folder = self.child(f"{prefix}-{uuid.uuid4().hex}")
        temp_folder.make()
        self._files.deleteOnExit(temp_folder._location)
        return temp_folder

    def write_json(self, name: str, value: Any) -> None:
        """Write a small value, such as a manifest or a summary, as one JSON document."""
        stream = self._files.create(self.child(name)._location, False)
        try:
            stream.write(json.dumps(value, ensure_ascii=False, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self.child(name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _mark(self, subfolder: str) -> None:
        self._files.create(self.child(f"_{subfolder}")._location).close()


class VersionedFolder:
    """A folder with versions published as ``v000001``, ``v000002``, ..., where the highest is current.

    Replacing or clearing the content adds a version without deleting anything, so active readers keep their
    files and an interrupted write leaves the previous version current. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def current(self) -> Folder | None:
        versions = self._versions()
        return versions[max(versions)] if versions else None

    def open(self) -> Folder:
        """Return the current version, creating an empty one if none exists."""
        return self.current() or self._root.publish_empty(self._name_after({}))

    def start_afresh(self) -> Folder:
        """Publish a new, empty version and return it."""
        return self._root.publish_empty(self._name_after(self._versions()))

    def new_version(self) -> AbstractContextManager[Folder]:
        """Provide a folder to write to, which becomes the current version if the ``with`` block succeeds."""
        return self._root.publishing(self._name_after(self._versions()))

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, oldest first, for a retention policy to expire."""
        versions = self._versions()
        return [
            versions[number].path
            for number in sorted(versions)[:-1]
            if versions[number].exists()
        ]

    def _versions(self) -> dict[int, Folder]:
        published = self._root.published().items()
        return {
            int(name[1:]): version
            for name, version in published
            if re.fullmatch(r"v[0-9]{6,}", name)
        }

    @staticmethod
    def _name_after(versions: dict[int, Folder]) -> str:
        return f"v{max(versions, default=0) + 1:06d}"
