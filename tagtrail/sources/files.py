"""Helpers for metadata files and directories on any Hadoop-compatible file system."""

import json
import threading
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory wrapper. Any instance can add entries, but each can delete only the entries it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = path.rstrip("/")
        self.own: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Checks the directory itself if `name` is omitted."""
        return self._system.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether an entry exists and is a file."""
        return (
            self.exists(name) and self._system.getFileStatus(self._entry(name)).isFile()
        )

    def names(self, name: str = "") -> list[str]:
        """List entry names in a subdirectory (default: this directory). Returns an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._entry(name)) if self.exists(name) else []
        )
        return [status.getPath().getName() for status in statuses]

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def reserve(self, prefix: str) -> str:
        """Generate a unique name for an entry the caller will create, and mark it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.own.add(name)
        return name

    def publish(self, temp_name: str, name: str) -> None:
        """Commit a temporary entry by renaming it to `name`, which must not already exist."""
        if self.exists(name) or not self._system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"Another writer has made {self.path_of(name)}.")
        self.own.remove(temp_name)
        self.own.add(name)

    def discard(self, name: str) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self.own:
            self._system.delete(self._entry(name), True)
            self.own.discard(name)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = self.reserve("_draft")
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))


class Journal:
    """A small, crash-safe JSON document. Each update is written to a new, sequentially numbered version file."""

    def __init__(self, spark: SparkSession, path: str, initial: Any) -> None:
        self._folder = Folder(spark, path)
        self._initial = initial
        self._lock = threading.Lock()

    def version(self) -> int:
        """Return the latest version number, or 0 if the document has never been saved."""
        names = self._folder.names()
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def read(self) -> Any:
        """Return the latest version of the document."""
        with self._lock:
            return self._load(self.version())

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        """Save `update_fn(document)` as the next version. Thread-safe, but supports only one writer process."""
        with self._lock:
            version = self.version()
            self._folder.write_text(
                _version_file_name(version + 1),
                json.dumps(update_fn(self._load(version)), indent=1),
            )
            # Retain the previous version, since readers in other processes may have just listed it.
            self._folder.discard(_version_file_name(version - 1))

    def outdated_files(self) -> list[str]:
        """List the paths of all files except the current version."""
        current_file = _version_file_name(self.version())
        return sorted(
            self._folder.path_of(name)
            for name in self._folder.names()
            if name != current_file
        )

    def _load(self, version: int) -> Any:
        return (
            json.loads(self._folder.read_text(_version_file_name(version)))
            if version
            else self._initial
        )


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"
