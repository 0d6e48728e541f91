"""Directory listings and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from galeworks.errors import SnapshotError


class FileSystem:
    """Wrapper for the Hadoop file system of a location. Creates and renames, but never deletes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def address(self, path: str) -> str:
        """Return the fully qualified URI, e.g. with ``hdfs:`` if that is the default scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path(path))

    def modified_at(self, path: str) -> int:
        """Return the modification time of a file or directory in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, keeping the listing in the JVM."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, path: str) -> Any:
        """Read a small JSON document."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Atomically create a small JSON file. Raises on NaN values or if the file exists."""
        content = json.dumps(document, indent=2, allow_nan=False, default=str).encode()
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move a newly written file or directory to its final path, which must not exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), destination
        ):
            raise SnapshotError(f"{target} already exists or cannot be created.")
