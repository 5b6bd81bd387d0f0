"""Metadata file I/O and directory listings on any file system that Spark supports.

PySpark has no file system API, so this module calls Hadoop's through the JVM. No other module does.
"""

import json
import uuid
from contextlib import closing
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def absolute(self) -> str:
        """The fully qualified URI. A catalog resolves relative paths against its warehouse."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return other._as_prefix().startswith(self._as_prefix())

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def sizes(self) -> dict[str, int]:
        """Map name to size in bytes for this file, or for each file in this directory."""
        entries = self._system.listStatus(self._path)
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def total_bytes(self) -> int:
        """Expand this path as a glob and return the total recursive size of its matches."""
        matches = self._system.globStatus(self._path) or ()
        return sum(
            self._system.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(content)

    def write_json(self, content: Any) -> None:
        """Create or overwrite a small JSON file."""
        self.write_bytes(json.dumps(content, indent=1).encode())

    def create_json(self, content: Any) -> "OwnPath":
        """Create a JSON file atomically, failing if the path already exists."""
        temp_file = Location(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        temp_file.write_json(content)
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was written by someone else")
        return OwnPath(self._spark, self._text)

    def make_folder(self) -> None:
        """Create this directory if it doesn't exist."""
        self._system.mkdirs(self._path)

    def new_folder(self, prefix: str, *, lasting: bool = True) -> "OwnPath":
        """Create a uniquely named subdirectory, deleted when Spark exits unless ``lasting``."""
        folder = OwnPath(self._spark, f"{self}/{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        if not lasting:
            folder._system.deleteOnExit(folder._path)
        return folder

    @cached_property
    def _path(self) -> JavaObject:
        return self._spark._jvm.org.apache.hadoop.fs.Path(self._text)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _as_prefix(self) -> str:
        return self.absolute.rstrip("/") + "/"


class OwnPath(Location):
    """A file or directory newly created by this run. Only these paths can be deleted."""

    def remove(self, subpath: str | None = None) -> None:
        """Recursively delete this path, or only ``subpath`` if given."""
        self._system.delete((self / subpath if subpath else self)._path, True)
