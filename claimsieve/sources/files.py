"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, hidden: bool = False) -> list[str]:
        """List entry names in sorted order. Set ``hidden`` to include those Spark's readers skip."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, raising an error if the target already exists."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted on ``remove`` or when Spark exits."""

    def __init__(self, parent: Location):
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/claimsieve-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
