"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property
from os import PathLike
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path bound to the Spark session used to access it. ``folder / "name"`` returns a child folder."""

    def __init__(self, spark: SparkSession, path: str | PathLike[str]) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def make(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def count(self) -> int:
        """Count the direct children without fetching their names."""
        return len(self._file_system.listStatus(self._location))

    def any_child(self) -> Folder | None:
        """Return an arbitrary direct child, or ``None`` if the folder is empty, without fetching the other names."""
        children = self._file_system.listStatus(self._location)
        return self / children[0].getPath().getName() if len(children) else None

    def write_file(self, name: str, content: str | bytes = "") -> None:
        """Write a small file to the folder. An empty file appears atomically, so it can serve as a marker."""
        stream = self._file_system.create((self / name)._location)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self.path} to {target.path}")


class TemporaryFolder(Folder):
    """A uniquely named folder created on instantiation. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder, label: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
