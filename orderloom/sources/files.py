"""Basic file and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a Spark-compatible path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern in this directory."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or directory. Fails if ``target`` already exists."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        if not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _matches(self, pattern: str):
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(Location):
    """A uniquely named directory owned by this process. No other location is ever deleted."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
