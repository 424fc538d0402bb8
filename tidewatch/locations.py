"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._hadoop_path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        statuses = self._files.listStatus(self._hadoop_path) if self.exists() else ()
        return [status.getPath().getName() for status in statuses]

    def set_modified(self, epoch_seconds: int) -> None:
        self._files.setTimes(self._hadoop_path, 1000 * epoch_seconds, -1)

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"Could not rename {self.path} to {target.path}; is another job writing there?"
            )

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, initial_value: str | int | None) -> str | int | None:
        """Return the value stored in this JSON file, creating the file with ``initial_value`` if it is missing."""
        if not self.exists():
            self.write_text(json.dumps(initial_value))
        return json.loads(self.read_text())

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file. Fails if the file already exists."""
        temp_file = (
            Location(self.spark, self._hadoop_path.getParent().toString())
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename_to(self)
