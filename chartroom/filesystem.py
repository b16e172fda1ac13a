"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop-compatible file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> set[str]:
        return {
            status.getPath().getName() for status in self._files.listStatus(self._path)
        }

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was written by another run")

    def _child(self, name: str):
        return self._path_class(self._path, name)
