"""Small-file I/O and directory listings using Spark's Hadoop file systems and credentials."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. For metadata only: read and write data through Spark jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(self._path(path))
        self.location = self._root.toString()

    def locate(self, name: str) -> str:
        """Return the fully qualified path of ``name`` within this directory."""
        return f"{self.location}/{name}"

    @property
    def uri(self) -> str:
        """The directory's percent-encoded URI, with an Arrow-compatible scheme."""
        return re.sub(r"\As3[an]:", "s3:", self._root.toUri().toASCIIString())

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._path(self._root, name))

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(self._root, subdir))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(self._root, f"{name}.draft-{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(self.locate(name))
