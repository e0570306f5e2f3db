"""Read and write small files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_single_file(self) -> bool:
        return self._files.isFile(self._root)

    def qualified(self) -> str:
        """Return the fully qualified URI. Paths without a scheme resolve against Hadoop's default file system."""
        return self._files.makeQualified(self._root).toString()

    def names(self, pattern: str) -> list[str]:
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path(self._root, pattern)) or ()
        ]

    def read_last(self, pattern: str) -> bytes | None:
        """Return the content of the matching file whose name sorts last, or None if nothing matches."""
        matches = self._files.globStatus(self._path(self._root, pattern))
        if not matches:
            return None
        stream = self._files.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path(self._root, f".{uuid.uuid4().hex}.tmp")
        target_path = self._path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
