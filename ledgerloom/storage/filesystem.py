"""File utilities for any storage Spark can read: HDFS, an object store or local disk."""

from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._spark = spark

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Replace a file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.pending"
        self.write_text(temp_path, text)
        # A local rename overwrites an existing file; HDFS requires the OVERWRITE option.
        if not self._fs.rename(self._path(temp_path), self._path(path)):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            overwrite = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            overwrite[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._path(temp_path), self._path(path), overwrite)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def remove(self, path: str) -> None:
        """Recursively delete a folder created by this process."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a folder created by this process for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._path(path))


def read_text_file(path: str, description: str) -> str:
    """Read a small text file from a local path or a URI accessible to the active session."""
    if not urlparse(path).scheme:
        if Path(path).is_file():
            return Path(path).read_text(encoding="utf-8")
    else:
        fs = FileSystem(SparkSession.active(), path)
        if fs.exists(path):
            return fs.read_text(path)
    raise FileNotFoundError(f"{description} not found: {path}")
