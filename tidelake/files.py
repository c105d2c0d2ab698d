"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem, so they work on any storage Spark can read.
"""

import uuid

from pyspark.sql import SparkSession


class FileStore:
    """Metadata operations on the file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """Return the immediate subfolder names of ``path``, or an empty list if it is missing."""
        if not self.exists(path):
            return []
        entries = self._fs.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def usage(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under ``path``."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
