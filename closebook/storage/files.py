"""Small-file I/O and directory listings on any file system available to the Spark session."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def escape_folder_name(text: str) -> str:
    """Escape text for use as part of a folder name, preventing path traversal."""
    return re.sub(
        r"[^\w.-]", lambda match: f"~{ord(match[0]):x}~", text, flags=re.ASCII
    )


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A folder on HDFS, an object store or a mounted disk, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        root = glob_escaped(self.path)
        statuses = self._system.globStatus(self._hadoop_path(f"{root}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._hadoop_path(self.path))

    def remove_own(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on one the current run created and named."""
        self._system.delete(self._at(name), True)

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._system.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a UTF-8 text file with the same semantics as ``create``."""
        return self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._at(
            posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}.draft")
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists(name) and self._system.rename(temp_path, self._at(name)):
            return True
        self._system.delete(temp_path, False)
        if not self.exists(name):
            raise OSError(f"could not create {self.path}/{name}")
        return False
