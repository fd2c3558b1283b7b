"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession

# NUL cannot appear in a path, so it is a safe delimiter.
_SEPARATOR = "\0"


class Location:
    """A path and its file system, resolved with the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self.path = path
        self.hadoop_path = self._hadoop.Path(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def at(self, path: str) -> "Location":
        """Return a location for another path on the same file system, reusing the file system handle."""
        location = copy(self)
        location.path, location.hadoop_path = path, self._hadoop.Path(path)
        return location

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self.file_system.isFile(self.hadoop_path)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)

    def write_empty(self) -> None:
        """Write an empty file to this path."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        """Write a small text file to this path, overwriting any existing file."""
        with closing(self.file_system.create(self.hadoop_path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read this file into a string. Intended for small files."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def publish_as(self, path: str) -> None:
        """Atomically rename this file to ``path`` on the same file system, overwriting any existing file."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self.file_system.getUri(), self.file_system.getConf()
        )
        context.rename(
            *map(
                self.file_system.makeQualified,
                [self.hadoop_path, self._hadoop.Path(path)],
            ),
            options,
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``; empty if the directory is missing."""
        escaped_path = re.sub(r"([*?\[\]{}])", r"\\\1", self.path)
        statuses = self.file_system.globStatus(
            self._hadoop.Path(f"{escaped_path}/{pattern}")
        )
        if not statuses:
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        join = self._gateway.jvm.org.apache.commons.lang3.StringUtils.join
        paths = self._gateway.new_array(
            self._gateway.jvm.java.lang.Object, len(statuses)
        )
        self._gateway.jvm.System.arraycopy(
            self._hadoop.FileUtil.stat2Paths(statuses), 0, paths, 0, len(statuses)
        )
        return sorted(join(paths, _SEPARATOR).split(_SEPARATOR))
