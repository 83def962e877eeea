"""Folder operations using the same Hadoop FileSystem API that Spark uses for reads and writes."""

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.sources.literals import create_small_df

StrPath = str | os.PathLike


def literal_path(path: StrPath) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", os.fspath(path))


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: StrPath
) -> DataFrame:
    """Read Parquet data from zero or more paths, without glob expansion."""
    if not paths:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


class Folder:
    """A folder on a local, HDFS or object-store file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: StrPath):
        self.spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        location = self._hadoop_path(os.fspath(path))
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(location)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if it does not exist."""
        if not self._system.exists(self._location):
            return []
        statuses = self._system.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate in the JVM so the listing costs one Py4J round trip, not several per entry.
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._system.exists(self._entry(name))

    def file_size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the entry is a folder."""
        status = self._system.getFileStatus(self._entry(name))
        return status.getLen() if status.isFile() else None

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_file(self, name: str, content: bytes, *, replace: bool = False) -> None:
        """Write a small file, overwriting an existing one only if ``replace`` is true."""
        stream = self._system.create(self._entry(name), replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_file(self, name: str, target: "Folder") -> None:
        """Move a file to another folder on the same file system, without overwriting."""
        if target.holds(name):
            raise FileExistsError(target / name)
        if not self._system.rename(self._entry(name), target._entry(name)):
            raise OSError(f"Could not move {self / name} to {target.path}")

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(Folder):
    """A folder created by the current run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, path: StrPath):
        super().__init__(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self.make()
        self._markers = []

    def mark(self, suffix: str) -> None:
        """Create an empty marker file next to the folder, named ``<folder name><suffix>``."""
        marker = self._location.suffix(suffix)
        self._system.create(marker, False).close()
        self._markers.append(marker)

    def delete(self) -> None:
        """Delete the marker files, then the folder."""
        for marker in self._markers:
            self._system.delete(marker, False)
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def delete_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
