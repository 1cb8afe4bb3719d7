"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import fnmatch
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CODEC_SETTING = "spark.sql.parquet.compression.codec"


def make_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the configured Parquet codec, or Zstandard, which compresses digit strings well."""
    return df.write.option(
        "compression", df.sparkSession.conf.get(CODEC_SETTING, "zstd")
    )


class Folder:
    """A directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(fnmatch.filter(names, pattern))

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._root, name))

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def move_from(self, source: str) -> None:
        """Move a fully written directory to this path with a single rename, so it becomes visible atomically."""
        self._move(source, self._root)

    def publish_text(self, text: str, name: str) -> None:
        """Write a small text file to a hidden temporary path, then rename it to `name`, which must not exist."""
        temp_path = f"{self.path}/.draft-{uuid4().hex}"
        stream = self._fs.create(self._to_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._move(temp_path, self._to_path(self._root, name))

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._fs.makeQualified(
            self._to_path(self._root, f"{prefix}-{uuid4().hex}")
        )
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it when the context exits."""
        temp_dir = self.new_temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._to_path(temp_dir), True)
            self._fs.cancelDeleteOnExit(self._to_path(temp_dir))

    def _move(self, source: str, target) -> None:
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._to_path(source), target):
            raise OSError(f"could not move {source} to {target.toString()}")
