"""File utilities for any file system accessible to Spark."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._child(""))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the file and directory names in this directory, or in ``subdir``."""
        if not self.exists(subdir):
            return []
        # Fetch the listing as a single string; one JVM call per entry would be much slower.
        statuses = self._files.listStatus(self._child(subdir))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return [
            path.rpartition("/")[2]
            for path in re.split(r",(?=[\w+.-]+:/)", listing)
            if path
        ]

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(self._child(name)).getLength()

    def claim(self, name: str) -> str:
        """Reserve and return a new subdirectory path. Raise FileExistsError if it exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._made.add(name)
        return f"{self.path}/{name}"

    def has_claimed(self, name: str) -> bool:
        return name in self._made

    def discard(self, name: str) -> None:
        """Delete a subdirectory, which this instance must have reserved with ``claim``."""
        self._made.remove(name)
        self._files.delete(self._child(name), True)

    def rename(self, name: str, new_name: str) -> None:
        source = self._child(name)
        target = self._child(new_name)
        if self.exists(new_name) or not self._files.rename(source, target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise OSError if it exists."""
        temp_name = f"{name}-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@cache
def _get_local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='thermotide-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, accessible to all executors."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        root = _get_local_scratch_dir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, and subsequent reads benefit from column
    pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
