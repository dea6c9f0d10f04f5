"""Directory helpers for Hadoop-compatible file systems and shared intermediate storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(hadoop_conf)
        # Qualify the path, because a catalog resolves relative paths against its warehouse.
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.has("."):
            return []
        # Concatenate the paths in the JVM, because one Py4J call per path is slow.
        statuses = self._files.listStatus(self._to_path(self.path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return sorted(
            path.rpartition("/")[2] for path in listing.mkString("\n").splitlines()
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._to_path(self / name)).getLength()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._to_path(self / name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in a single operation, failing if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(
            self._to_path(self / name), self._to_path(self / new_name)
        ):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def set_time(self, name: str, epoch_seconds: int) -> None:
        """Set an entry's modification time, if the file system supports it."""
        self._files.setTimes(self._to_path(self / name), 1_000 * epoch_seconds, -1)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._to_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sealbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/sealbook/{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and read it back.

    This truncates lineage in a way that survives executor loss, and gives the planner actual size
    statistics, so it broadcasts the result only when it is known to be small.
    """
    return _write_and_read(df, work_folder(df.sparkSession, "step"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary directory that is deleted on exit. Nothing else is ever deleted."""
    folder = Folder(spark, work_folder(spark, "scratch"))
    try:
        yield folder
    finally:
        folder._files.delete(folder._to_path(folder.path), True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``materialize`` whose files are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda df: _write_and_read(df, folder / uuid4().hex)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
