"""Helpers for accessing the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet codec for tables of names and counts, which it compresses better than the default.
COMPACT_CODEC = "zstd"

_job_steps: ContextVar[list["OwnFolder"] | None] = ContextVar("job_steps", default=None)


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last(self, pattern: str) -> "Location | None":
        """Return the last entry in sort order that matches a glob pattern, or ``None``."""
        matches = self._files.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        """Write a small file, failing if it exists unless ``overwrite`` is set."""
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        return self.read_bytes().decode()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write a small UTF-8 file, failing if it exists unless ``overwrite`` is set."""
        self.write_bytes(text.encode(), overwrite)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder, failing if the target exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot create {target.uri}")

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)


class OwnFolder(Location):
    """A new, uniquely named folder. These are the only paths the library ever deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. The folder must already exist."""
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory, used for data that must survive executor loss.

    In local mode, a temporary directory is created if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Return a unique path in the shared folder, with ``purpose`` in its name."""
    return OwnFolder(get_shared_folder(spark), f"rollcall-{purpose}")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the shared folder and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives Spark size
    statistics for choosing join strategies. It is deleted when the enclosing
    :func:`temporary_steps` exits, or otherwise on application exit.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "step")
    df.write.parquet(folder.uri, compression=compression)
    if (temp_folders := _job_steps.get()) is not None:
        temp_folders.append(folder)
    else:
        folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the tables materialized within a block or decorated job when it exits."""
    temp_folders: list[OwnFolder] = []
    token = _job_steps.set(temp_folders)
    try:
        yield
    finally:
        _job_steps.reset(token)
        for folder in temp_folders:
            folder.remove()
