"""Folder access on any Spark-supported file system, and scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloft.errors import LedgerloftError

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


class Folder:
    """Small-file access to a folder through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a UTF-8 text file atomically. Return False if it already exists."""
        return self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._child(name))

    def new_temporary_folder(self) -> str:
        """Create a subfolder, deleted on exit from `short_lived_steps` if active, else at application exit."""
        temp_path = self._child(uuid.uuid4().hex)
        self._files.mkdirs(temp_path)
        cleanup_stack = _CLEANUP_STACK.get()
        if cleanup_stack is None:
            self._files.deleteOnExit(temp_path)
        else:
            cleanup_stack.callback(self._files.delete, temp_path, True)
        return temp_path.toString()

    def _child(self, name: str):
        return self._path_class(self._path, name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise LedgerloftError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloft-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for one run's tables and models."""
    return f"{get_shared_folder(spark)}/ledgerloft/{prefix}-{uuid.uuid4().hex}"


def new_step_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder under the shared folder, by default kept until application exit."""
    return Folder(
        spark, f"{get_shared_folder(spark)}/ledgerloft/steps"
    ).new_temporary_folder()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike a cache, the copy survives executor loss, allows downstream column pruning, and gives
    the optimizer accurate size statistics. By default it is kept until the application exits.
    """
    spark = rows.sparkSession
    location = new_step_folder(spark)
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete the data materialized within this context. Required for long-running streams."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield
