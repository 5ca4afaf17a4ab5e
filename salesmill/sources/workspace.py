"""Temporary directories on shared storage for intermediate data that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# For jobs that write large tables multiple times.
PARQUET_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix to avoid collisions between runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmill-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    folder = f"{shared_folder(spark)}/{unique_name(label)}"
    file_system, path = _hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def partitioned_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that rebalances to avoid small files and split skewed partitions."""
    if not partition_by:
        return rows.write
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def materialise(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a temporary directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimiser
    accurate size statistics.
    """
    return Scratch(rows.sparkSession, label).materialise(rows, partition_by)


class Scratch:
    """A temporary directory for intermediate results scoped to a ``with`` block.

    The directory is deleted on exit, so long-running applications do not accumulate temporary data.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_temp_folder(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = _hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def materialise(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like :func:`materialise`, but write under this scratch directory."""
        path = f"{self._folder}/{unique_name('rows')}"
        partitioned_writer(rows, partition_by).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


class CreatedFolderTracker:
    """Tracks the directories a caller creates, so that only those can be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()

    def claim(self, folder: str) -> None:
        """Register a directory that the caller is about to write. It must not exist yet."""
        file_system, path = _hadoop_path(self._spark, folder)
        if file_system.exists(path):
            raise FileExistsError(folder)
        self._folders.add(file_system.makeQualified(path).toString())

    def remove(self, folder: str) -> bool:
        """Delete the directory if this tracker registered it, and return whether it was deleted."""
        file_system, path = _hadoop_path(self._spark, folder)
        return qualify_path(
            self._spark, folder
        ) in self._folders and file_system.delete(path, True)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, on any file system that Spark can read."""
    file_system, path = _hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file on any file system that Spark can write to. It must not exist yet."""
    file_system, path = _hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, location: str) -> bytes:
    """Return the contents of a small file."""
    file_system, path = _hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
