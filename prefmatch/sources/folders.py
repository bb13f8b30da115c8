"""Hadoop file system helpers and temporary working folders under the shared checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_working_folders: ContextVar[list[str]] = ContextVar("working_folders")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def children(
    spark: SparkSession, folder: str, pattern: str = "[!_.]*"
) -> Iterator[str]:
    """Yield the names of the folder's entries that match a glob. The default pattern excludes hidden entries.

    A missing folder yields nothing, and a file path yields the file's own name.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(
            hadoop_path, _hadoop_class(spark, "GlobFilter")(pattern)
        ):
            yield status.getPath().getName()


def create_working_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary folder accessible to all executors. It is deleted when the application exits."""
    folder = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_working_folders.get([]).append(folder)
    return folder


@contextmanager
def releasing_working_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the working folders created in the block, so long-running streams don't accumulate them."""
    created_folders: list[str] = []
    token = _scoped_working_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_working_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet in a working folder and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and allows column pruning in downstream reads.
    """
    path = f"{create_working_folder(df.sparkSession, prefix)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root path for working folders. Raises ``RuntimeError`` on a cluster with no checkpoint directory."""
    spark_context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_root(spark)


@cache
def _get_local_root(spark: SparkSession) -> str:
    root = Path(tempfile.mkdtemp(prefix="prefmatch-")).as_uri()
    file_system, hadoop_path = resolve_hadoop_path(spark, root)
    file_system.deleteOnExit(hadoop_path)
    return root


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
