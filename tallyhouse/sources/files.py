"""Helpers for small control files, using the Hadoop file system that Spark resolves for each path."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# A local rename overwrites its target, so the existence check and rename must be atomic across threads.
_RENAME_LOCK = threading.Lock()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _locate(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def move_path(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, source = _locate(spark, path)
    _, destination = _locate(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"{path} cannot be moved to {target}")


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Never overwrites an existing file."""
    file_system, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _RENAME_LOCK:
        if file_system.exists(hadoop_path) or not file_system.rename(
            temp_path, hadoop_path
        ):
            raise (
                FileExistsError(path)
                if file_system.exists(hadoop_path)
                else OSError(path)
            )


class ManagedFolder:
    """A folder with a generated UUID suffix. The library only ever deletes folders of this kind."""

    def __init__(self, spark: SparkSession, path_prefix: str):
        self._spark = spark
        self.suffix = uuid.uuid4().hex
        self.path = f"{path_prefix}{self.suffix}"

    def remove(self) -> None:
        file_system, hadoop_path = _locate(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_partition(self, partition: int) -> None:
        file_system, hadoop_path = _locate(
            self._spark, f"{self.path}/part={partition:d}"
        )
        file_system.delete(hadoop_path, True)
