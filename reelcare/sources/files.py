"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` is a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        raise FileNotFoundError(f"data folder not found: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_file_statuses(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """List (path, size, modification time) for a file or each directory entry; empty if ``path`` does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, target_path = resolve_hadoop_path(spark, join(folder, name))
    _, temp_path = resolve_hadoop_path(
        spark, join(folder, f".draft-{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{join(folder, name)} was written by another job")
