"""Path utilities for any Hadoop-compatible file system that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a path or glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def files_below(spark: SparkSession, location: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the path, size and modification time (ms) of each file at or below ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        status = entries.next()
        if status.isDirectory():
            yield from files_below(spark, status.getPath().toString())
        else:
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def exists(spark: SparkSession, pattern: str) -> bool:
    file_system, path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. Without a scheme, a task would resolve it against its local disk."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_mount_path(spark: SparkSession, folder: str) -> str:
    """Resolve a directory to its qualified path in the underlying file system, creating it if it is missing."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.resolvePath(path).toString()


def to_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the location as a local path, or None if it is not on the local file system."""
    file_system, path = _get_fs_and_path(spark, location)
    return (
        path.toUri().getPath() if file_system.getUri().getScheme() == "file" else None
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    """Register a directory that this application has just created for deletion on exit."""
    file_system, path = _get_fs_and_path(spark, temp_dir)
    file_system.deleteOnExit(path)


def remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Delete a directory immediately. Does nothing unless it was registered with ``remove_at_exit``."""
    file_system, path = _get_fs_and_path(spark, temp_dir)
    if file_system.cancelDeleteOnExit(path):
        file_system.delete(path, True)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. Never overwrites an existing file."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"Another run has written {location} in the meantime.")


def get_version_dir(table_dir: str, version: int) -> str:
    return f"{table_dir}/version-{version:010d}"


def list_committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Return the table's committed version numbers in ascending order."""
    success_markers = glob_paths(spark, f"{table_dir}/version-*/_SUCCESS")
    return sorted(
        int(marker.removesuffix("/_SUCCESS").rpartition("-")[2])
        for marker in success_markers
    )
