"""Executor-side file listing and streaming I/O through Arrow, for mounted directories, HDFS, S3 and GCS.

This keeps file listings off the driver, but Arrow cannot use Spark's mount tables or credentials. Jobs that have an
alternative therefore use direct access only for mounted directories and for the schemes configured in the session.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.storage import resolve_mount_path, qualify_path

DIRECT_SCHEMES_CONF_KEY = "spark.pitchside.files.directSchemes"
ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs")

_BUFFER_BYTES = 1024 * 1024
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def get_direct_schemes(spark: SparkSession) -> list[str]:
    """Return the URI schemes that tasks are configured to access directly."""
    return spark.conf.get(DIRECT_SCHEMES_CONF_KEY, "file").replace(",", " ").split()


def is_directly_accessible(spark: SparkSession) -> Column:
    """Return a predicate that is true when the ``path`` column uses a direct-access scheme."""
    return F.substring_index("path", ":", 1).isin(get_direct_schemes(spark))


def scheme_of(location: str) -> str:
    return urlsplit(location).scheme or "file"


def require_supported_scheme(location: str) -> None:
    """Raise ``ValueError`` if Arrow does not support the location's scheme, before any task can fail on it."""
    if scheme_of(location) not in ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot open {location}. Name it under one of the schemes {', '.join(ARROW_SCHEMES)}."
        )


def resolve_executor_dir(spark: SparkSession, folder: str) -> str:
    """Return a URI that tasks can use to write to ``folder``, resolving it through the mount table if needed."""
    if scheme_of(folder := qualify_path(spark, folder)) not in ARROW_SCHEMES:
        require_supported_scheme(folder := resolve_mount_path(spark, folder))
    return folder


def _resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location from ``qualify_path``, which is not percent-encoded."""
    scheme, authority = urlsplit(location)[:2]
    path = (
        location.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if scheme
        else location
    )
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


def list_entries(location: str) -> Iterator[tuple[str, int | None, int]]:
    """List the path, size and modification time (ms) of each entry in a directory, or of a single file.

    Directories have a size of None. A location that does not exist yields no entries.
    """
    file_system, path = _resolve_arrow_path(location)
    entries_by_path = {location: file_system.get_file_info(path)}
    if not entries_by_path[location].is_file:
        children = file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        entries_by_path = {f"{location}/{entry.base_name}": entry for entry in children}
    return (
        (entry_path, entry.size, (entry.mtime_ns or 0) // 10**6)
        for entry_path, entry in entries_by_path.items()
    )


def open_file(location: str) -> BinaryIO:
    """Open a file for random-access reads of its raw bytes."""
    file_system, path = _resolve_arrow_path(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[BinaryIO]:
    """Open a temporary file, hidden from Spark's readers, and rename it to ``location`` once the write completes."""
    file_system, path = _resolve_arrow_path(location)
    parent_dir, _, file_name = path.rpartition("/")
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
