"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

# Sibling folder that stores an output's previous versions. Spark's readers skip names with a leading underscore.
REPLACED = "_replaced"

_STAGING_PREFIX = "_writing-"
_VERSION_GLOB = "????????T??????-????????"


class FileInfo(NamedTuple):
    """Path, modification time and size in bytes of a file or folder."""

    path: str
    modified_millis: int
    size: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and folders matching a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return [
        FileInfo(
            match.getPath().toString(), match.getModificationTime(), match.getLen()
        )
        for match in matches
    ]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to. When the block succeeds, the output is available at ``path``.

    Any existing output stays in place until then, so a failed run loses no data. It is then backed up
    under ``_replaced``; the folder's owner is responsible for expiring backups.
    """
    if not recover_interrupted_replace(spark, path):
        yield str(path)
        return
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}{separator}{_STAGING_PREFIX}{version}"
    yield staging_path
    backup_path = f"{parent}{separator}{REPLACED}/{version}"
    _move(spark, path, backup_path)
    try:
        _move(spark, staging_path, path)
    except BaseException:
        if not exists(spark, path):
            _move(spark, backup_path, path)
        raise


def recover_interrupted_replace(spark: SparkSession, path: str) -> bool:
    """Complete a replacement interrupted between its two renames, and return whether ``path`` now exists.

    The previous output is backed up under the new version's name only after that version is fully written. A matching
    backup therefore marks a staged output as safe to publish, and partial writes are never published.
    """
    if exists(spark, path):
        return True
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    for staged in glob(
        spark,
        escape_glob(f"{parent}{separator}{_STAGING_PREFIX}{name}-") + _VERSION_GLOB,
    ):
        version = staged.path.rpartition("/")[2].removeprefix(_STAGING_PREFIX)
        if exists(spark, f"{parent}{separator}{REPLACED}/{version}"):
            _move(spark, staged.path, path)
            return True
    return False


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on exit and return a callback to delete it early. Raise if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a report. The file must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, destination = _resolve(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
