"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory. ``path`` is fully qualified; ``modified`` is in epoch milliseconds."""

    path: str
    is_folder: bool
    length: int
    modified: int


class ManagedFolder:
    """A uniquely named directory. Deletes are restricted to these directories."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{prefix}{uuid.uuid4().hex[:16]}"

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory or one of its subdirectories."""
        if ".." in subpath.split("/"):
            raise ValueError(f"{subpath} is not below {self.path}")
        fs, path = _get_fs_and_path(self._spark, f"{self.path}/{subpath}")
        fs.delete(path, True)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory exists and is not empty."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.exists(path) and fs.listStatusIterator(path).hasNext()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def partition_folders(
    spark: SparkSession, folder: str, columns: list[str]
) -> list[str]:
    """List the ``column=value/...`` partition paths, relative to ``folder``."""
    return glob_relative_paths(spark, folder, "/".join(f"{name}=*" for name in columns))


def glob_relative_paths(spark: SparkSession, folder: str, wildcard: str) -> list[str]:
    """List paths matching a glob, relative to ``folder``, which is itself treated literally."""
    fs, pattern = _get_fs_and_path(spark, f"{escape_glob(folder)}/{wildcard}")
    matches = (status.getPath().toString() for status in fs.globStatus(pattern) or ())
    return sorted(
        "/".join(path.split("/")[-1 - wildcard.count("/") :]) for path in matches
    )


def iter_hidden_entries(spark: SparkSession, root: str) -> Iterator[FileEntry]:
    """Recursively yield entries that Spark's file listing skips: names starting with ``_`` or a dot."""
    fs, level_glob = _get_fs_and_path(spark, root)
    while len(fs.globStatus(level_glob.suffix("/*")) or ()):
        for status in fs.globStatus(level_glob.suffix("/[_.]*")):
            path = status.getPath().toString()
            modified = status.getModificationTime()
            yield FileEntry(path, status.isDirectory(), status.getLen(), modified)
        level_glob = level_glob.suffix("/*")


def move_into(spark: SparkSession, folder: str, sources: Mapping[str, str]) -> None:
    """Move paths into ``folder`` without overwriting. ``sources`` maps new names to source paths."""
    if not sources:
        return
    fs, parent = _get_fs_and_path(spark, folder)
    fs.mkdirs(parent)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for name, source in sources.items():
        target = path_cls(f"{folder}/{name}")
        if fs.exists(target) or not fs.rename(path_cls(source), target):
            raise FileExistsError(f"cannot move {source} to {folder}/{name}")


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path as an encoded URI in the format of Spark's ``_metadata.file_path``."""
    fs, path = _get_fs_and_path(spark, location)
    canonical = _get_fs_and_path(spark, fs.makeQualified(path).toString())[1]
    return canonical.toUri().toString()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically; fail if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job in the meantime")


def make_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    location = f"{prefix}-{uuid.uuid4().hex[:12]}"
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
