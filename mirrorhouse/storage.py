"""File system helpers that accept Spark paths and work on both the driver and executors."""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
MAX_NAME_BYTES = 255


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Fully qualify ``path`` as Spark would, so it resolves to the same location on every node."""
    path = os.fspath(path).rstrip("/")
    if _URI_PATTERN.fullmatch(path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI, not {path!r}")
    return default_fs.rstrip("/") + path


@cache
def _remote(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path within it. As in Spark, ``%`` is not URL-decoded."""
    uri_match = _URI_PATTERN.fullmatch(path)
    if uri_match is None:
        return fs.LocalFileSystem(), path
    scheme, authority, fs_path = uri_match.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    filesystem, base_path = _remote(scheme, authority)
    return filesystem, base_path.rstrip("/") + fs_path


def list_files(folder: str, missing_ok: bool = True) -> list[fs.FileInfo]:
    """List the files in ``folder`` non-recursively, sorted by name."""
    filesystem, fs_path = resolve_path(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=missing_ok)
    )
    return sorted(
        (entry for entry in entries if entry.is_file), key=lambda entry: entry.base_name
    )


def list_folders(folder: str) -> list[str]:
    """List the immediate subdirectory names of ``folder``; empty if it does not exist."""
    filesystem, fs_path = resolve_path(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )


def list_parts(folder: str) -> list[str]:
    """List the sorted paths of the part files in a table or export directory."""
    names = (entry.base_name for entry in list_files(folder))
    return [f"{folder}/{name}" for name in names if name.startswith("part-")]


def exists(path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.open_input_file(fs_path)


def create_folder(path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, fs_path = resolve_path(path)
    filesystem.create_dir(fs_path)


def remove_folder(path: str) -> None:
    """Recursively delete a directory created by this run."""
    filesystem, fs_path = resolve_path(path)
    filesystem.delete_dir(fs_path)


def move(source: str, target: str) -> None:
    """Rename a file within one file system."""
    filesystem, fs_path = resolve_path(target)
    filesystem.move(resolve_path(source)[1], fs_path)


@contextmanager
def write_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so a failed task leaves no partial file at ``path``."""
    filesystem, fs_path = resolve_path(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def storable_name(name: str) -> str:
    """Return ``name``, replacing its middle with a hash if it exceeds the file name limit."""
    encoded = name.encode()
    if len(encoded) <= MAX_NAME_BYTES:
        return name
    return f"{name[:24]}-{hashlib.md5(encoded).hexdigest()}-{name[-28:]}"
