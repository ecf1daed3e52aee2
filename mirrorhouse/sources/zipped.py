"""Executor-side helpers for streaming a ZIP member and finding its record boundaries.

This is the only sequential step, since a compressed member is not splittable.
Field and value parsing is left to Spark, which distributes it across the cluster.
"""

import codecs
import hashlib
import io
import lzma
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

import numpy as np

from mirrorhouse import storage

CHUNK_BYTES = 1 << 20
# Maximum size of a single Spark or Arrow value.
MAX_VALUE_BYTES = 2**31 - 1

# Raised by zipfile, its decompressors and the UTF-8 decoder on corrupt or encrypted data.
CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class StorageError(Exception):
    """A storage read failed.

    Unlike ``CORRUPT_ARCHIVE_ERRORS``, this fails the task so that Spark retries it.
    """


class RecordTooLongError(Exception):
    """A record exceeds Spark's value size limit. Fails the job, since the file may be valid."""


class StoredFile(io.RawIOBase):
    """A shared storage file wrapper that distinguishes read errors from archive corruption."""

    def __init__(self, path: str):
        self._path = path
        self._file = storage.open_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # zipfile seeks before the start of tiny archives and expects a regular file's OSError.
            raise OSError(str(error)) from error

    def readinto(self, buffer: bytearray) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(self._path) from error

    def __exit__(self, *error) -> None:
        self._file.close()


class Fingerprint:
    """The running size and MD5 checksum of the bytes streamed through ``watch``."""

    def __init__(self):
        self._size = 0
        self._md5 = hashlib.md5()

    def watch(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            self._size += len(chunk)
            self._md5.update(chunk)
            yield chunk

    def result(self) -> dict:
        return {"size_bytes": self._size, "md5": self._md5.hexdigest()}


def compute_fingerprint(chunks: Iterable[bytes]) -> dict:
    """Compute the ``size_bytes`` and ``md5`` of a stream."""
    fingerprint = Fingerprint()
    drain(fingerprint.watch(chunks))
    return fingerprint.result()


def save(chunks: Iterable[bytes], path: str) -> dict:
    """Write a stream to shared storage and return the file's ``size_bytes`` and ``md5``."""
    fingerprint = Fingerprint()
    with storage.write_file(path) as target:
        for chunk in fingerprint.watch(chunks):
            target.write(chunk)
    return fingerprint.result()


def drain(items: Iterable) -> None:
    """Consume a stream fully, since checksums are verified only at EOF."""
    for _ in items:
        pass


def iter_file_chunks(stream: BinaryIO, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield the contents of an open file in chunks of up to ``size`` bytes."""
    while chunk := stream.read(size):
        yield chunk


def iter_member_chunks(
    archive: ZipFile, member: ZipInfo, size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield the decompressed contents of a ZIP member in chunks of up to ``size`` bytes."""
    with archive.open(member) as stream:
        yield from iter_file_chunks(stream, size)


def find_first_csv(archive: ZipFile) -> ZipInfo | None:
    """Return the member to load: the first ending in ``.csv`` (case-insensitive), if any."""
    return next(
        (m for m in archive.infolist() if m.filename.lower().endswith(".csv")), None
    )


def decode(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode chunks as strict UTF-8, stripping any leading byte order mark."""
    return codecs.iterdecode(chunks, "utf-8-sig")


def iter_record_blocks(
    text_chunks: Iterable[str], delimiter: str = ",", quote: str = '"'
) -> Iterator[list[str]]:
    """Regroup CSV text chunks into non-empty lists of complete records, skipping blank lines."""
    d, q = re.escape(delimiter), re.escape(quote)
    quoted_field = rf"(?<![^{d}\n]){q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+(?:{q}|\Z)"
    record_pattern = re.compile(rf"(?!\r\n)(?:[^{q}\n]++|{quoted_field}|{q})++\n?")

    def strip_line_endings(records: list[str]) -> list[str]:
        return [record.removesuffix("\n").removesuffix("\r") for record in records]

    remainder = ""
    buffer = []
    buffer_size = 0
    record_count = 0
    for chunk in text_chunks:
        # Rescan only once the text has doubled, so very long records still take linear time.
        if buffer_size > len(remainder):
            records = record_pattern.findall("".join([remainder, *buffer]))
            remainder = records.pop() if records else ""
            buffer = []
            buffer_size = 0
            record_count += len(records)
            if len(remainder) > MAX_VALUE_BYTES:
                raise RecordTooLongError(
                    f"record {record_count} is longer than a Spark value can be"
                )
            if records:
                yield strip_line_endings(records)
        buffer.append(chunk)
        buffer_size += len(chunk)
    if records := record_pattern.findall(
        "".join([remainder, *buffer]).removesuffix("\r")
    ):
        yield strip_line_endings(records)


def count_unquoted_lines(chunks: Iterable[bytes]) -> int:
    """Count lines, ignoring quoted newlines (those after an odd number of double quotes)."""
    line_count = 0
    quote_count = 0
    has_partial_line = False
    for chunk in chunks:
        data = np.frombuffer(chunk, np.uint8)
        quote_offsets = np.flatnonzero(data == ord('"'))
        quotes_before = quote_count + np.searchsorted(
            quote_offsets, np.flatnonzero(data == ord("\n"))
        )
        line_count += int(np.count_nonzero(quotes_before % 2 == 0))
        quote_count += len(quote_offsets)
        has_partial_line = quote_count % 2 == 1 or not chunk.endswith(b"\n")
    return line_count + has_partial_line
