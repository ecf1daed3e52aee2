"""Read the first CSV of every archive into a single DataFrame of records.

Each archive is extracted once into a staged table, as blocks of complete records. Spark splits
that table by size, so even a single large archive is parsed in parallel.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import BinaryIO
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_range
from mirrorhouse.functions.fields import count_fields, split_fields
from mirrorhouse.sources import zipped
from mirrorhouse.sources.archives import ARCHIVE_KEY, visit_files
from mirrorhouse.workspace import stage

READABLE = "readable"
UNREADABLE = "unreadable"
NO_CSV = "no_csv"
DIALECT_COLUMNS = ["delimiter", "quote", "has_header"]

_FILE_SCHEMA = "status string, header_text string, text_size bigint, block_count int"
_BLOCK_SCHEMA = (
    "block_no int, text_offset bigint, first_record_no bigint, records array<string>"
)

# Small row groups let Spark split the Parquet file written for a single large archive.
_BLOCK_TABLE_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class UnpackedArchives:
    """Metadata and records extracted from the first CSV of each archive.

    ``files`` has one row per archive: its key, ``file_id``, ``status`` and, if readable, its
    ``header``, ``text_size`` (total record length in characters) and ``block_count``. ``blocks``
    holds the records of the readable archives. The archive key and ``width`` are denormalized onto
    each block, so reading records requires no join.
    """

    files: DataFrame
    blocks: DataFrame

    @property
    def readable(self) -> DataFrame:
        """The rows of ``files`` that were read successfully and have a header."""
        return self.files.filter(F.col("status") == READABLE)

    @property
    def rejected(self) -> DataFrame:
        """The rows of ``files`` that are unreadable or have no CSV."""
        return self.files.filter(F.col("status") != READABLE)

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return each record's ``record_no``, ``text_offset``, ``fields`` and header ``width``.

        These columns follow the archive key and ``file_id``, or the columns of ``files`` if given.
        ``files`` must be a subset of ``readable`` that includes ``file_id`` and ``block_count``.
        """
        blocks, columns = self.blocks, [*ARCHIVE_KEY, "file_id"]
        if files is not None:
            # Include block_no in the join key to avoid skew from large files.
            selected_blocks = files.withColumn(
                "block_no", explode_range(F.col("block_count"))
            )
            blocks = blocks.drop(*ARCHIVE_KEY).join(
                selected_blocks, ["file_id", "block_no"]
            )
            columns = files.columns
        fields = F.transform(
            "records", lambda record: split_fields(record, *_dialect_columns(blocks))
        )
        records = blocks.select("*", F.posexplode(fields).alias("place", "fields"))
        record_no = (F.col("first_record_no") + F.col("place")).alias("record_no")
        return records.select(*columns, record_no, "text_offset", "fields", "width")

    def well_formed(self, files: DataFrame | None = None) -> DataFrame:
        """Return the ``records`` whose field count matches their file's header."""
        return self.records(files).filter(F.size("fields") == F.col("width"))

    def well_formed_fields(self) -> Column:
        """Return an expression over ``blocks`` with the fields of each well-formed record."""
        fields = F.transform(
            "records",
            lambda record: split_fields(record, *_dialect_columns(self.blocks)),
        )
        return F.filter(fields, lambda record: F.size(record) == F.col("width"))

    def shapes(self) -> DataFrame:
        """Return records with their ``field_count``, for jobs that need few or no ``fields``."""
        parse_args = F.col("record"), *_dialect_columns(self.blocks)
        return self.blocks.select(
            "*", F.posexplode("records").alias("place", "record")
        ).select(
            *ARCHIVE_KEY,
            "file_id",
            (F.col("first_record_no") + F.col("place")).alias("record_no"),
            count_fields(*parse_args).alias("field_count"),
            split_fields(*parse_args).alias("fields"),
            "width",
        )

    def head(self, limit: int) -> "UnpackedArchives":
        """Return a copy with only the first ``limit`` records of each archive."""
        remaining = (limit + 1 - F.col("first_record_no")).cast("int")
        blocks = self.blocks.filter(F.col("first_record_no") <= limit)
        return replace(
            self, blocks=blocks.withColumn("records", F.slice("records", 1, remaining))
        )


def unpack_archives(
    archives: DataFrame, keep: Sequence[str] = (), block_bytes: int = zipped.CHUNK_BYTES
) -> UnpackedArchives:
    """Extract the first CSV of each archive, reporting corruption in ``status`` without failing.

    Files are comma-separated with double quotes and a header, unless ``archives`` has the
    ``DIALECT_COLUMNS``. Columns of a file without a header are named ``column0``, ``column1``...
    The ``keep`` columns of ``archives`` are passed through to the result's ``files``.
    """
    dialect_cols = DIALECT_COLUMNS if "delimiter" in archives.columns else []
    common_cols = [*ARCHIVE_KEY, "file_id", *dialect_cols]
    df = visit_files(
        archives,
        partial(_unpack_archive, block_bytes=block_bytes),
        f"{_FILE_SCHEMA}, {_BLOCK_SCHEMA}",
        [*common_cols, *keep],
    )
    df = df.withColumn("header", _column_names(df)).drop("header_text")
    staged = stage(df.withColumn("width", F.array_size("header")), _BLOCK_TABLE_OPTIONS)

    files = staged.filter("status IS NOT NULL").select(
        *ARCHIVE_KEY, "file_id", *keep, "status", "header", "text_size", "block_count"
    )
    blocks = staged.filter("block_no IS NOT NULL").select(
        *common_cols, "width", "block_no", "text_offset", "first_record_no", "records"
    )
    # Only a multi-block archive can be found corrupt after some of its blocks were written.
    corrupt_files = files.filter(
        (F.col("status") == UNREADABLE) & (F.col("block_count") > 0)
    )
    if not corrupt_files.isEmpty():
        blocks = blocks.join(
            stage(corrupt_files.select("file_id")), "file_id", "left_anti"
        )
    return UnpackedArchives(files, blocks)


def _dialect_columns(df: DataFrame) -> list[Column]:
    """Return the delimiter and quote columns, if present in ``df``."""
    return [F.col(name) for name in ("delimiter", "quote") if name in df.columns]


def _column_names(df: DataFrame) -> Column:
    names = split_fields(F.col("header_text"), *_dialect_columns(df))
    if "has_header" not in df.columns:
        return names
    default_names = F.transform(
        names, lambda _, index: F.format_string("column%d", index)
    )
    return F.when(F.col("has_header"), names).otherwise(default_names)


def _unpack_archive(stream: BinaryIO, row: dict, block_bytes: int) -> Iterator[dict]:
    """Yield an archive's blocks, then its status, which is known only after a full read."""
    delimiter = row.get("delimiter", ",")
    quote = row.get("quote", '"')
    header = None
    block_count = 0
    record_count = 0
    text_size = 0
    try:
        archive = ZipFile(stream)
        member = zipped.find_first_csv(archive)
        if member is None:
            yield {"status": NO_CSV}
            return
        text_chunks = zipped.decode(
            zipped.iter_member_chunks(archive, member, block_bytes)
        )
        for records in zipped.iter_record_blocks(text_chunks, delimiter, quote):
            if header is None:
                header = records.pop(0) if row.get("has_header", True) else records[0]
            yield {
                "header_text": header,
                "block_no": block_count,
                "text_offset": text_size,
                "first_record_no": record_count + 1,
                "records": records,
            }
            block_count += 1
            record_count += len(records)
            text_size += sum(map(len, records))
    except zipped.CORRUPT_ARCHIVE_ERRORS:
        header = None
    status = UNREADABLE if header is None else READABLE
    yield {
        "status": status,
        "header_text": header,
        "text_size": text_size,
        "block_count": block_count,
    }


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive without storing its records.

    Returns its ``md5`` and ``status`` and, if it is readable, the first CSV's ``member_name``,
    ``header`` and ``csv_md5``.
    """
    schema = (
        "md5 string, status string, member_name string, header string, csv_md5 string"
    )
    df = visit_files(archives, _inspect_archive, schema)
    return df.withColumn("header", split_fields(F.col("header")))


def _inspect_archive(stream: BinaryIO, row: dict) -> list[dict]:
    return [
        zipped.compute_fingerprint(zipped.iter_file_chunks(stream))
        | inspect_first_csv(stream)
    ]


def inspect_first_csv(stream: BinaryIO) -> dict:
    """Read an archive's first CSV in full within a task and return its status and metadata."""
    try:
        archive = ZipFile(stream)
        member = zipped.find_first_csv(archive)
        if member is None:
            return {"status": NO_CSV}
        fingerprint = zipped.Fingerprint()
        text_chunks = zipped.decode(
            fingerprint.watch(zipped.iter_member_chunks(archive, member))
        )
        records = next(zipped.iter_record_blocks(text_chunks), None)
        zipped.drain(text_chunks)
    except zipped.CORRUPT_ARCHIVE_ERRORS:
        records = None
    if records is None:
        return {"status": UNREADABLE}
    return {
        "status": READABLE,
        "member_name": member.filename,
        "header": records[0],
        "csv_md5": fingerprint.result()["md5"],
    }
