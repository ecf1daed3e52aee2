"""Inventory of an export folder: archives, their members and their record counts."""

from typing import BinaryIO
from zipfile import ZipFile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import is_true
from mirrorhouse.functions.names import table_name
from mirrorhouse.plans.exports.rows import with_row_counts
from mirrorhouse.sources import zipped
from mirrorhouse.sources.archives import ARCHIVE_KEY, fingerprint_files, visit_files
from mirrorhouse.sources.records import unpack_archives


def with_table_names(files: DataFrame) -> DataFrame:
    """Add ``table_name`` and a ``name_ok`` flag that is false for empty or duplicate names."""
    # Each window partition holds only the colliding names within one site and folder.
    name_count = F.count("*").over(Window.partitionBy("site", "folder", "table_name"))
    named_files = files.withColumn("table_name", table_name(F.col("file_name")))
    return named_files.withColumn(
        "name_ok", (F.col("table_name") != "") & (name_count == 1)
    )


def build_inventory(archives: DataFrame) -> DataFrame:
    """Return each archive's ``size_bytes``, ``md5``, ``table_name`` and ``name_ok``."""
    return with_table_names(fingerprint_files(archives))


def list_members(archives: DataFrame) -> DataFrame:
    """List members using only the ZIP directory. ``is_first_csv`` marks the one that is loaded."""
    schema = (
        "member_no bigint, member_name string, size_bytes bigint, is_first_csv boolean"
    )
    return visit_files(archives, _read_member_metadata, schema)


def _read_member_metadata(stream: BinaryIO, row: dict) -> list[dict]:
    try:
        archive = ZipFile(stream)
    except zipped.CORRUPT_ARCHIVE_ERRORS:
        return []
    first_csv = zipped.find_first_csv(archive)
    return [
        {
            "member_no": member_no,
            "member_name": member.filename,
            "size_bytes": member.file_size,
            "is_first_csv": member is first_csv,
        }
        for member_no, member in enumerate(archive.infolist(), start=1)
    ]


def count_records(archives: DataFrame) -> DataFrame:
    """Return ``csv_members`` and ``record_count`` per archive, scanning only newlines and quotes.

    Covers all ``.csv`` members, excluding one header each but including blank and malformed lines.
    Both counts are null for a corrupt archive.
    """
    return visit_files(
        archives, _count_csv_records, "csv_members bigint, record_count bigint"
    )


def _count_csv_records(stream: BinaryIO, row: dict) -> list[dict]:
    try:
        archive = ZipFile(stream)
        line_counts = [
            zipped.count_unquoted_lines(zipped.iter_member_chunks(archive, member))
            for member in archive.infolist()
            if member.filename.endswith(".csv")
        ]
    except zipped.CORRUPT_ARCHIVE_ERRORS:
        return [{}]
    record_count = (
        sum(max(count - 1, 0) for count in line_counts) if line_counts else None
    )
    return [{"csv_members": len(line_counts), "record_count": record_count}]


def compare_row_counts(archives: DataFrame) -> DataFrame:
    """Reconcile the raw, loader and comparison row counts, which differ on malformed records."""
    unpacked = unpack_archives(archives)
    parsed_counts = with_row_counts(unpacked).select(
        *ARCHIVE_KEY, "loaded_rows", "compared_rows"
    )
    raw_counts = count_records(archives).withColumnRenamed(
        "record_count", "counted_records"
    )
    raw, loaded, compared = map(
        F.col, ("counted_records", "loaded_rows", "compared_rows")
    )
    counts_agree = is_true((raw == loaded) & (loaded == compared)).alias("counts_agree")
    return raw_counts.join(parsed_counts, ARCHIVE_KEY).select(
        *ARCHIVE_KEY, raw, loaded, compared, counts_agree
    )
