"""Extract CSV files from archives without modifying their contents."""

from collections.abc import Iterator
from typing import BinaryIO
from zipfile import ZipFile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse import storage
from mirrorhouse.functions.names import subfolder_path
from mirrorhouse.operators.ordering import latest_per_key
from mirrorhouse.sources import zipped
from mirrorhouse.sources.archives import ARCHIVE_KEY, visit_files
from mirrorhouse.sources.records import READABLE, inspect_first_csv
from mirrorhouse.workspace import checkpoint, stage


def unpack_flat(archives: DataFrame, root: str) -> DataFrame:
    """Extract every ``.csv`` member to ``{root}/{site}/{folder}``, flattening nested directories.

    For duplicate names, the last member of the last archive is kept. Deduplication runs before
    any write, so tasks never race on the same file. Returns one row per written file. ``saved_as``
    is the output name and differs from ``csv_name`` only if that exceeds the file name limit.
    """
    members = visit_files(
        archives, _list_valid_csv_members, "csv_name string, member_no int"
    )
    latest_members = latest_per_key(
        members, ["site", "folder", "csv_name"], ["file_name", "member_no"]
    )
    members_by_archive = stage(
        latest_members.groupBy(ARCHIVE_KEY).agg(
            F.collect_list("member_no").alias("members")
        )
    )
    written_files = visit_files(
        _with_target_path(archives.join(members_by_archive, ARCHIVE_KEY), root),
        _save_members,
        "csv_name string, member_name string, size_bytes bigint, md5 string, saved_as string",
        [*ARCHIVE_KEY, "target", "members"],
    )
    columns = [
        "site",
        "folder",
        "csv_name",
        "file_name",
        "member_name",
        "size_bytes",
        "md5",
    ]
    return checkpoint(written_files.select(*columns, "saved_as"))


def extract_first_csvs(archives: DataFrame, root: str) -> DataFrame:
    """Extract each archive's first CSV to ``{root}/{site}/{folder}/{file_name}/{member path}``.

    Returns one row per archive. ``status`` is 'saved', 'unreadable', 'no_csv', or 'unsafe_path'
    if the member name would allow path traversal. ``saved_as`` is the output path.
    """
    results = visit_files(
        _with_target_path(archives, root),
        _save_first_csv,
        "status string, member_name string, size_bytes bigint, md5 string, saved_as string",
        [*ARCHIVE_KEY, "target"],
    )
    return checkpoint(results.drop("target"))


def _with_target_path(archives: DataFrame, root: str) -> DataFrame:
    root = storage.qualify_path(archives.sparkSession, root)
    return archives.withColumn("target", subfolder_path(root, "site", "folder"))


def _member_basename(member_name: str) -> str:
    return member_name.rpartition("/")[2]


def _list_valid_csv_members(stream: BinaryIO, row: dict) -> list[dict]:
    members = []
    try:
        archive = ZipFile(stream)
        for member_no, member in enumerate(archive.infolist()):
            if member.filename.endswith(".csv"):
                zipped.drain(zipped.iter_member_chunks(archive, member))
                members.append(
                    {
                        "csv_name": _member_basename(member.filename),
                        "member_no": member_no,
                    }
                )
    except zipped.CORRUPT_ARCHIVE_ERRORS:
        return []
    return members


def _save_members(stream: BinaryIO, row: dict) -> Iterator[dict]:
    archive = ZipFile(stream)
    for member_no in row["members"]:
        member = archive.infolist()[member_no]
        csv_name = _member_basename(member.filename)
        saved_as = storage.storable_name(csv_name)
        fingerprint = zipped.save(
            zipped.iter_member_chunks(archive, member), f"{row['target']}/{saved_as}"
        )
        yield fingerprint | {
            "csv_name": csv_name,
            "member_name": member.filename,
            "saved_as": saved_as,
        }


def _save_first_csv(stream: BinaryIO, row: dict) -> list[dict]:
    csv_info = inspect_first_csv(stream)
    if csv_info["status"] != READABLE:
        return [csv_info]
    segments = csv_info["member_name"].split("/")
    if not segments[0] or ".." in segments:
        return [csv_info | {"status": "unsafe_path"}]
    relative_segments = [
        name for name in (row["file_name"], *segments) if name not in ("", ".")
    ]
    path = "/".join([row["target"], *map(storage.storable_name, relative_segments)])
    archive = ZipFile(stream)
    fingerprint = zipped.save(
        zipped.iter_member_chunks(archive, zipped.find_first_csv(archive)), path
    )
    return [csv_info | fingerprint | {"status": "saved", "saved_as": path}]
