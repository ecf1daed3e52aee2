"""Builders for small synthetic archives and directories used in tests."""

import csv
import io
import warnings
import zipfile
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.sources.tables import SCHEMAS


def make_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a byte-for-byte reproducible ZIP archive from (name, content) pairs."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_csv_zip(text: str | bytes) -> bytes:
    return make_zip(("data.csv", text))


def make_bad_checksum_zip(text: str) -> bytes:
    """Build a ZIP archive that fails its CRC check because the last CSV byte is corrupted."""
    return make_zip(("data.csv", text + "~~"), method=zipfile.ZIP_STORED).replace(
        b"~~PK", b"~!PK"
    )


def make_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def make_archives_df(
    spark: SparkSession, files: dict[str, bytes], folder: str = "export"
) -> DataFrame:
    rows = [
        ("s", folder, name, datetime(2025, 1, 1), None, data)
        for name, data in files.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["export_files"])


def write_files(path: Path, files: dict[str, bytes]) -> str:
    path.mkdir(parents=True)
    for name, content in files.items():
        (path / name).write_bytes(content)
    return str(path)


def read_export(path: Path | str) -> list[list[str]]:
    """Read the header and records from an exported CSV file or a directory of part files."""
    path = Path(str(path).removeprefix("file:"))
    parts = []
    for part in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    assert len({tuple(part[0]) for part in parts}) == 1
    return [parts[0][0], *(record for part in parts for record in part[1:])]
