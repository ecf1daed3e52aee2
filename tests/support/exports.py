"""In-memory reference reader for export files, built on the standard library."""

import csv
import hashlib
import io
import re
import zipfile
import zlib
from collections import Counter
from functools import cache

from tests.support import values
from tests.support.compare import table_rows

csv.field_size_limit(1 << 30)


class Archive:
    def __init__(self, row):
        vars(self).update(vars(row))
        self.key = (self.site, self.folder, self.file_name)
        self.pair = (self.site, self.file_name)
        self.md5 = hashlib.md5(self.content).hexdigest()
        self.table_name = "_".join(re.findall("[a-z0-9]+", self.file_name[:-4].lower()))
        self.header = None
        self.records = []
        self.data = None
        self.first = None
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(self.content))
        except zipfile.BadZipFile:
            self.zip = None
            self.members = []
            self.status = "unreadable"
            return
        self.members = self.zip.infolist()
        self.first = next(
            (m for m in self.members if m.filename.lower().endswith(".csv")), None
        )
        self.status = self._parse() if self.first else "no_csv"

    def _parse(self) -> str:
        self.data = self.read(self.first)
        try:
            text = (self.data or b"").decode("utf-8-sig")
        except UnicodeDecodeError:
            return "unreadable"
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        if not rows:
            return "unreadable"
        self.header, *self.records = rows
        return "readable"

    def read(self, member) -> bytes | None:
        try:
            return self.zip.read(member)
        except (zipfile.BadZipFile, zlib.error):
            return None

    @property
    def intact_csvs(self) -> list[tuple[str, bytes]] | None:
        csvs = [
            (m.filename, self.read(m))
            for m in self.members
            if m.filename.endswith(".csv")
        ]
        return (
            None if self.zip is None or any(data is None for _, data in csvs) else csvs
        )

    @property
    def counted_records(self) -> int | None:
        total = 0
        for _, data in self.intact_csvs or []:
            quote_count = record_count = 0
            for line in io.BytesIO(data):
                record_count += quote_count % 2 == 0
                quote_count += line.count(b'"')
            total += max(record_count - 1, 0)
        return total if self.intact_csvs else None

    @property
    def well_formed(self) -> list[list[str]]:
        return [record for record in self.records if len(record) == len(self.header)]

    @property
    def padded(self) -> list[list[str]] | None:
        """Records padded to the header width, as the comparison reads them.

        None if there is no header or any record has too many fields.
        """
        if self.header is None or any(
            len(record) > len(self.header) for record in self.records
        ):
            return None
        return [
            record + [""] * (len(self.header) - len(record)) for record in self.records
        ]

    def column(self, col_idx: int) -> list[str]:
        return [record[col_idx] for record in self.well_formed]

    def column_named(self, name: str) -> list[str] | None:
        names = [col_name.lower() for col_name in self.header]
        return self.column(names.index(name)) if name in names else None

    @property
    def types(self) -> list[str]:
        return [
            values.infer_column_type(self.column(i)) for i in range(len(self.header))
        ]


@cache
def archives(data_dir: str, folder: str | None = None) -> list[Archive]:
    matching_archives = [
        Archive(row)
        for row in table_rows(data_dir, "export_files")
        if row.file_name.endswith(".zip") and "/" not in row.file_name
        if folder in (None, row.folder)
    ]
    name_counts = Counter((a.site, a.folder, a.table_name) for a in matching_archives)
    for a in matching_archives:
        a.name_ok = (
            bool(a.table_name) and name_counts[a.site, a.folder, a.table_name] == 1
        )
        a.load_status = (
            {"readable": "loaded"}.get(a.status, a.status) if a.name_ok else "bad_name"
        )
    return matching_archives


def archives_by_pair(data_dir: str, folder: str) -> dict[tuple[str, str], Archive]:
    return {archive.pair: archive for archive in archives(data_dir, folder)}


def readable(data_dir: str, folder: str | None = None) -> list[Archive]:
    return [archive for archive in archives(data_dir, folder) if archive.header]


def loaded_archives(data_dir: str, folder: str) -> dict[tuple[str, str], Archive]:
    return {a.pair: a for a in archives(data_dir, folder) if a.load_status == "loaded"}


def archives_after_refresh(data_dir: str) -> dict[tuple[str, str], Archive]:
    """Return each table's source archive after loading the previous, then the current export."""
    current = archives_by_pair(data_dir, "dhub_current")
    retained = {
        pair: a
        for pair, a in loaded_archives(data_dir, "dhub_previous").items()
        if pair in current
    }
    return retained | loaded_archives(data_dir, "dhub_current")
